"""Whitespace tokenization for batches of texts. Words are split on space and ASCII 9 to 13."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from habitmill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROLLING_HASH_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: All words concatenated, each followed by one space.
        edges: The byte offset of each word in ``data``, followed by the end offset.
        first: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    edges: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TokenizedTexts:
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        data = b"".join(normalized)
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
        )
        return cls(
            data,
            offsets,
            np.searchsorted(
                offsets, sizes_to_offsets([len(text) for text in normalized])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return parent_indices(ngram_counts), concat_ranges(
            self.first[:-1], ngram_counts
        )

    def phrases(
        self, starts: np.ndarray, ngram_size: int | np.ndarray
    ) -> Iterable[bytes]:
        """Return the space-joined n-gram beginning at each word index in ``starts``."""
        byte_starts = self.edges[starts].tolist()
        byte_ends = (self.edges[starts + ngram_size] - 1).tolist()
        data = self.data
        return (data[start:end] for start, end in zip(byte_starts, byte_ends))

    def rolling_hashes(self, starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a 64-bit polynomial hash of the n-gram at each word index in ``starts``.

        The cost per hash is independent of ``ngram_size``. Hashes can collide, so matches are only
        candidates.
        """
        data = np.frombuffer(self.data, np.uint8)
        weighted_bytes = _powers(ROLLING_HASH_BASE, len(data)) * data
        prefix_sums = np.zeros(len(self.edges), np.uint64)
        np.cumsum(np.add.reduceat(weighted_bytes, self.edges[:-1]), out=prefix_sums[1:])
        inverse_powers = _powers(pow(ROLLING_HASH_BASE, -1, 2**64), len(data))[
            self.edges[starts]
        ]
        return splitmix64(
            (prefix_sums[starts + ngram_size] - prefix_sums[starts]) * inverse_powers
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, returning IDs that match exactly when the words do."""
        return (
            to_binary_array(self.data, self.edges)
            .dictionary_encode()
            .indices.to_numpy()
        )


def word_start_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in ``text``."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
