"""Byte-level BPE vocabulary with vectorized encoding for batches of short byte strings."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from habitmill.llm.arrays import (
    to_list_array,
    to_binary_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_minimum,
    flatten_binary_array,
)

# Pre-tokenization regex of the public 50k byte-level vocabularies. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

INSIDE_TOKEN = -1
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in which each token's ID is also its merge rank.

    Attributes:
        tokens: Token bytes indexed by ID; null for unused IDs.
        byte_ids: The token ID of each single byte.
        pairs: ``left * len(tokens) + right`` for every token pair whose concatenation is a token.
        merged: The merged token ID for each pair, followed by a ``NO_MERGE`` sentinel.
    """

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build from BPE ranks, which must cover all 256 bytes and rank each merge after its parts."""
        missing_bytes = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing_bytes:
            raise ValueError(
                f"the vocabulary has no token for the byte {missing_bytes[0]}"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        vocab_size = max(id_to_token) + 1
        merges = {
            ranks[token[:split]] * vocab_size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pattern,
            pa.array(map(id_to_token.get, range(vocab_size)), pa.binary()),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), NO_MERGE], np.int32),
        )

    def marks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each piece delimited by ``offsets`` independently, encoding duplicates only once.

        Returns one label per byte: the ID of the token starting there, or ``INSIDE_TOKEN``.
        """
        pieces = to_binary_array(data, offsets).dictionary_encode()
        unique_data, unique_offsets = flatten_binary_array(pieces.dictionary)
        piece_labels = to_list_array(
            self._merge(unique_data, unique_offsets), unique_offsets
        )
        return piece_labels.take(pieces.indices).flatten().to_numpy()

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Repeatedly merge all occurrences of each piece's lowest-ranked pair until none can merge."""
        labels = np.full(len(data), INSIDE_TOKEN, np.int32)
        ids, starts = self.byte_ids[data], np.arange(len(data), dtype=np.int32)
        piece_ids = parent_indices(np.diff(offsets)).astype(np.int32)
        ranks, changed = np.empty(len(data), np.int32), np.ones(len(data), bool)
        while len(ids):
            ranks[changed] = NO_MERGE
            stale_idx = np.flatnonzero(
                (changed[:-1] | changed[1:]) & (piece_ids[:-1] == piece_ids[1:])
            )
            pair_keys = (
                ids[stale_idx].astype(np.int64) * len(self.tokens) + ids[stale_idx + 1]
            )
            ranks[stale_idx] = self.merged[self.pairs.get_indexer(pair_keys)]

            min_ranks = run_minimum(ranks, run_offsets(piece_ids))
            active = min_ranks != NO_MERGE
            labels[starts[~active]] = ids[~active]
            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            # When occurrences of a pair overlap, as in "aaaaa", merge every other one.
            run_lengths = np.diff(run_offsets(merge_idx - np.arange(len(merge_idx))))
            merge_idx = merge_idx[concat_ranges(0, run_lengths) % 2 == 0]

            ids[merge_idx], active[merge_idx + 1] = ranks[merge_idx], False
            changed = np.zeros(len(ids), bool)
            changed[merge_idx] = True
            active_idx = np.flatnonzero(active)
            ids, starts, piece_ids, ranks, changed = (
                x[active_idx] for x in (ids, starts, piece_ids, ranks, changed)
            )
        return labels
