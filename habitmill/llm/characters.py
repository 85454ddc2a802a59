"""Code point conversion and character n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

from habitmill.llm.arrays import sizes_to_offsets
from habitmill.llm.batches import to_utf8_bytes


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and return flat code points and text offsets."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in to_utf8_bytes(texts)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) for text in padded])


def hash_ngrams(
    code_points: np.ndarray, lengths: Collection[int], bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with a ``bits``-bit hash of the n-gram starting at each character.

    The trailing n-grams of each text cross into the next text; the caller must exclude them.
    """
    state = np.zeros(len(code_points), np.uint32)
    for length in range(1, max(lengths) + 1):
        next_chars = code_points[length - 1 :]
        state = state[: len(next_chars)]
        state ^= state >> 15
        state += next_chars
        state *= np.uint32(0x9E3779B1)
        if length in lengths:
            yield length, state >> (32 - bits)
