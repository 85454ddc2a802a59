"""Byte-level BPE tokenization as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and merging the encodings of two
adjacent spans gives the encoding of their concatenation. Each text is split into short leaves,
which are encoded and then merged pairwise, bottom-up. Each level is vectorized across all texts in
a slice, and no step has to process an entire text or a very long word sequentially.

To merge two halves, a token-aligned window around their boundary is re-encoded. A token sequence is
the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). If the window's first and last
tokens are unchanged, every pair lies within the left half, the window or the right half, so all
tokens outside the window are final. The same holds where the window ends at a pre-tokenization
boundary, which no merge crosses. The window doubles in size until both ends are stable.

Edge cases:
    Null texts are treated as empty and have no tokens. Texts are never truncated. There are no
    special tokens. All rows are kept, including duplicates, and output columns replace existing
    columns with the same names. Empty input produces an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from habitmill.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
    flatten_binary_array,
)
from habitmill.llm.batches import to_utf8_bytes, with_computed_columns
from habitmill.llm.vocabulary import INSIDE_TOKEN, Vocabulary

LEAF_BYTES = 512
LEAF_TOKENS = 256
INITIAL_CONTEXT_SIZE = 8
# Larger than the default slice size, because duplicate words within a slice are encoded only once.
SLICE_BYTES = 2 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each full text, without a shuffle. Null texts get an empty list."""
    return with_computed_columns(
        docs,
        lambda texts: [encode_texts(texts, vocabulary)],
        [text_col],
        "token_ids array<int>",
        SLICE_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes: empty for a null list, and null if any id is null or unknown."""
    return with_computed_columns(
        df, lambda ids: [decode_ids(ids, vocabulary)], [ids_col], "decoded binary"
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single pass, to show that tokenization is lossless."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = encode_texts(texts, vocabulary)
        return ids, decode_ids(ids, vocabulary)

    output_ddl = "token_ids array<int>, decoded binary"
    return with_computed_columns(docs, round_trip, [text_col], output_ddl, SLICE_BYTES)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> pa.ListArray:
    """Return the token ids of each text. The result does not depend on ``leaf_bytes``."""
    data, piece_offsets, text_offsets = _pretokenize(texts, vocabulary.pattern)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[piece_offsets] = is_boundary[
        _split_positions(text_offsets, leaf_bytes, leaf_bytes)
    ] = True
    # Append a sentinel so that the end of the data is also a token boundary.
    token_marks = np.append(
        vocabulary.marks(data, np.flatnonzero(is_boundary)), np.int32(0)
    )

    half_size = leaf_bytes
    while len(boundaries := _split_positions(text_offsets, half_size, 2 * half_size)):
        piece = np.searchsorted(piece_offsets, boundaries)
        inside_piece = piece_offsets[piece] != boundaries
        boundaries = boundaries[inside_piece]
        piece = piece[inside_piece]
        lower = np.maximum(boundaries - half_size, piece_offsets[piece - 1])
        upper = np.minimum(boundaries + half_size, piece_offsets[piece])
        _merge_at_boundaries(vocabulary, data, token_marks, boundaries, lower, upper)
        half_size *= 2

    starts = np.flatnonzero(token_marks[:-1] != INSIDE_TOKEN)
    return to_list_array(token_marks[starts], np.searchsorted(starts, text_offsets))


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each id list to bytes by concatenating tokens into leaves, then merging pairwise."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    nodes = vocabulary.tokens.take(pa.array(flat_ids, mask=is_unknown))
    counts, fan_in = list_sizes(ids), LEAF_TOKENS
    while True:
        parent_counts = np.maximum(-(-counts // fan_in), 1)
        starts = (
            np.repeat(sizes_to_offsets(counts)[:-1], parent_counts)
            + concat_ranges(0, parent_counts) * fan_in
        )
        nodes = pc.binary_join(to_list_array(nodes, np.append(starts, len(nodes))), b"")
        if len(nodes) == len(ids):
            return nodes
        counts, fan_in = parent_counts, 2


def _pretokenize(
    texts: pa.Array, pattern: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all pattern matches, with match offsets and text offsets."""
    find_matches = regex.compile(pattern).findall
    pieces = []
    ends = [0]
    for text in to_utf8_bytes(texts):
        pieces += find_matches(text.decode(errors="replace"), concurrent=False)
        ends.append(len(pieces))
    data, piece_offsets = flatten_binary_array(pa.array(pieces, pa.large_string()))
    return data, piece_offsets, piece_offsets[ends]


def _split_positions(text_offsets: np.ndarray, first: int, step: int) -> np.ndarray:
    """Return the absolute positions of offsets ``first``, ``first + step``, ... within each text."""
    counts = np.maximum(-((first - np.diff(text_offsets)) // step), 0)
    return (
        np.repeat(text_offsets[:-1] + first, counts) + concat_ranges(0, counts) * step
    )


def _merge_at_boundaries(
    vocabulary: Vocabulary,
    data: np.ndarray,
    token_marks: np.ndarray,
    boundaries: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> None:
    """Re-encode around each boundary, updating ``token_marks`` only within ``[lower, upper)``."""
    context_size = INITIAL_CONTEXT_SIZE
    while len(boundaries):
        start = _find_token_boundary(
            token_marks, np.maximum(boundaries - context_size, lower), -1
        )
        stop = _find_token_boundary(
            token_marks, np.minimum(boundaries + context_size, upper), 1
        )
        last_start = _find_token_boundary(token_marks, stop - 1, -1)
        window = concat_ranges(start, stop - start)
        offsets = sizes_to_offsets(stop - start)
        new_marks = vocabulary.marks(data[window], offsets)

        stable = (start == lower) | (new_marks[offsets[:-1]] == token_marks[start])
        stable &= (stop == upper) | (
            new_marks[offsets[:-1] + last_start - start] == token_marks[last_start]
        )
        accepted = np.repeat(stable, stop - start)
        token_marks[window[accepted]] = new_marks[accepted]
        boundaries = boundaries[~stable]
        lower = lower[~stable]
        upper = upper[~stable]
        context_size = 2 * context_size


def _find_token_boundary(
    token_marks: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Return the nearest token start at or beyond each position in the given direction."""
    while (inside_token := token_marks[positions] == INSIDE_TOKEN).any():
        positions = positions + direction * inside_token
    return positions
