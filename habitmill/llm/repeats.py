"""Final stage of both passage deduplication methods: keep first occurrences and remove the rest.

A *window* is a fixed number of consecutive words in one document. It is a *duplicate* (``LATER``)
if the same words also occur in a document with a smaller id, or at an earlier position under the
same id. Duplicates are identified on the original input, and every word they cover is removed.

Edge cases:
    Null, empty and short texts are unchanged. Texts of any length are searched in full. Null ids
    sort last. Windows that tie on id and position are both kept, so duplicate rows each produce one
    identical output row. Empty input yields an empty result. Other columns are passed through
    unless an output column of the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from habitmill.llm.arrays import run_offsets, run_minimum
from habitmill.llm.batches import columns, to_utf8_bytes, with_computed_columns
from habitmill.llm.documents import Documents
from habitmill.llm.parcels import (
    ShuffleBatch,
    OutgoingBatch,
    ShuffleResult,
    route_by_document,
)
from habitmill.llm.staging import materialize
from habitmill.llm.words import TokenizedTexts, word_start_offsets
from habitmill.runtime import unique_name

UNDECIDED, LATER = range(2)
POSITION_SCHEMA = pa.schema(
    {"rank": pa.int64(), "key": pa.int64(), "start": pa.int32()}
)
WINDOW_SCHEMA = pa.schema([*POSITION_SCHEMA, ("high", pa.int64()), ("low", pa.int64())])
SPAN_TYPE = pa.struct([("start", pa.int32()), ("stop", pa.int32())])


def places(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray
) -> pa.RecordBatch:
    """Return ``rank``, ``key`` and ``start`` for windows in the given rows of ``batch``."""
    doc_keys = batch.select(["rank", "key"]).take(row_idx)
    return doc_keys.append_column("start", pa.array(start.astype(np.int32)))


def is_duplicate_window(
    windows: pa.RecordBatch, *content_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose ``content_keys`` match an earlier one in ``windows``."""
    order = np.lexsort(content_keys)
    offsets = run_offsets(*(column[order] for column in content_keys))
    rank, start = (column[order] for column in columns(windows, "rank", "start"))
    has_earlier_doc = rank > run_minimum(rank, offsets)
    start = np.where(has_earlier_doc, np.iinfo(start.dtype).max, start)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = has_earlier_doc | (start > run_minimum(start, offsets))
    return is_duplicate


def route_known_duplicates(windows: pa.RecordBatch) -> OutgoingBatch:
    """Partition confirmed duplicate windows by document rather than by content."""
    placeholder = pa.array(np.zeros(windows.num_rows, np.int64))
    entries = windows.append_column("high", placeholder).append_column(
        "low", placeholder
    )
    return route_by_document(entries, LATER)


def emit_duplicate_candidates(
    windows: pa.RecordBatch,
    words: TokenizedTexts,
    window_starts: np.ndarray,
    window_words: int,
) -> Iterator[OutgoingBatch]:
    """Emit windows that may have a duplicate in another task, keyed by a 128-bit digest.

    Only the first occurrence in each batch goes to the digest's bucket, which limits skew from
    common passages.
    """
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.phrases(window_starts, window_words))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    hashed_windows = windows.append_column("high", pa.array(high)).append_column(
        "low", pa.array(low)
    )
    earliest, duplicates = _split_first_and_duplicates(hashed_windows)
    yield route_known_duplicates(duplicates)
    yield OutgoingBatch(UNDECIDED, earliest, earliest["high"].to_numpy())


def remove_duplicate_windows(
    documents: Documents, windows: ShuffleResult, window_words: int
) -> DataFrame:
    """Resolve the candidates in ``windows`` and remove all duplicate windows from the documents."""
    rank_col, key_col, starts_col = map(unique_name, ("rank", "key", "starts"))
    duplicates_df = (
        windows.answer(_find_duplicate_windows, POSITION_SCHEMA)
        .by_document()
        .toDF(rank_col, key_col, starts_col)
    )
    join_condition = (documents.rank == col(rank_col)) & (documents.key == col(key_col))
    joined_df = documents.rows.join(
        materialize(duplicates_df, "later_windows"), join_condition, "left"
    )
    return with_computed_columns(
        joined_df.drop(rank_col, key_col),
        lambda texts, duplicate_starts: _remove_repeated_spans(
            texts, duplicate_starts, window_words
        ),
        [documents.text_col, starts_col],
        f"`{documents.text_col}` string, n_words long, n_removed long, "
        "removed_spans array<struct<start: int, stop: int>>",
    ).drop(starts_col)


def _find_duplicate_windows(bucket: Iterator[ShuffleBatch]) -> Iterator[OutgoingBatch]:
    """Track the first occurrences in one bucket and route all duplicates to their documents."""
    seen = []
    for role, windows in bucket:
        if role == UNDECIDED:
            earliest, windows = _split_first_and_duplicates(
                pa.concat_batches([*seen, windows])
            )
            seen = [earliest]
        yield route_by_document(windows)


def _split_first_and_duplicates(
    windows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each digest's first occurrences, one per document, and the duplicates' positions."""
    is_duplicate = is_duplicate_window(windows, *columns(windows, "high", "low"))
    earliest = windows.filter(~is_duplicate)
    high, key = columns(earliest, "high", "key")
    _, unique_idx = np.unique(high ^ key, return_index=True)
    return earliest.take(np.sort(unique_idx)), windows.select(
        POSITION_SCHEMA.names
    ).filter(is_duplicate)


def _remove_repeated_spans(
    texts: pa.Array, duplicate_starts: pa.ListArray, window_words: int
) -> list[pa.Array]:
    cleaned_texts, word_counts, spans = [], [], []
    for text, starts in zip(to_utf8_bytes(texts), duplicate_starts):
        word_offsets = word_start_offsets(text)
        removed = (
            _spans(starts.values.to_numpy(), window_words) if starts.is_valid else []
        )
        cleaned_texts.append(_remove_word_spans(text, word_offsets, removed))
        word_counts.append(len(word_offsets))
        spans.append(removed)
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return [
        pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string()),
        pa.array(word_counts, pa.int64()),
        pa.array(
            [sum(stop - start for start, stop in removed) for removed in spans],
            pa.int64(),
        ),
        pa.array(spans, pa.list_(SPAN_TYPE)),
    ]


def _spans(starts: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Merge sorted windows that overlap or are adjacent into maximal word spans."""
    gaps = np.diff(starts) > window_words
    first_starts = starts[np.append(True, gaps)]
    last_starts = starts[np.append(gaps, True)]
    return list(zip(first_starts.tolist(), (last_starts + window_words).tolist()))


def _remove_word_spans(
    text: bytes, word_offsets: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    parts, position = [], 0
    for start, stop in spans:
        parts.append(text[position : word_offsets[start]])
        if stop == len(word_offsets):
            return b"".join(parts).rstrip()
        position = word_offsets[stop]
    return b"".join([*parts, text[position:]])
