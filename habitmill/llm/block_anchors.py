"""Passage-level deduplication using fixed-block anchors.

1. **Index.** Split each document into non-overlapping blocks of half a window. Every window
   contains a full block, so every duplicate passage contains a block of the original.
2. **Probe.** Look up every block-length n-gram in that index. Blocks and probes are
   hash-partitioned into buckets, and each hit is routed to both matching documents.
3. **Extend.** Expand each hit left and right into the windows that contain it. Windows are grouped
   by digest rather than compared pairwise, so the cost is linear in the number of copies. Windows
   that match an earlier one are merged into maximal duplicate spans.

Only windows around hits reach step 3, which discards false positives. The probes, one per word,
can therefore be compact: half of the hash and half of the document key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from habitmill.llm.arrays import (
    list_sizes,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from habitmill.llm.batches import Batches, slice_batches, to_utf8_bytes
from habitmill.llm.documents import Documents
from habitmill.llm.parcels import (
    ShuffleBatch,
    OutgoingBatch,
    shuffle_to_buckets,
    plan_buckets,
    route_by_document,
)
from habitmill.llm.repeats import (
    WINDOW_SCHEMA,
    emit_duplicate_candidates,
    places,
    remove_duplicate_windows,
)
from habitmill.llm.staging import materialize
from habitmill.llm.words import TokenizedTexts

BLOCK, PROBE, HIT = range(3)
ANCHOR_SCHEMA = pa.schema({"key": pa.int32(), "anchor": pa.int32()})


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words that also starts earlier in the corpus.

    Returns every row with its remaining text, whitespace preserved, plus ``n_words``, ``n_removed``
    and ``removed_spans``, whose ``start`` and ``stop`` are zero-based word offsets into the input.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids rank
    last. Duplicate rows tie and get the same result. Existing columns with the names above are
    replaced, and empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs a word or more")
    documents = Documents(docs, id_col, text_col)
    texts = documents.texts()
    block_words = (window_words + 1) // 2
    bucket_plan = plan_buckets(texts)

    def emit_anchors(batches: Batches) -> Iterator[OutgoingBatch]:
        for batch in slice_batches(batches, "text"):
            yield from _emit_blocks_and_probes(batch, block_words)

    def extend_hits(batches: Batches) -> Iterator[OutgoingBatch]:
        for batch in slice_batches(batches, "text"):
            yield from _expand_hits_to_windows(batch, block_words, window_words)

    # Routing depends on slice boundaries. Sort so that a retried task produces the same slices.
    anchors = shuffle_to_buckets(
        texts.sortWithinPartitions("key"), emit_anchors, ANCHOR_SCHEMA, bucket_plan
    )
    hits = materialize(
        anchors.answer(_match_probes, ANCHOR_SCHEMA)
        .by_document()
        .toDF("half_key", "hits"),
        "hits",
    )
    keyed_texts = texts.withColumn("half_key", shiftright("key", 32).cast("int"))
    texts_with_hits = keyed_texts.join(hits, "half_key").sortWithinPartitions("key")
    candidate_windows = shuffle_to_buckets(
        texts_with_hits, extend_hits, WINDOW_SCHEMA, bucket_plan
    )
    return remove_duplicate_windows(documents, candidate_windows, window_words)


def _emit_blocks_and_probes(
    batch: pa.RecordBatch, block_words: int
) -> Iterator[OutgoingBatch]:
    """Emit blocks and probes, bucketed by the hash's upper half with its lower half as the anchor.

    N-grams duplicated within the slice are emitted as hits immediately, and only one representative
    is sent for matching. This prevents very common passages from skewing a bucket.
    """
    words = TokenizedTexts.of(to_utf8_bytes(batch["text"]))
    row, start = words.windows(block_words)
    hashes = words.rolling_hashes(start, block_words)
    half_keys = (batch["key"].to_numpy() >> 32).astype(np.int32)
    entries = pa.record_batch(
        {"key": half_keys[row], "anchor": hashes.astype(np.int32)}
    )

    representative, is_duplicate = _find_duplicates(hashes)
    is_indexed = np.zeros(len(hashes), bool)
    is_indexed[representative[(start - words.first[row]) % block_words == 0]] = True
    is_probe = (representative == np.arange(len(hashes))) & ~is_indexed
    yield OutgoingBatch(BLOCK, entries.filter(is_indexed), hashes[is_indexed])
    yield OutgoingBatch(PROBE, entries.filter(is_probe), hashes[is_probe])
    yield route_by_document(entries.filter(is_duplicate), HIT)


def _match_probes(bucket: Iterator[ShuffleBatch]) -> Iterator[OutgoingBatch]:
    """Index a bucket's distinct blocks in memory and stream its probes against the index."""
    index = None
    for entry_type, entries in bucket:
        if entry_type == BLOCK:
            blocks = entries if index is None else pa.concat_batches([index, entries])
            representative, is_duplicate = _find_duplicates(blocks["anchor"].to_numpy())
            index = blocks.filter(representative == np.arange(len(representative)))
            yield route_by_document(blocks.filter(is_duplicate))
        elif entry_type == HIT:
            yield route_by_document(entries)
        elif index is not None:
            match_indices = pc.index_in(entries["anchor"], index["anchor"])
            matched_batches = [
                entries.filter(match_indices.is_valid()),
                index.take(match_indices.drop_null().unique()),
            ]
            yield route_by_document(pa.concat_batches(matched_batches))


def _expand_hits_to_windows(
    batch: pa.RecordBatch, block_words: int, window_words: int
) -> Iterator[OutgoingBatch]:
    """Emit every window that contains a hit as a duplicate candidate."""
    words = TokenizedTexts.of(to_utf8_bytes(batch["text"]))
    row, start = words.windows(block_words)
    anchors = row << 32 | words.rolling_hashes(start, block_words).astype(np.uint32)
    hits = batch["hits"].flatten().to_numpy().view(np.uint32)
    is_hit = np.zeros(words.first[-1], bool)
    is_hit[start] = pc.is_in(
        anchors, pa.array(parent_indices(list_sizes(batch["hits"])) << 32 | hits)
    )

    cumulative_hits = sizes_to_offsets(is_hit)
    row, start = words.windows(window_words)
    contains_hit = (
        cumulative_hits[start + window_words - block_words + 1] > cumulative_hits[start]
    )
    row = row[contains_hit]
    start = start[contains_hit]
    windows = places(batch, row, start - words.first[row])
    return emit_duplicate_candidates(windows, words, start, window_words)


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each value's representative occurrence and a mask of non-unique values."""
    order = np.argsort(values)
    offsets = run_offsets(values[order])
    sizes = np.diff(offsets)
    representative = np.empty(len(values), np.int64)
    is_duplicate = np.empty(len(values), bool)
    representative[order] = np.repeat(order[offsets[:-1]], sizes)
    is_duplicate[order] = np.repeat(sizes > 1, sizes)
    return representative, is_duplicate
