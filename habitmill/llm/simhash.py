"""Near-duplicate document detection with SimHash (Charikar, 2002).

A fingerprint bit is set if it is set in more than half of the text's shingle hashes. Shingles are
word n-grams, ASCII-lowercased, joined with single spaces and hashed with XXH64. Repeated shingles
count each time they occur.

Edge cases:
    A text shorter than the shingle size is a single shingle. A null text or one with no words has
    fingerprint zero and is matched like any other. Texts of any length are used in full. Null ids
    sort last. Empty input yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lower,
    lpad,
    monotonically_increasing_id,
    row_number,
    struct,
)

from habitmill.llm.arrays import parent_indices, concat_ranges
from habitmill.llm.batches import Batches, slice_batches, to_utf8_bytes
from habitmill.llm.bk_trees import BITS, find_near_duplicate_edges
from habitmill.llm.documents import Documents, rank_to_id
from habitmill.llm.graph import label_connected_components
from habitmill.llm.staging import materialize
from habitmill.llm.words import TokenizedTexts
from habitmill.runtime import unique_name

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicate rows.

    The fingerprint is 16 hex digits. Documents are connected if their fingerprints differ in at
    most ``max_distance`` bits, and ``component_id`` is the smallest id in the connected component.
    It is null only if every id in the component is null.
    """
    groups = _assign_duplicate_groups(
        Documents(docs, id_col, text_col), shingle_words, max_distance
    )
    return groups.select(
        rank_to_id("rank").alias(id_col),
        lpad(lower(F.hex("node")), BITS // 4, "0").alias("fingerprint"),
        rank_to_id("label.rank").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by a hash. Among rows with the same id and text, the first is kept.
    """
    documents = Documents(docs, id_col, text_col)
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    rank_col, key_col, order_col = map(unique_name, ("rank", "key", "place"))
    representatives = (
        groups.filter("label = struct(rank, key)")
        .select("rank", "key")
        .toDF(rank_col, key_col)
    )
    temp_cols = {
        rank_col: documents.rank,
        key_col: documents.key,
        order_col: monotonically_increasing_id(),
    }
    return (
        docs.withColumns(temp_cols)
        .withColumn(
            order_col,
            row_number().over(Window.partitionBy(rank_col, key_col).orderBy(order_col)),
        )
        .filter(col(order_col) == 1)
        .join(representatives.distinct(), [rank_col, key_col], "left_semi")
        .drop(*temp_cols)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = TokenizedTexts.of(text.lower() for text in to_utf8_bytes(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_idx = parent_indices(shingle_counts)
    shingles = words.phrases(
        concat_ranges(words.first[:-1], shingle_counts), shingle_lengths[text_idx]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_idx)
    )

    # Count set bits one hash byte at a time, using a per-text histogram of the 256 byte values.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _assign_duplicate_groups(
    documents: Documents, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``rank``, ``key``, fingerprint (``node``) and group ``label``.

    The label is the ``rank`` and ``key`` of the group's representative document.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word or more, and the distance is 0 to {BITS - 1} bits"
        )

    def fingerprint_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            simhashes = fingerprints(batch["text"], shingle_words)
            yield pa.record_batch(
                {"rank": batch["rank"], "key": batch["key"], "node": simhashes}
            )

    fingerprints_df = documents.texts().mapInArrow(
        fingerprint_texts, "rank long, key long, node long"
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    # Exact duplicates share a fingerprint, so any number of them enter the search as a single node.
    nodes_df = fingerprints_df.groupBy("node").agg(
        F.min(struct("rank", "key")).alias("label")
    )
    nodes_df = materialize(nodes_df, "distinct_fingerprints")
    edges_df = find_near_duplicate_edges(nodes_df.select("node"), max_distance)
    return fingerprints_df.join(label_connected_components(nodes_df, edges_df), "node")
