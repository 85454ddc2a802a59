"""Deduplicate passages with a sparse word-level suffix array.

1. **Sample.** In each window, select the suffix whose prefix (its first few words) has the smallest
   hash: the minimiser (Roberts et al., 2004; Grabowski and Raniszewski, 2015). This depends only on
   content, so identical windows select the same suffix. The defaults sample one word in twenty.
2. **Sort.** The first pass groups suffixes by prefix only and drops those with a unique prefix.
   The rest are joined to their text, and Spark sorts them by it.
3. **Compare and extend.** Adjacent suffixes are compared word by word, to the right and left of the
   sampled position. Where the two extensions cover a window, only the first occurrence is kept.

Suffixes with the same prefix are sorted in one block. Skewed prefixes are salted across several
blocks, and the windows each block keeps are deduplicated across blocks by digest. No duplicate is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from habitmill.llm.arrays import run_offsets
from habitmill.llm.batches import (
    Batches,
    columns,
    slice_batches,
    to_utf8_bytes,
    align_batches_to_groups,
)
from habitmill.llm.documents import Documents
from habitmill.llm.parcels import OutgoingBatch, shuffle_to_buckets, plan_buckets
from habitmill.llm.repeats import (
    WINDOW_SCHEMA,
    emit_duplicate_candidates,
    is_duplicate_window,
    route_known_duplicates,
    places,
    remove_duplicate_windows,
)
from habitmill.llm.staging import materialize
from habitmill.llm.words import WORD_PATTERN, TokenizedTexts

# A sampled suffix begins at word ``start``. Its windows span ``[start - lead, start + tail)``.
SAMPLE_SCHEMA = "key long, opening long, start int, lead int, tail int"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    opening_words: int = 10,
    block_suffixes: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs earlier in the corpus.

    Returns every row with its remaining text, whitespace preserved, plus ``n_words``, ``n_removed``
    and ``removed_spans``, whose ``start`` and ``stop`` are zero-based word offsets into the input.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort
    last. Duplicate rows tie and get the same result. Existing columns with the names above are
    replaced. Empty input yields an empty result.

    Args:
        opening_words: Prefix length in words for selecting minimisers. Affects performance only.
        block_suffixes: Approximate number of suffixes with the same prefix to sort in one block.
            Affects performance only.
    """
    if min(min_words, opening_words, block_suffixes) < 1:
        raise ValueError("passages, openings and blocks need a size of one or more")
    documents = Documents(docs, id_col, text_col)
    texts = documents.texts()

    def sample_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _sample_minimisers(batch, min_words, min(opening_words, min_words))

    def compare_adjacent_suffixes(batches: Batches) -> Iterator[OutgoingBatch]:
        for blocks in align_batches_to_groups(batches, "block"):
            yield from _find_duplicate_windows(blocks, min_words)

    samples = materialize(
        texts.mapInArrow(sample_suffixes, SAMPLE_SCHEMA), "minimisers"
    )
    suffixes = (
        _attach_sample_context(
            _find_shared_prefix_samples(samples, block_suffixes), texts
        )
        .repartition("block")
        .sortWithinPartitions("block", "suffix", "key", "start")
    )
    matches = shuffle_to_buckets(
        suffixes, compare_adjacent_suffixes, WINDOW_SCHEMA, plan_buckets(texts)
    )
    return remove_duplicate_windows(documents, matches, min_words)


def _sample_minimisers(
    batch: pa.RecordBatch, window_words: int, opening_words: int
) -> pa.RecordBatch:
    words = TokenizedTexts.of(to_utf8_bytes(batch["text"]))
    _, prefix_starts = words.windows(opening_words)
    prefix_hashes = np.zeros(words.first[-1], np.uint64)
    prefix_hashes[prefix_starts] = words.rolling_hashes(prefix_starts, opening_words)

    # With the position in the low bits, a sliding minimum gives the leftmost smallest hash.
    minima = prefix_hashes >> 32 << 32 | np.arange(len(prefix_hashes), dtype=np.uint64)
    width = 1
    num_candidates = window_words - opening_words + 1
    while step := min(width, num_candidates - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    row_idx, window_starts = words.windows(window_words)
    minimiser_pos = minima[window_starts].astype(np.uint32).astype(np.int64)
    offsets = run_offsets(minimiser_pos)
    row_idx = row_idx[offsets[:-1]]
    minimiser_pos = minimiser_pos[offsets[:-1]]
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx),
            "opening": prefix_hashes[minimiser_pos].view(np.int64),
            "start": (minimiser_pos - words.first[row_idx]).astype(np.int32),
            "lead": (minimiser_pos - window_starts[offsets[:-1]]).astype(np.int32),
            "tail": (
                window_starts[offsets[1:] - 1] + window_words - minimiser_pos
            ).astype(np.int32),
        }
    )


def _find_shared_prefix_samples(samples: DataFrame, block_suffixes: int) -> DataFrame:
    """Assign a block to each sample with a non-unique prefix and collect them per document."""
    shared_prefixes = samples.groupBy("opening").count().filter(col("count") > 1)
    num_salts = ceil(col("count") / block_suffixes)
    block = xxhash64("opening", pmod(xxhash64("key", "start"), num_salts)).alias(
        "block"
    )
    sample = struct(block, (num_salts > 1).alias("salted"), "start", "lead", "tail")
    candidates_df = samples.join(
        materialize(shared_prefixes, "shared_openings"), "opening"
    )
    return materialize(
        candidates_df.groupBy("key").agg(collect_set(sample).alias("samples")), "tied"
    )


def _attach_sample_context(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per sample with the context its windows cover: ``before`` and ``suffix``."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return (
        texts.join(candidates_df, "key")
        .select("rank", "key", "samples", words.alias("words"))
        .select("rank", "key", "words", inline("samples"))
        .selectExpr(
            *("block", "salted", "rank", "key", "start", "lead", "tail"),
            "array_join(slice(words, start - lead + 1, lead), ' ') AS before",
            # The trailing space keeps bytewise ordering consistent with word-by-word ordering.
            "concat(array_join(slice(words, start + 1, tail), ' '), ' ') AS suffix",
        )
    )


def _find_duplicate_windows(
    suffixes: pa.RecordBatch, window_words: int
) -> Iterator[OutgoingBatch]:
    """Emit duplicate windows in sorted suffixes, plus candidates that need a cross-block check."""
    start, lead, tail, salted = columns(suffixes, "start", "lead", "tail", "salted")
    words = TokenizedTexts.of(
        map(
            b" ".join,
            zip(to_utf8_bytes(suffixes["before"]), to_utf8_bytes(suffixes["suffix"])),
        )
    )
    minimiser_pos = words.first[:-1] + lead
    word_ids = words.numbers()
    steps = np.arange(window_words)
    right = np.where(
        steps < tail[:, None],
        word_ids.take(minimiser_pos[:, None] + steps, mode="clip"),
        -1,
    )
    left = np.where(
        steps <= lead[:, None],
        word_ids.take(minimiser_pos[:, None] - steps, mode="clip"),
        -1,
    )

    # Rows adjacent by right context may not be adjacent by left context, so sort that separately.
    left_order = np.lexsort(left.T[::-1])
    left_rank = np.argsort(left_order)
    right_lcp = _common_prefix_lengths(right)
    left_lcp = _common_prefix_lengths(left[left_order])

    results = []
    for shift in range(lead.max() + 1):
        row_idx = np.flatnonzero((lead >= shift) & (tail >= window_words - shift))
        right_group = np.cumsum(right_lcp < window_words - shift)[row_idx]
        left_group = np.cumsum(left_lcp <= shift)[left_rank[row_idx]]
        is_duplicate = is_duplicate_window(
            places(suffixes, row_idx, start[row_idx] - shift), left_group, right_group
        )
        results.append((row_idx, np.full(len(row_idx), shift), is_duplicate))
    row_idx, shift, is_duplicate = map(np.concatenate, zip(*results))

    windows = places(suffixes, row_idx, start[row_idx] - shift)
    yield route_known_duplicates(windows.filter(is_duplicate))
    is_candidate = ~is_duplicate & salted[row_idx]
    window_starts = (minimiser_pos[row_idx] - shift)[is_candidate]
    yield from emit_duplicate_candidates(
        windows.filter(is_candidate), words, window_starts, window_words
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )
