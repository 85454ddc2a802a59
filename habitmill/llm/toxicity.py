"""A character n-gram toxicity classifier, based on Wang and Manning, "Baselines and Bigrams".

Each feature is the presence of a hashed n-gram, scaled by its naive Bayes log-count ratio between
toxic and clean texts. Logistic regression then learns a weight for each. N-grams whose counts do
not differ significantly between classes are excluded, as they would only cause overfitting.
Features are not normalized by length, so an insult is not diluted by a long surrounding text.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from habitmill.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    parent_indices,
    run_offsets,
)
from habitmill.llm.batches import Batches, columns, slice_batches, with_computed_columns
from habitmill.llm.characters import to_code_points, hash_ngrams
from habitmill.llm.examples import sample_labelled_examples
from habitmill.runtime import cached

NGRAM_LENGTHS = range(3, 8)
HASH_BITS = 22
NUM_BUCKETS = 1 << HASH_BITS
COUNT_BLOCKS = 64
PRIOR_COUNT = 2.0
# G-test critical value at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Each input byte yields several n-grams, so slices are smaller than elsewhere.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted n-gram hash ``buckets``.

    A text's log-odds are ``intercept`` plus the ``weights`` of the buckets present in it.
    """

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

        Scoring uses the full text and no other column. A null or empty text is scored on the
        intercept alone. All rows are kept, including duplicates, and existing columns with these
        names are replaced. Empty input yields an empty result.
        """

        def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            text_idx, feature_idx = self.features(texts)
            log_odds = self.intercept + np.bincount(
                text_idx, self.weights[feature_idx], len(texts)
            )
            score = np.exp(-np.logaddexp(0, -log_odds))
            return score, (score >= threshold).astype(np.int32)

        output_schema = "score double, predicted int"
        return with_computed_columns(
            docs, predict_batch, [text_col], output_schema, SLICE_BYTES
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (text index, feature index) pairs for the features present in each text."""
        bucket_mask = np.zeros(NUM_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        text_idx, bucket_ids = extract_ngram_buckets(texts, bucket_mask)
        return text_idx, np.searchsorted(self.buckets, bucket_ids)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    penalty: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as clean (0) or toxic (nonzero).

    Rows with a null id or label are ignored, and duplicate texts count once per label. If either
    class is missing, a warning is issued and the model is constant: every text scores 1 if there
    were only toxic examples, and 0 otherwise.

    Args:
        max_examples: Maximum number of labelled documents to sample for training.
        penalty: L2 regularization strength: the weight of half the squared coefficients relative
            to the summed log loss.
    """
    is_toxic = (col(label_col).cast("double") != 0).cast("int")
    examples, class_counts = sample_labelled_examples(
        docs.select(id_col, text_col), labels.select(id_col, is_toxic), max_examples
    )
    if len(class_counts) < 2:
        warnings.warn(
            "toxic and clean examples are both needed; all texts will score the same"
        )
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), np.inf if 1 in class_counts else -np.inf
        )

    naive_bayes = ToxicityModel(
        *_log_count_ratios(examples), float(np.log(class_counts[1] / class_counts[0]))
    )
    if not len(naive_bayes.buckets):
        return naive_bayes
    estimator = LogisticRegression(
        regParam=penalty / sum(class_counts.values()),
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    with cached(_scaled_features(examples, naive_bayes)) as features:
        lr_model = estimator.fit(features)
    weights = naive_bayes.weights * lr_model.coefficients.toArray()
    return replace(naive_bayes, weights=weights, intercept=lr_model.intercept)


def extract_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, bucket) pairs, filtered by ``bucket_mask`` if given."""
    code_points, offsets = to_code_points(texts)
    text_idx = parent_indices(np.diff(offsets))
    packed_pairs = []
    for length, buckets in hash_ngrams(code_points, NGRAM_LENGTHS, HASH_BITS):
        starts = (
            np.arange(len(buckets))
            if bucket_mask is None
            else np.flatnonzero(bucket_mask.take(buckets))
        )
        starts = starts[text_idx[starts] == text_idx[starts + length - 1]]
        packed_pairs.append(text_idx[starts] << HASH_BITS | buckets[starts])
    packed_pairs = np.sort(np.concatenate(packed_pairs))
    packed_pairs = packed_pairs[run_offsets(packed_pairs)[:-1]]
    return packed_pairs >> HASH_BITS, packed_pairs & (NUM_BUCKETS - 1)


def _log_count_ratios(examples: DataFrame) -> list[np.ndarray]:
    """Return the significant buckets (at most ``NUM_BUCKETS``) and their log-count ratios."""
    ratios = (
        examples.mapInArrow(
            _count_ngrams, "block long, counts array<int>, totals array<long>"
        )
        .groupBy("block")
        .applyInArrow(_select_significant_buckets, "bucket long, ratio double")
    )
    return columns(ratios.toArrow().sort_by("bucket"), "bucket", "ratio")


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count a partition's per-class document frequencies, emitting one row per block of buckets."""
    counts = np.zeros(NUM_BUCKETS * 2, np.int32)
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        text_idx, bucket_ids = extract_ngram_buckets(batch["text"])
        np.add.at(
            counts, bucket_ids * 2 + batch["label"].to_numpy()[text_idx], np.int32(1)
        )
    totals = [counts[label::2].sum(dtype=np.int64) for label in (0, 1)]
    yield pa.record_batch(
        {
            "block": np.arange(COUNT_BLOCKS),
            "counts": matrix_to_list_array(counts.reshape(COUNT_BLOCKS, -1)),
            "totals": matrix_to_list_array(np.tile(totals, (COUNT_BLOCKS, 1))),
        }
    )


def _select_significant_buckets(block: pa.Table) -> pa.Table:
    counts, totals = (
        sum(
            partial_counts.values.to_numpy().astype(np.float64)
            for partial_counts in block[name]
        )
        for name in ("counts", "totals")
    )
    counts = counts.reshape(-1, 2)
    class_share = (totals + 1) / (totals + 1).sum()
    expected = counts.sum(axis=1, keepdims=True) * class_share
    observed_to_expected = np.divide(
        counts, expected, out=np.ones_like(counts), where=counts > 0
    )
    significant_idx = np.flatnonzero(
        2 * (counts * np.log(observed_to_expected)).sum(axis=1)
        >= SIGNIFICANCE_THRESHOLD
    )
    # The prior is proportional to class totals, so ratios shrink toward zero, not the rare class.
    clean, toxic = (counts[significant_idx] / class_share + PRIOR_COUNT).T
    first_bucket = block["block"][0].as_py() * len(counts)
    return pa.table(
        {"bucket": first_bucket + significant_idx, "ratio": np.log(toxic / clean)}
    )


def _scaled_features(examples: DataFrame, naive_bayes: ToxicityModel) -> DataFrame:
    def build_sparse_vectors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            text_idx, feature_idx = naive_bayes.features(batch["text"])
            offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
            vectors = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, len(naive_bayes.buckets), np.int32),
                "indices": to_list_array(feature_idx.astype(np.int32), offsets),
                "values": to_list_array(naive_bayes.weights[feature_idx], offsets),
            }
            features = pa.record_batch(vectors).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(build_sparse_vectors, schema)
