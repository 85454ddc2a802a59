"""Domain classification using softmax regression on character trigrams."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from habitmill.llm.arrays import matrix_to_list_array, parent_indices
from habitmill.llm.batches import with_computed_columns
from habitmill.llm.characters import to_code_points, hash_ngrams
from habitmill.llm.examples import sample_labelled_examples
from habitmill.runtime import cached

NGRAM_LENGTH = 3
HASH_BITS = 10
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class DomainModel:
    """Softmax classifier with one row of ``weights`` and one intercept per domain, sorted by name."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return domain probabilities for each full text. Null texts are treated as empty."""
        logits = _extract_trigram_features(texts) @ self.weights.T + self.intercepts
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "domain",
) -> DomainModel:
    """Fit a domain classifier on labelled documents. Domains may be sources, topics or languages.

    Rows with a null id or label are ignored, and texts are deduplicated per label. With fewer than
    two domains, warn and assign every text to the only domain, or to ``unknown`` if there is none.

    Args:
        max_examples: Maximum number of labelled documents to sample for training.
        penalty: L2 (ridge) penalty on standardised features.
    """
    string_labels = labels.select(id_col, col(label_col).cast("string"))
    examples, label_counts = sample_labelled_examples(
        docs.select(id_col, text_col), string_labels, max_examples
    )
    domains = tuple(sorted(label_counts))
    if len(domains) < 2:
        warnings.warn(
            "examples of two domains are needed; all texts will be in the same one"
        )
        return DomainModel(
            domains or (UNKNOWN_DOMAIN,), np.zeros((1, 1 << HASH_BITS)), np.zeros(1)
        )

    training_df = with_computed_columns(
        examples,
        lambda texts: [matrix_to_list_array(_extract_trigram_features(texts))],
        ["text"],
        "profile array<double>",
    ).select(
        (array_position(lit(list(domains)), col("label")) - 1).alias("label"),
        array_to_vector("profile").alias("features"),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=40, tol=1e-4
    )
    with cached(training_df) as cached_df:
        model = estimator.fit(cached_df)
    return DomainModel(
        domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def _extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed trigram frequencies."""
    code_points, offsets = to_code_points(texts)
    [(_, buckets)] = hash_ngrams(code_points, [NGRAM_LENGTH], HASH_BITS)
    text_idx = parent_indices(np.diff(offsets))
    start_text_idx = text_idx[: len(buckets)]
    end_text_idx = text_idx[NGRAM_LENGTH - 1 :]
    flat_idx = (start_text_idx << HASH_BITS | buckets)[start_text_idx == end_text_idx]
    counts = np.bincount(flat_idx, minlength=len(texts) << HASH_BITS).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
