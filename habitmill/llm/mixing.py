"""Resample a corpus to target domain weights when documents may belong to several domains.

A document with n tokens, posteriors p and sampling rate r adds ``r * n * p[d]`` expected tokens to
domain d. Projected gradient descent finds the rates between 0 and a maximum rate that minimise
``sum((expected[d] - target[d]) ** 2 / available[d])``. Dividing each document's gradient by its
token count bounds the curvature by 1, so a step size of 1 always converges.

Each step is one aggregation over all documents and updates a rate by ``p @ step``, where ``step``
has one value per domain. The step vectors determine every rate, so per-document rates are never
stored or joined back.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    inline,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from habitmill.llm.arrays import matrix_to_list_array
from habitmill.llm.batches import (
    Batches,
    slice_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from habitmill.llm.domains import DomainModel
from habitmill.llm.staging import required_partitions, materialize
from habitmill.llm.words import word_start_offsets
from habitmill.runtime import unique_name

DOCUMENTS_PER_TASK = 100_000


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain."""

    model: DomainModel
    steps: tuple[np.ndarray, ...]
    max_rate: float
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def rate(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``, without a shuffle.

        ``copies`` is the rate, stochastically rounded using a hash of seed, id and text, so retries
        and duplicate rows get the same value. Null texts are treated as empty, and null ids are
        allowed. All rows are preserved, and existing columns with these names are overwritten.
        """
        model = self.model
        steps = self.steps
        max_rate = self.max_rate

        def compute_rate_columns(
            texts: pa.Array,
        ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
            posteriors = model.posteriors(texts)
            rates = _compute_sampling_rates(posteriors, steps, max_rate)
            return _count_tokens(texts), matrix_to_list_array(posteriors), rates

        output_schema = "n_tokens long, posteriors array<double>, rate double"
        uniform_noise = (
            shiftrightunsigned(xxhash64(lit(seed), id_col, text_col), 32) / 2**32
        )
        return with_computed_columns(
            docs, compute_rate_columns, [text_col], output_schema
        ).withColumns(
            {
                "posteriors": map_from_arrays(lit(list(model.domains)), "posteriors"),
                "copies": floor(col("rate") + uniform_noise).cast("int"),
            }
        )

    def sample(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated ``copies`` times as computed by ``rate``."""
        row_col = unique_name("row")
        packed_df = docs.select(id_col, text_col, struct("*")).toDF(
            "id", "text", row_col
        )
        rates_df = self.rate(packed_df, seed, "id", "text")
        return rates_df.select(inline(array_repeat(row_col, col("copies"))))


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    token_budget: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates on all of ``docs``. Words count as tokens, so no tokenizer is needed yet.

    Null and empty texts have no tokens, and duplicate rows count each time. Empty input gives zero
    totals. If the targets cannot be reached, warn and return the closest fit.

    Args:
        weights: Relative domain sizes. A domain without a weight keeps its share of the corpus,
            and the weighted domains split the rest. Weights of domains without tokens are ignored.
        max_rate: Maximum sampling rate per document.
        token_budget: Total tokens in the mixture. Defaults to the corpus size, or less if a domain
            would be exhausted at ``max_rate``.
        tolerance: Maximum deviation of a domain from its target, as a fraction of the budget.
        max_steps: Maximum number of gradient descent passes over the posteriors.
    """
    if max_rate <= 0 or min([*weights.values(), token_budget or 0]) < 0:
        raise ValueError(
            "the highest rate must be positive; weights and budget can't be negative"
        )
    memberships = _compute_domain_memberships(docs.select(text_col).toDF("text"), model)
    uniform_step = np.ones(len(model.domains))
    available = _expected_tokens(memberships, [uniform_step], max_rate=1.0)
    shares = _target_shares(model.domains, available, weights)
    if token_budget is None:
        budget_limits = max_rate * available[shares > 0] / shares[shares > 0]
        token_budget = budget_limits.min(initial=available.sum())
    targets = token_budget * shares
    token_tolerance = tolerance * token_budget

    initial_rate = min(token_budget / max(available.sum(), 1), max_rate)
    steps, expected, max_delta = (
        [initial_rate * uniform_step],
        initial_rate * available,
        np.inf,
    )
    while np.abs(targets - expected).max() > token_tolerance:
        if len(steps) > max_steps or max_delta < token_tolerance / max_steps:
            warnings.warn(
                "the target weights were not reached; the mixture is the closest found"
            )
            break
        steps.append((targets - expected) / np.maximum(available, 1))
        prev_expected, expected = expected, _expected_tokens(
            memberships, steps, max_rate
        )
        max_delta = np.abs(expected - prev_expected).max()

    totals = (
        dict(zip(model.domains, counts.tolist()))
        for counts in (available, targets, expected)
    )
    return Mixture(model, tuple(steps), max_rate, *totals)


def _count_tokens(texts: pa.Array) -> np.ndarray:
    return np.array(
        [len(word_start_offsets(text)) for text in to_utf8_bytes(texts)], np.int64
    )


def _compute_sampling_rates(
    posteriors: np.ndarray, steps: Sequence[np.ndarray], max_rate: float
) -> np.ndarray:
    """Apply the gradient steps in order, clipping rates to ``[0, max_rate]`` after each one."""
    rates = np.zeros(len(posteriors))
    for step in steps:
        rates = np.clip(rates + posteriors @ step, 0, max_rate)
    return rates


def _compute_domain_memberships(texts: DataFrame, model: DomainModel) -> DataFrame:
    """Materialize a narrow table of token counts and posteriors for reuse in every gradient step."""

    def classify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            posteriors = matrix_to_list_array(model.posteriors(batch["text"]))
            yield pa.record_batch(
                {"tokens": _count_tokens(batch["text"]), "posteriors": posteriors}
            )

    memberships = materialize(
        texts.mapInArrow(classify, "tokens long, posteriors array<double>"),
        "posteriors",
    )
    return memberships.coalesce(
        required_partitions(memberships.count(), DOCUMENTS_PER_TASK)
    )


def _expected_tokens(
    memberships: DataFrame, steps: Sequence[np.ndarray], max_rate: float
) -> np.ndarray:
    num_domains = len(steps[0])

    def compute_partial_totals(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(-1, num_domains)
            )
            tokens = batch["tokens"].to_numpy() * _compute_sampling_rates(
                posteriors, steps, max_rate
            )
            yield pa.record_batch(
                {"totals": matrix_to_list_array(tokens[None] @ posteriors)}
            )

    sum_exprs = (F.sum(col("totals")[domain_idx]) for domain_idx in range(num_domains))
    totals = (
        memberships.mapInArrow(compute_partial_totals, "totals array<double>")
        .agg(*sum_exprs)
        .first()
    )
    return np.array([total or 0.0 for total in totals])


def _target_shares(
    domains: Sequence[str], available: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    shares = available / max(available.sum(), 1)
    target_weights = np.array(
        [weights.get(domain, np.nan) for domain in domains], np.float64
    )
    is_weighted = ~np.isnan(target_weights) & (available >= 1)
    shares[is_weighted] = (
        shares[is_weighted].sum()
        * target_weights[is_weighted]
        / (target_weights[is_weighted].sum() or 1)
    )
    return shares
