"""Pairwise feature correlations, each computed over the rows where both features have a value.

One aggregate per pair would process every row about ten thousand times. Instead, each task reduces
its partition to a small matrix of moments with numpy, and only those matrices are shuffled. Moments
are centred and merged following Chan, Golub and LeVeque (1979), which avoids precision loss when
means are large.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, try_divide

from habitmill.operators.reshape import cell_array, feature_names, name_array

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPSILON = 1e-9
_PER_FEATURE_STATS = ("mean", "squares", "low", "high")


def feature_correlations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``user_count`` and Pearson ``correlation`` for each pair of non-key columns.

    Only finite values are used. The correlation is null if either feature is constant over the
    pair's rows, and 0 if it is negligible. ``feature_a`` sorts before ``feature_b`` by code point.
    """
    feature_cols = sorted(feature_names(df, keys))
    stats_schema = ", ".join(
        f"{name}_{side} double" for name in _PER_FEATURE_STATS for side in "ab"
    )
    partition_moments = df.select(cell_array(feature_cols).alias("cells")).mapInArrow(
        _compute_partition_moments,
        f"a int, b int, n long, products double, {stats_schema}",
    )
    all_pairs = df.sparkSession.range(1, len(feature_cols), numPartitions=1).selectExpr(
        "explode(sequence(0, int(id) - 1)) AS a", "int(id) AS b", "0L AS n"
    )
    window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"off_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(expr(f"n * mean_{side}")).over(window), F.sum("n").over(window)
        )
        for side in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{s} + n * off_{s} * off_{s}))" for s in "ab"
    )
    has_variance = " AND ".join(f"min(low_{side}) < max(high_{side})" for side in "ab")
    pearson = f"if({has_variance}, try_divide(sum(products + n * off_a * off_b), {denominator}), NULL)"
    clamped_corr = f"CASE WHEN abs(r) < {EPSILON} THEN 0D WHEN abs(r) > 1 THEN signum(r) ELSE r END"
    return (
        partition_moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("user_count"), expr(f"nanvl({pearson}, NULL) AS r"))
        .select(
            *(
                get(name_array(feature_cols), col(side)).alias(f"feature_{side}")
                for side in "ab"
            ),
            "user_count",
            expr(clamped_corr).alias("correlation"),
        )
    )


class _Moments:
    """Running pairwise moments.

    Entry [i, j] of each matrix describes feature i over the rows where feature j is also present.
    """

    def __init__(self, features: int):
        self.n, self.products, self.mean, self.squares = np.zeros(
            (4, features, features)
        )
        self.low, self.high = np.full_like(self.n, np.inf), np.full_like(
            self.n, -np.inf
        )

    def add(self, values: np.ndarray, features: np.ndarray) -> None:
        """Update the moments with rows in which exactly these ``features`` are present."""
        idx = np.ix_(features, features)
        mean = values.mean(axis=0)
        products = (values - mean).T @ (values - mean)
        delta = mean[:, None] - self.mean[idx]
        weight = len(values) / (self.n[idx] + len(values))
        self.products[idx] += products + delta * delta.T * self.n[idx] * weight
        self.squares[idx] += (
            products.diagonal()[:, None] + delta**2 * self.n[idx] * weight
        )
        self.mean[idx] += delta * weight
        self.n[idx] += len(values)
        self.low[idx] = np.minimum(self.low[idx], values.min(axis=0)[:, None])
        self.high[idx] = np.maximum(self.high[idx], values.max(axis=0)[:, None])

    def per_pair(self) -> pa.RecordBatch:
        a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(self.n, 1)))
        counts = self.n[a, b].astype(np.int64)
        columns = {"a": a, "b": b, "n": counts, "products": self.products[a, b]}
        for name in _PER_FEATURE_STATS:
            matrix = getattr(self, name)
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        return pa.record_batch(columns)


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the pairwise moments of one partition.

    Feature tables have few distinct null patterns, so rows are grouped by pattern and each group
    is processed as a dense matrix.
    """
    moments = None
    for batch in batches:
        values = (
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        moments = moments or _Moments(values.shape[1])
        finite_mask = np.isfinite(values)
        _, pattern_ids = np.unique(
            np.packbits(finite_mask, axis=1), axis=0, return_inverse=True
        )
        order = np.argsort(pattern_ids)
        for row_indices in np.split(
            order, np.flatnonzero(np.diff(pattern_ids[order])) + 1
        ):
            feature_indices = np.flatnonzero(finite_mask[row_indices[0]])
            moments.add(values[np.ix_(row_indices, feature_indices)], feature_indices)
    if moments:
        yield moments.per_pair()
