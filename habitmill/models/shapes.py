"""Principal component analysis (PCA) of daily playback curves in the first days after signup."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from habitmill.features import signals as S
from habitmill.features.subscriptions import signups
from habitmill.functions.expressions import literal
from habitmill.functions.vocabulary import SIGNUP, USER
from habitmill.models.linear import log_scale_sql
from habitmill.operators.reshape import create_literal_df
from habitmill.sources.logs import Logs


def playback_curves(logs: Logs, horizon_days: int = 28) -> DataFrame:
    """Build a daily ln(1 + minutes) ``curve`` per signup with playback on days 0 to ``horizon_days``."""
    anchors = signups(logs.subscriptions).select(USER, SIGNUP)
    daily = S.aggregate_daily_signals(logs, [S.PLAYBACK_MINUTES])
    return (
        S.join_days_around_anchor(anchors, SIGNUP, daily, 0, horizon_days, "inner")
        .groupBy(USER, SIGNUP)
        .agg(S.daily_series(S.PLAYBACK_MINUTES, horizon_days).alias("minutes"))
        .selectExpr(
            USER, SIGNUP, f"transform(minutes, m -> {log_scale_sql('m')}) AS curve"
        )
    )


def fit_components(
    curves: DataFrame, horizon_days: int = 28, num_components: int = 3
) -> DataFrame:
    """Fit PCA and return ``mean``, ``weight`` and ``variance_share`` per ``component`` and ``day``.

    Signs are normalised so that each component's largest-magnitude weight is positive. With fewer
    than two curves there is no variance to explain, so the result is empty.
    """
    num_days = horizon_days + 1
    vectors = curves.select(array_to_vector("curve").alias("features"))
    # MLlib's covariance fails on fewer than two rows.
    if len(vectors.take(2)) < 2:
        return curves.sparkSession.range(0).selectExpr(
            "0 AS component",
            "0 AS day",
            "0D AS mean",
            "0D AS weight",
            "0D AS variance_share",
        )
    means = vectors.select(Summarizer.mean(col("features"))).first()[0].toArray()
    model = PCA(k=num_components, inputCol="features").fit(vectors)
    weights, explained_variance = model.pc.toArray(), np.nan_to_num(
        model.explainedVariance.toArray()
    )
    weights = weights * np.sign(
        weights[np.abs(weights).argmax(axis=0), range(num_components)]
    )
    rows = [
        {
            "component": component_idx + 1,
            "day": day,
            "mean": means[day],
            "weight": weights[day, component_idx],
            "variance_share": explained_variance[component_idx],
        }
        for component_idx in range(num_components)
        for day in range(num_days)
    ]
    return create_literal_df(curves.sparkSession, rows)


def project_curves(
    curves: DataFrame, components: DataFrame, min_components: int = 3
) -> DataFrame:
    """Project each signup's mean-centred curve onto the components as ``pc1``, ``pc2`` and so on.

    Returns at least ``min_components`` score columns. Missing components have no variance and
    score 0.
    """
    terms_by_component = {
        component: ["0D"] for component in range(1, min_components + 1)
    }
    for row in sorted(
        components.select("component", "day", "mean", "weight").collect()
    ):
        term = f"(curve[{row.day}] - {literal(row.mean)}) * {literal(row.weight)}"
        terms_by_component.setdefault(row.component, []).append(term)
    score_exprs = (
        f"{' + '.join(terms)} AS pc{component}"
        for component, terms in terms_by_component.items()
    )
    return curves.selectExpr(USER, SIGNUP, *score_exprs)
