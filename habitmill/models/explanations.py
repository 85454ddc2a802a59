"""Feature contributions that explain individual predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from habitmill.functions.expressions import literal_array
from habitmill.models.linear import LinearModel, log_scale_sql
from habitmill.operators.reshape import cell_array


def top_feature_contributions(
    model: LinearModel,
    predictions: DataFrame,
    passthrough_cols: Sequence[str],
    top_n: int = 3,
) -> DataFrame:
    """Return each row's ``top_n`` positive and ``top_n`` negative feature contributions.

    A feature's ``contribution`` is its effect on the row's log-odds relative to a baseline, the
    mean of the log-scaled features in ``predictions``. Across all features, contributions sum
    exactly to the difference from that baseline. ``typical_value`` is the feature's baseline value
    on its original scale. A row with no non-zero contributions appears once, with a null feature.
    """
    mean_exprs = (
        f"coalesce(avg({log_scale_sql(name)}), 0D)" for name in model.features
    )
    means = literal_array(predictions.selectExpr(*mean_exprs).first())
    weights = literal_array(model.weights.values())
    effects_sql = f"""transform(cells, (cell, i) -> struct(
        {weights}[i] * ({log_scale_sql("cell")} - {means}[i]) AS contribution,
        {literal_array(model.features)}[i] AS feature,
        cell AS feature_value,
        expm1({means}[i]) AS typical_value
    ))"""

    def rank_effects_sql(direction: str, comparison_op: str, ascending: bool) -> str:
        sorted_sql = f"sort_array(filter(effects, e -> e.contribution {comparison_op} 0), {ascending})"
        return f"""transform(
            slice({sorted_sql}, 1, {top_n}),
            (effect, i) -> struct('{direction}' AS direction, i + 1 AS rank, effect AS effect)
        )"""

    top_effects_sql = f"concat({rank_effects_sql('raises', '>', False)}, {rank_effects_sql('lowers', '<', True)})"
    effect_fields = ("feature", "feature_value", "typical_value", "contribution")
    return (
        predictions.select(*passthrough_cols, cell_array(model.features).alias("cells"))
        .withColumn("effects", expr(effects_sql))
        .selectExpr(*passthrough_cols, f"inline_outer({top_effects_sql})")
        .select(
            *passthrough_cols,
            "direction",
            "rank",
            *(f"effect.{name}" for name in effect_fields),
        )
    )
