"""Ridge-regularised linear models on log-scaled features.

Activity is long-tailed, so each feature is transformed to ln(1 + value). Models are fitted by
iteratively reweighted least squares, which needs only a few passes over the training data and has
no random initialisation, so training is deterministic.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from habitmill.functions.expressions import literal
from habitmill.operators.reshape import create_literal_df

L2_PENALTY = 0.01


class DegenerateTrainingDataWarning(UserWarning):
    """The training data is empty or lacks variance, so every row will get the same score."""


def log_scale_sql(feature: str) -> str:
    """Return SQL that log-scales a feature. Negative totals are logging errors and clamp to 0."""
    return f"log1p(greatest({feature}, 0))"


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with one weight per log-scaled feature; ``examples`` is the training row count."""

    family: str
    intercept: float
    weights: Mapping[str, float]
    examples: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        target: Column,
        family: str,
    ) -> LinearModel:
        """Fit a binary ``target`` with ``family="binomial"``, or a continuous one with "gaussian".

        Constant features get a weight of 0. If there are no examples, or the label or all features
        are constant, this emits ``DegenerateTrainingDataWarning`` and returns an intercept-only
        model that predicts the mean target, or the Laplace-smoothed rate for a binary target.
        """
        scaled = examples.withColumn("label", target.cast("double")).selectExpr(
            "label", *(f"{log_scale_sql(name)} AS {name}" for name in feature_cols)
        )
        num_examples, label_sum, label_varies, *feature_varies = scaled.selectExpr(
            "count(*)",
            "sum(label)",
            *(f"min({name}) < max({name})" for name in scaled.columns),
        ).first()
        input_cols = [
            name for name, varies in zip(feature_cols, feature_varies) if varies
        ]
        weights = dict.fromkeys(feature_cols, 0.0)
        if not (label_varies and input_cols):
            message = f"nothing to learn from {num_examples} examples; check the dates"
            warnings.warn(message, DegenerateTrainingDataWarning)
            return cls(
                family,
                _baseline_intercept(family, label_sum or 0, num_examples),
                weights,
                num_examples,
            )

        vectors = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            scaled
        )
        model = GeneralizedLinearRegression(family=family, regParam=L2_PENALTY).fit(
            vectors
        )
        weights.update(zip(input_cols, map(float, model.coefficients)))
        return cls(family, model.intercept, weights, num_examples)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda row: row.position)
        weights = {row.feature: row.weight for row in rows}
        return cls(rows[0].family, rows[0].intercept, weights, rows[0].examples)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet, one row per feature. ``path`` must not already exist."""
        model_fields = {
            "family": self.family,
            "intercept": self.intercept,
            "examples": self.examples,
        }
        rows = [
            {"position": position, "feature": name, "weight": weight, **model_fields}
            for position, (name, weight) in enumerate(self.weights.items())
        ]
        create_literal_df(spark, rows).write.parquet(path)

    @property
    def features(self) -> list[str]:
        return list(self.weights)

    def predict(self, examples: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability or expected target to ``examples`` as ``output_col``."""
        terms = (
            f"{literal(weight)} * {log_scale_sql(name)}"
            for name, weight in self.weights.items()
        )
        score = expr(" + ".join([literal(self.intercept), *terms]))
        is_binomial = self.family == "binomial"
        return examples.withColumn(
            output_col, 1 / (1 + exp(-score)) if is_binomial else score
        )


def _baseline_intercept(family: str, label_sum: float, num_examples: int) -> float:
    """Compute the intercept for a model with no features."""
    if family == "binomial":
        return math.log((label_sum + 1) / (num_examples - label_sum + 1))
    return label_sum / max(num_examples, 1)
