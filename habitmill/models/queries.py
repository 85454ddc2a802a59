"""Predefined model queries: train on earlier dates, save and reload, then score later dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from habitmill.functions.dates import DateRange, as_date, add_days
from habitmill.functions.vocabulary import SNAPSHOT, USER
from habitmill.models import forecast, outcomes, segments, shapes
from habitmill.models.evaluation import score_bands
from habitmill.models.explanations import top_feature_contributions
from habitmill.models.linear import LinearModel
from habitmill.models.outcomes import CHURN, CONVERSION, RENEWAL, Outcome
from habitmill.presets import LOGGED_DAYS, RUN_DATE
from habitmill.runtime import materialise, scratch_path
from habitmill.sinks.tables import Store
from habitmill.sources.logs import Logs

# The training period ends early enough for every label to be final before the first scoring date.
CHURN_LEARNING_DATE = as_date("2023-11-27")
LEARNING_DATES = DateRange.between(LOGGED_DAYS.first, "2023-11-30")
SCORED_DATES = DateRange.between("2024-01-01", "2024-02-29")


def _save_and_reload(spark: SparkSession, model: LinearModel) -> LinearModel:
    path = scratch_path(spark, "model")
    model.save(spark, path)
    return LinearModel.load(spark, path)


def _fit_and_score(outcome: Outcome, examples: DataFrame) -> DataFrame:
    examples = materialise(examples, "examples")
    fitted_model = outcome.fit(examples.filter(LEARNING_DATES.covers(outcome.anchor)))
    model = _save_and_reload(examples.sparkSession, fitted_model)
    return outcome.score(model, examples.filter(SCORED_DATES.covers(outcome.anchor)))


def _churn_model_and_users(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    logs = Logs.from_folder(spark, data_dir)
    dates = [CHURN_LEARNING_DATE, RUN_DATE]
    examples = materialise(outcomes.build_churn_examples(logs, dates), "examples")
    fitted_model = CHURN.fit(examples.filter(col(SNAPSHOT) == CHURN_LEARNING_DATE))
    return _save_and_reload(spark, fitted_model), examples.filter(
        col(SNAPSHOT) == RUN_DATE
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paying user's churn probability at an eight-week horizon."""
    return CHURN.score(*_churn_model_and_users(spark, data_dir))


def churn_influences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive and top three negative churn contributions per paying user."""
    model, users = _churn_model_and_users(spark, data_dir)
    predictions = model.predict(users, CHURN.probability)
    return top_feature_contributions(
        model, predictions, [USER, SNAPSHOT, CHURN.probability]
    )


def churn_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates by score decile."""
    return score_bands(churn_model(spark, data_dir), CHURN)


def trial_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent trial's conversion probability from its first week of usage."""
    signup_dates = DateRange(LEARNING_DATES.first, SCORED_DATES.last)
    examples = outcomes.build_conversion_examples(
        Logs.from_folder(spark, data_dir), signup_dates
    )
    return _fit_and_score(CONVERSION, examples)


def renewal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently ended paid period's renewal probability from its last 56 days."""
    end_dates = DateRange(add_days(LOGGED_DAYS.first, 56), SCORED_DATES.last)
    examples = outcomes.build_renewal_examples(
        Logs.from_folder(spark, data_dir), end_dates, 56
    )
    return _fit_and_score(RENEWAL, examples)


def minutes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active user's playback minutes over the next 28 days."""
    logs = Logs.from_folder(spark, data_dir)
    training_date = add_days(RUN_DATE, -28)
    examples = materialise(
        forecast.build_forecast_examples(logs, [training_date, RUN_DATE]), "examples"
    )
    fitted_model = forecast.fit_forecast(
        examples.filter(col(SNAPSHOT) == training_date)
    )
    model = _save_and_reload(spark, fitted_model)
    return forecast.forecast_minutes(model, examples.filter(col(SNAPSHOT) == RUN_DATE))


def listening_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their content type mix over 52 weeks."""
    playback = Logs.from_folder(spark, data_dir).playback
    shares = materialise(segments.listening_shares(playback, RUN_DATE), "shares")
    centroids_table = Store.scratch(spark).table("segment_centres")
    centroids_table.append(segments.fit_centroids(shares, 5))
    return segments.assign_segments(shares, centroids_table.read())


def first_n_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three principal component scores for each signup's first 29 days of playback."""
    curves = materialise(
        shapes.playback_curves(Logs.from_folder(spark, data_dir), 28), "curves"
    )
    components_table = Store.scratch(spark).table("playback_components")
    components_table.append(shapes.fit_components(curves, 28, 3))
    return shapes.project_curves(curves, components_table.read())
