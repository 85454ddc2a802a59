"""Tests for model scoring populations, out-of-time accuracy and data leakage."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from habitmill import DateRange, Logs
from habitmill.models import forecast, outcomes, plain_sql, queries, segments, shapes
from habitmill.models.evaluation import score_bands
from habitmill.models.explanations import top_feature_contributions
from habitmill.models.linear import LinearModel, DegenerateTrainingDataWarning
from tests.rows import ANA, BO, TODAY, day, make_log_df, play, subscription, write_logs
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_data_folder,
    sort_rows,
    run_sql,
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "query, labels, least_area",
    [
        (queries.churn_model, plain_sql.CHURN_LABELS, 0.60),
        (queries.trial_conversion_model, plain_sql.CONVERSION_LABELS, 0.68),
        (queries.renewal_model, plain_sql.RENEWAL_LABELS, 0.68),
    ],
    ids=["churn", "conversion", "renewal"],
)
def test_classifiers_meet_minimum_out_of_time_auc(spark, query, labels, least_area):
    scored = query(spark, get_data_folder("sf0.1")).toArrow()
    assert_same_rows(scored.select(range(3)), run_sql(labels, get_data_folder("sf0.1")))
    true_labels = scored[2].to_pandas()
    probabilities = scored[3].to_pandas()
    assert probabilities.between(0, 1).all()
    assert area_under_roc(true_labels, probabilities) >= least_area


def test_forecast_outperforms_mean_baseline(spark):
    folder = get_data_folder("sf0.01")
    scored = queries.minutes_forecast(spark, folder).toArrow()
    assert_same_rows(scored.select(range(3)), run_sql(plain_sql.MINUTES_AHEAD, folder))
    actual = np.log1p(scored["actual_minutes"])
    predicted = np.log1p(scored["predicted_minutes"])
    assert (predicted >= 0).all()
    assert np.sqrt(np.mean((actual - predicted) ** 2)) <= 0.9 * actual.std()


def filter_logs_before(logs: Logs, cutoff_date) -> Logs:
    """Keep only activity dated before ``cutoff_date``. Subscriptions are not filtered."""
    return Logs.from_frames(
        playback=logs.playback.where(col("dt") < cutoff_date),
        app_events=logs.app_events.where(col("client_dt") < cutoff_date),
        message_events=logs.message_events.where(col("dt") < cutoff_date),
        subscriptions=logs.subscriptions,
    )


@pytest.mark.parametrize(
    "examples, first_unseen",
    [
        (lambda logs: outcomes.build_churn_examples(logs, day(-10)), -10),
        (
            lambda logs: outcomes.build_conversion_examples(
                logs, DateRange(day(-28), day(-28))
            ),
            -21,
        ),
        (
            lambda logs: outcomes.build_renewal_examples(
                logs, DateRange(day(-1), day(-1))
            ),
            0,
        ),
        (
            lambda logs: forecast.build_forecast_examples(logs, day(-9)).drop(
                forecast.TARGET
            ),
            -9,
        ),
    ],
    ids=["churn", "conversion", "renewal", "forecast"],
)
def test_features_do_not_leak_future_activity(
    spark, awkward_folder, examples, first_unseen
):
    logs = Logs.from_folder(spark, awkward_folder)
    full_log_examples = examples(logs).toArrow()
    assert full_log_examples.num_rows > 0
    assert_same_rows(
        examples(filter_logs_before(logs, day(first_unseen))), full_log_examples
    )


def test_tenure_ignores_paid_end_dates_and_future_paid_periods(spark):
    rows = [
        subscription(-330, ANA, paid=(-330, 35)),
        subscription(-330, BO, paid=(-330, 20)),
        subscription(-5, BO, trial=(-5, 21), paid=(21, 400)),
    ]
    users = index_by_key(
        outcomes.paying_users(make_log_df(spark, "subscriptions", rows), TODAY, 56),
        "user_id",
    )
    assert (users[ANA].churned, users[BO].churned) == (True, False)
    assert users[ANA][3:] == users[BO][3:]


def test_fit_handles_single_class_and_constant_feature(spark, tmp_path):
    train_df = spark.range(20).selectExpr(
        "id - 5 AS plays", "3 AS constant", "true AS churned"
    )
    with pytest.warns(DegenerateTrainingDataWarning, match="20 examples"):
        model = LinearModel.fit(
            train_df, ["plays", "constant"], col("churned"), "binomial"
        )
    model.save(spark, f"{tmp_path}/model")
    scores = (
        LinearModel.load(spark, f"{tmp_path}/model").predict(train_df, "p").collect()
    )
    assert all(0.5 < row.p < 1 for row in scores)


def test_fit_uses_only_supplied_training_rows(spark, tmp_path):
    train_df = spark.range(9).selectExpr(
        "id AS plays", "3 AS constant", "100 + id AS minutes"
    )
    model = LinearModel.fit(train_df, ["plays", "constant"], col("minutes"), "gaussian")
    assert model.predict(train_df, "p").agg(avg("p")).first()[0] == pytest.approx(104)
    assert (model.examples, model.weights["constant"]) == (9, 0)
    model.save(spark, f"{tmp_path}/model")
    assert LinearModel.load(spark, f"{tmp_path}/model") == model


def test_empty_training_set_warns_and_returns_empty_models(spark, empty_folder):
    logs = Logs.from_folder(spark, empty_folder)
    with pytest.warns(DegenerateTrainingDataWarning, match="0 examples"):
        assert (
            forecast.fit_forecast(
                forecast.build_forecast_examples(logs, TODAY)
            ).examples
            == 0
        )
    assert segments.fit_centroids(
        segments.listening_shares(logs.playback, TODAY)
    ).isEmpty()
    assert shapes.fit_components(shapes.playback_curves(logs)).isEmpty()


def test_contributions_sum_to_log_odds_difference_from_baseline(spark):
    train_df = spark.range(200).selectExpr(
        "id",
        "id % 20 AS idle_days",
        "id * 7 % 13 AS plays",
        "id % 20 > id * 7 % 13 AS churned",
    )
    model = LinearModel.fit(
        train_df, ["idle_days", "plays"], col("churned"), "binomial"
    )
    assert model.weights["idle_days"] > 0 > model.weights["plays"]
    contributions_df = top_feature_contributions(
        model, model.predict(train_df, "p"), ["id", "p"]
    )
    pdf = contributions_df.toArrow().to_pandas()

    user_totals = pdf.groupby("id").agg({"p": "first", "contribution": "sum"})
    baseline_df = train_df.selectExpr(
        *(f"expm1(avg(log1p({f}))) AS {f}" for f in model.features)
    )
    baseline_prob = model.predict(baseline_df, "p").first().p
    odds = baseline_prob / (1 - baseline_prob) * np.exp(user_totals.contribution)
    np.testing.assert_allclose(user_totals.p, odds / (1 + odds), rtol=1e-9)
    assert ((pdf.contribution > 0) == (pdf.direction == "raises")).all()
    expected_ranks = (
        pdf.contribution.abs().groupby([pdf.id, pdf.direction]).rank(ascending=False)
    )
    assert (expected_ranks == pdf["rank"]).all()


def get_explanation_ranks(spark, folder: str) -> set:
    rows = index_by_key(
        queries.churn_influences(spark, folder), "user_id", "direction", "rank"
    )
    paying_user_ids = run_sql(plain_sql.CHURN_LABELS, folder)["user_id"].to_pylist()
    assert {user for user, _, _ in rows} == set(paying_user_ids)
    return {rank for _, _, rank in rows}


def test_explanations_cover_all_paying_users(spark):
    assert get_explanation_ranks(spark, get_data_folder("sf0.01")) == {1, 2, 3}


def test_degenerate_model_returns_null_explanations_for_all_users(
    spark, awkward_folder
):
    with pytest.warns(DegenerateTrainingDataWarning):
        assert get_explanation_ranks(spark, awkward_folder) == {None}


def test_score_bands_use_descending_order_and_keep_ties_together(spark):
    scores = [0.9, 0.8, 0.5, 0.5, 0.5, 0.3, 0.2, 0.1]
    churned = [True, True, True, False, False, False, True, False]
    data = {
        "snapshot_date": [TODAY] * 8,
        "churned": churned,
        "churn_probability": scores,
    }
    bands = index_by_key(
        score_bands(spark.createDataFrame(pa.table(data)), outcomes.CHURN, 4), "band"
    )
    assert {band: row[2:] for band, row in bands.items()} == {
        1: pytest.approx((2, 2, 0.8, 0.85, 1, 2, 0.5)),
        2: pytest.approx((3, 1, 0.5, 0.5, 1 / 3, 2 / 3, 0.75)),
        3: pytest.approx((1, 0, 0.3, 0.3, 0, 0, 0.75)),
        4: pytest.approx((2, 1, 0.1, 0.15, 0.5, 1, 1)),
    }


def test_segments_meet_minimum_explained_variance(spark):
    result = queries.listening_segments(spark, get_data_folder("sf0.01")).toArrow()
    expected_shares = run_sql(plain_sql.LISTENING_SHARES, get_data_folder("sf0.01"))
    assert_same_rows(
        result.drop_columns(["segment", "squared_distance"]), expected_shares
    )
    users = result.to_pandas()
    shares = users[list(segments.SHARES)]
    within_cluster_sse = (
        ((shares - shares.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users.segment) == set(range(5))
    assert within_cluster_sse <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert users.squared_distance.sum() == pytest.approx(within_cluster_sse, rel=0.01)


def test_users_with_equal_shares_form_one_segment(spark):
    rows = [
        play(-1, "a"),
        play(-1, "b", playback_ms=5),
        play(-1, "c", content_type="workout"),
    ]
    shares_df = segments.listening_shares(make_log_df(spark, "playback", rows), TODAY)
    users = index_by_key(
        segments.assign_segments(shares_df, segments.fit_centroids(shares_df)),
        "user_id",
    )
    assert users["a"].segment == users["b"].segment != users["c"].segment
    assert all(row.squared_distance == 0 for row in users.values())


def test_pca_scores_match_full_svd(spark, awkward_folder):
    scores = sort_rows(queries.first_n_components(spark, awkward_folder))
    curves = sort_rows(run_sql(plain_sql.PLAYBACK_CURVES, awkward_folder))
    assert_same_rows(scores.select(range(2)), curves.select(range(2)))
    centred = np.array(curves["curve"].to_pylist())
    centred -= centred.mean(axis=0)
    for component, loadings in enumerate(np.linalg.svd(centred).Vh[:3], start=1):
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        np.testing.assert_allclose(
            scores[f"pc{component}"], centred @ loadings, atol=1e-8
        )


def test_pca_scores_are_zero_for_single_signup(spark, tmp_path):
    folder = write_logs(tmp_path, playback=[play(0)], subscriptions=[subscription(0)])
    assert [row[2:] for row in queries.first_n_components(spark, folder).collect()] == [
        (0, 0, 0)
    ]


@pytest.mark.parametrize(
    "query",
    [queries.churn_influences, queries.listening_segments, queries.first_n_components],
)
def test_empty_logs_produce_no_scores(spark, empty_folder, query):
    assert query(spark, empty_folder).count() == 0
