"""Tests comparing sketch-based estimates with exact results."""

import math

import numpy as np
import pytest

from habitmill.features import plain_sql, queries, sketches
from tests.rows import TODAY, day, make_log_df, play
from tests.support import index_by_key, get_data_folder, sort_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_folder("sf0.01")


def assert_close(estimated, exact):
    estimated = sort_rows(estimated)
    exact = sort_rows(exact)
    assert estimated.column_names == exact.column_names
    for column in exact.column_names:
        if not column.startswith("approx_"):
            assert estimated[column].to_pylist() == exact[column].to_pylist()
            continue
        exact_values = exact[column].to_numpy()
        abs_error = np.abs(estimated[column].to_numpy() - exact_values)
        assert (abs_error <= np.maximum(0.05 * exact_values, 1)).all()
        assert (abs_error[exact_values == 0] == 0).all()


def test_weekly_sketches_approximate_window_distinct_counts(spark, folder):
    exact = run_sql(plain_sql.EXACT_SNAPSHOT_DISTINCTS, folder)
    assert_close(queries.approx_snapshot_distincts(spark, folder), exact)


def test_daily_sketches_approximate_active_users(spark, folder):
    exact = run_sql(plain_sql.EXACT_ACTIVE_USERS, folder)
    assert_close(queries.approx_active_users(spark, folder), exact)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    playback_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        f"DATE '{TODAY}' - int(1 + id % 2 * 10) AS dt",
        "'course' AS content_type",
    )
    sketches_df = sketches.daily_user_sketches(playback_df)
    assert all(len(row.users) < 17_000 for row in sketches_df.collect())
    estimate = index_by_key(
        sketches.estimate_active_users(sketches_df), "snapshot_date"
    )[TODAY]
    assert estimate[2:] == pytest.approx((150_000, 300_000), rel=0.03)


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    usage_pdf = run_sql(plain_sql.EXACT_WINDOW_USAGE, folder).to_pandas()
    estimates = queries.approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * 3 * 7
    for row in estimates:
        window_pdf = usage_pdf[
            usage_pdf.weeks_before_snapshot == row.weeks_before_snapshot
        ]
        values = np.sort(window_pdf[row.feature])
        count = len(values)
        quantile = row.percentile / 100
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count), count)
        assert row.user_count == count
        assert values[min_rank - 1] <= row.approx_value <= values[max_rank - 1]


def test_rejects_snapshot_date_not_aligned_with_weekly_sketches(spark):
    sketches_df = sketches.weekly_sketches(
        make_log_df(spark, "playback", [play(-1), play(-8)]), TODAY
    )
    with pytest.raises(ValueError, match="not aligned"):
        sketches.estimate_snapshot_distincts(sketches_df, day(-5))
    assert (
        sketches.estimate_snapshot_distincts(sketches_df, day(-7))
        .first()
        .approx_content_starts
        == 1
    )
