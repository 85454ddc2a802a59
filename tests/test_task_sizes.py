"""Task count scales with input size to keep task size bounded, without changing results."""

import re

import pytest

from habitmill import Logs, Table
from habitmill.features import first_n, plain_sql, queries
from habitmill.features.cohorts import Cohort, events, plays
from habitmill.operators import skew
from habitmill.plans.deliveries import find_affected_dates
from habitmill.plans.queries import advance_snapshot
from habitmill.quality import plain_sql as quality_sql
from habitmill.quality.queries import arrival_day_shift
from habitmill.reports import plain_sql as reports_sql
from habitmill.reports.queries import daily_subscriber_activity
from tests.rows import ANA, make_log_df, subscription
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    """Treat every log as large and return the resulting task count."""
    monkeypatch.setattr(skew, "INPUT_BYTES_PER_TASK", 1)
    monkeypatch.setattr(skew, "MAX_TASKS", 5)
    return 5


@pytest.fixture
def join_tasks(tasks, monkeypatch) -> int:
    """Also treat every cohort as large and return a task count above the session default."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "MAX_TASKS", 11)
    return 11


def get_shuffle_keys(df, num_tasks: int) -> set[str]:
    """Return the keys of the plan's explicit repartitions into `num_tasks` partitions."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
    return set(
        re.findall(rf"hashpartitioning\((.*), {num_tasks}\), REPARTITION_BY_NUM", plan)
    )


def get_span_join_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle keyed on user and date bucket."""
    pattern = r"hashpartitioning\(.*(?:span_block| div ).*, (\d+)\), [A-Z]"
    return list(map(int, re.findall(pattern, get_physical_plan(df))))


def test_task_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    folder = tmp_path / "a log, 100%"
    spark.range(1000, numPartitions=1).write.parquet(str(folder))
    [file] = folder.glob("*.parquet")
    df = spark.read.parquet(str(folder))
    assert skew.estimate_tasks(df) is None
    monkeypatch.setattr(skew, "INPUT_BYTES_PER_TASK", file.stat().st_size / 1024)
    assert skew.estimate_tasks(df) == 1024
    assert skew.estimate_tasks(spark.range(1000)) is None


def test_last_n_daily_engagement_bounds_task_size(spark, awkward_folder, tasks):
    df = queries.last_n_daily_engagement(spark, awkward_folder)
    assert get_shuffle_keys(df, tasks) == {"user_id, dt"}
    assert_same_rows(df, run_sql(plain_sql.LAST_N_DAILY_ENGAGEMENT, awkward_folder))


def test_first_n_daily_engagement_bounds_task_size(spark, awkward_folder, tasks):
    df = queries.first_n_daily_engagement(spark, awkward_folder)
    assert get_shuffle_keys(df, tasks) == {"user_id, dt"}
    assert_same_rows(df, run_sql(plain_sql.FIRST_N_DAILY_ENGAGEMENT, awkward_folder))


def test_large_cohort_in_small_file_is_not_broadcast(
    spark, awkward_folder, tmp_path, tasks
):
    logs = Logs.from_folder(spark, awkward_folder)
    signup_df = make_log_df(
        spark, "subscriptions", [subscription(0, trial=(0, 7))]
    ).drop("user_id")
    inactive_df = (
        spark.range(50_000)
        .selectExpr("concat('idle', id) AS user_id")
        .crossJoin(signup_df)
    )
    logs.subscriptions.unionByName(inactive_df).write.parquet(
        path := str(tmp_path / "subscriptions")
    )
    df = first_n.daily_engagement(logs.playback, spark.read.parquet(path), 28)
    assert "BroadcastExchange" not in get_physical_plan(df)
    assert_same_rows(df, run_sql(plain_sql.FIRST_N_DAILY_ENGAGEMENT, awkward_folder))


def test_small_cohort_filters_large_log_with_broadcast_semi_join(
    spark, awkward_folder, tasks
):
    df = queries.first_n_daily_engagement(spark, awkward_folder)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(df)


@pytest.mark.parametrize(
    "name, merges",
    [
        ("first_n_daily_engagement", 1),
        ("first_n_weekly_engagement", 2),
        ("first_n_daily_events", 2),
        ("last_n_daily_engagement", 1),
        ("last_n_weekly_messages", 2),
    ],
)
def test_large_cohort_join_bounds_task_size(
    spark, awkward_folder, join_tasks, name, merges
):
    df = getattr(queries, name)(spark, awkward_folder)
    plan = get_physical_plan(df)
    assert re.findall(r"\) (\w+Join)", plan) == [
        "ShuffledHashJoin",
        *["SortMergeJoin"] * merges,
    ]
    assert get_span_join_partition_counts(df) == [join_tasks] * 4
    assert_same_rows(df, run_sql(getattr(plain_sql, name.upper()), awkward_folder))
    assert df.rdd.getNumPartitions() == join_tasks


@pytest.mark.parametrize(
    "query, sql, joins",
    [
        (queries.first_vs_last_weeks, plain_sql.FIRST_VS_LAST_WEEKS, 3),
        (daily_subscriber_activity, reports_sql.DAILY_SUBSCRIBER_ACTIVITY, 1),
        (arrival_day_shift, quality_sql.ARRIVAL_DAY_SHIFT, 1),
    ],
    ids=["sides", "spells", "first_days"],
)
def test_range_joins_do_not_broadcast_large_subscription_tables(
    spark, awkward_folder, join_tasks, query, sql, joins
):
    df = query(spark, awkward_folder)
    assert get_span_join_partition_counts(df) == [join_tasks] * 2 * joins
    assert "BroadcastExchange" not in get_physical_plan(df)
    assert_same_rows(df, run_sql(sql, awkward_folder))


def test_find_affected_dates_bounds_task_size(spark, awkward_folder, join_tasks):
    logs = Logs.from_folder(spark, awkward_folder)
    df = find_affected_dates(logs.app_events, logs.subscriptions, 7)
    assert get_span_join_partition_counts(df) == [join_tasks] * 2
    sql = """
        SELECT DISTINCT paid_subscription_end_date
        FROM subscriptions JOIN app_events USING (user_id)
        WHERE paid_subscription_end_date - client_dt BETWEEN 0 AND 7
    """
    assert_same_rows(df, run_sql(sql, awkward_folder))


def test_wide_table_is_identical_for_broadcast_and_shuffle_joins(
    spark, awkward_folder, tasks, monkeypatch
):
    logs = Logs.from_folder(spark, awkward_folder)
    broadcast_df = first_n.engagement_table(logs.playback, logs.subscriptions, 7)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    shuffled_df = first_n.engagement_table(logs.playback, logs.subscriptions, 7)
    assert "BroadcastExchange" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_skew_detection_flags_only_high_volume_users(spark):
    user_expr = (
        f"CASE id % 3 WHEN 0 THEN '{ANA}' WHEN 1 THEN string(id % 100) END AS user_id"
    )
    assert skew.busy_users(
        spark.range(6 * skew.BUSY_USER_ROWS).selectExpr(user_expr)
    ) == [ANA]


@pytest.mark.parametrize(
    "name, busy", [("snapshot_engagement", [ANA]), ("snapshot_distinct_engagement", [])]
)
def test_distinct_aggregation_uses_expand_only_for_skewed_users(
    spark, awkward_folder, tasks, monkeypatch, name, busy
):
    monkeypatch.setattr(skew, "busy_users", lambda df: busy)
    df = getattr(queries, name)(spark, awkward_folder)
    assert get_shuffle_keys(df, tasks) == {"user_id"}
    assert ("Expand" in get_physical_plan(df)) == bool(busy)
    assert_same_rows(df, run_sql(getattr(plain_sql, name.upper()), awkward_folder))


def test_first_n_weekly_engagement_bounds_task_size(spark, awkward_folder, tasks):
    df = queries.first_n_weekly_engagement(spark, awkward_folder)
    assert get_shuffle_keys(df, tasks) == {
        "user_id, page_start",
        "user_id, signup_date",
    }
    assert_same_rows(df, run_sql(plain_sql.FIRST_N_WEEKLY_ENGAGEMENT, awkward_folder))


def test_rolling_feature_history_bounds_task_size(spark, awkward_folder, tasks):
    df = queries.rolling_feature_history(spark, awkward_folder)
    assert get_shuffle_keys(df, tasks) == {"user_id, page_start", "user_id"}
    assert_same_rows(df, run_sql(plain_sql.ROLLING_FEATURE_HISTORY, awkward_folder))


def test_backfill_aggregation_bounds_task_size_for_both_tables(
    spark, awkward_folder, tasks
):
    logs = Logs.from_folder(spark, awkward_folder)
    cohort = Cohort.first_n(logs.subscriptions, 7)
    for activity in (plays(logs.playback), events(logs.app_events, by_arrival=True)):
        assert "user_id, signup_date" in get_shuffle_keys(cohort.table(activity), tasks)
    by_arrival_df = queries.first_n_daily_events(spark, awkward_folder)
    assert_same_rows(
        by_arrival_df, run_sql(plain_sql.FIRST_N_DAILY_EVENTS, awkward_folder)
    )


def test_snapshot_state_initialization_bounds_task_size(
    spark, awkward_folder, tasks, monkeypatch
):
    shuffles, original_replace = [], Table.replace

    def record_shuffles_and_replace(table, df, *args):
        shuffles.append(get_shuffle_keys(df, tasks))
        original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", record_shuffles_and_replace)
    monkeypatch.setattr(skew, "busy_users", lambda df: [ANA])
    snapshot_df = advance_snapshot(spark, awkward_folder)
    assert shuffles[:2] == [{"user_id"}, {"user_id, dt"}] and not any(shuffles[2:])
    assert_same_rows(
        snapshot_df, run_sql(plain_sql.SNAPSHOT_ENGAGEMENT, awkward_folder)
    )
