"""Tests for physical plans and runtime behaviour that affect cluster execution."""

import re
from types import SimpleNamespace

import pytest

from habitmill import Logs
from habitmill.cli import discover_queries
from habitmill.features import first_n, last_n, snapshot
from habitmill.features.cohorts import DAY, Activity, Cohort
from habitmill.functions.measures import TITLES
from habitmill.runtime import run_in_parallel, materialise, get_shared_folder
from tests.rows import ANA, TODAY, day, make_log_df, subscription
from tests.support import get_data_folder, get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_WRITES = {
    "approx_active_users",
    "approx_snapshot_distincts",
    "feature_drift",
    "feature_summary",
    "linked_account_features",
    "renewal_feature_screening",
}
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search(r"\.(features|reports|quality)\.", query.__module__)
    and name not in QUERIES_WITH_WRITES
]


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, large_tables, name
):
    plan = get_physical_plan(QUERIES[name](spark, get_data_folder("sf0.001")))
    assert not re.findall(
        r"Cartesian|NestedLoop|EvalPython|InPandas|BroadcastExchange", plan
    )


def find_log_scans(df, log_name: str) -> list[str]:
    return [
        section
        for section in get_physical_plan(df).split("\n\n")
        if f"{log_name}.parquet" in section
    ]


@pytest.mark.parametrize(
    "build, first, last",
    [
        (lambda logs: snapshot.snapshot_engagement(logs.playback, TODAY), -364, -1),
        (
            lambda logs: first_n.daily_engagement(
                logs.playback, logs.subscriptions, 9, TODAY
            ),
            0,
            9,
        ),
        (
            lambda logs: last_n.weekly_engagement(
                logs.playback, logs.subscriptions, 9, TODAY
            ),
            -9,
            0,
        ),
    ],
    ids=["snapshot", "first_n", "last_n"],
)
def test_date_filters_are_pushed_down_to_every_log_scan(spark, build, first, last):
    scans = find_log_scans(
        build(Logs.from_folder(spark, get_data_folder("sf0.001"))), "playback"
    )
    assert scans
    for scan in scans:
        assert f"GreaterThanOrEqual(dt,{day(first)})" in scan
        assert f"LessThanOrEqual(dt,{day(last)})" in scan


def test_streaks_read_two_columns_and_shuffle_once(spark):
    streaks_df = QUERIES["longest_streak"](spark, get_data_folder("sf0.001"))
    (scan,) = find_log_scans(streaks_df, "playback")
    assert "ReadSchema: struct<user_id:string,dt:date>" in scan
    assert get_physical_plan(streaks_df).count(") Exchange") == 1


def test_aqe_splits_skewed_partition_in_cohort_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    playback_df = session.range(30_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, '{ANA}', string(id)) AS user_id",
        f"DATE '{TODAY}' + int(id % 2) AS dt",
        "md5(string(id)) AS content_id",
    )
    subscriptions_df = make_log_df(
        session, "subscriptions", [subscription(0, trial=(0, 7))]
    )
    titles_spec = Activity(playback_df, "dt", {DAY: [TITLES]})
    result_df = Cohort.first_n(subscriptions_df, 7).daily(titles_spec)
    assert [row.distinct_content_titles for row in result_df.collect()] == [
        5_000,
        5_000,
    ]
    assert "skew=true" in get_physical_plan(result_df)


def test_building_wide_table_triggers_no_spark_jobs(spark):
    logs = Logs.from_folder(spark, get_data_folder("sf0.001"))
    logs.check(["playback", "subscriptions"])
    spark.sparkContext.setJobGroup("planning", "builds plans only")
    try:
        first_n.engagement_table(logs.playback, logs.subscriptions, 28, TODAY)
        snapshot.snapshot_engagement_table(logs.playback, TODAY)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert materialised_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_failed_parallel_action_does_not_cancel_others(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(counts) == [3, 6]


@pytest.mark.parametrize(
    "build",
    [
        first_n.daily_engagement,
        last_n.daily_engagement,
        first_n.engagement_table,
        last_n.engagement_table,
    ],
)
def test_cohort_features_scan_and_shuffle_the_log_once(spark, large_tables, build):
    logs = Logs.from_folder(spark, get_data_folder("sf0.001"))
    features_df = build(logs.playback, logs.subscriptions, 7)
    plan = get_physical_plan(features_df)
    assert (
        len(find_log_scans(features_df, "playback"))
        == plan.count("Join type: LeftSemi")
        == 1
    )
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)
    assert ("slot" in plan) == build.__name__.endswith("_table")


@pytest.mark.parametrize(
    "build", [snapshot.snapshot_engagement_table, snapshot.weekly_buckets]
)
def test_snapshot_features_scan_playback_twice(spark, large_tables, build):
    playback_df = Logs.from_folder(spark, get_data_folder("sf0.001")).playback
    assert len(find_log_scans(build(playback_df, TODAY), "playback")) == 2


@pytest.mark.parametrize(
    "name",
    ["point_in_time_features", "daily_subscriber_activity", "subscription_conflicts"],
)
def test_range_joins_use_user_and_date_bin_as_join_keys(spark, large_tables, name):
    plan = get_physical_plan(QUERIES[name](spark, get_data_folder("sf0.001")))
    assert re.search(r"keys \[2\]: .*span_block", plan)


def test_semi_join_filters_rows_before_title_numbering_window(spark, large_tables):
    plan = get_physical_plan(
        QUERIES["first_vs_last_weeks"](spark, get_data_folder("sf0.001"))
    )
    window_subplan = plan[plan.index("- Window") :]
    assert "LeftSemi" in window_subplan[: window_subplan.index("Scan parquet")]
