"""Tests for table appends, overwrites and upserts."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, rand

from habitmill import KeyedTable, Store, TableSchemaError
from habitmill.plans.corrections import upsert_latest
from habitmill.runtime import unique_name
from habitmill.sinks import keyed
from habitmill.sinks.recovery import recover_tables
from habitmill.sinks.tables import resolve_table
from tests.rows import day
from tests.support import get_physical_plan


def make_batch(spark, *rows, columns="user_id, n"):
    """Build a DataFrame from (day offset, SQL literals for the remaining columns) pairs."""
    values_sql = ", ".join(
        f"(DATE '{day(offset)}', {literals})" for offset, literals in rows
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(anchor, {columns})")


def with_write_failure(df):
    """Add a failing assertion to the DataFrame so that its job fails during the write."""
    return df.repartition(2).filter(assert_true(rand() > 1, "made-up failure").isNull())


def read_sorted_rows(table, *columns):
    return sorted(
        map(tuple, table.read().select(*columns or ("anchor", "n")).collect()), key=repr
    )


def reopened(store: Store) -> Store:
    """Recover the store into a new database, simulating a new session with an empty catalog."""
    return recover_tables(Store(store.spark, unique_name("reopened"), store.location))


def test_schema_evolution_adds_new_columns_and_null_fills_missing_ones(spark, store):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1")), "anchor", evolve=True)
    table.append(
        make_batch(spark, (1, "2, 'b'"), columns="`day-1`, user_id"),
        "anchor",
        evolve=True,
    )
    table.append(make_batch(spark, (0, "'a', 1")), "anchor", evolve=True)
    expected = [("a", 1, None), ("a", 1, None), ("b", None, 2)]
    assert read_sorted_rows(table, "user_id", "n", "day-1") == expected
    assert (
        read_sorted_rows(reopened(store).table("history"), "user_id", "n", "day-1")
        == expected
    )


def test_type_mismatch_leaves_table_unchanged(spark, store):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1")), evolve=True)
    with pytest.raises(TableSchemaError, match="n is string instead of int"):
        table.append(
            make_batch(spark, (1, "'b', 'x', 3"), columns="user_id, n, extra"),
            evolve=True,
        )
    assert table.read().columns == ["anchor", "user_id", "n"]
    assert read_sorted_rows(table) == [(day(0), 1)]


def test_schema_enforcement_reports_mismatches_and_leaves_table_usable(spark, store):
    table = store.table("snapshots")
    table.append(make_batch(spark, (0, "'a', 1")), "anchor")
    with pytest.raises(
        TableSchemaError, match="extra is not in the table; n is missing"
    ):
        table.append(make_batch(spark, (1, "'b', 2"), columns="user_id, extra"))
    table.append(make_batch(spark, (2, "3, 'c'"), columns="n, user_id"))
    assert read_sorted_rows(table) == [(day(0), 1), (day(2), 3)]


@pytest.mark.parametrize("reopen", [False, True])
def test_replace_overwrites_or_clears_only_target_partitions(spark, store, reopen):
    store.table("history").replace(
        make_batch(spark, *((offset, "'a', 1") for offset in range(3))), "anchor"
    )
    table = (reopened(store) if reopen else store).table("history")
    revised_df = make_batch(spark, (1, "'a', 2"), (0, "'a', 9"))
    for _ in range(2):
        table.replace(revised_df, "anchor", [day(1), day(2), day(3)])
        assert read_sorted_rows(table) == [(day(0), 1), (day(1), 2)]
    assert read_sorted_rows(reopened(store).table("history")) == [
        (day(0), 1),
        (day(1), 2),
    ]


def test_replace_with_empty_dataframe_clears_partition(spark, store):
    table = store.table("history")
    df = make_batch(spark, (0, "'a', 1"), (1, "'a', 1"), (2, "'a', 1"))
    table.replace(df, "anchor")
    table.replace(df.limit(0), "anchor", [day(0)])
    table.replace(table.read().filter("n > 1").distinct(), "anchor", [day(1)])
    assert read_sorted_rows(table) == [(day(2), 1)]


def test_failed_replace_preserves_existing_rows(spark, store):
    table = store.table("history")
    table.replace(make_batch(spark, (0, "'a', 1")), "anchor")
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            with_write_failure(make_batch(spark, (0, "'a', 2"))), "anchor", [day(0)]
        )
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(reopened(store).table("history"))
        == [(day(0), 1)]
    )


def test_directory_from_failed_first_write_is_reused(spark, store):
    with pytest.raises(PySparkException, match="made-up failure"):
        store.table("history").replace(
            with_write_failure(make_batch(spark, (0, "'a', 1"))), "anchor", [day(0)]
        )
    table = reopened(store).table("history")
    assert not table.exists()
    table.replace(make_batch(spark, (0, "'a', 2")), "anchor", [day(0)])
    assert read_sorted_rows(table) == [(day(0), 2)]


def test_replace_retains_files_and_lists_superseded_folders(spark, store, tmp_path):
    table_name = f"{store.database}.made_elsewhere"
    make_batch(spark, *((offset, "'a', 1") for offset in range(3))).write.partitionBy(
        "anchor"
    ).saveAsTable(table_name)
    files = set(tmp_path.rglob("*"))

    table = resolve_table(spark, table_name)
    table.replace(make_batch(spark, (1, "'a', 2")), "anchor", [day(1), day(2)])
    assert read_sorted_rows(table) == [(day(0), 1), (day(1), 2)]
    assert files and files < set(tmp_path.rglob("*"))
    assert table.superseded_folders() == [
        f"{table.folder}/anchor={day(offset)}" for offset in (1, 2)
    ]


def test_active_partition_location_is_not_listed_as_superseded(
    spark, store, monkeypatch
):
    table = store.table("history")
    table.replace(make_batch(spark, (0, "'a', 1")), "anchor")
    with monkeypatch.context() as patch:
        patch.setattr(table, "point_at", lambda *_: None)
        table.replace(make_batch(spark, (0, "'a', 2")), "anchor")
    assert (read_sorted_rows(table), table.superseded_folders()) == ([(day(0), 1)], [])
    table.replace(make_batch(spark, (0, "'a', 2")), "anchor")
    assert (read_sorted_rows(table), len(table.superseded_folders())) == (
        [(day(0), 2)],
        2,
    )


def test_append_and_replace_can_be_interleaved(spark, store):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1"), (1, "'a', 1")), "anchor")
    table.replace(make_batch(spark, (0, "'a', 2")), "anchor", [day(0), day(1)])
    table.append(make_batch(spark, *((offset, "'b', 3") for offset in range(3))))
    expected = [(day(0), 2), (day(0), 3), (day(1), 3), (day(2), 3)]
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(reopened(store).table("history"))
        == expected
    )


def test_replace_all_overwrites_unpartitioned_table(spark, store):
    table = store.table("current")
    table.replace_all(make_batch(spark, (0, "'a', 1"), (1, "'a', 1")))
    table.replace_all(make_batch(spark, (2, "'a', 2")))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace_all(with_write_failure(make_batch(spark, (3, "'a', 3"))))
    assert (
        read_sorted_rows(table)
        == read_sorted_rows(reopened(store).table("current"))
        == [(day(2), 2)]
    )
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize("partition_by", [None, "user_id"])
def test_replace_rejects_mismatched_partitioning(spark, store, partition_by):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1")), partition_by)
    with pytest.raises(TableSchemaError, match="is partitioned by"):
        table.replace(make_batch(spark, (1, "'a', 2")), "anchor", [day(1)])


def test_upserts_replays_and_compaction_keep_one_row_per_key(spark, store):
    table = KeyedTable(store, "current", ["user_id"])
    batches = [
        ["'a', 0", "'b', 0"],
        ["'a', 1", "NULL, 1"],
        ["'c', 2", "NULL, 2"],
        ["'c', 3"],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(make_batch(spark, *((0, row) for row in rows)), batch_id)
            table.compact()
    assert read_sorted_rows(table, "user_id", "n") == [
        ("a", 1),
        ("b", 0),
        ("c", 3),
        (None, 2),
    ]
    assert read_sorted_rows(store.table("current"), "user_id", "n") == read_sorted_rows(
        table, "user_id", "n"
    )
    recovered_table = KeyedTable(reopened(store), "current", ["user_id"])
    assert read_sorted_rows(recovered_table, "user_id", "n") == read_sorted_rows(
        table, "user_id", "n"
    )
    assert store.table("current_compacted").read().filter("batch_id = 2").count() == 4
    assert re.search(
        r"PartitionFilters.*batch_id\S* > 2", get_physical_plan(table.read())
    )
    with pytest.raises(ValueError, match="can't go back"):
        table.upsert(make_batch(spark, (0, "'a', 9")), 0)


def test_upsert_keeps_latest_version_and_failed_merge_has_no_effect(spark, store):
    table = KeyedTable(store, "current", ["user_id"])
    upsert_latest(table, make_batch(spark, (7, "'a', 1"), (7, "'b', 1")), "anchor")
    upsert_latest(
        table, make_batch(spark, (0, "'a', 2"), (7, "'b', 2"), (0, "'c', 2")), "anchor"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        upsert_latest(
            table, with_write_failure(make_batch(spark, (14, "'a', 3"))), "anchor"
        )
    upsert_latest(table, make_batch(spark, (14, "'c', 4")), "anchor")
    assert read_sorted_rows(table, "user_id", "n") == [("a", 1), ("b", 1), ("c", 4)]


def test_recreating_dropped_table_does_not_restore_old_data(spark, store):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1")), "anchor")
    spark.sql(f"DROP TABLE {table.name}")
    assert not table.exists()
    table.append(make_batch(spark, (0, "'b', 'x'"), columns="user_id, other"), "anchor")
    assert read_sorted_rows(table, "user_id", "other") == [("b", "x")]
    assert read_sorted_rows(reopened(store).table("history"), "user_id", "other") == [
        ("b", "x")
    ]


@pytest.mark.parametrize("partition_by", [["anchor"], []])
def test_replace_dates_preserves_format_and_history_of_orc_table(
    spark, store, partition_by
):
    table_name = f"{store.database}.history"
    existing_df = make_batch(spark, (0, "'a', 1"), (1, "'a', 1"))
    existing_df.write.format("orc").partitionBy(*partition_by).saveAsTable(table_name)
    evolved_df = make_batch(
        spark, (1, "'a', 2, 5"), (2, "'a', 2, 5"), columns="user_id, n, extra"
    )
    for _ in range(2):
        resolve_table(spark, table_name).replace_dates(
            evolved_df, "anchor", [day(1), day(2)], evolve=True
        )
    result_df = spark.table(table_name).select("anchor", "n", "extra")
    assert sorted(result_df.collect()) == [
        (day(0), 1, None),
        (day(1), 2, 5),
        (day(2), 2, 5),
    ]
    assert all(file.endswith(".orc") for file in result_df.inputFiles())


@pytest.mark.parametrize(
    "layout", ["csv", "parquet CLUSTERED BY (user_id) INTO 2 BUCKETS"]
)
def test_replace_rejects_csv_and_bucketed_tables_before_writing(spark, store, layout):
    table = store.table("history")
    columns = "user_id string, n int, anchor date"
    spark.sql(
        f"CREATE TABLE {table.name} ({columns}) USING {layout} PARTITIONED BY (anchor)"
    )
    table.append(make_batch(spark, (0, "'a', 1")))
    with pytest.raises(TableSchemaError, match="Parquet or ORC"):
        table.replace(make_batch(spark, (0, "'a', 2")), "anchor", [day(0)])
    assert read_sorted_rows(table) == [(day(0), 1)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_does_not_evolve_schema(spark, store, write):
    table = store.table("history")
    table.append(make_batch(spark, (0, "'a', 1")), "anchor")
    evolved_df = with_write_failure(
        make_batch(spark, (0, "'a', 2, 5"), columns="user_id, n, extra")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        getattr(table, write)(evolved_df, "anchor", evolve=True)
    assert table.read().collect() == [("a", 1, day(0))]


def test_retire_keeps_data_files_of_managed_partition(spark, store, tmp_path):
    table = store.table("managed")
    make_batch(spark, (0, "'a', 1"), (1, "'a', 1")).write.partitionBy(
        "anchor"
    ).saveAsTable(table.name)
    files = set(tmp_path.rglob("*.parquet"))
    table.retire(table.partitions(anchor=day(0)))
    assert read_sorted_rows(table) == [(day(1), 1)] and files == set(
        tmp_path.rglob("*.parquet")
    )


def test_auto_compaction_bounds_partition_and_file_counts(spark, store, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_OPEN_BATCHES", 3)
    table = KeyedTable(store, "current", ["user_id"])
    changelog = store.table("current_changes")
    table.upsert(make_batch(spark, (0, "'first', 0")))
    pre_compaction_df = table.read()
    for batch_id in range(1, 10):
        table.upsert(make_batch(spark, (0, f"'user {batch_id % 2}', {batch_id}")))
        assert len(changelog.partitions()) <= 3 and len(table.read().inputFiles()) <= 4
    expected = [(day(0), "first", 0), (day(0), "user 0", 8), (day(0), "user 1", 9)]
    assert (
        sorted(table.read().collect())
        == sorted(pre_compaction_df.collect())
        == expected
    )
    assert len(table.superseded_folders()) == 9 + 2


def test_stream_cannot_resume_when_table_is_missing_from_catalog(spark, store):
    with pytest.raises(ValueError, match="recover the table"):
        KeyedTable(store, "current", ["user_id"]).upsert(
            make_batch(spark, (0, "'a', 1")), batch_id=5
        )
