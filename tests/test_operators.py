"""Tests for the operators, checked against brute-force Python implementations."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from habitmill import DateRange
from habitmill.functions import measures as M
from habitmill.functions.expressions import contains_in_order, literal
from habitmill.operators import totals
from habitmill.operators.asof import join_as_of
from habitmill.operators.components import connected_components
from habitmill.operators.intervals import join_daily_rows, join_spans, merge_spans
from habitmill.operators.ledger import build_day_ledger
from habitmill.operators.ranks import rank_values
from habitmill.operators.reshape import melt, pivot_wide
from habitmill.operators.skew import repartition_by_date, with_group_totals
from habitmill.operators.trailing import summarise_trailing
from habitmill.runtime import materialise
from tests.rows import ANA, BO, generate_edge_case_rows, day, make_log_df, play
from tests.support import index_by_key

EPOCH_DAY_OFFSET = -19751


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def test_trailing_windows_match_brute_force_across_multiple_passes(spark):
    rows = [
        row
        for row in generate_edge_case_rows()["playback"]
        if row["user_id"] == ANA and row["dt"]
    ]
    dates = [day(-3 * n) for n in range(25)]
    horizons = [1, 10, 400]
    measures = [M.PLAYS, M.TITLES, M.PLAYLISTS]
    result_df = summarise_trailing(
        make_log_df(spark, "playback", rows), "dt", dates, horizons, measures
    )
    expected = {}
    for date in dates:
        for days in horizons:
            if window_rows := [
                row for row in rows if 1 <= (date - row["dt"]).days <= days
            ]:
                counts = distinct(window_rows, "content_id"), distinct(
                    window_rows, "playlist_id"
                )
                expected[date, days] = (len(window_rows), *counts)
    actual = index_by_key(result_df, "snapshot_date", "horizon_days")
    assert {window: row[3:] for window, row in actual.items()} == expected


@pytest.mark.parametrize("range_days", [1, 7, 32, 64, 130])
def test_day_ledger_distinct_counts_match_brute_force(spark, range_days):
    rng = random.Random(range_days)
    offsets = range(EPOCH_DAY_OFFSET - 80, EPOCH_DAY_OFFSET + 80)
    rows = [
        play(rng.choice(offsets), content_id=rng.choice([None, *"abcdefgh"]))
        for _ in range(300)
    ]
    ledger_df = build_day_ledger(
        make_log_df(spark, "playback", rows), "dt", [M.TITLES], range_days
    )
    entries = totals.finalise_measures(ledger_df, ["dt", "gap"], [M.TITLES]).collect()
    for start in map(day, offsets):
        for length in {1, (range_days + 1) // 2, range_days}:
            window_rows = [
                row for row in rows if 0 <= (row["dt"] - start).days < length
            ]
            ledger_counts = [
                n for dt, gap, n in entries if 0 <= (dt - start).days < min(length, gap)
            ]
            assert sum(ledger_counts) == distinct(window_rows, "content_id")
            assert bool(ledger_counts) == bool(window_rows)


def test_join_spans_matches_each_pair_once_across_unix_epoch(spark):
    rng = random.Random(1)
    dates = [day(EPOCH_DAY_OFFSET + offset) for offset in range(-25, 25)]
    spans = [(rng.choice(dates), rng.choice(dates)) for _ in range(30)]
    starts, ends = zip(*spans)
    joined_df = join_spans(
        table(spark, user_id=[ANA] * 50, dt=dates),
        table(spark, user_id=[ANA] * 29 + [BO], first_day=starts, last_day=ends),
        "dt",
        span_days=7,
    )
    expected = [
        (ANA, dt, start, end)
        for start, end in spans[:29]
        for dt in dates
        if start <= dt <= end
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_join_daily_rows_counts_each_day_once_and_keeps_unmatched_spans(spark):
    starts = [day(0), day(1), day(9), None]
    ends = [day(30), day(4), day(2), day(5)]
    spans_df = table(spark, user_id=[ANA] * 4, first_day=starts, last_day=ends)
    daily_df = table(
        spark, user_id=[ANA] * 4 + [BO], dt=[day(n) for n in (0, 5, 30, 31, 2)]
    )
    counts_df = (
        join_daily_rows(spans_df, daily_df, "dt", span_days=7)
        .groupBy("last_day")
        .agg(F.count("dt"))
    )
    assert dict(counts_df.collect()) == dict(zip(ends, [3, 0, 0, 0]))


def test_merge_spans_combines_nested_overlapping_and_adjacent_spans(spark):
    spans = [(0, 20), (2, 3), (10, 25), (26, 27), (29, 29), (40, 41)]
    spans_df = table(
        spark,
        user_id=[ANA] * len(spans),
        first_day=[day(start) for start, _ in spans],
        last_day=[day(end) for _, end in spans],
    )
    assert sorted(
        row[1:] for row in merge_spans(spans_df, [F.count("*")]).collect()
    ) == [
        (1, day(0), day(27), None, 4),
        (2, day(29), day(29), 1, 1),
        (3, day(40), day(41), 10, 1),
    ]


def test_as_of_join_returns_latest_row_including_null_values(spark):
    history_df = table(
        spark, user_id=[ANA, ANA], known=[day(0), day(10)], minutes=[5.0, None]
    )
    requests_df = table(
        spark, user_id=[ANA] * 4 + [BO], asked=[day(n) for n in (-1, 9, 10, 99, 50)]
    )
    actual = index_by_key(
        join_as_of(requests_df, history_df, "asked", "known"), "asked"
    )
    assert {as_of_date: row[2:] for as_of_date, row in actual.items()} == {
        day(-1): (None, None),
        day(9): (day(0), 5.0),
        day(10): (day(10), None),
        day(99): (day(10), None),
        day(50): (None, None),
    }


def test_rank_values_preserves_order_across_magnitudes(spark):
    rng = random.Random(2)
    samples = [rng.gauss(0, 10 ** rng.randint(-4, 4)) for _ in range(500)]
    values = sorted({0.0, 1e300, -1e300, 1e-300, *samples})
    counts = [rng.choice([1, 1, 2, 1000]) for _ in values]
    df = table(spark, key=["k"] * len(values), value=values, count=counts)
    ranks = index_by_key(rank_values(df, ["key"]), "value")
    rank_offset = 0
    for value, count in zip(values, counts):
        assert (ranks[value].first_rank, ranks[value].last_rank) == (
            rank_offset + 1,
            rank_offset + count,
        )
        rank_offset += count
    assert {row.group_count for row in ranks.values()} == {rank_offset}


def test_connected_components_handles_chain_star_duplicate_edge_and_self_loop(spark):
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(300)]
    edges += (
        [("hub", f"hub{n}") for n in range(300)]
        + [("pair", "pair2")] * 2
        + [("loop", "loop")]
    )
    src, dst = zip(*edges)
    actual = index_by_key(connected_components(table(spark, a=src, b=dst)), "node")
    assert set(actual) == {*src, *dst}
    assert all(row.component[:3] == node[:3] for node, row in actual.items())
    assert len({row.component for row in actual.values()}) == 4


def test_large_star_graph_converges_within_three_iterations(spark, monkeypatch):
    labels = []

    def materialise_spy(df, label):
        labels.append(label)
        return materialise(df, label)

    monkeypatch.setattr("habitmill.operators.components.materialise", materialise_spy)
    components_df = connected_components(
        spark.range(1, 50_000).selectExpr("0L AS a", "id AS b")
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [50_000]
    assert labels.count("leaders") <= 3


def test_group_totals_are_added_to_every_row_of_skewed_group(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 3000, -1, id div 2) AS key")
    aggregations = {"size": (F.sum, lit(1)), "low": (F.min, col("id"))}
    result_df = with_group_totals(df, "key", "id", aggregations)
    expected = [(n, 3000, 0) if n < 3000 else (n, 2, n - n % 2) for n in range(9000)]
    assert (
        sorted(map(tuple, result_df.select("id", "size", "low").collect())) == expected
    )


def test_repartition_by_date_splits_skewed_date_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "string(id) AS user_id",
        "DATE '2024-01-01' + int(if(id < 3000, 0, id % 50)) AS signup",
    )
    partition_sizes = (
        repartition_by_date(df, "signup")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 2000


def test_melt_reverses_pivot_with_special_characters_in_labels(spark):
    long_df = table(
        spark, key=[1, 1, 2], label=["day-1", "it's", "unlisted"], n=[5, None, 7]
    )
    wide_df = pivot_wide(long_df, ["key"], "label", {"day-1": ["n"], "it's": ["n"]})
    actual = index_by_key(melt(wide_df, ["key"], "bigint"), "key", "feature")
    assert {key: row.value for key, row in actual.items()} == {
        (1, "day-1_n"): 5,
        (1, "it's_n"): None,
        (2, "day-1_n"): None,
        (2, "it's_n"): None,
    }
    assert melt(wide_df.select("key"), ["key"]).count() == 0


def test_contains_in_order_matches_sql_like(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "ba", "a", "b", "é", "\n"], k=5))
        for _ in range(2000)
    ]
    predicate = contains_in_order("text", ["ab", "ba", "ab"])
    result_df = (
        table(spark, text=texts)
        .selectExpr(predicate, "text LIKE '%ab%ba%ab%'")
        .distinct()
    )
    assert set(map(tuple, result_df.collect())) == {(True, True), (False, False)}


def test_literals_round_trip_through_sql(spark):
    values = ("it's a \\ `test`", -3, 1e-7, day(0))
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_date_range_bounds_are_inclusive():
    week = DateRange.before("2024-01-29", 7)
    assert list(week) == [day(offset) for offset in range(-7, 0)]
    assert DateRange.before([day(3), day(0)], 7) == week.padded(after=3)
    assert list(DateRange(day(1), day(0))) == []
