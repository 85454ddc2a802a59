"""Streaming jobs match a brute-force computation over all rows, regardless of arrival order."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from habitmill import KeyedTable, SourceSchemaError
from habitmill.cli import main
from habitmill.sinks import keyed
from habitmill.streaming import jobs
from habitmill.streaming.jobs import SET_ASIDE_TABLE, StreamJobs
from habitmill.streaming.sources import read_log_stream
from tests.rows import (
    ANA,
    BO,
    GUEST,
    MS_PER_MINUTE,
    make_arrow_table,
    generate_edge_case_rows,
    day,
    make_app_event,
    make_log_df,
    make_message_event,
    play,
    subscription,
)
from tests.support import index_by_key, get_physical_plan


class LandingZone:
    """A file streaming source with one directory per log and one Parquet file per delivery."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root

    def _folder(self, log_name: str) -> Path:
        (self.root / log_name).mkdir(parents=True, exist_ok=True)
        return self.root / log_name

    def deliver(self, log_name: str, rows: list[dict] | pa.Table) -> None:
        folder = self._folder(log_name)
        rows = rows if isinstance(rows, pa.Table) else make_arrow_table(log_name, rows)
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")

    def stream(self, log_name: str):
        return read_log_stream(
            self.spark, log_name, str(self._folder(log_name)), files_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def await_table_rows(job, *keys):
    job.wait()
    return {
        key: row[len(keys) :]
        for key, row in index_by_key(job.table.read(), *keys).items()
    }


@pytest.mark.parametrize(
    "last_written", ["daily_engagement_values", "daily_engagement"]
)
def test_daily_engagement_recovers_from_crash_between_write_and_commit(
    landing, store, monkeypatch, last_written
):
    rows = generate_edge_case_rows()["playback"]
    random.Random(1).shuffle(rows)
    for batch_index in range(3):
        landing.deliver("playback", rows[batch_index::3])

    original_upsert = KeyedTable.upsert

    def crash_after_writing(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        if batch_id == 1 and table.name == store.table(last_written).name:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_writing)
        StreamJobs(store).daily_engagement(landing.stream("playback")).wait()
    restarted_job = StreamJobs(store).daily_engagement(landing.stream("playback"))
    actual = await_table_rows(restarted_job, "user_id", "dt")

    plays_by_user_day = defaultdict(list)
    for row in rows:
        if row["user_id"] is not None and row["dt"] is not None:
            plays_by_user_day[row["user_id"], row["dt"]].append(row)
    assert set(actual) == set(plays_by_user_day)
    for key, plays in plays_by_user_day.items():
        non_null = {
            name: [p[name] for p in plays if p[name] is not None] for name in plays[0]
        }
        playback_ms = non_null["playback_ms"]
        percentages = non_null["content_percentage_consumed"]
        expected = (
            len(plays),
            len(set(non_null["content_start_time"])),
            len(set(non_null["content_id"])),
            sum(playback_ms) / MS_PER_MINUTE if playback_ms else None,
            sum(percentages) / len(percentages) / 100 if percentages else None,
        )
        assert actual[key] == pytest.approx(expected)


def test_daily_events_quarantines_rows_based_on_their_own_dates(landing, store):
    screen = "viewed home screenview"
    landing.deliver(
        "app_events",
        [
            make_app_event(50, "x", BO),
            make_app_event(0, screen),
            make_app_event(0, screen, late=8),
        ],
    )
    StreamJobs(store).daily_events(landing.stream("app_events")).wait()
    accepted = [
        make_app_event(0, screen, late=7),
        make_app_event(0, "App Start", late=-1),
        make_app_event(0, screen.upper()),
    ]
    incomplete = [
        make_app_event(0, "x", None),
        make_app_event(None, "x"),
        make_app_event(0, "x", late=None),
    ]
    landing.deliver(
        "app_events", [*accepted, *incomplete, make_app_event(0, "x", late=-2)]
    )
    job = StreamJobs(store).daily_events(landing.stream("app_events"))
    assert await_table_rows(job, "user_id", "client_dt") == {
        (ANA, day(0)): (4, 1, 2),
        (BO, day(50)): (1, 0, 0),
    }
    reasons = Counter(
        row.reason for row in store.table(SET_ASIDE_TABLE).read().collect()
    )
    assert reasons == {
        "too_late": 1,
        "too_early": 1,
        "missing_user": 1,
        "missing_day": 2,
    }


def test_first_days_events_match_every_signup_with_access(spark, landing, store):
    signups = [
        subscription(0, trial=(0, 1)),
        subscription(0, trial=(0, 3)),
        subscription(2, paid=(2, 40)),
        subscription(0, BO),
    ]

    def run_job():
        signups_df = make_log_df(spark, "subscriptions", signups)
        job = StreamJobs(store).first_days_events(
            landing.stream("app_events"), signups_df
        )
        return {
            key: row[:4]
            for key, row in await_table_rows(job, "user_id", "signup_date").items()
        }

    landing.deliver(
        "app_events",
        [
            make_app_event(3, "app start"),
            make_app_event(10, "x"),
            make_app_event(0, "x", BO),
        ],
    )
    assert run_job() == {(ANA, day(0)): (1, 1, 0, 1), (ANA, day(2)): (1, 1, 0, 1)}
    late_events = [
        make_app_event(3, "app start", late=60),
        make_app_event(9, "app start"),
        make_app_event(0, "button clickthrough"),
    ]
    landing.deliver("app_events", late_events)
    assert run_job() == {(ANA, day(0)): (3, 2, 1, 1), (ANA, day(2)): (3, 3, 0, 2)}


def test_late_arriving_play_merges_two_streaks(landing, store):
    def run_job():
        return await_table_rows(
            StreamJobs(store).streaks(landing.stream("playback")), "user_id"
        )

    landing.deliver(
        "playback", [*map(play, (0, 1, 2, 4, 4)), play(0, BO), play(0, GUEST)]
    )
    assert run_job() == {ANA: (4, day(4), 3, 1), BO: (1, day(0), 1, 1)}
    landing.deliver("playback", [play(3), play(None), play(-9000)])
    assert run_job() == {ANA: (6, day(4), 5, 5), BO: (1, day(0), 1, 1)}


def test_negative_playback_correction_changes_favourite(landing, store):
    def run_job():
        return await_table_rows(
            StreamJobs(store).favourites(landing.stream("playback")), "user_id"
        )

    initial_plays = [play(5, playback_ms=3 * MS_PER_MINUTE), play(1, content_type=None)]
    landing.deliver("playback", [*initial_plays, play(0, BO, playback_ms=None)])
    assert run_job() == {ANA: ("course", 3, "course"), BO: ("course", None, None)}
    landing.deliver("playback", [play(9, playback_ms=-3 * MS_PER_MINUTE)])
    landing.deliver("playback", [play(2, content_type="workout", playback_ms=20_000)])
    assert run_job() == {ANA: (None, 1, "course"), BO: ("course", None, None)}


def test_push_opens_and_plays_join_regardless_of_arrival_order(landing, store):
    def run_job():
        streams = landing.stream("message_events"), landing.stream("playback")
        return await_table_rows(
            StreamJobs(store).push_to_play(*streams), "user_id", "open_date"
        )

    landing.deliver(
        "playback", [play(1), play(1), play(3), play(0, playback_ms=10_000)]
    )
    landing.deliver(
        "message_events", [make_message_event(5, "pushnotification_open", BO)]
    )
    assert run_job() == {}
    push_opens = [
        make_message_event(offset, "pushnotification_open") for offset in (0, 0, 1)
    ]
    landing.deliver(
        "message_events", [*push_opens, make_message_event(3, "email_open")]
    )
    landing.deliver("playback", [play(6, BO), play(7, BO)])
    assert run_job() == {
        (ANA, day(0)): (2, 2, day(1)),
        (ANA, day(1)): (2, 2, day(1)),
        (BO, day(5)): (1, 1, day(6)),
    }


def test_first_days_events_support_any_horizon_length(spark, landing, store):
    offsets = [0, 63, 64, 64, 90, 91]
    for batch in (offsets, offsets[1::2]):
        landing.deliver(
            "app_events", [make_app_event(offset, "app start") for offset in batch]
        )
    signups_df = make_log_df(spark, "subscriptions", [subscription(0, paid=(0, 400))])
    job = StreamJobs(store).first_days_events(
        landing.stream("app_events"), signups_df, 90
    )
    within_horizon = [offset for offset in offsets + offsets[1::2] if offset <= 90]
    expected = (len(within_horizon), len(within_horizon), 0, len(set(within_horizon)))
    assert await_table_rows(job, "user_id", "signup_date") == {(ANA, day(0)): expected}


def test_missing_column_is_reported_and_batch_is_not_committed(
    landing, store, tmp_path
):
    landing.deliver("playback", [play(0)])
    stream = landing.stream("playback")
    StreamJobs(store).streaks(stream).wait()
    landing.deliver(
        "playback", make_arrow_table("playback", [play(1)]).drop_columns("user_id")
    )
    with pytest.raises(StreamingQueryException, match="column user_id is missing"):
        StreamJobs(store).streaks(stream).wait()
    assert [
        commit.name for commit in tmp_path.glob("store/_checkpoints/*/commits/[0-9]")
    ] == ["0"]

    landing.deliver("app_events", make_arrow_table("app_events", []).drop_columns("dt"))
    with pytest.raises(SourceSchemaError, match="app_events: column dt is missing"):
        landing.stream("app_events")


def test_cli_accepts_renamed_columns_and_string_dates(landing, store):
    rows = make_arrow_table("playback", [play(0), play(1)]).rename_columns(
        {"user_id": "account"}
    )
    landing.deliver("playback", rows.set_column(1, "dt", rows["dt"].cast(pa.string())))
    options = (
        f"--landing {landing.root} --rename account=user_id --target {store.database}"
    )
    main(f"stream streaks {options}".split())
    assert store.table("streaks").read().collect() == [(ANA, 2, day(1), 2, 2)]


def test_state_reads_are_bounded_by_compaction_and_pushdown(
    spark, landing, store, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_OPEN_BATCHES", 2)
    for offset in (0, 1, 2, 3, 0):
        landing.deliver("playback", [play(offset)])
    job = StreamJobs(store).daily_engagement(landing.stream("playback"))
    actual = await_table_rows(job, "user_id", "dt")
    assert [actual[ANA, day(offset)][:3] for offset in range(4)] == [
        (2, 1, 1),
        *[(1, 1, 1)] * 3,
    ]
    for name in ("daily_engagement", "daily_engagement_values"):
        assert len(store.table(f"{name}_changes").partitions()) <= 2

    lookup_df = job.table.lookup(
        make_log_df(spark, "playback", [play(2)]).select("user_id", "dt")
    )
    assert get_physical_plan(lookup_df).count(f"EqualTo(dt,{day(2)})") == 2


def test_large_batches_merge_with_state_without_semi_or_anti_joins(
    landing, store, monkeypatch
):
    monkeypatch.setattr(jobs, "SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 1)
    landing.deliver("playback", [play(0), play(0, BO), play(1, playback_ms=None)])
    landing.deliver("playback", [play(0), play(0, hour=13, playback_ms=None)])
    landing.deliver("playback", [play(0, content_id="c2", playback_ms=None), play(1)])
    plans, original_upsert = [], KeyedTable.upsert

    def record_plan_and_upsert(table, changes, batch_id):
        plans.append(get_physical_plan(changes))
        original_upsert(table, changes, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", record_plan_and_upsert)
    job = StreamJobs(store).daily_engagement(landing.stream("playback"))
    assert await_table_rows(job, "user_id", "dt") == {
        (ANA, day(0)): (4, 2, 2, 2.0, 0.5),
        (ANA, day(1)): (2, 1, 1, 1.0, 0.5),
        (BO, day(0)): (1, 1, 1, 1.0, 0.5),
    }
    assert job.table.changed_in(1).count() == 1
    assert len(plans) == 6 and not any(
        "LeftSemi" in p or "LeftAnti" in p for p in plans
    )
