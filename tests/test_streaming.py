"""Streaming output matches the reference SQL regardless of order, batching, crashes and replays."""

import random
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from playtally.ingest.events import EVENT_KEY
from playtally.sources.catalog import EVENTS_TABLE
from playtally.sources.landing import read_raw_lines
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable
from playtally.sqltext import duckdb_sql
from playtally.streaming import engagement, ingestion, media, visitors
from playtally.streaming.runner import await_queries
from tests.builders import (
    at,
    data_files,
    day,
    make_document,
    event,
    local_path,
    make_raw_line,
    count_parquet_rows,
    video,
    write_table,
    write_text,
)
from tests.comparing import assert_same_rows, connect
from tests.failing import stopping_at


class StreamCase(NamedTuple):
    source: str
    start: Callable
    read: Callable
    fixed_tables: tuple[str, ...] = ()


STREAM_CASES = {
    "stream_page_landing": StreamCase(
        "event_pages", ingestion.start_page_landing, ingestion.read_landed_events
    ),
    # Which duplicate is kept depends on arrival order, so only keys are compared.
    "stream_event_curation": StreamCase(
        "raw_event_lines",
        ingestion.start_event_curation,
        lambda lake: lake.catalog.table(EVENTS_TABLE).select(*EVENT_KEY, "event_date"),
    ),
    "stream_media_upsert": StreamCase(
        "media_documents",
        media.start_media_upsert,
        lambda lake: media.live_media(lake).read(),
        ("tracked_media",),
    ),
    "stream_media_engagement_daily": StreamCase(
        "player_events",
        engagement.start_daily_engagement,
        lambda lake: engagement.open_live_engagement(lake).read(),
    ),
    "stream_channel_activity_windows": StreamCase(
        "player_events",
        engagement.start_channel_windows,
        engagement.read_channel_windows,
        ("media_records",),
    ),
    "stream_load_to_play": StreamCase(
        "player_events",
        engagement.start_load_to_play,
        lambda lake: engagement.idle_loads(lake).read().drop("day"),
    ),
    "stream_visitor_latest_info": StreamCase(
        "player_events",
        visitors.start_visitor_info,
        lambda lake: visitors.live_visitors(lake).read().drop("event_key"),
    ),
    "stream_visitor_sessions": StreamCase(
        "player_events", visitors.start_sessions, visitors.read_sessions
    ),
}


def delete_last_commit(lake) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after a batch is written."""
    for commits_dir in local_path(lake.state_path("streams")).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_unordered_batches_match_sql_after_crash_and_replay(
    spark, lake, awkward, tmp_path, name
):
    case = STREAM_CASES[name]
    rows = pq.read_table(awkward / f"{case.source}.parquet").to_pylist()
    random.Random(11).shuffle(rows)

    def run_stream():
        static_dfs = map(Snapshot(spark, str(awkward)).read, case.fixed_tables)
        queries = case.start(
            lake, Snapshot(spark, str(tmp_path)).stream(case.source), *static_dfs
        )
        await_queries(*(queries if isinstance(queries, tuple) else [queries]))

    write_table(tmp_path, case.source, rows[0::3], "first")
    run_stream()
    delete_last_commit(lake)
    write_table(tmp_path, case.source, rows[1::3], "second")
    run_stream()
    write_table(tmp_path, case.source, rows[2::3], "third")
    if name != "stream_page_landing":
        with stopping_at(PartitionedTable, "_write", after=True):
            run_stream()
    run_stream()

    actual_df = case.read(lake)
    expected = connect(awkward).sql(duckdb_sql(name)).select(*actual_df.columns)
    assert_same_rows(actual_df, expected.fetchall())


def test_stream_writes_one_file_per_small_partition(spark, lake, awkward):
    snapshot = Snapshot(spark, str(awkward))
    await_queries(
        engagement.start_channel_windows(
            lake, snapshot.stream("player_events"), snapshot.media
        )
    )
    output_files = data_files(lake.derived_path("channel_windows"))
    assert len(output_files) == len({path.parent for path in output_files}) > 1


@pytest.mark.parametrize("name", list(STREAM_CASES)[2:])
def test_small_batch_writes_few_rows_without_rewriting_files(
    spark, lake, tmp_path, name
):
    case = STREAM_CASES[name]
    snapshot = Snapshot(spark, str(tmp_path))
    for table in case.fixed_tables:
        write_table(
            tmp_path, table, [video(f"m{n}", channel=f"c{n}") for n in range(3000)]
        )

    def process_batch(row_count, minute):
        if case.source == "media_documents":
            rows = [
                make_document(3000 * minute + n, {}, f"m{n}") for n in range(row_count)
            ]
        else:
            event_ts = at(hours=12, minutes=minute)
            rows = [
                event(f"m{n}", f"v{n}", progress=minute, when=event_ts)
                for n in range(row_count)
            ]
        write_table(tmp_path, case.source, rows, str(minute))
        static_dfs = map(snapshot.read, case.fixed_tables)
        await_queries(case.start(lake, snapshot.stream(case.source), *static_dfs))
        return data_files(lake.derived_path(""))

    files_before = process_batch(3000, minute=0)
    files_after = process_batch(10, minute=1)
    assert (
        files_before <= files_after
        and 10 <= count_parquet_rows(files_after - files_before) <= 40
    )


def test_late_event_extends_multi_day_session(spark, lake, tmp_path):
    session_events = [
        event(progress=0, when=at(minutes=30 * step)) for step in range(48 * 5)
    ]
    for part, events in enumerate(
        [session_events[-10:], session_events[:-10], [event(when=at(minutes=-30))]]
    ):
        write_table(tmp_path, "player_events", events, str(part))
        stream_df = Snapshot(spark, str(tmp_path)).stream("player_events")
        await_queries(visitors.start_sessions(lake, stream_df))
    expected_session = ("v1", at(minutes=-30), at(days=5, minutes=-30), 241, True)
    assert_same_rows(visitors.read_sessions(lake), [expected_session])


def test_late_event_merges_sessions_across_midnight(spark, lake, tmp_path):
    def process_batch(part, *events):
        write_table(tmp_path, "player_events", events, part)
        stream_df = Snapshot(spark, str(tmp_path)).stream("player_events")
        await_queries(visitors.start_sessions(lake, stream_df))
        return visitors.read_sessions(lake).drop("visitor_id")

    old_ts = at(days=-9)
    start_ts = at(minutes=-30)
    end_ts = at(minutes=30)
    on_time_events = [
        event(progress=0, when=event_ts) for event_ts in (old_ts, start_ts, end_ts)
    ]
    assert process_batch("timely", *on_time_events).count() == 3
    old_partition = f"{lake.derived_path('live_sessions')}/end_day={day(-9)}"
    old_files = data_files(old_partition)
    merged_df = process_batch("late", event(when=at()))
    assert_same_rows(
        merged_df, [(old_ts, old_ts, 1, False), (start_ts, end_ts, 3, True)]
    )
    assert old_files and data_files(old_partition) == old_files


def test_pending_load_updates_to_earliest_next_day_play(spark, lake, tmp_path):
    batches = [
        (event(progress=None, when=at(minutes=-10)), None),
        (event(when=at(minutes=-10)), None),
        (event(when=at(minutes=50)), at(minutes=50)),
        (event(when=at(minutes=5)), at(minutes=5)),
    ]
    for part, (row, played_at) in enumerate(batches):
        write_table(tmp_path, "player_events", [row], str(part))
        stream_df = Snapshot(spark, str(tmp_path)).stream("player_events")
        await_queries(engagement.start_load_to_play(lake, stream_df))
        assert_same_rows(
            engagement.idle_loads(lake).read().select("played_at"), [(played_at,)]
        )


def test_running_stream_curates_new_raw_files(spark, lake):
    write_text(f"{lake.raw_events.folder(day(0))}/a.json", make_raw_line())
    lines_df = read_raw_lines(spark, lake.raw_events.path, stream=True)
    query = ingestion.start_event_curation(
        lake, lines_df, every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        assert lake.catalog.table(EVENTS_TABLE).count() == 1
        # The truncated line is synthetic. The file appears atomically, like a real landed file.
        staging_file = local_path(lake.raw_events.folder(day(20))) / ".draft"
        write_text(
            staging_file, "\n".join([make_raw_line(), make_raw_line(key=None), "{cut"])
        )
        staging_file.rename(staging_file.with_name("b.json"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.catalog.table(EVENTS_TABLE).count() == 2
    quarantined_df = spark.read.parquet(lake.quarantine_path("stream_lines"))
    assert_same_rows(quarantined_df.select("folder_date", "line"), [(day(20), "{cut")])
