"""Tests for event job idempotency, failure recovery and write scope. Malformed input is synthetic."""

import json

import pytest

from playtally.jobs import daily, history, maintenance
from playtally.jobs.consolidation import consolidate_events
from playtally.plans.marts import MEDIA_DAILY_VIEW
from playtally.sources.catalog import EVENTS_TABLE, Catalog
from playtally.sources.landing import read_event_pages, read_raw_lines
from playtally.sources.tables import PartitionedTable
from playtally.streaming.ingestion import start_event_curation, start_page_landing
from playtally.streaming.runner import await_queries
from tests.builders import (
    api_event,
    at,
    data_files,
    day,
    event,
    make_df,
    make_page,
    make_raw_line,
    write_table,
    write_text,
)
from tests.comparing import assert_same_rows
from tests.failing import stopping_at


def visible_rows(lake) -> dict:
    return dict(
        lake.catalog.table(EVENTS_TABLE).groupBy("event_date").count().collect()
    )


def land_lines(lake, partition_date, *lines: str) -> None:
    write_text(
        f"{lake.raw_events.folder(partition_date)}/events.json", "\n".join(lines)
    )


@pytest.fixture
def bulk_pages(tmp_path):
    next_utc_day_event = api_event("v2", time="2024-03-04T23:30:00-05:00")
    pages = [
        make_page(
            [api_event(), api_event(), next_utc_day_event, api_event(time="soon")],
            1,
            start_date=None,
        ),
        make_page([api_event("lost")], 2, start_date=None),
        make_page('{"error": "busy"}', 2, start_date=None, number=2),
        make_page([api_event("daily")], 3),
    ]
    return write_table(tmp_path, "event_pages", pages)


@pytest.fixture
def daily_pages(tmp_path):
    pages = [
        make_page(
            [api_event(progress=0), api_event(key="k2"), api_event("v2", time=None)], 1
        ),
        make_page([api_event()], 2, start_date=day(1)),
        make_page([api_event("lost")], 3, start_date=day(1), status=502),
        make_page([], 4, start_date=day(2)),
        make_page(None, 5, start_date=day(3), status=None),
    ]
    return write_table(tmp_path, "event_pages", pages)


def test_bulk_load_reports_failures_quarantines_and_is_idempotent(
    spark, lake, bulk_pages
):
    land_lines(lake, day(9), make_raw_line())
    for _ in range(2):
        assert_same_rows(history.load_history(lake, bulk_pages), [(day(0), 3)])
    partition_counts = lake.raw_events.read().groupBy("event_date").count()
    assert_same_rows(partition_counts, [(day(0), 3), (day(9), 1)])
    assert all(
        "event_date" not in path.read_text()
        for path in data_files(lake.raw_events.path)
    )
    assert spark.read.parquet(lake.report_path("bulk_failed_runs")).first().run_id == 2
    assert (
        spark.read.parquet(lake.quarantine_path("bulk_events")).first().event_timestamp
        == "soon"
    )


def test_backfill_overwrites_table_and_catalog_partitions(spark, lake):
    lake.events.replace(make_df(spark, [event(when=at(days=5))]))
    lake.catalog.register_all_days()
    land_lines(lake, day(0), make_raw_line(progress=0), "{cut")
    land_lines(
        lake, day(3), make_raw_line(progress=1, time="2024-03-04T13:00:00+01:00")
    )

    history.backfill_events(lake)
    assert lake.catalog.registered_days() == [day(0)]
    assert [
        row.watched_percent for row in lake.catalog.table(EVENTS_TABLE).collect()
    ] == [1]
    assert (
        spark.read.parquet(lake.quarantine_path("backfill_lines")).first().line
        == "{cut"
    )


def test_backfill_from_missing_raw_zone_fails_and_preserves_table(spark, lake):
    lake.events.replace(make_df(spark, [event()]))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        history.backfill_events(lake)
    assert lake.events.read().count() == 1


def test_bootstrap_resumes_from_failed_stage(spark, lake, bulk_pages):
    with stopping_at(PartitionedTable, "replace"):
        history.bootstrap(lake, bulk_pages)
    assert not spark.catalog.databaseExists(lake.catalog.database)
    raw_files = data_files(lake.raw_events.path)

    engagement = history.bootstrap(lake, bulk_pages)
    assert_same_rows(engagement, [(day(0), "m1", 1, 1, 1), (day(1), "m1", 1, 1, 1)])
    assert data_files(lake.raw_events.path) == raw_files
    assert lake.catalog.table(MEDIA_DAILY_VIEW).count() == 2


def test_daily_load_overwrites_partition_only_when_input_has_events(
    spark, lake, daily_pages
):
    old_events = [event("old", when=at(days=day_offset)) for day_offset in range(4)]
    lake.events.replace(make_df(spark, old_events * 3))
    lake.catalog.register_all_days()
    for day_offset in (0, 0, 2):
        daily.load_day(lake, daily_pages, day(day_offset))
    for day_offset in (3, 8):
        with pytest.raises(daily.IncompleteDay):
            daily.load_day(lake, daily_pages, day(day_offset))
    assert visible_rows(lake) == {day(0): 2, day(1): 3, day(2): 3, day(3): 3}
    assert lake.raw_events.partitions() == [day(0)]
    assert lake.raw_events.read().count() == 3


def test_strict_load_writes_partial_data_before_raising(lake, daily_pages):
    daily.load_day(lake, daily_pages, day(0), strict=True)
    for day_offset in (1, 8):
        with pytest.raises(daily.IncompleteDay):
            daily.load_day(lake, daily_pages, day(day_offset), strict=True)
    assert visible_rows(lake) == {day(0): 2, day(1): 1}


def test_daily_load_defaults_to_yesterday(lake, tmp_path):
    yesterday = daily.yesterday()
    pages = [
        make_page([api_event()], 1, start_date=yesterday),
        make_page([api_event()], 2),
    ]
    daily.load_day(lake, write_table(tmp_path, "event_pages", pages))
    assert visible_rows(lake) == {yesterday: 1}


def test_interrupted_load_registers_no_partitions_and_recovers_from_raw(
    lake, daily_pages
):
    lake.catalog.declare_events()
    with stopping_at(
        PartitionedTable, "replace_partitions", lambda table, _: table is lake.events
    ):
        daily.load_day(lake, daily_pages, day(0))
    assert lake.catalog.registered_days() == []

    daily.recurate_day(lake, day(0))
    daily.recurate_day(lake, day(7))
    assert lake.catalog.registered_days() == [day(0)]
    assert visible_rows(lake) == {day(0): 2}


def test_catch_up_loads_only_incomplete_days(lake, daily_pages, tmp_path):
    with stopping_at(Catalog, "register_days", lambda _, days: days == [day(1)]):
        daily.catch_up(lake, daily_pages, days_per_step=1)
    completed_files = data_files(lake.events.folder(day(0)))

    completed = [
        (day(0), "loaded", 0, 3, 2),
        (day(1), "loaded", 1, 1, 1),
        (day(2), "empty", 0, 0, 0),
    ]
    assert_same_rows(
        daily.catch_up(lake, daily_pages), [*completed, (day(3), "failed", 1, 0, 0)]
    )
    assert (
        lake.catalog.registered_days()
        == lake.raw_events.partitions()
        == [day(0), day(1)]
    )

    write_table(
        tmp_path,
        "event_pages",
        [make_page([api_event()], 6, start_date=day(3))],
        "retry",
    )
    assert_same_rows(
        daily.catch_up(lake, daily_pages), [*completed, (day(3), "loaded", 1, 1, 1)]
    )
    assert data_files(lake.events.folder(day(0))) == completed_files


def test_late_merge_is_append_only_and_recovers_from_interruption(spark, lake):
    lake.events.replace(make_df(spark, [event(key=None, event_date=day(6))] * 2))
    lake.catalog.register_all_days()
    original_files = data_files(lake.events.path)
    land_lines(
        lake,
        day(9),
        make_raw_line(key=None),
        make_raw_line(key="new"),
        make_raw_line(key="new"),
        "{cut",
    )

    with stopping_at(PartitionedTable, "append", after=True):
        maintenance.merge_late_events(lake)
    assert_same_rows(
        maintenance.merge_late_events(lake), [(day(0), 1, 0, 1), (day(6), 2, 0, 2)]
    )
    assert visible_rows(lake) == {day(0): 1, day(6): 2}
    assert data_files(lake.events.folder(day(6))) == original_files


def test_compaction_preserves_plays_and_recovers_from_interruption(spark, lake):
    for progress in (None, 0.7, 0):
        duplicates = [
            event(progress=progress, event_date=day(day_offset))
            for day_offset in range(3)
        ]
        lake.events.append(make_df(spark, duplicates))

    with stopping_at(PartitionedTable, "_publish"):
        maintenance.compact_events(lake, last_day=day(0))
    assert lake.events.read().count() == 9
    report = maintenance.compact_events(lake, last_day=day(1))
    assert_same_rows(report, [(day(0), 1, 1, 1), (day(1), 3, 1, 1)])
    assert [
        len(data_files(lake.events.folder(day(day_offset)))) for day_offset in range(3)
    ] == [1, 1, 3]
    assert visible_rows(lake) == {day(0): 1, day(1): 1}


def test_quarantine_records_first_rejection_reason_and_reconciles_counts(spark, lake):
    reasons = {
        " \t": "blank",
        "[]": "malformed",
        make_raw_line() + '],"x":[1': "malformed",
        make_raw_line(None, time=None): "no_media_id",
        make_raw_line(time=None): "no_timestamp",
        make_raw_line(time=""): "bad_timestamp",
    }
    land_lines(lake, day(0), *reasons, make_raw_line())
    assert_same_rows(
        maintenance.quarantine_lines(lake).select("line", "reason"), reasons.items()
    )
    assert_same_rows(
        spark.read.parquet(lake.report_path("raw_line_balance")), [(day(0), 7, 1, 6)]
    )


def test_backfill_write_failure_preserves_existing_table(spark, lake, monkeypatch):
    lake.events.replace(make_df(spark, [event(when=at(days=5))]))
    lake.catalog.register_all_days()
    land_lines(lake, day(0), make_raw_line())
    monkeypatch.setattr(
        history, "deduplicate", lambda df: df.filter("raise_error(media_id) > 0")
    )
    with pytest.raises(Exception, match="m1"):
        history.backfill_events(lake)
    assert visible_rows(lake) == {day(5): 1}


@pytest.mark.parametrize(
    "first_job", [history.backfill_events, maintenance.merge_late_events]
)
def test_timestamps_outside_years_1_to_9999_are_stored_once_and_queryable(
    lake, first_job
):
    times = [
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-05:00",
        "2024-03-04T12:00:00Z",
    ]
    land_lines(lake, day(0), *(make_raw_line(time=time) for time in times))
    for job in (first_job, maintenance.merge_late_events, maintenance.compact_events):
        job(lake)
        assert lake.catalog.registered_days() == ["0000-12-31", day(0), "+10000-01-01"]
        assert (
            lake.catalog.table(EVENTS_TABLE).count() == lake.read_events().count() == 3
        )


def test_batch_and_streaming_writers_do_not_lose_or_duplicate_events(
    spark, lake, tmp_path
):
    batch_dir = tmp_path / "nightly"
    stream_dir = tmp_path / "live"

    def write_page(folder, run_id, media_id, body):
        text = body if isinstance(body, str) else json.dumps(body)
        write_text(
            folder / f"start_date={day(1)}/run_id={run_id}/media_id={media_id}/1.json",
            text,
        )

    def get_visitor_ids():
        return sorted(
            row.visitor_id for row in lake.catalog.table(EVENTS_TABLE).collect()
        )

    previous_day_event = api_event("early", time="2024-03-04T23:50:00Z")
    write_page(batch_dir, 1, "m1", [previous_day_event])
    write_page(batch_dir, 2, "m2", "[{")
    daily.load_day(lake, str(batch_dir), day(1))
    daily.catch_up(lake, str(batch_dir))
    write_page(
        batch_dir, 3, "m2", [api_event("refetched", time="2024-03-04T23:55:00Z")]
    )
    assert_same_rows(
        daily.catch_up(lake, str(batch_dir)), [(day(1), "loaded", 1, 2, 2)]
    )

    write_page(stream_dir, 4, "m1", [previous_day_event, api_event("streamed")])
    await_queries(
        *start_page_landing(lake, read_event_pages(spark, str(stream_dir), stream=True))
    )
    landed_stream = read_raw_lines(spark, lake.landed_events_path, stream=True)
    await_queries(start_event_curation(lake, landed_stream))
    assert get_visitor_ids() == ["early", "refetched", "streamed"]
    for job in (maintenance.merge_late_events, history.backfill_events):
        job(lake)
        assert get_visitor_ids() == ["early", "refetched", "streamed"]
    assert lake.catalog.registered_days() == [day(0)]


def test_consolidation_is_rerunnable_and_preserves_quarantined_records(
    spark, lake, tmp_path
):
    lake.events.replace(
        make_df(spark, [event(progress=None, event_date=day(6)), event(when=None)])
    )
    lake.catalog.register_all_days()
    land_lines(lake, day(0), make_raw_line(progress=0), "{cut")
    failed_run = [
        make_page([api_event("v2"), api_event(time="soon")]),
        make_page("[{", number=2),
    ]
    pages = write_table(tmp_path, "event_pages", failed_run)
    columns = [
        "visitor_id",
        "watched_percent",
        "country",
        "in_stored",
        "in_pages",
        "in_raw",
    ]
    assert_same_rows(
        consolidate_events(lake, pages).select(*columns),
        [("v1", 0.0, None, True, False, True), ("v2", 0.5, None, False, True, False)],
    )

    write_table(
        tmp_path,
        "event_pages",
        [make_page([api_event("v2"), api_event("v3")], 2)],
        "refetch",
    )
    consolidate_events(lake, pages)
    assert lake.catalog.registered_days() == [day(0)] and visible_rows(lake) == {
        day(0): 3
    }
    for name in ("pages", "lines", "page_events", "stored_events"):
        assert (
            spark.read.parquet(lake.quarantine_path(f"consolidation/{name}")).count()
            == 1
        )
