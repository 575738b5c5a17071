"""Tests for media, catalog, summary and publishing jobs: reruns, crash recovery and write scope."""

import pytest

from playtally import schemas
from playtally.jobs import media, nightly, publishing, summaries, warehouse
from playtally.plans import marts
from playtally.sources.catalog import MEDIA_TABLE
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable
from tests.builders import (
    api_event,
    at,
    data_files,
    day,
    make_document,
    event,
    make_df,
    local_path,
    make_page,
    video,
    write_table,
    write_text,
)
from tests.comparing import assert_same_rows
from tests.failing import stopping_at

NOON = "2024-03-04T12:00:00Z"


@pytest.fixture
def media_inputs(spark, lake, tmp_path):
    updated_at_by_id = {
        "newer": "2024-03-04T12:00:01",
        "tied": "2024-03-04T13:00:00+01:00",
        "older": "2024-03-04T12:30:00+01:00",
        "unreadable": "soon",
        "new": NOON,
        "untracked": "2025-01-01T00:00:00Z",
    }
    documents = [
        make_document(
            fetch_id, {"name": "Fresh", "updated": updated_at, "duration": 60}, media_id
        )
        for fetch_id, (media_id, updated_at) in enumerate(updated_at_by_id.items())
    ]
    documents += [
        make_document(50, {"error": "gone"}, "failing", 404),
        make_document(51, "{", "newer"),
    ]
    media_ids = {*updated_at_by_id, "failing"}
    existing_rows = [
        video(media_id, updated_at=NOON) for media_id in media_ids - {"new"}
    ]
    tracked_rows = [{"media_id": media_id} for media_id in media_ids - {"untracked"}]
    lake.raw_media.upsert(make_df(spark, existing_rows, schemas.RAW_MEDIA))
    return (
        write_table(tmp_path, "media_documents", documents),
        write_table(tmp_path, "tracked_media", tracked_rows),
    )


def test_refresh_media_upserts_by_update_timestamp(lake, media_inputs):
    decisions_df = media.refresh_media(lake, *media_inputs).select(
        "media_id", "decision"
    )
    assert dict(decisions_df.collect()) == {
        "newer": "replace",
        "tied": "keep",
        "older": "keep",
        "unreadable": "replace_uncompared",
        "new": "insert",
        "failing": "skip",
    }
    records = lake.raw_media.read().collect()
    refreshed_ids = {row.media_id for row in records if row.name == "Fresh"}
    assert refreshed_ids == {"newer", "unreadable", "new"}
    assert len(records) == 7

    media.refresh_media(lake, *media_inputs)
    assert_same_rows(lake.raw_media.read(), records)


def test_curate_media_overwrites_existing_table(spark, lake):
    make_df(spark, [video("gone")], schemas.MEDIA).write.parquet(lake.media_path)
    lake.catalog.register_media()
    assert lake.catalog.table(MEDIA_TABLE).count() == 1
    record = video("007", created_at=NOON, updated_at="")
    lake.raw_media.upsert(make_df(spark, [record], schemas.RAW_MEDIA))
    media.curate_media(lake)
    curated_df = lake.catalog.table(MEDIA_TABLE).select(
        "media_id", "created_at", "updated_at"
    )
    assert_same_rows(curated_df, [("007", at(hours=12), None)])


def test_failed_nightly_run_writes_no_report_and_can_be_retried(
    lake, media_inputs, tmp_path
):
    pages = [
        make_page([api_event()], 1, media_id)
        for media_id in ("newer", "tied", "unknown")
    ]
    inputs = (write_table(tmp_path, "event_pages", pages), *media_inputs, day(0))
    with stopping_at(PartitionedTable, "append"):
        nightly.run_night(lake, *inputs)
    assert not local_path(lake.report_path("nights")).exists()
    assert_same_rows(
        nightly.run_night(lake, *inputs),
        [("newer", "Unknown", 60.0, 1, 1, 1), ("tied", "Web", 100.0, 1, 1, 1)],
    )


def test_catalog_views_match_marts_after_repeated_setup(spark, lake, awkward):
    warehouse.restore_snapshot(lake, str(awkward))
    warehouse.set_up_catalog(lake)
    snapshot = Snapshot(spark, str(awkward))
    expected = {
        marts.MEDIA_DAILY_VIEW: marts.media_daily(snapshot.events),
        marts.VISITOR_DAILY_VIEW: marts.visitor_daily(snapshot.events, snapshot.media),
        marts.VISITOR_INFO_VIEW: marts.visitor_info(snapshot.events),
    }
    for view, expected_df in expected.items():
        assert_same_rows(lake.catalog.table(view), expected_df)


def test_two_lakes_cannot_share_a_schema(spark, lake, tmp_path):
    first_lake = Lake(spark, str(tmp_path / "it's a lake"), lake.catalog.database)
    first_lake.events.replace(make_df(spark, [event()]))
    warehouse.set_up_catalog(first_lake)
    assert_same_rows(warehouse.repair_partitions(first_lake), [(day(0), "kept", 1)])
    with pytest.raises(ValueError, match="exists, but not at"):
        warehouse.set_up_catalog(lake)


def test_repair_partitions_is_idempotent_and_preserves_files(spark, lake):
    lake.events.replace(
        make_df(spark, [event(when=at(days=offset)) for offset in (0, 0, 1, 2)])
    )
    lake.catalog.add_partitions(
        {day(offset): lake.events.folder(day(0)) for offset in (0, 1, 3)}
    )
    original_files = data_files(lake.events.path)
    assert_same_rows(
        warehouse.repair_partitions(lake),
        [
            (day(0), "kept", 2),
            (day(1), "relocated", 1),
            (day(2), "added", 1),
            (day(3), "dropped", 0),
        ],
    )
    assert [row.action for row in warehouse.repair_partitions(lake).collect()] == [
        "kept"
    ] * 3
    assert data_files(lake.events.path) == original_files


def test_summary_accumulates_batches_and_preserves_other_partitions(spark, lake):
    base = [event(progress=0), event(when=at(days=1))]
    first_batch = [event(), event(visitor="v2", progress=None)]
    second_batch = [event(visitor="v3"), event("m2")]
    summary = summaries.EngagementSummary(lake)
    summary.rebuild(make_df(spark, base))
    unaffected_partition = f"{lake.derived_path('media_daily')}/event_date={day(1)}"
    original_files = data_files(unaffected_partition)

    for batch in (first_batch, second_batch, second_batch):
        summary.add(make_df(spark, batch), make_df(spark, base))
    assert_same_rows(
        summary.read(),
        marts.media_daily(make_df(spark, base + first_batch + second_batch)),
    )
    assert original_files and data_files(unaffected_partition) == original_files


def test_upsert_visitors_updates_only_for_strictly_later_events(spark, lake):
    summaries.upsert_visitors(
        lake, make_df(spark, [event(visitor="tied"), event(visitor="moved")])
    )
    timestamps = {
        "tied": at(hours=12),
        "moved": at(hours=13),
        "new": at(),
        "undated": None,
    }
    events = [
        event("m1", visitor, "a", 0, ts, country=None)
        for visitor, ts in timestamps.items()
    ]
    incoming_df = make_df(spark, events)
    changes_df = summaries.upsert_visitors(lake, incoming_df).select(
        "visitor_id", "action"
    )
    assert_same_rows(changes_df, [("moved", "updated"), ("new", "inserted")])

    table = summaries.open_visitor_table(lake)
    original_files = data_files(table.path)
    assert summaries.upsert_visitors(lake, incoming_df).isEmpty()
    assert data_files(table.path) == original_files
    countries_df = table.read().select("visitor_id", "country")
    assert_same_rows(countries_df, [("tied", "DE"), ("moved", None), ("new", None)])


def test_refresh_reach_updates_incrementally_by_day(spark, lake):
    make_df(spark, [video()], schemas.MEDIA).write.parquet(lake.media_path)
    for offset in range(2):
        events = [
            event(visitor=visitor, when=at(days=offset))
            for visitor in ("loyal", f"v{offset}")
        ]
        lake.events.replace(make_df(spark, events))
        reach_df = summaries.refresh_reach(lake, day(offset))
    assert reach_df.filter("grain = 'week'").collect() == [
        ("Web", "week", day(0), 2, 3)
    ]


def test_failed_refresh_preserves_previous_dashboard(spark, tmp_path):
    output_dir = str(tmp_path)
    media_df = make_df(spark, [video()], schemas.MEDIA)

    def read_metrics():
        return [
            df.first()[-1]
            for df in publishing.read_dashboard(spark, output_dir).values()
        ]

    publishing.publish_dashboard(make_df(spark, [event()]), media_df, output_dir)
    new_events = [
        event(),
        event(visitor="v2", country="FR"),
        event(visitor="v3", progress=0),
    ]
    with stopping_at(
        publishing, "save", lambda _, path: path.endswith("top_countries")
    ):
        publishing.publish_dashboard(make_df(spark, new_events), media_df, output_dir)
    assert read_metrics() == [1, 100, 100]
    publishing.publish_dashboard(make_df(spark, new_events), media_df, output_dir)
    assert read_metrics() == [2, 67, 50]


def test_export_overwrites_previous_output_and_preserves_other_files(spark, tmp_path):
    write_text(tmp_path / "notes.txt", "keep")
    events_df = make_df(
        spark, [event(f"m{offset}", when=at(days=offset)) for offset in range(4)]
    )
    for tracked_ids, expected_ids in (
        (["m0", "m1", "m2", "m3"], ["m1", "m2"]),
        (["m2"], ["m2"]),
    ):
        tracked_df = make_df(spark, map(video, tracked_ids), schemas.TRACKED_MEDIA)
        export_df = publishing.write_export(
            events_df, tracked_df, day(1), day(2), str(tmp_path)
        )
        assert sorted(row.media_id for row in export_df.collect()) == expected_ids
    assert (tmp_path / "notes.txt").exists()
