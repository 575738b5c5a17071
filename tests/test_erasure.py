"""Tests for erasing lapsed visitors, using a small lake defined entirely in this module."""

import json

import pytest

from playtally import cli
from playtally.jobs.erasure import IncompleteErasure, erase_lapsed_visitors
from playtally.session import create_scratch_folder, reserve_scratch_schema
from playtally.sources.lake import Lake
from playtally.sources.landing import read_event_pages
from playtally.sources.tables import PartitionedTable
from playtally.streaming.ingestion import start_page_landing
from playtally.streaming.runner import await_queries
from tests.builders import (
    api_event,
    at,
    data_files,
    day,
    event,
    make_df,
    local_path,
    make_page,
    make_raw_line,
    write_table,
    write_text,
)
from tests.failing import stopping_at

CUTOFF = day(3)
CURATED = {
    0: ["gone", "gone", None],
    1: ["gone", "Back", "back", "back", "raw-only", None],
    2: ["back"],
    3: ["back", None],
}
# The malformed and truncated lines are synthetic test data.
RETAINED_MALFORMED_LINE = (
    '  {"visitor_id": "back", "watched_percent": "most", "more": [1]}\r'
)
RAW = {
    0: [make_raw_line(visitor="gone"), ""],
    1: [
        RETAINED_MALFORMED_LINE,
        RETAINED_MALFORMED_LINE,
        make_raw_line(visitor="gone"),
        '{"visitor_id": "back", "ip',
    ],
    4: [json.dumps({"visitor_id": "raw-only"}), '{"visitor_id": "Back"', ""],
}
EXPECTED_REPORT = [
    ("curated", day(0), 3, 0, 1),
    ("curated", day(1), 6, 3, 2),
    ("curated", day(2), 1, 1, 0),
    ("curated", day(3), 2, 2, 0),
    ("raw", day(0), 2, 0, 1),
    ("raw", day(1), 4, 2, 1),
    ("raw", day(4), 3, 3, 0),
]


@pytest.fixture
def sandbox(spark):
    return create_scratch_folder(spark, "lake")


@pytest.fixture
def lake(spark, sandbox) -> Lake:
    seeded_lake = Lake(spark, sandbox.path, reserve_scratch_schema(spark))
    events = [
        event(visitor=visitor, when=at(days=n))
        for n, visitors in CURATED.items()
        for visitor in visitors
    ]
    seeded_lake.events.append(make_df(spark, events))
    seeded_lake.catalog.register_all_days()
    for day_offset, lines in RAW.items():
        write_text(
            f"{seeded_lake.raw_events.folder(day(day_offset))}/part-0.json",
            "\n".join([*lines, ""]),
        )
    return seeded_lake


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def assert_erasure_applied(lake: Lake) -> None:
    remaining_df = lake.catalog.table("events").filter(f"event_date < '{day(2)}'")
    assert sorted(row.visitor_id for row in remaining_df.collect()) == [
        "back",
        "back",
        "raw-only",
    ]
    raw_bytes = b"".join(
        path.read_bytes() for path in data_files(lake.raw_events.folder(day(1)))
    )
    assert raw_bytes.decode() == f"{RETAINED_MALFORMED_LINE}\n" * 2


def test_erasure_removes_only_old_lapsed_or_anonymous_rows_and_is_idempotent(
    lake, sandbox
):
    unaffected_folders = [
        *map(lake.events.folder, (day(2), day(3))),
        lake.raw_events.folder(day(4)),
    ]
    original_files = list(map(data_files, unaffected_folders))
    assert (
        collect_sorted_rows(erase_lapsed_visitors(lake, CUTOFF, sandbox))
        == EXPECTED_REPORT
    )
    assert_erasure_applied(lake)
    assert list(map(data_files, unaffected_folders)) == original_files
    assert (
        lake.catalog.registered_days()
        == lake.events.partitions()
        == [day(1), day(2), day(3)]
    )
    assert lake.raw_events.partitions() == [day(1), day(4)]

    files_before_rerun = data_files(lake.events.path) | data_files(lake.raw_events.path)
    noop_report = [
        (zone, partition, after, after, 0)
        for zone, partition, _, after, _ in EXPECTED_REPORT
        if after
    ]
    assert (
        collect_sorted_rows(erase_lapsed_visitors(lake, CUTOFF, sandbox)) == noop_report
    )
    assert (
        data_files(lake.events.path) | data_files(lake.raw_events.path)
        == files_before_rerun
    )


@pytest.mark.parametrize("file_format", ["parquet", "text"])
def test_restart_completes_interrupted_erasure(lake, sandbox, file_format):
    with stopping_at(
        PartitionedTable, "_publish", lambda table, _: table.file_format == file_format
    ):
        erase_lapsed_visitors(lake, CUTOFF, sandbox)
    report = erase_lapsed_visitors(lake, CUTOFF, sandbox).filter("rows_after > 0")
    expected = [
        (zone, partition, after)
        for zone, partition, _, after, _ in EXPECTED_REPORT
        if after
    ]
    assert collect_sorted_rows(report.select("zone", "day", "rows_after")) == expected
    assert_erasure_applied(lake)


def test_cli_reports_partitions_requiring_manual_deletion(spark, lake):
    args = ["erase-lapsed", "--lake", lake.root, "--database", lake.catalog.database]
    with pytest.raises(IncompleteErasure) as exc_info:
        cli.run(
            spark, cli.build_parser().parse_args([*args, "--unseen-since", str(CUTOFF)])
        )
    assert exc_info.value.folders == [
        lake.events.folder(day(0)),
        lake.raw_events.folder(day(0)),
    ]
    assert all(map(data_files, exc_info.value.folders))
    assert_erasure_applied(lake)
    report = spark.read.parquet(lake.report_path("erasure")).filter(f"day = '{day(0)}'")
    assert collect_sorted_rows(report.select("zone", "rows_after")) == [
        ("curated", 3),
        ("raw", 2),
    ]


def test_streamed_events_count_as_activity_and_are_reported_if_due_for_erasure(
    lake, sandbox, tmp_path
):
    api_events = [api_event("gone", time=f"{CUTOFF}T00:00:00Z"), api_event("stranger")]
    pages = write_table(tmp_path, "event_pages", [make_page(api_events)])
    await_queries(
        *start_page_landing(lake, read_event_pages(lake.spark, pages, stream=True))
    )
    with pytest.raises(IncompleteErasure) as exc_info:
        erase_lapsed_visitors(lake, CUTOFF, sandbox)
    assert exc_info.value.folders == [lake.landed_events_path]
    assert lake.read_events().filter("visitor_id = 'gone'").count() == 3


def test_nothing_is_erased_when_a_zone_is_missing(spark, lake, tmp_path):
    original_files = data_files(lake.events.path)
    with pytest.raises(FileNotFoundError, match="raw zone"):
        erase_lapsed_visitors(
            Lake(spark, lake.root, raw=str(tmp_path / "mistyped")), CUTOFF
        )
    assert data_files(lake.events.path) == original_files
    assert not local_path(lake.report_path("erasure")).exists()
