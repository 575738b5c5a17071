"""Test that failed inputs and failed writes never overwrite valid tables or reports."""

import json

import pytest
from pyspark.sql.functions import col

from playtally import cli, schemas
from playtally.jobs import daily, media, nightly, publishing, release
from playtally.jobs.restatement import VisitorEngagement
from playtally.plans.marts import visitor_daily
from playtally.sources import files
from playtally.sources.catalog import MEDIA_TABLE
from playtally.sources.keyed import KeyedTable
from playtally.sources.lake import Lake
from playtally.sources.tables import PartitionedTable
from tests.builders import (
    api_event,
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


@pytest.fixture
def pages(tmp_path):
    """Write input for five nightly runs: valid, failed, empty, unknown media and no pages."""
    page_rows = [
        make_page([api_event(), api_event("idle", progress=0.01), api_event(None)], 1),
        make_page([api_event()], 2, start_date=day(1), status=502),
        make_page([], 3, start_date=day(2)),
        make_page([api_event()], 4, "unknown", day(3)),
    ]
    return write_table(tmp_path, "event_pages", page_rows)


@pytest.fixture
def stocked(spark, lake):
    lake.raw_media.upsert(make_df(spark, [video()], schemas.RAW_MEDIA))
    media.curate_media(lake)
    return lake


@pytest.fixture
def misdirected(spark, stocked, tmp_path):
    return Lake(
        spark, stocked.root, stocked.catalog.database, raw=str(tmp_path / "mistyped")
    )


def test_only_published_runs_replace_live_report(stocked, pages):
    first_report = (day(0), 1, 2, 1)
    second_report = (day(3), 0, 0, 0)
    outcomes = ["published", "failed", "empty", "published", "failed"]
    expected = [
        (day(n), outcome, *(first_report if n < 3 else second_report))
        for n, outcome in enumerate(outcomes)
    ]
    assert_same_rows(release.release_nights(stocked, pages, day(0), day(4)), expected)
    assert_same_rows(
        release.release_nights(stocked, pages, day(0), day(1)), expected[:2]
    )
    assert stocked.events.partitions() == [day(0), day(3)]
    assert release.read_live_report(stocked).isEmpty()


def test_write_failure_is_isolated_to_one_nightly_run(stocked, pages, monkeypatch):
    original_replace = PartitionedTable.replace

    def fail_on_first_day(table, df):
        if not df.filter(col("event_date") == day(0)).isEmpty():
            raise OSError("no space left")
        original_replace(table, df)

    release.release_nights(stocked, pages, day(0), day(0))
    monkeypatch.setattr(PartitionedTable, "replace", fail_on_first_day)
    runs = (
        release.release_nights(stocked, pages, day(0), day(3))
        .orderBy("event_date")
        .collect()
    )
    assert [run.outcome for run in runs] == ["failed", "failed", "empty", "published"]
    assert runs[0][2:] == (day(0), 1, 2, 1)


def test_missing_media_source_fails_all_jobs_and_preserves_table(
    misdirected, pages, tmp_path
):
    documents_path = write_table(
        tmp_path, "media_documents", [make_document(1, {}, "m2")]
    )
    tracked_path = write_table(tmp_path, "tracked_media", [video("m2")])
    with pytest.raises(FileNotFoundError):
        media.curate_media(misdirected)
    with pytest.raises(FileNotFoundError):
        media.refresh_media(misdirected, documents_path, tracked_path)
    for records_path in (None, str(tmp_path / "absent.parquet")):
        runs_df = release.release_nights(
            misdirected, pages, day(0), day(0), records_path
        )
        assert_same_rows(runs_df, [(day(0), "failed", None, None, None, None)])
    assert misdirected.catalog.table(MEDIA_TABLE).count() == 1
    assert misdirected.events.partitions() == []


def test_empty_media_source_does_not_fail(spark, lake):
    lake.events.replace(make_df(spark, [event()]))
    lake.catalog.register_media()
    with pytest.raises(FileNotFoundError, match="No media table"):
        publishing.refresh_dashboard(lake)
    lake.raw_media.upsert(make_df(spark, [], schemas.RAW_MEDIA))
    media.curate_media(lake)
    assert lake.read_media().isEmpty()


def test_media_table_survives_failed_write_and_interrupted_swap(spark, stocked):
    records_df = make_df(spark, [video("m2"), video("m3")], schemas.RAW_MEDIA)
    with pytest.raises(Exception, match="broken row"):
        media.replace_media(
            stocked, records_df.repartition(2).filter("raise_error('broken row') > 0")
        )
    assert stocked.catalog.table(MEDIA_TABLE).count() == 1

    with stopping_at(files, "move", after=True):
        media.replace_media(stocked, records_df)
    files.recover_folder_swap(spark, stocked.media_path)
    assert stocked.read_media().count() == 2


def test_nightly_run_writes_no_report_when_all_fetches_fail(stocked, pages, tmp_path):
    input_paths = [
        write_table(tmp_path, table, [])
        for table in ("media_documents", "tracked_media")
    ]
    with pytest.raises(daily.IncompleteDay):
        nightly.run_night(stocked, pages, *input_paths, day(1))
    assert not local_path(stocked.report_path("nights")).exists()


@pytest.mark.parametrize(
    "words",
    [
        ["load-day", "--day", day(1)],
        ["release", "--first-day", day(1), "--last-day", day(2)],
        ["catch-up", "--first-day", day(1)],
    ],
)
def test_commands_exit_with_status_1_after_a_failed_day(
    spark, stocked, pages, monkeypatch, words
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    monkeypatch.setattr(cli, "release_scratch", lambda: None)
    common_args = [
        "--pages",
        pages,
        "--lake",
        stocked.root,
        "--database",
        stocked.catalog.database,
    ]
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*map(str, words), *common_args])
    assert exc_info.value.code == 1
    if words[0] != "load-day":
        cli.main([*map(str, words), *common_args, "--allow-failures"])


def test_incremental_refresh_parses_only_new_documents(
    spark, lake, tmp_path, monkeypatch
):
    documents_path = tmp_path / "documents"
    tracked_path = write_table(tmp_path, "tracked_media", [video(), video("m2")])
    parsed_file_counts = []
    original_fn = media.latest_answers

    def record_file_count(df, *args):
        parsed_file_counts.append(len(df.inputFiles()))
        return original_fn(df, *args)

    def write_document(day_offset, name, body):
        write_text(
            documents_path / f"fetch_date={day(day_offset)}/media_id={name}.json", body
        )

    monkeypatch.setattr(media, "latest_answers", record_file_count)
    write_document(0, "m1/1", json.dumps({"name": "First"}))
    write_document(0, "m2/1", json.dumps({"name": "Old"}))
    # The next two document bodies are intentionally malformed.
    write_document(0, "m1/2", "{")
    media.refresh_media(lake, str(documents_path), tracked_path)
    write_document(1, "m1/1", "[]")
    write_document(1, "m2/1", json.dumps({"name": "New"}))
    for _ in range(2):
        decisions_df = media.refresh_media(lake, str(documents_path), tracked_path)
        assert_same_rows(
            decisions_df.select("media_id", "failed_fetches"), [("m1", 2), ("m2", 0)]
        )
        assert decisions_df.filter("decision = 'skip'").isEmpty()
    assert parsed_file_counts == [3, 2]
    assert_same_rows(lake.raw_media.read().select("name"), [("First",), ("New",)])


def test_interrupted_restatement_completes_exactly_once_before_next(spark, lake):
    def make_media_df(duration):
        return make_df(spark, [video(duration=duration), video("m2")], schemas.MEDIA)

    events_df = make_df(
        spark, [event(), event("m2"), event(visitor="idle", progress=0)]
    )
    engagement = VisitorEngagement(lake)
    engagement.build(events_df, make_media_df(100.0))
    with stopping_at(KeyedTable, "merge", after=True):
        engagement.restate(events_df, make_media_df(200.0))
    assert engagement.corrections().isEmpty()

    for _ in range(2):
        engagement.restate(events_df, make_media_df(60.0))
    watch_times_df = engagement.corrections().select(
        "watch_time_before", "watch_time_after"
    )
    assert_same_rows(watch_times_df, [(50.0, 100.0), (100.0, 30.0)])
    assert_same_rows(engagement.read(), visitor_daily(events_df, make_media_df(60.0)))
