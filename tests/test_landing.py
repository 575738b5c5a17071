"""Test the landing zone readers. Malformed bodies and lines are synthetic test data."""

import json

import pytest

from playtally import schemas
from playtally.sources import landing
from tests.builders import (
    MONDAY,
    api_event,
    day,
    make_df,
    make_raw_line,
    video,
    write_text,
)
from tests.comparing import assert_same_rows


def test_page_request_metadata_is_parsed_from_file_path(spark, tmp_path):
    body = json.dumps([api_event()], indent=2)
    write_text(tmp_path / f"start_date={MONDAY}/run_id=5/media_id=007/2.json", body)
    write_text(tmp_path / "media_id=m1/1.json", "[{")
    write_text(tmp_path / "media_id=m1/notes.txt", "not a page")
    assert_same_rows(
        landing.read_event_pages(spark, str(tmp_path)).drop("fetched_at"),
        [(5, "007", MONDAY, 2, 200, body), (0, "m1", None, 1, 200, "[{")],
    )


def test_document_files_get_distinct_ids(spark, tmp_path):
    for name in ("first", "second"):
        write_text(tmp_path / f"media_id=007/{name}.json", '{\n"id": 1\n}')
    rows = landing.read_media_documents(spark, str(tmp_path)).collect()
    assert [row.media_id for row in rows] == ["007", "007"]
    assert rows[0].fetch_id != rows[1].fetch_id


def test_raw_lines_preserve_text_and_partition_date(spark, tmp_path):
    write_text(
        tmp_path / f"event_date={day(0)}/events.json", f"{make_raw_line()}\n\n{{cut\n"
    )
    write_text(tmp_path / f"event_date={day(1)}/events.json", make_raw_line("m2"))
    first_day_rows = [(day(0), make_raw_line()), (day(0), ""), (day(0), "{cut")]

    def read_lines(days):
        return landing.read_raw_lines(spark, str(tmp_path), days).select(
            "folder_date", "line"
        )

    assert_same_rows(read_lines(None), [*first_day_rows, (day(1), make_raw_line("m2"))])
    assert_same_rows(read_lines([day(0), day(9)]), first_day_rows)
    assert len(read_lines([day(0)]).inputFiles()) == 1
    assert read_lines([day(9)]).isEmpty()


def test_tracked_media_is_deduplicated_by_media_id(spark, tmp_path):
    entries = [
        {"media_id": "007"},
        {"media_id": "007", "channel": "Web"},
        {"media_id": "m2"},
    ]
    write_text(tmp_path / "tracked.json", "\n".join(map(json.dumps, entries)))
    tracked_df = landing.read_tracked_media(spark, str(tmp_path / "tracked.json"))
    assert_same_rows(tracked_df, [("007", "Web"), ("m2", None)])


def test_media_store_reads_multiline_json_and_prefers_upserted_records(spark, lake):
    for media_id in ("007", "m2"):
        path = f"{lake.raw_media.path}/media_id={media_id}/{media_id}.json"
        write_text(path, json.dumps(video(media_id, name="Filed"), indent=2))
    lake.raw_media.upsert(make_df(spark, [video("m2"), video("m3")], schemas.RAW_MEDIA))
    assert_same_rows(
        lake.raw_media.read().select("media_id", "name"),
        [("007", "Filed"), ("m2", "Intro"), ("m3", "Intro")],
    )


def test_read_event_pages_lists_only_requested_partitions(spark, tmp_path):
    for folder in [*(f"start_date={day(offset)}" for offset in range(20)), "run_id=9"]:
        write_text(tmp_path / folder / "media_id=m1/1.json", "[]")
    assert landing.list_landed_days(spark, str(tmp_path)) == [
        day(offset) for offset in range(20)
    ]
    for start_date in (day(3), None):
        pages_df = landing.read_event_pages(spark, str(tmp_path), [start_date, day(99)])
        assert (
            len(pages_df.inputFiles()) == 1
            and pages_df.first().start_date == start_date
        )
    assert landing.read_event_pages(spark, str(tmp_path), [day(99)]).isEmpty()
    with pytest.raises(FileNotFoundError):
        landing.read_event_pages(spark, str(tmp_path / "mistyped"), [day(3)])
