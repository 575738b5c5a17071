"""Boundary-condition tests for each query, using hand-written rows. Malformed input is synthetic."""

import json
from datetime import date

import pytest

from playtally.registry import discover_named_queries
from playtally.sources.snapshot import TABLES
from tests.builders import (
    api_event,
    at,
    day,
    make_document,
    event,
    make_page,
    make_raw_line,
    video,
    write_table,
)
from tests.comparing import assert_same_rows

QUERIES = discover_named_queries()
NOON, MARCH = at(hours=12), "2024-03"


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on a snapshot of the given tables and check its rows. Omitted tables are empty."""

    def assert_query_result(name, expected, player_events=(), options=(), **tables):
        for table in TABLES:
            write_table(
                tmp_path,
                table,
                {"player_events": player_events, **tables}.get(table, []),
            )
        assert_same_rows(QUERIES[name](spark, str(tmp_path), *options), expected)

    return assert_query_result


def event_on_day(day_offset, visitor="v1", media="m1", progress=0.5, **overrides):
    return event(
        media, visitor, progress=progress, when=at(days=day_offset), **overrides
    )


def lines(*texts):
    return [
        {
            "line_id": line_id,
            "folder_date": day(0),
            "landed_at": at(days=3),
            "line": text,
        }
        for line_id, text in enumerate(texts)
    ]


def test_rolling_windows_span_exactly_7_and_28_days(expect):
    rows = [(day(n), int(n == 0), int(n < 7), 1, float(n == 0)) for n in range(28)]
    events = [
        event_on_day(0),
        event_on_day(0),
        event_on_day(3, None),
        event_on_day(28, progress=0.01),
    ]
    expect("rolling_active_viewers", [*rows, (day(28), 0, 0, 0, None)], events)


def test_weekly_cohorts_start_on_monday(expect):
    events = [
        event_on_day(0),
        event_on_day(6, "sunday"),
        event_on_day(14, "sunday"),
        event_on_day(14, "late"),
        event_on_day(30, progress=0),
    ]
    first_cohort = [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 2, 0, 0.0),
        (day(0), 2, 2, 1, 0.5),
    ]
    expect("viewer_cohort_retention", [*first_cohort, (day(14), 0, 1, 1, 1.0)], events)


def test_viewer_is_new_in_every_channel_watched_on_first_day(expect):
    videos = [video(), video("m2", channel=None), video("m3", channel="TV")]
    events = [
        event_on_day(-1, media="unknown"),
        event_on_day(0),
        event_on_day(0, media="m2"),
    ]
    events += [event_on_day(1, media="m2"), event_on_day(1, media="m3")]
    rows = [(day(0), "Web", 1, 0, 0), (day(0), None, 1, 0, 0)]
    rows += [(day(1), None, 0, 0, 1), (day(1), "TV", 0, 1, 0)]
    expect("new_and_returning_viewers", rows, events, media_records=videos)


def test_play_with_null_key_adds_watch_time_but_not_play_count(expect):
    events = [
        event_on_day(0),
        event_on_day(0),
        event_on_day(2, media="m0"),
        event_on_day(2, key=None, progress=1.5),
    ]
    events += [event_on_day(1, "idle", progress=0.01), event_on_day(1, None)]
    rows = [("v1", day(0), day(2), 2, 2, 2, 200.0, "m0")]
    rows += [("idle", day(1), day(1), 1, 1, 0, 0.0, None)]
    expect("visitor_lifetime_profile", rows, events, media_records=[video()])


def test_shared_ip_forms_household_only_up_to_20_visitors(expect):
    home = [event_on_day(0, f"h{n:02}", ip_address="home") for n in range(20)]
    gateway = [event_on_day(0, f"g{n:02}", ip_address="gateway") for n in range(21)]
    events = [
        *home,
        *home,
        *gateway,
        *(event_on_day(0, visitor, ip_address="cafe") for visitor in ("h19", "z")),
    ]
    rows = [(visitor, "h00", 21) for visitor in [*(f"h{n:02}" for n in range(20)), "z"]]
    rows += [(f"g{n:02}", f"g{n:02}", 1) for n in range(21)]
    expect("visitor_household_clusters", rows, events)
    expect(
        "channel_household_reach", [("Web", 42, 22)], events, media_records=[video()]
    )


def test_retention_thresholds_are_inclusive(expect):
    events = [
        event_on_day(0, progress=0.1),
        event_on_day(1, progress=0.3),
        event_on_day(0, None, progress=1.2),
    ]
    events += [event_on_day(0, "idle", progress=0.01), event_on_day(0, key=None)]
    rows = [("m1", threshold, 2, 2, 1.0) for threshold in (10, 20, 30)]
    rows += [("m1", threshold, 2, 1, 0.5) for threshold in range(40, 101, 10)]
    expect("audience_retention_curve", rows, events)


def test_growth_is_null_after_empty_week(expect):
    rows = [
        ("m1", day(0), 1, None, 1),
        ("m1", day(7), 0, -1.0, 1),
        ("m1", day(14), 2, None, 2),
    ]
    expect(
        "media_weekly_trend",
        rows,
        [event_on_day(6), event_on_day(14), event_on_day(14, "v2")],
    )


def test_media_age_uses_utc_creation_date(expect):
    videos = [
        video(created_at="2024-03-03T23:00:00-05:00"),
        video("m2", created_at="soon"),
    ]
    events = [
        event_on_day(-1),
        event_on_day(0),
        event_on_day(6, progress=0),
        event_on_day(7),
        event_on_day(7, media="m2"),
    ]
    rows = [("Web", 0, 1, 2, 1), ("Web", 1, 1, 1, 1)]
    expect("plays_by_media_age", rows, events, media_records=videos)


def test_spike_requires_5_plays_and_more_than_3x_baseline(expect):
    audiences = {
        "five": {14: 5},
        "four": {14: 4},
        "early": {13: 9},
        "thrice": {0: 28, 14: 6},
    }
    audiences["above"] = {0: 27, 14: 6}
    events = [
        event_on_day(day_offset, f"v{viewer}", media)
        for media, daily_counts in audiences.items()
        for day_offset, viewer_count in daily_counts.items()
        for viewer in range(viewer_count)
    ]
    expect(
        "play_spike_alerts",
        [("five", day(14), 5, 0.0), ("above", day(14), 6, 27 / 14)],
        events,
    )


def test_adjacent_views_are_not_concurrent(expect):
    views = {"a": (0, 0.5), "b": (50, 2.0), "c": (149.999, 0.5), "d": (150, 0.5)}
    events = [
        event("m1", None, key, progress, at(seconds=start))
        for key, (start, progress) in views.items()
    ]
    rows = [("m1", 4, 2, at(seconds=149.999))]
    expect("peak_concurrent_plays", rows, events, media_records=[video()])


def test_view_is_bucketed_by_utc_hour_of_first_event(expect):
    events = [
        event(progress=0, when=at(microseconds=-1)),
        event_on_day(0),
        event_on_day(0, key="k2", progress=None),
    ]
    rows = [("Web", 7, 23, 1, 1, 1.0), ("Web", 1, 0, 1, 0, 0.0)]
    expect("viewing_hours_heatmap", rows, events, media_records=[video()])


def test_play_is_at_risk_when_duplicate_has_null_progress(expect):
    events = [
        event(),
        event(),
        event(progress=None),
        event(key=None),
        event(visitor=None),
    ]
    expect("dedup_rule_comparison", [(day(0), 5, 4, 3, 2, 1)], events)


def test_quality_checks_flag_values_just_outside_valid_range(expect):
    events = [
        event(visitor="", progress=0, country="NA"),
        event(progress=1, country="DE\n", when=at(days=1, microseconds=-1)),
        event("unknown", None, None, None, None, country=None),
        event(progress=1.001, country="de", when=at(days=1), event_date=day(0)),
    ]
    rows = [(day(0), 4, 1, 1, 1, 1, 1, 3, 1, 1)]
    expect("event_quality_profile", rows, events, media_records=[video()])


def test_conflicts_count_only_distinct_play_progress_values(expect):
    events = [event(progress=progress) for progress in (0.01, 0.25, 0.25, 0.5, 1.5)]
    expect(
        "event_key_progress_conflicts",
        [(day(0), "m1", "v1", "k1", 3, 1.5, 0.75)],
        events,
    )
    rows = [("Web", MARCH, 225.0, 150.0, 0.5)]
    expect("watch_time_inflation", rows, events, media_records=[video()])


def test_coverage_lists_media_missing_from_any_source_table(expect):
    expect(
        "media_coverage_audit",
        [("M1", False, False, 2, 0, day(1)), ("quiet", True, True, 0, 0, None)],
        [
            event_on_day(0),
            event_on_day(0, None, "M1"),
            event_on_day(1, "v1", "M1", 0.01),
        ],
        media_records=[video(), video("quiet")],
        tracked_media=[video(), video("quiet")],
    )


def test_gaps_are_detected_from_first_media_date_to_last_table_date(expect):
    rows = [("m1", day(2), day(2), 1, False), ("m1", day(4), day(5), 2, True)]
    events = [
        event_on_day(0, media="other"),
        event_on_day(1),
        event_on_day(3, progress=None),
        event_on_day(5, media="other"),
    ]
    expect("media_event_gaps", rows, events, tracked_media=[video(), video("quiet")])


def test_pagination_ends_on_page_with_fewer_than_100_events(expect):
    full = [api_event()] * 100
    partial = [api_event()] * 99
    pages = [
        make_page(full, 1),
        make_page([], 1, number=2),
        make_page(full, 2),
        make_page(partial, 3),
    ]
    pages += [
        make_page(partial, 4),
        make_page([], 4, number=2),
        make_page([], 5, number=3),
        make_page("[{", 6),
    ]
    rows = [(1, "m1", 2, 0, 0, 100, True), (2, "m1", 1, 0, 0, 100, False)]
    rows += [(3, "m1", 1, 0, 0, 99, True), (4, "m1", 2, 0, 0, 99, False)]
    rows += [(5, "m1", 1, 0, 2, 0, False), (6, "m1", 1, 1, 0, 0, False)]
    expect("event_page_audit", rows, event_pages=pages)


def test_day_without_pages_requires_refetch(expect):
    pages = [
        make_page([], 1),
        make_page([], 2, "lost"),
        make_page(None, 2, "broken", status=500),
    ]
    rows = [(day(0), "lost", "run_failed", 1), (day(0), "broken", "incomplete", 1)]
    rows += [(day(1), media, "not_requested", 0) for media in ("m1", "lost", "broken")]
    tracked = [video(), video("lost"), video("broken")]
    date_range = day(0), day(1)
    expect(
        "event_refetch_worklist",
        rows,
        options=date_range,
        event_pages=pages,
        tracked_media=tracked,
    )


def test_field_drift_reports_null_type_and_counts_empty_objects(expect):
    texts = [
        '{"country": null, "Extra": {"country": 1}}',
        '{"country": "DE"}',
        "{}",
        "{}",
        "[1]",
    ]
    rows = [
        (day(0), "country", json_type, 1, 0.25, True)
        for json_type in ("null", "string")
    ]
    rows += [(day(0), "Extra", "object", 1, 0.25, False)]
    expect("raw_field_drift", rows, raw_event_lines=lines(*texts))


def test_utc_offset_can_shift_event_date(expect):
    times = [
        "2024-03-04T19:00:00-05:00",
        "2024-03-04T18:59:59-05:00",
        "2024-03-04T24:00:00Z",
    ]
    texts = [make_raw_line(time=time) for time in times]
    rows = [(day(0), -1, 1, 1, 2), (day(0), 0, 1, 0, 3)]
    expect("event_date_drift", rows, raw_event_lines=lines(*texts))


def test_reconciliation_compares_utc_timestamps_and_max_progress(expect):
    events = [event(event_date=day(9)), event(key=None, progress=None), event(key="c")]
    texts = [make_raw_line(time="2024-03-04T13:00:00+01:00"), make_raw_line(progress=0)]
    texts += [
        make_raw_line(key=None, progress=0),
        make_raw_line(key="r"),
        make_raw_line(key="r"),
    ]
    rows = [(day(0), 2, 1, 1, 1)]
    expect("raw_curated_reconciliation", rows, events, raw_event_lines=lines(*texts))


def test_refresh_keeps_record_on_equal_update_time_and_breaks_fetch_ties_by_id(expect):
    updated_at = "2024-03-04T12:00:00"
    documents = [
        make_document(1, {"updated": "2030-01-01T00:00:00"}, fetched_at=NOON),
        make_document(2, {"updated": "2024-03-04T13:00:00+01:00"}, fetched_at=NOON),
        make_document(3, {"updated": f"{updated_at}.000001Z"}, "m2"),
        make_document(4, "[]", "m3"),
    ]
    expect(
        "media_refresh_decisions",
        [("m1", "keep", 2, 0), ("m2", "replace", 3, 0), ("m3", "skip", None, 1)],
        media_documents=documents,
        media_records=[
            video(updated_at=updated_at),
            video("m2", updated_at=updated_at),
        ],
        tracked_media=[video(), video("m2"), video("m3")],
    )


def test_asset_inventory_uses_latest_successful_response(expect):
    assets = [
        {"url": "a.bin", "type": "Original", "file_size": 3},
        {"url": "a.BIN"},
        {},
    ]
    documents = [make_document(1, {"assets": assets}), make_document(2, {}, status=500)]
    documents += [
        make_document(3, {"assets": assets}, "m2"),
        make_document(4, {"assets": []}, "m2"),
    ]
    rows = [("m1", 1, "Original", "a.mp4", 3), ("m1", 2, None, "a.BIN", None)]
    expect(
        "media_asset_inventory",
        [*rows, ("m1", 3, None, "", None)],
        media_documents=documents,
    )


def test_version_is_effective_from_update_timestamp(expect):
    documents = [
        make_document(1, {"updated": "2024-03-05T00:00:00Z", "duration": 1000}),
        make_document(2, {"updated": "2024-03-05T01:00:00+01:00", "duration": 7}),
        make_document(3, {"updated": "2024-03-04T00:00:00Z", "duration": 10}),
    ]
    events = [
        event_on_day(-1),
        event(when=at(days=1, microseconds=-1)),
        event_on_day(1),
    ]
    expect(
        "watch_time_as_of_version",
        [("m1", MARCH, 3, 510.0)],
        events,
        media_documents=documents,
    )
    versions = [("m1", 1, at(), at(days=1), None, 10.0, 1)]
    versions += [("m1", 2, at(days=1), None, None, 1000.0, 2)]
    expect("media_version_history", versions, media_documents=documents)


def test_gap_of_exactly_30_minutes_continues_session_and_counts_as_transition(expect):
    first = at(minutes=-15)
    second = at(minutes=15)
    third = at(minutes=45, microseconds=1)
    events = [
        event("b", when=first),
        event("a", when=first),
        event("c", key=None, when=second),
    ]
    events += [event("d", when=third)]
    sessions = [
        ("v1", 1, first, second, "a", "c", 1, 3),
        ("v1", 2, third, third, "d", "d", 1, 1),
    ]
    expect("visitor_sessions", sessions, events)
    expect(
        "next_media_transitions", [("a", "b", 1, 1, 1.0), ("b", "c", 1, 1, 1.0)], events
    )


def test_returning_to_country_starts_new_history_interval(expect):
    events = [
        event_on_day(0),
        event_on_day(1),
        event_on_day(1, key=None, country="AA"),
        event_on_day(2, country=None),
    ]
    events += [event_on_day(3, country="de"), event_on_day(4)]
    rows = [("v1", at(), at(days=3), "DE", 2), ("v1", at(days=3), at(days=4), "de", 1)]
    expect(
        "visitor_country_history", [*rows, ("v1", at(days=4), None, "DE", 1)], events
    )


def test_play_is_attributed_to_last_known_country_as_of_play_time(expect):
    events = [
        event_on_day(0, country=None),
        event_on_day(1),
        event_on_day(2, country=None),
        event(key="undated", when=None),
    ]
    events += [
        event_on_day(3, country="FR", progress=0),
        event_on_day(0, "v2", country=None),
    ]
    rows = [(None, 3, 1, 2), ("DE", 2, 0, 2), ("FR", 0, 4, 0)]
    expect("plays_by_country_at_play_time", rows, events)


def test_burst_requires_20_loads_in_under_60_seconds(expect):
    events = [
        event_on_day(0, visitor, progress=0, key=f"k{n}")
        for visitor in ("robot", "fan")
        for n in range(19)
    ]
    events += [event("m1", "robot", "last", 0, at(seconds=60, microseconds=-1))]
    events += [event("m1", "fan", "last", 0.5, at(seconds=60))]
    expect("burst_visitor_detection", [("robot", 20, at(), 20)], events)
    expect(
        "robot_free_play_rate",
        [("Web", 2, 1, 0.5, 1.0)],
        events,
        media_records=[video()],
    )


def test_viewers_are_deduplicated_per_month_and_per_day(expect):
    events = [
        event_on_day(0),
        event_on_day(27),
        event_on_day(27, "idle", progress=0.01),
        event_on_day(28, None),
    ]
    assert day(28) == date(2024, 4, 1)
    rows = [("m1", MARCH, 2, 1, 2, 2.0), ("m1", "2024-04", 0, 0, 0, None)]
    expect("monthly_unique_viewers", rows, events)


def test_top_10_excludes_tied_11th_video_but_counts_it_in_share(expect):
    media_ids = [f"m{n:02}" for n in range(11)]
    rows = [
        ("Web", MARCH, n + 1, media_id, 50.0, 1 / 11)
        for n, media_id in enumerate(media_ids[:10])
    ]
    videos = [*map(video, media_ids), video("still", channel=None, duration=0.0)]
    events = [event(media_id) for media_id in [*media_ids, "m10", "still"]]
    rows.append((None, MARCH, 1, "still", 0.0, None))
    expect("top_media_by_watch_time", rows, events, media_records=videos)


def test_subtotals_deduplicate_across_countries_and_differ_from_null_groups(expect):
    rows = [
        (
            all_channels,
            all_countries,
            all_months,
            None,
            country,
            None if all_months else MARCH,
            1,
            viewers,
        )
        for all_channels in (False, True)
        for all_months in (False, True)
        for all_countries, country, viewers in [
            (False, "DE", 1),
            (False, None, 0),
            (True, None, 1),
        ]
    ]
    events = [event(), event(progress=0, country=None), event("unknown", "v2")]
    expect(
        "channel_country_month_cube", rows, events, media_records=[video(channel=None)]
    )


def test_watch_time_is_restated_when_duration_is_added_or_removed(expect):
    durations = {"m1": 100, "longer": 200.001, "gone": None, "new": 10}
    documents = [
        make_document(fetch_id, json.dumps({"duration": duration}), media)
        for fetch_id, (media, duration) in enumerate(durations.items())
    ]
    rows = [("longer", 50.0, 100.001), ("gone", 50.0, 0.0), ("new", 0.0, 5.0)]
    expect(
        "watch_time_restatement",
        [(day(0), media, "v1", before, after) for media, before, after in rows],
        [
            *map(event, durations),
            event("longer", None),
            event("longer", "idle", progress=0.01),
        ],
        media_documents=documents,
        media_records=[video(), video("longer"), video("gone")],
        tracked_media=list(map(video, durations)),
    )
