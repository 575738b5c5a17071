"""Test marts and dashboard reports on small inputs with hand-computed results."""

from datetime import date

from playtally import schemas
from playtally.plans import marts, reports
from tests.builders import MONDAY, at, day, event, make_df, make_df_from_tuples, video
from tests.comparing import assert_same_rows


def test_media_daily_distinguishes_no_plays_from_anonymous_plays(spark):
    events = [
        event("thirds", "v1", progress=0.010001),
        event("thirds", "v1", progress=0.9),
        event("thirds", "v2", progress=0.01),
        event("thirds", "v3", progress=None),
        event("unplayed", "v1", progress=0),
        event("anonymous", None),
        event("mixed", None),
        event("mixed", "v1", progress=0),
    ]
    assert_same_rows(
        marts.media_daily(make_df(spark, events)),
        [
            (MONDAY, "thirds", 1, 3, 0.333),
            (MONDAY, "unplayed", None, 1, None),
            (MONDAY, "anonymous", 0, 0, None),
            (MONDAY, "mixed", 0, 1, 0.0),
        ],
    )


def test_play_rate_rounds_half_up(spark):
    events = [event(visitor=f"v{i}", progress=int(i == 0)) for i in range(16)]
    assert marts.media_daily(make_df(spark, events)).first().play_rate == 0.063


def test_watch_time_deduplicates_progress_events_per_load(spark):
    events = [
        event(visitor="same", progress=0.5),
        event(visitor="same", progress=0.500001),
        event(visitor="further", progress=0.5),
        event(visitor="further", progress=1.5),
        event(visitor="further", key="k2", progress=0),
        event(visitor="keyless", key=None),
        event(visitor="keyless", key=None),
        event(visitor=None),
        event("unknown"),
    ]
    media_df = make_df(spark, [video()], schemas.RAW_MEDIA)
    assert_same_rows(
        marts.visitor_daily(make_df(spark, events), media_df).drop("event_date"),
        [
            ("m1", "same", 1, 1, 1.0, 50.0),
            ("m1", "further", 1, 2, 0.5, 200.0),
            ("m1", "keyless", 0, 0, 0.0, 50.0),
            ("m1", None, 0, 1, 0.0, 0.0),
            ("unknown", "v1", 1, 1, 1.0, 0.0),
        ],
    )


def test_visitor_info_takes_all_columns_from_latest_row(spark):
    events = [
        event(visitor="moved", country="FR"),
        event(visitor="moved", when=at(hours=13), progress=0, country=None),
        event(visitor="moved", when=None, country="US"),
        event(visitor="tied", key=None, country="AT"),
        event(visitor="tied", key="k2", country="BE"),
        event(visitor=None),
    ]
    assert_same_rows(
        marts.visitor_info(make_df(spark, events)).drop("ip_address"),
        [("moved", None), ("tied", "BE"), (None, "DE")],
    )


def test_monthly_plays_group_by_title_and_sort_nulls_last(spark):
    february = date(2024, 2, 29)
    events = [event(media_id) for media_id in ("m1", "m2", "m3", "unknown")]
    events += [
        event("m1", event_date=day(1)),
        event("m1", progress=0, event_date=february),
    ]
    media_df = make_df(
        spark, [video("m1"), video("m2"), video("m3", name=None)], schemas.RAW_MEDIA
    )
    report_df = reports.plays_by_month(
        marts.media_daily(make_df(spark, events)), media_df
    )
    assert report_df.collect() == [
        ("Intro", "2024-02", None),
        ("Intro", "2024-03", 3),
        (None, "2024-03", 1),
    ]


def test_channel_play_rate_skips_unplayed_days_and_rounds_half_up(spark):
    rates = [("m1", 0.285), ("m1", None), ("m2", None)]
    media_df = make_df(
        spark, [video("m1"), video("m2", channel=None)], schemas.RAW_MEDIA
    )
    daily_df = make_df_from_tuples(spark, rates, "media_id string, play_rate double")
    assert_same_rows(
        reports.play_rate_by_channel(daily_df, media_df), [("Web", 29.0), (None, None)]
    )


def test_top_countries_uses_latest_country_per_viewer(spark):
    events = [
        event(visitor="traveller", country="DE"),
        event(visitor="traveller", country="FR", progress=0, when=at(days=1)),
        event(visitor="hidden", country=None),
        event(visitor="local", country="US"),
        event(visitor="keyless", key=None),
        event(visitor="idle", progress=0),
    ]
    top_countries_df = reports.top_countries(make_df(spark, events), count=2)
    assert top_countries_df.collect() == [("FR", 1, 33.33), ("US", 1, 33.33)]


def test_mart_query_registers_temp_view(spark, data_dir):
    mart_df = marts.visitor_latest_info(spark, str(data_dir / "sf0.001"))
    assert_same_rows(spark.table(marts.VISITOR_INFO_VIEW), mart_df)
    spark.catalog.dropTempView(marts.VISITOR_INFO_VIEW)
