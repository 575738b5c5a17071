"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, md5, when, xxhash64

from playtally import schemas
from playtally.ingest.events import parse_lines, get_valid_events
from playtally.models.recommendations import recommend
from playtally.operators.joins import lookup
from playtally.plans import marts
from playtally.registry import discover_named_queries
from playtally.session import temporary_settings
from playtally.sources.snapshot import Snapshot
from tests.builders import at, data_files, day, event, make_df, video


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, unread_column",
    [
        ("media_engagement_daily", "event_key"),
        ("visitor_engagement_daily", "ip_address"),
        ("visitor_latest_info", "watched_percent"),
        ("monthly_plays_by_name", "event_key"),
        ("channel_average_play_rate", "event_key"),
        ("channel_country_month_cube", "event_key"),
        ("visitor_lifetime_profile", "ip_address"),
        ("peak_concurrent_plays", "ip_address"),
        ("visitor_country_history", "ip_address"),
    ],
)
def test_events_are_scanned_once_with_column_pruning(
    spark, data_dir, plan_of, name, unread_column
):
    plan = plan_of(discover_named_queries()[name](spark, str(data_dir / "sf0.001")))
    (event_columns,) = re.findall(r"ReadSchema: (.*visitor_id.*)", plan)
    assert unread_column not in event_columns


def test_date_filter_on_mart_prunes_partitions(spark, lake, plan_of):
    lake.events.replace(make_df(spark, [event(), event(when=at(days=1))]))
    media_df = make_df(spark, [video()], schemas.MEDIA)
    events_df = lake.events.read()
    for mart_df in (
        marts.media_daily(events_df),
        marts.visitor_daily(events_df, media_df),
    ):
        plan = plan_of(mart_df.filter(col("event_date") == day(1)))
        assert re.search(rf"PartitionFilters: .*{day(1)}", plan)


def test_visitor_info_applies_partial_window_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        marts.visitor_info(Snapshot(spark, str(data_dir / "sf0.001")).events)
    )
    assert "row_number(), 1, Partial" in plan


def test_exploded_candidates_are_limited_per_viewer_before_shuffle(spark, plan_of):
    events_df = make_df(
        spark, [event(media_id, visitor) for media_id in "abc" for visitor in "uv"]
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(recommend(events_df))
    final_operators = re.findall(r"Exchange|WindowGroupLimit|Generate|Join", plan)[:4]
    assert final_operators == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "Generate",
    ]


def test_raw_lines_are_parsed_once(spark, data_dir, plan_of):
    lines_df = Snapshot(spark, str(data_dir / "sf0.001")).read("raw_event_lines")
    plan = plan_of(
        get_valid_events(parse_lines(lines_df)).filter(
            "visitor_id > 'a' AND country = 'DE'"
        )
    )
    assert plan.count("from_json(") == 1


def test_lookup_uses_skew_join_when_broadcast_is_unavailable(spark, plan_of):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).cast("string")
    value = xxhash64("id")
    skewed_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), value.alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }
    with temporary_settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(result_df.collect()) == 5001
        assert "skew=true" in plan_of(result_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake):
    row_id = col("id")
    day_offset = greatest(row_id % 90 - 29, lit(0))
    skewed_df = spark.range(90_000, numPartitions=8).withColumns(
        {
            "media_id": md5(row_id.cast("string")),
            "event_date": date_add(lit(day(0)), day_offset.cast("int")),
        }
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        lake.events.replace(
            skewed_df.unionByName(make_df(spark, []), allowMissingColumns=True)
        )
    assert len(data_files(lake.events.folder(day(0)))) >= 4
