"""Data quality checks on curated events, for defects that silently distort the marts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    lit,
    try_divide,
    when,
)

from playtally.functions.engagement import (
    any_play,
    is_play,
    is_viewer_play,
    all_not_null,
    watched_millis,
)
from playtally.functions.times import utc_date, year_month
from playtally.ingest.events import DAILY_EVENT_KEY, EVENT_KEY
from playtally.operators.joins import lookup, with_media
from playtally.sources.snapshot import Snapshot


def compare_dedup_rules(events: DataFrame) -> DataFrame:
    """Count rows per day under progressively coarser deduplication keys.

    ``plays_at_risk`` counts the duplicate groups under the daily key that contain both play and
    non-play rows, where the row retained determines whether a play is counted.
    """
    totals = [
        F.sum(name).alias(name) for name in ("total_rows", "distinct_rows", "play_rows")
    ]
    is_play_at_risk = (col("play_rows") > 0) & (col("play_rows") < col("total_rows"))
    return (
        events.groupBy(*events.columns)
        .agg(count("*").alias("total_rows"), count_if(is_play()).alias("play_rows"))
        .withColumn("distinct_rows", lit(1))
        .groupBy("event_date", *EVENT_KEY)
        .agg(*totals)
        .groupBy("event_date", *DAILY_EVENT_KEY)
        .agg(*totals, count("*").alias("four_key_rows"))
        .groupBy("event_date")
        .agg(
            *totals,
            F.sum("four_key_rows").alias("four_key_rows"),
            count("*").alias("three_key_rows"),
            count_if(is_play_at_risk).alias("plays_at_risk"),
        )
        .drop("play_rows")
    )


def profile_quality(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check per day. A row can fail multiple checks."""
    defects = {
        "null_visitors": isnull("visitor_id"),
        "null_keys": isnull("event_key"),
        "null_times": isnull("event_timestamp"),
        "null_progress": isnull("watched_percent"),
        "out_of_range": ~col("watched_percent").between(0, 1),
        "bad_countries": isnull("country") | ~col("country").rlike(r"\A[A-Z]{2}\z"),
        "wrong_day": utc_date("event_timestamp") != col("event_date"),
        "unknown_media": isnull("has_record"),
    }
    counts = [count_if(condition).alias(name) for name, condition in defects.items()]
    return (
        with_media(
            events, media.withColumn("has_record", lit(True)), "has_record", how="left"
        )
        .groupBy("event_date")
        .agg(count("*").alias("total_rows"), *counts)
    )


def progress_conflicts(events: DataFrame) -> DataFrame:
    """Find loads with multiple distinct progress values, each of which adds to watch time."""
    load_keys = ["event_date", "media_id", "visitor_id", "event_key"]
    # In the common case of two values, the surplus is the minimum, which avoids rounding error.
    surplus = when(count("*") == 2, F.min("watched_percent")).otherwise(
        F.sum("watched_percent") - F.max("watched_percent")
    )
    return (
        events.filter(is_viewer_play() & all_not_null("event_key"))
        .select(*load_keys, "watched_percent")
        .distinct()
        .groupBy(*load_keys)
        .agg(
            count("*").alias("progress_values"),
            F.max("watched_percent").alias("highest_progress"),
            surplus.alias("surplus_progress"),
        )
        .filter(col("progress_values") > 1)
    )


def inflated_watch_time(events: DataFrame, media: DataFrame) -> DataFrame:
    """Compare the marts' watch time per channel and month with watch time deduplicated by load.

    ``furthest_watch_time`` uses only the maximum progress reported per load and day.
    """
    load_keys = ["event_date", "media_id", "visitor_id", "event_key", "channel"]
    media_with_duration = media.filter(all_not_null("duration"))
    millis = watched_millis(col("watched_percent"), col("duration"))
    return (
        with_media(
            events.filter(is_viewer_play()), media_with_duration, "channel", "duration"
        )
        .select(*load_keys, millis.alias("millis"))
        .distinct()
        .groupBy(*load_keys)
        .agg(F.sum("millis").alias("counted"), F.max("millis").alias("furthest"))
        .groupBy("channel", year_month("event_date").alias("year_month"))
        .agg(
            (F.sum("counted") / 1000).alias("watch_time"),
            (F.sum("furthest") / 1000).alias("furthest_watch_time"),
            (try_divide(F.sum("counted"), F.sum("furthest")) - 1).alias("inflation"),
        )
    )


def audit_coverage(
    events: DataFrame, media: DataFrame, tracked: DataFrame
) -> DataFrame:
    """List videos that are missing from the tracked list, the media table or the events."""
    activity = (
        events.groupBy("media_id", "visitor_id")
        .agg(
            count("*").alias("event_rows"),
            F.max("event_date").alias("event_date"),
            (any_play() & all_not_null("visitor_id")).alias("is_viewer"),
        )
        .drop("visitor_id")
    )
    tracked_ids = tracked.select("media_id", lit(True).alias("tracked"))
    media_table_ids = media.select("media_id", lit(True).alias("has_record"))
    return (
        activity.unionByName(tracked_ids, allowMissingColumns=True)
        .unionByName(media_table_ids, allowMissingColumns=True)
        .groupBy("media_id")
        .agg(
            (count("tracked") > 0).alias("tracked"),
            (count("has_record") > 0).alias("has_record"),
            coalesce(F.sum("event_rows"), lit(0)).alias("event_rows"),
            count_if("is_viewer").alias("viewers"),
            F.max("event_date").alias("last_event_date"),
        )
        .filter(~(col("tracked") & col("has_record") & (col("event_rows") > 0)))
    )


def event_gaps(events: DataFrame, tracked: DataFrame) -> DataFrame:
    """Find each tracked video's date gaps, from its first event to the table's latest date."""
    last_day = events.agg(F.max("event_date")).scalar()
    active_days = events.select("media_id", "event_date").distinct()
    next_active = lead("event_date").over(
        Window.partitionBy("media_id").orderBy("event_date")
    )
    gap_end = coalesce(date_sub("next_active", 1), last_day)
    return (
        lookup(active_days, tracked.select("media_id"), ["media_id"], "left_semi")
        .withColumn("next_active", next_active)
        .select(
            "media_id",
            date_add("event_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "event_date").alias("missing_days"),
            isnull("next_active").alias("ongoing"),
        )
        .filter(col("missing_days") > 0)
    )


def dedup_rule_comparison(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare the rows retained per day by the daily and historical deduplication rules."""
    return compare_dedup_rules(Snapshot(spark, snapshot_dir).events)


def event_quality_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count missing values, out-of-range values and date mismatches per day in curated events."""
    snapshot = Snapshot(spark, snapshot_dir)
    return profile_quality(snapshot.events, snapshot.media)


def event_key_progress_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return loads whose repeated progress reports inflate watch time, with the surplus."""
    return progress_conflicts(Snapshot(spark, snapshot_dir).events)


def watch_time_inflation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure how much repeated progress reports inflate each channel's monthly watch time."""
    snapshot = Snapshot(spark, snapshot_dir)
    return inflated_watch_time(snapshot.events, snapshot.media)


def media_coverage_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return videos that are untracked, have no media record or have no events."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audit_coverage(
        snapshot.events, snapshot.media, snapshot.read("tracked_media")
    )


def media_event_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return date ranges in which a tracked video has no events and may need refetching."""
    snapshot = Snapshot(spark, snapshot_dir)
    return event_gaps(snapshot.events, snapshot.read("tracked_media"))
