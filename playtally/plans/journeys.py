"""Visitor journey analysis: sessions, video-to-video transitions and country history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    posexplode,
    struct,
    unix_micros,
    when,
)

from playtally.functions.engagement import (
    SESSION_GAP,
    any_play,
    is_viewer_play,
    all_not_null,
)
from playtally.functions.times import to_micros, micros_between, time_bucket
from playtally.operators.as_of import as_of_join
from playtally.operators.graph import page_rank
from playtally.operators.joins import lookup
from playtally.operators.ranking import first_per_key
from playtally.operators.reuse import materialize
from playtally.operators.timeline import (
    sessionize,
    assign_overlapping_slices,
    collapse_value_runs,
)
from playtally.plans.marts import visitor_info
from playtally.sources.snapshot import Snapshot


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each visitor's events, ending a session after more than ``gap`` of inactivity.

    To avoid sorting events per visitor, they are assigned to time buckets of width ``gap``. All
    events in a bucket belong to the same session, so only the non-empty buckets are sessionized,
    and the session numbers are then joined back to the events.
    """
    valid_events = events.filter(all_not_null("visitor_id", "event_timestamp"))
    bucketed_events = valid_events.withColumn(
        "slot", time_bucket("event_timestamp", gap)
    )
    time_bounds = [
        F.min("event_timestamp").alias("start"),
        F.max("event_timestamp").alias("end"),
    ]
    bucket_keys = ["visitor_id", "slot"]
    session_keys = ["visitor_id", "session_no"]
    bucket_bounds = bucketed_events.groupBy(*bucket_keys).agg(*time_bounds)
    bucket_sessions = sessionize(bucket_bounds, ["visitor_id"], "start", "end", gap)

    # Grouping sets by load and by video compute both distinct counts in one pass.
    grouping_sets = [[*session_keys, "event_key"], [*session_keys, "media_id"]]
    is_video_row = all_not_null("media_id")
    entry_video = F.min(when(is_video_row, struct("start", "media_id")))
    exit_video = F.min(when(is_video_row, struct(-unix_micros("end"), "media_id")))
    return (
        lookup(
            bucketed_events,
            bucket_sessions.select(*bucket_keys, "session_no"),
            bucket_keys,
        )
        .groupingSets(grouping_sets, *session_keys, "event_key", "media_id")
        .agg(*time_bounds, any_play().alias("played"))
        .groupBy(*session_keys)
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            entry_video["media_id"].alias("entry_media_id"),
            exit_video["media_id"].alias("exit_media_id"),
            count("event_key").alias("loads"),
            count_if(is_video_row & col("played")).alias("videos_played"),
        )
    )


def build_play_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each distinct play with the visitor's previously played video.

    ``from_media_id`` is null unless the previous play was of a different video and within ``gap``.
    """
    plays = (
        events.filter(is_viewer_play() & all_not_null("event_timestamp"))
        .select("visitor_id", "event_timestamp", "media_id")
        .distinct()
    )
    slice_window = Window.partitionBy("visitor_id", "slice").orderBy(
        "event_timestamp", "media_id"
    )
    prev_media_id = lag("media_id").over(slice_window)
    elapsed_micros = micros_between(
        lag("event_timestamp").over(slice_window), "event_timestamp"
    )
    is_transition = (prev_media_id != col("media_id")) & (
        elapsed_micros <= to_micros(gap)
    )
    return (
        assign_overlapping_slices(plays, "event_timestamp", reach=-gap, width=6 * gap)
        .withColumn("from_media_id", when(is_transition, prev_media_id))
        .filter("owned")
        .select("visitor_id", "from_media_id", col("media_id").alias("to_media_id"))
    )


def transitions(events: DataFrame) -> DataFrame:
    """Count transitions per video pair, with their share of the source video's outgoing total."""
    counts = materialize(
        build_play_transitions(events)
        .filter(all_not_null("from_media_id"))
        .groupBy("from_media_id", "to_media_id")
        .agg(
            count("*").alias("transitions"),
            count_distinct("visitor_id").alias("viewers"),
        )
    )
    outgoing_totals = counts.groupBy("from_media_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return (
        lookup(counts, outgoing_totals, ["from_media_id"])
        .withColumn("share", col("transitions") / col("leaving"))
        .drop("leaving")
    )


def journey_rank(events: DataFrame) -> DataFrame:
    """Compute the PageRank of every played video over the video transition graph."""
    edges = (
        build_play_transitions(events)
        .groupBy(
            col("from_media_id").alias("source"), col("to_media_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnRenamed("node", "media_id")


def country_history(events: DataFrame) -> DataFrame:
    """Build each visitor's country history as validity intervals inferred from their events."""
    geolocated_events = events.filter(
        all_not_null("visitor_id", "event_timestamp", "country")
    )
    deduplicated = first_per_key(
        geolocated_events,
        ["visitor_id", "event_timestamp"],
        [asc_nulls_last("event_key"), "country"],
    )
    return collapse_value_runs(
        deduplicated, ["visitor_id"], "event_timestamp", "country"
    ).select(
        "visitor_id",
        "valid_from",
        "valid_to",
        "country",
        col("row_count").alias("sightings"),
    )


def plays_by_country(events: DataFrame) -> DataFrame:
    """Count plays by the visitor's country at play time and by their latest country.

    A play is a load with at least one play event, timestamped by the earliest one. Its play-time
    country is null if it has no timestamp or precedes the visitor's first geolocated event.
    ``plays_moved`` counts plays that the latest-country rule attributes to a different country.
    The as-of join uses the country history, which is much smaller than the events.
    """
    plays = (
        events.filter(is_viewer_play() & all_not_null("event_key"))
        .groupBy("event_date", "media_id", "visitor_id", "event_key")
        .agg(F.min("event_timestamp").alias("at"))
    )
    latest_countries = visitor_info(events).select(
        "visitor_id", col("country").alias("latest")
    )
    plays = materialize(
        lookup(plays.select("visitor_id", "at"), latest_countries, ["visitor_id"])
    )
    history = country_history(events).withColumns(
        {"at": col("valid_from"), "stay": struct("valid_from", "country")}
    )
    dated_plays = as_of_join(
        plays.filter(all_not_null("at")), history, ["visitor_id"], "at", "stay"
    ).select(
        when(col("stay.valid_from") <= col("at"), col("stay.country")).alias("then"),
        "latest",
    )
    undated_plays = plays.filter(isnull("at")).select("latest")
    counts = (
        dated_plays.unionByName(undated_plays, allowMissingColumns=True)
        .groupBy("then", "latest")
        .count()
    )

    def count_plays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_play_time_rule = col("rule") == 0
    country_changed = ~col("then").eqNullSafe(col("latest"))
    return (
        counts.select("*", posexplode(array("then", "latest")).alias("rule", "country"))
        .groupBy("country")
        .agg(
            count_plays_if(is_play_time_rule).alias("plays_at_time"),
            count_plays_if(~is_play_time_rule).alias("plays_by_latest"),
            count_plays_if(is_play_time_rule & country_changed).alias("plays_moved"),
        )
    )


def visitor_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return visitor sessions with entry and exit videos and counts of loads and videos played."""
    return sessions(Snapshot(spark, snapshot_dir).events)


def next_media_transitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return video-to-video transitions made within 30 minutes, for ordering playlists."""
    return transitions(Snapshot(spark, snapshot_dir).events)


def media_journey_rank(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's PageRank in the graph of viewer transitions."""
    return journey_rank(Snapshot(spark, snapshot_dir).events)


def visitor_country_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each visitor's country history, for point-in-time attribution of plays."""
    return country_history(Snapshot(spark, snapshot_dir).events)


def plays_by_country_at_play_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return plays by play-time country, alongside the dashboard's latest-country attribution."""
    return plays_by_country(Snapshot(spark, snapshot_dir).events)
