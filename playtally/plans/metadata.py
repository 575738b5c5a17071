"""Queries on raw video documents for details missing from the store's single record per video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, posexplode

from playtally.functions.engagement import is_viewer_play, all_not_null
from playtally.functions.media import playable_url
from playtally.functions.times import HOUR, parse_timestamp, time_bucket
from playtally.ingest.media import (
    fetch_order,
    latest_answers,
    parse_documents,
    plan_refresh,
)
from playtally.operators.as_of import as_of_join
from playtally.operators.ranking import number_rows
from playtally.operators.reuse import materialize
from playtally.plans.reports import monthly_watch_millis
from playtally.sources.snapshot import Snapshot


def build_version_history(documents: DataFrame) -> DataFrame:
    """Build each video's SCD Type 2 history, with numbered versions valid until the next update."""
    versions = materialize(_deduplicate_versions(parse_documents(documents)))
    return number_rows(
        versions, ["media_id"], "valid_from", time_bucket("valid_from", HOUR)
    ).select(
        "media_id",
        col("position").cast("int").alias("version_no"),
        "valid_from",
        col("successor").alias("valid_to"),
        "name",
        "duration",
        "times_seen",
    )


def asset_inventory(documents: DataFrame) -> DataFrame:
    """List each video's assets from its latest valid API response."""
    return (
        latest_answers(documents)
        .select("media_id", posexplode("answer.assets").alias("index", "asset"))
        .select(
            "media_id",
            (col("index") + 1).alias("position"),
            col("asset.type").alias("asset_type"),
            playable_url("asset.url").alias("url"),
            "asset.file_size",
        )
    )


def versioned_watch_time(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Sum watch time per video and month, using the video's duration as of each play.

    The marts use the current duration, so trimming a video changes its historical watch time there.
    Plays that precede a video's first known version fall back to that version.
    """
    versions = _deduplicate_versions(
        parse_documents(documents).filter(all_not_null("answer.duration"))
    )
    durations = versions.select(
        "media_id", col("valid_from").alias("event_timestamp"), "duration"
    )
    plays = events.filter(is_viewer_play() & all_not_null("event_timestamp"))
    plays_with_duration = as_of_join(
        plays, durations, ["media_id"], "event_timestamp", "duration"
    )
    return monthly_watch_millis(plays_with_duration).select(
        "media_id",
        "year_month",
        "counted_plays",
        (col("millis") / 1000).alias("watch_time"),
    )


def _deduplicate_versions(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by video and update time, keeping values from the earliest fetch."""
    return (
        responses.withColumn("valid_from", parse_timestamp("answer.updated"))
        .filter(all_not_null("valid_from"))
        .groupBy("media_id", "valid_from")
        .agg(
            min_by("answer.name", fetch_order()).alias("name"),
            min_by("answer.duration", fetch_order()).alias("duration"),
            count("*").alias("times_seen"),
        )
    )


def media_refresh_decisions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Dry-run the metadata refresh and return the decision for each tracked video."""
    snapshot = Snapshot(spark, snapshot_dir)
    documents = snapshot.read("media_documents")
    tracked_media = snapshot.read("tracked_media")
    plan = plan_refresh(latest_answers(documents), tracked_media, snapshot.media)
    return plan.select("media_id", "decision", "fetch_id", "failed_fetches")


def media_asset_inventory(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every video asset with its type, playable URL and file size."""
    return asset_inventory(Snapshot(spark, snapshot_dir).read("media_documents"))


def watch_time_as_of_version(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return monthly watch time per video, unaffected by later changes to its duration."""
    snapshot = Snapshot(spark, snapshot_dir)
    return versioned_watch_time(snapshot.events, snapshot.read("media_documents"))
