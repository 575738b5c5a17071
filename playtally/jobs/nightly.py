"""Run the nightly pipeline end to end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.daily import IncompleteDay, load_day, yesterday
from playtally.jobs.media import curate_media, refresh_media
from playtally.operators.joins import with_media
from playtally.plans.marts import summarize_loaded_engagement
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot


def run_night(
    lake: Lake,
    pages: str,
    documents: str,
    tracked: str,
    day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a day's events, refresh the video records, and build its report from the written tables.

    Any failure aborts the run before the report is written. This includes a day with no successful
    fetch run or, with ``strict``, any failed one. Every step overwrites its previous output, so an
    interrupted run is safe to retry.
    """
    day = day or yesterday()
    load_day(lake, pages, day, strict)
    refresh_media(lake, documents, tracked)
    curate_media(lake)
    return lake.report(
        f"nights/{day}", _compute_engagement(lake.events.read([day]), lake.read_media())
    )


def _compute_engagement(events: DataFrame, media: DataFrame) -> DataFrame:
    return with_media(
        summarize_loaded_engagement(events), media, "channel", "duration"
    ).select(
        "media_id",
        "channel",
        "duration",
        "curated_rows",
        "unique_loads",
        "unique_plays",
    )


def nightly_run(
    spark: SparkSession, snapshot_dir: str, day: date = date(2024, 4, 1)
) -> DataFrame:
    """Run the nightly pipeline and return engagement per video with the refreshed metadata.

    The result is empty if no fetch run succeeded.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.raw_media.upsert(snapshot.media)
    input_paths = map(
        snapshot.path, ("event_pages", "media_documents", "tracked_media")
    )
    try:
        return run_night(lake, *input_paths, day)
    except IncompleteDay:
        return _compute_engagement(lake.events.read([day]), snapshot.media)
