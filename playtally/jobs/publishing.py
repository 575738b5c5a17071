"""Publish dashboard tables and event exports for downstream consumers."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playtally import schemas
from playtally.operators.joins import lookup
from playtally.operators.reuse import materialize
from playtally.plans.marts import media_daily
from playtally.plans.reports import play_rate_by_channel, plays_by_month, top_countries
from playtally.sources import files
from playtally.sources.lake import Lake
from playtally.sources.landing import read_tracked_media
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable, save

# Maps each dashboard report to its label column and charted value column.
DASHBOARD_REPORTS = {
    "monthly_plays": ("name", "unique_plays"),
    "channel_rate": ("channel", "average_play_rate"),
    "top_countries": ("country", "percent_viewers"),
}


def publish_dashboard(
    events: DataFrame, media: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write the three reports as a new version under ``folder`` and return the saved reports.

    A version becomes visible only once its commit marker exists, which is written last. Readers
    therefore always see a consistent set of reports, and a failed refresh leaves the previous
    version live.
    """
    spark = events.sparkSession
    version = max(_list_published_versions(spark, folder), default=0) + 1
    daily_engagement = materialize(media_daily(events))
    reports = {
        "monthly_plays": plays_by_month(daily_engagement, media),
        "channel_rate": play_rate_by_channel(daily_engagement, media),
        "top_countries": top_countries(events),
    }
    saved_reports = {
        name: save(df, f"{folder}/{version}/{name}") for name, df in reports.items()
    }
    files.touch(spark, f"{folder}/published/{version}")
    return saved_reports


def read_dashboard(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the reports from the latest published version."""
    versions = _list_published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"No dashboard was published under {folder}.")
    latest_path = f"{folder}/{max(versions)}"
    return {
        name: spark.read.parquet(f"{latest_path}/{name}") for name in DASHBOARD_REPORTS
    }


def refresh_dashboard(lake: Lake) -> DataFrame:
    """Publish the dashboard from the curated tables; return its metrics in long format."""
    folder = lake.derived_path("dashboard")
    return _union_reports(
        publish_dashboard(lake.read_events(), lake.read_media(), folder)
    )


def write_export(
    events: DataFrame, videos: DataFrame, first_day: date, last_day: date, folder: str
) -> DataFrame:
    """Export the given videos' events in a date range as JSON Lines, then read the export back.

    The export is written to a subfolder named after its range, which a rerun fully overwrites.
    Nothing else in ``folder`` is modified.
    """
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} is empty.")
    path = f"{folder}/events_{first_day}_to_{last_day}"
    export_table = PartitionedTable(
        events.sparkSession, path, schemas.EVENT, "event_date", "json"
    )
    events_in_range = events.filter(col("event_date").between(first_day, last_day))
    export_table.replace(
        lookup(events_in_range, videos.select("media_id"), ["media_id"], "left_semi")
    )
    return export_table.read()


def export_events(
    lake: Lake, tracked: str, first_day: date, last_day: date, to: str
) -> None:
    """Export curated events for the videos listed at ``tracked`` over an inclusive date range."""
    tracked_videos = read_tracked_media(lake.spark, tracked)
    write_export(
        lake.read_events(first_day, last_day), tracked_videos, first_day, last_day, to
    )


def _list_published_versions(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name)
        for name in files.list_child_names(spark, f"{folder}/published")
        if name.isdigit()
    ]


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    report_dfs = []
    for name, (label_col, value_col) in DASHBOARD_REPORTS.items():
        month = (
            col("year_month") if "year_month" in reports[name].columns else lit(None)
        )
        report_dfs.append(
            reports[name].select(
                lit(name).alias("report"),
                col(label_col).alias("label"),
                month.cast("string").alias("year_month"),
                col(value_col).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, report_dfs)


def dashboard_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish a dashboard from the snapshot and return its metrics in long format."""
    snapshot = Snapshot(spark, snapshot_dir)
    folder = Lake.sandbox(spark).derived_path("dashboard")
    return _union_reports(publish_dashboard(snapshot.events, snapshot.media, folder))


def tracked_media_range_export(
    spark: SparkSession,
    snapshot_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Return the tracked videos' events in a date range after a JSON export round trip."""
    snapshot = Snapshot(spark, snapshot_dir)
    folder = Lake.sandbox(spark).derived_path("exports")
    tracked_videos = snapshot.read("tracked_media")
    return write_export(snapshot.events, tracked_videos, first_day, last_day, folder)
