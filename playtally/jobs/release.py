"""Publish a nightly report only if its inputs arrived; otherwise keep the last good one live."""

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from playtally.functions.times import date_range
from playtally.jobs.daily import load_days
from playtally.jobs.media import read_records, replace_media
from playtally.operators.joins import with_media
from playtally.plans.marts import media_daily
from playtally.schemas import DATE, LONG, MEDIA_DAY, STRING, build_struct
from playtally.sources import files
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable, create_small_df

log = logging.getLogger(__name__)

_NIGHT_OUTCOME_SCHEMA = build_struct(
    event_date=DATE,
    outcome=STRING,
    live_date=DATE,
    live_videos=LONG,
    live_loads=LONG,
    live_plays=LONG,
)


def release_nights(
    lake: Lake, pages: str, first_day: date, last_day: date, records: str | None = None
) -> DataFrame:
    """Load and publish each night in a range; return its outcome and the live report's totals.

    A night is ``failed`` if no fetch run succeeded, the video ``records`` (by default the raw
    store) are missing, or a write fails. It is ``empty`` if its runs returned no events. Otherwise
    it is ``published``: its events and the media table are written, then used to report engagement
    for its known videos. Outcomes are saved to ``reports/night_outcomes``.
    """
    nights = date_range(first_day, last_day)
    outcomes = _release_with_fallback(lake, pages, records, nights)

    published_versions = _get_published_versions(lake)
    live_dates = {
        night: max((day for day in published_versions if day <= night), default=None)
        for night in nights
    }
    totals = _compute_report_totals(
        lake, {day: published_versions[day] for day in live_dates.values() if day}
    )
    rows = [
        (night, outcomes[night], day, *totals[day]) for night, day in live_dates.items()
    ]
    outcomes_table = PartitionedTable(
        lake.spark,
        lake.report_path("night_outcomes"),
        _NIGHT_OUTCOME_SCHEMA,
        "event_date",
    )
    outcomes_table.replace_partitions(
        create_small_df(lake.spark, rows, _NIGHT_OUTCOME_SCHEMA)
    )
    return outcomes_table.read(nights)


def read_live_report(lake: Lake) -> DataFrame:
    """Read the report for the latest published night."""
    published_versions = _get_published_versions(lake)
    if not published_versions:
        raise FileNotFoundError(
            f"No night was published under {lake.report_path('releases')}."
        )
    latest_day = max(published_versions)
    return _get_version_table(lake, published_versions[latest_day]).read([latest_day])


def _release_with_fallback(
    lake: Lake, pages: str, records: str | None, nights: list[date]
) -> dict[date, str]:
    """Release all nights in one batch. On error, retry each separately to isolate failures."""
    try:
        return _release_nights(lake, pages, records, nights)
    except (OSError, PySparkException, Py4JJavaError) as error:
        log.error("The nights from %s to %s failed: %s", nights[0], nights[-1], error)
    if len(nights) == 1:
        return {nights[0]: "failed"}
    return {
        night: _release_with_fallback(lake, pages, records, [night])[night]
        for night in nights
    }


def _release_nights(
    lake: Lake, pages: str, records: str | None, nights: list[date]
) -> dict[date, str]:
    video_records = read_records(lake, records)
    outcomes = load_days(lake, pages, nights)
    loaded_nights = [night for night in nights if outcomes[night] == "loaded"]
    if loaded_nights:
        replace_media(lake, video_records)
        version = max(_get_published_versions(lake).values(), default=0) + 1
        report = with_media(
            media_daily(lake.events.read(loaded_nights)), lake.read_media()
        )
        _get_version_table(lake, version).replace(report)
        for night in loaded_nights:
            files.touch(
                lake.spark, lake.report_path(f"releases/published/{night}_{version}")
            )
    return outcomes | dict.fromkeys(loaded_nights, "published")


def _get_version_table(lake: Lake, version: int) -> PartitionedTable:
    path = lake.report_path(f"releases/{version}")
    return PartitionedTable(lake.spark, path, MEDIA_DAY, "event_date")


def _get_published_versions(lake: Lake) -> dict[date, int]:
    """Map each published night to the latest version containing its report."""
    markers = files.list_child_names(lake.spark, lake.report_path("releases/published"))
    marker_parts = (marker.split("_") for marker in markers)
    return dict(
        sorted((date.fromisoformat(day), int(version)) for day, version in marker_parts)
    )


def _compute_report_totals(
    lake: Lake, versions: dict[date, int]
) -> dict[date | None, tuple]:
    """Count the videos, loads and plays in each given night's report; null if there is no report."""
    totals = {None: (None, None, None)} | dict.fromkeys(versions, (0, 0, 0))
    for version in set(versions.values()):
        report = _get_version_table(lake, version).read(
            day for day in versions if versions[day] == version
        )
        daily_totals = report.groupBy("event_date").agg(
            count("*"), F.sum("unique_loads"), F.sum(zeroifnull("unique_plays"))
        )
        totals |= {row[0]: row[1:] for row in daily_totals.collect()}
    return totals


def nightly_release_gate(
    spark: SparkSession,
    snapshot_dir: str,
    first_day: date = date(2024, 3, 30),
    last_day: date = date(2024, 4, 8),
) -> DataFrame:
    """Return each night's release outcome and the resulting live report for a new installation."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    pages_path = snapshot.path("event_pages")
    records_path = snapshot.path("media_records")
    return release_nights(lake, pages_path, first_day, last_day, records_path)
