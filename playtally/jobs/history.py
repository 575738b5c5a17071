"""Load and curate the full event history."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from playtally.functions.times import parse_local_date
from playtally.ingest.events import (
    deduplicate,
    parse_lines,
    get_rejected_lines,
    get_valid_events,
)
from playtally.ingest.pages import (
    get_successful_run_events,
    parse_pages,
    summarize_runs,
)
from playtally.jobs.warehouse import set_up_catalog
from playtally.operators.reuse import materialize
from playtally.plans.marts import summarize_loaded_engagement
from playtally.sources import files
from playtally.sources.catalog import EVENTS_TABLE
from playtally.sources.lake import Lake
from playtally.sources.landing import read_event_pages
from playtally.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def load_history(lake: Lake, pages: str) -> DataFrame:
    """Load events from the bulk runs' landed ``pages`` into the raw zone; return daily row counts.

    Events are partitioned by the local date in their timestamp string, with duplicates and text
    preserved as delivered. Only those partitions are overwritten. Failed runs are reported, and
    events without a parseable timestamp are quarantined.
    """
    parsed_pages = materialize(
        parse_pages(read_event_pages(lake.spark, pages, [None])).drop("body")
    )
    failed_runs = lake.report(
        "bulk_failed_runs", summarize_runs(parsed_pages).filter("failed")
    )
    if not failed_runs.isEmpty():
        log.warning(
            "Some bulk runs failed; see %s", lake.report_path("bulk_failed_runs")
        )
    events = get_successful_run_events(parsed_pages, failed_runs)
    events = events.withColumn("event_date", parse_local_date("event_timestamp"))
    undated_events = events.filter(isnull("event_date")).drop(
        "start_date", "event_date"
    )
    lake.quarantine("bulk_events", undated_events)

    dated_events = events.dropna(subset="event_date")
    lake.raw_events.replace_partitions(dated_events)
    daily_counts = dated_events.groupBy("event_date").agg(count("*").alias("raw_rows"))
    return lake.report("bulk_rows_per_day", daily_counts)


def backfill_events(lake: Lake, lines: str | None = None) -> None:
    """Rebuild the curated table from valid, deduplicated events in the raw zone or raw ``lines``.

    Lines are parsed once into shared scratch space, and invalid ones are quarantined. The old
    table stays in use until the new one is complete, and only then are partitions registered.
    """
    parsed_lines = materialize(
        parse_lines(lake.read_raw_lines(lines)).drop("time_text", "landed_at")
    )
    lake.quarantine("backfill_lines", get_rejected_lines(parsed_lines))
    lake.events.replace(deduplicate(get_valid_events(parsed_lines)))
    lake.catalog.register_all_days()


def bootstrap(lake: Lake, pages: str) -> DataFrame:
    """Build a new installation's tables and views from bulk pages; return its daily engagement.

    Each stage writes a completion marker, so a restart resumes from the interrupted stage.
    """
    _run_once(lake, "raw", lambda: load_history(lake, pages))
    _run_once(lake, "curated", lambda: backfill_events(lake))
    set_up_catalog(lake)
    return summarize_loaded_engagement(lake.catalog.table(EVENTS_TABLE))


def _run_once(lake: Lake, stage: str, run_stage: Callable[[], object]) -> None:
    marker_path = lake.state_path(f"bootstrap/{stage}")
    if files.exists(lake.spark, marker_path):
        log.info("The %s stage was finished earlier.", stage)
        return
    run_stage()
    files.touch(lake.spark, marker_path)


def bulk_event_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Bulk load the snapshot's pages and return the raw events."""
    lake = Lake.sandbox(spark)
    load_history(lake, Snapshot(spark, snapshot_dir).path("event_pages"))
    return lake.raw_events.read()


def curated_event_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill from the snapshot's raw lines and return the curated table."""
    lake = Lake.sandbox(spark)
    backfill_events(lake, Snapshot(spark, snapshot_dir).path("raw_event_lines"))
    return lake.catalog.table(EVENTS_TABLE)


def history_bootstrap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Bootstrap from the bulk pages and return row, load and play counts per video and day."""
    return bootstrap(
        Lake.sandbox(spark), Snapshot(spark, snapshot_dir).path("event_pages")
    )
