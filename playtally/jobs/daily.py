"""Daily event loads: scheduled runs, catch-up after outages and recovery from partial loads."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    when,
    xxhash64,
)

from playtally.ingest.events import curate_by_folder, parse_lines, get_rejected_lines
from playtally.ingest.pages import (
    get_successful_run_events,
    parse_pages,
    summarize_runs,
)
from playtally.operators.reuse import cached, materialize
from playtally.schemas import BOOLEAN, DATE, LONG, STRING, build_struct
from playtally.sources.catalog import EVENTS_TABLE
from playtally.sources.lake import Lake
from playtally.sources.landing import read_event_pages, read_raw_lines, list_landed_days
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable, collect_distinct_values

log = logging.getLogger(__name__)

_FETCH_RUN_SCHEMA = build_struct(
    start_date=DATE,
    run_id=LONG,
    page_count=LONG,
    bad_pages=LONG,
    event_count=LONG,
    failed=BOOLEAN,
)
_DAY_OUTCOME_SCHEMA = build_struct(
    event_date=DATE,
    outcome=STRING,
    failed_runs=LONG,
    raw_rows=LONG,
    curated_rows=LONG,
    delivery=LONG,
)


class IncompleteDay(RuntimeError):
    """Raised when a day's input data is missing or incomplete."""


def yesterday() -> date:
    """Return the most recent complete UTC day."""
    return datetime.now(timezone.utc).date() - timedelta(days=1)


def fetch_runs(lake: Lake) -> PartitionedTable:
    """Return the report table of all processed daily fetch runs, including failed ones."""
    return PartitionedTable(
        lake.spark, lake.report_path("fetch_runs"), _FETCH_RUN_SCHEMA, "start_date"
    )


def load_day(
    lake: Lake, pages: str, day: date | None = None, strict: bool = False
) -> None:
    """Load one day (default: yesterday) from its landed ``pages`` into the curated table.

    Fails if none of the day's fetch runs succeeded, so that a scheduler can detect it. With
    ``strict``, it also fails if any run failed, after loading the successful runs.
    """
    day = day or yesterday()
    if load_days(lake, pages, [day])[day] == "failed":
        raise IncompleteDay(
            f"No fetch run of {day} succeeded; see {fetch_runs(lake).path}."
        )
    if strict and collect_distinct_values(fetch_runs(lake).read([day]), "failed") != [
        False
    ]:
        raise IncompleteDay(
            f"{day} was not delivered whole; see {fetch_runs(lake).path}."
        )


def load_days(lake: Lake, pages: str, days: Sequence[date]) -> dict[date, str]:
    """Overwrite each day's raw and curated partitions, and return the outcome per day.

    The outcome is ``loaded``, ``empty``, or ``failed`` if no run succeeded. Pages for the given
    days are read in a single pass. Other days, and days that are ``failed`` or ``empty``, keep
    their existing data. A partition is registered in the catalog only after it is written.
    """
    day_pages = read_event_pages(lake.spark, pages, days)
    with cached(parse_pages(day_pages).drop("body")) as parsed_pages:
        fetch_runs(lake).replace_partitions(summarize_runs(parsed_pages))
        runs = fetch_runs(lake).read(days)
        outcomes = dict.fromkeys(days, "failed")
        for row in _compute_day_outcomes(runs).collect():
            outcomes[row.event_date] = row.outcome
            level = logging.WARNING if row.failed_runs else logging.INFO
            log.log(
                level,
                "%s: %s, %d failed runs",
                row.event_date,
                row.outcome,
                row.failed_runs,
            )
        loaded_days = [day for day in days if outcomes[day] == "loaded"]
        if not loaded_days:
            return outcomes
        events = get_successful_run_events(parsed_pages, runs).withColumnRenamed(
            "start_date", "event_date"
        )
        lake.raw_events.replace_partitions(events)

    lines = read_raw_lines(lake.spark, lake.raw_events.path, loaded_days)
    lake.events.replace_partitions(
        curate_by_folder(parse_lines(lines, need_time=False))
    )
    lake.catalog.register_days(loaded_days)
    return outcomes


def recurate_day(lake: Lake, day: date, lines: str | None = None) -> None:
    """Rebuild one day's curated partition from the raw zone or an alternative ``lines`` path.

    This recovers a load interrupted after writing the raw partition, without needing the pages.
    """
    day_lines = read_raw_lines(lake.spark, lines or lake.raw_events.path, [day])
    with cached(parse_lines(day_lines, need_time=False)) as parsed_lines:
        lake.quarantine(f"day_lines/{day}", get_rejected_lines(parsed_lines))
        lake.events.replace_partitions(curate_by_folder(parsed_lines))
    lake.catalog.register_days([day])


def catch_up(
    lake: Lake, pages: str, first_day: date | None = None, days_per_step: int = 14
) -> DataFrame:
    """Load every day with new or changed pages, and return the outcome of all days with pages.

    A day is skipped if its pages are unchanged since its last load, so a refetch triggers a reload.
    Days before ``first_day`` are ignored. Outcomes are checkpointed after each batch of
    ``days_per_step`` days, so an interruption loses at most one batch of work.
    """
    state_path = lake.state_path("loaded_days")
    state_table = PartitionedTable(
        lake.spark, state_path, _DAY_OUTCOME_SCHEMA, "event_date"
    )
    requested_days = [
        day for day in list_landed_days(lake.spark, pages) if day >= (first_day or day)
    ]

    for offset in range(0, len(requested_days), days_per_step):
        batch_days = requested_days[offset : offset + days_per_step]
        checksums = _compute_delivery_checksums(
            read_event_pages(lake.spark, pages, batch_days)
        )
        pending = materialize(
            checksums.join(state_table.read(batch_days), checksums.columns, "left_anti")
        )
        pending_days = collect_distinct_values(pending, "event_date")
        if not pending_days:
            continue
        outcomes = load_days(lake, pages, pending_days)
        loaded_events = lake.events.read(
            day for day in pending_days if outcomes[day] == "loaded"
        )
        row_counts = loaded_events.groupBy("event_date").agg(
            count("*").alias("curated_rows")
        )
        batch_outcomes = _compute_day_outcomes(
            fetch_runs(lake).read(pending_days)
        ).join(pending, "event_date")
        state_table.replace_partitions(
            batch_outcomes.join(row_counts, "event_date", "left").fillna(0)
        )
    return state_table.read(requested_days).drop("delivery")


def _compute_delivery_checksums(pages: DataFrame) -> DataFrame:
    """Compute a per-day checksum of page metadata, without reading the response bodies."""
    page_hash = xxhash64("run_id", "media_id", "page_no", "fetched_at", "http_status")
    pages_by_day = pages.groupBy(col("start_date").alias("event_date"))
    return pages_by_day.agg(bit_xor(page_hash).alias("delivery"))


def _compute_day_outcomes(runs: DataFrame) -> DataFrame:
    raw_rows = F.sum(when(col("failed"), 0).otherwise(col("event_count")))
    all_failed = bool_and("failed")
    outcome = (
        when(all_failed, "failed").when(raw_rows == 0, "empty").otherwise("loaded")
    )
    return runs.groupBy(col("start_date").alias("event_date")).agg(
        outcome.alias("outcome"),
        count_if("failed").alias("failed_runs"),
        raw_rows.alias("raw_rows"),
    )


def daily_event_load(
    spark: SparkSession, snapshot_dir: str, day: date = date(2024, 3, 31)
) -> DataFrame:
    """Reload one day from the snapshot's pages and return the full curated table."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.events.replace(snapshot.events)
    load_days(lake, snapshot.path("event_pages"), [day])
    return lake.events.read()


def raw_day_recuration(
    spark: SparkSession, snapshot_dir: str, day: date = date(2024, 2, 20)
) -> DataFrame:
    """Curate one day of the snapshot's raw lines and return the resulting partition."""
    lake = Lake.sandbox(spark)
    recurate_day(lake, day, Snapshot(spark, snapshot_dir).path("raw_event_lines"))
    return lake.catalog.table(EVENTS_TABLE)


def daily_load_catch_up(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load all of the snapshot's pages into an empty lake and return the outcome per day."""
    return catch_up(
        Lake.sandbox(spark), Snapshot(spark, snapshot_dir).path("event_pages")
    )
