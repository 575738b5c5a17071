"""Maintain the event zones between full rebuilds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, isnull, lit

from playtally.functions.engagement import is_play
from playtally.functions.times import utc_date
from playtally.ingest.events import (
    EVENT_KEY,
    deduplicate,
    parse_lines,
    get_rejected_lines,
    get_valid_events,
)
from playtally.operators.joins import lookup
from playtally.operators.reuse import cached, materialize
from playtally.sources.digests import refresh_folder_digests
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import Day, collect_distinct_values


def find_new_events(lake: Lake, incoming: DataFrame, days: Sequence[Day]) -> DataFrame:
    """Return the deduplicated incoming events for the given UTC ``days`` that are not yet curated."""
    lake.events.recover()
    existing = lake.events.read(_find_partitions_for_days(lake, days))
    existing_keys = existing.select(*EVENT_KEY).distinct()
    return lookup(deduplicate(incoming), existing_keys, EVENT_KEY, "left_anti")


def _find_partitions_for_days(lake: Lake, days: Sequence[Day]) -> list[Day]:
    """Find the partitions containing events that occurred on the given UTC days.

    The daily load partitions events by the requested date, regardless of event time. The event
    dates in each partition are therefore indexed, and recomputed only when the partition changes.
    """
    partitions_by_folder = {
        f"event_date={day}": day for day in lake.events.partitions()
    }
    if not partitions_by_folder or not days:
        return []

    def summarize_folders(folder_names: list[str]) -> DataFrame:
        events = lake.events.read(partitions_by_folder[name] for name in folder_names)
        partition_days = events.select(
            "event_date", utc_date("event_timestamp").alias("day")
        ).distinct()
        return partition_days.withColumn(
            "folder", concat(lit("event_date="), "event_date")
        )

    digest_path = lake.state_path("event_days")
    day_index = refresh_folder_digests(
        lake.spark,
        digest_path,
        lake.events.path,
        list(partitions_by_folder),
        summarize_folders,
    )
    return collect_distinct_values(
        day_index.filter(col("day").isin(days)), "event_date"
    )


def merge_late_events(lake: Lake, lines: str | None = None) -> DataFrame:
    """Insert raw events missing from the curated table; return daily row counts before and after.

    The merge is append-only, so existing files never change, and a rerun or restart skips the rows
    it already inserted. An existing event is matched regardless of which partition it is in.
    """
    existing = lake.events.read_for_update()
    parsed_lines = materialize(
        parse_lines(lake.read_raw_lines(lines)).drop("time_text", "landed_at")
    )
    lake.quarantine("late_lines", get_rejected_lines(parsed_lines))
    incoming = get_valid_events(parsed_lines)
    days = collect_distinct_values(incoming, "event_date")
    new_events = materialize(find_new_events(lake, incoming, days))
    counts_before = materialize(_count_rows_per_day(existing, "rows_before"))
    lake.events.append(new_events)
    lake.catalog.register_days(days)

    report = (
        _count_rows_per_day(lake.events.read(), "rows_after")
        .join(counts_before, "event_date", "left")
        .join(_count_rows_per_day(new_events, "rows_inserted"), "event_date", "left")
        .select("event_date", "rows_before", "rows_inserted", "rows_after")
    )
    return lake.report("late_merge", report.fillna(0))


def compact_events(
    lake: Lake, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Compact and deduplicate date partitions (all by default); return daily row counts.

    The duplicate with the most watch progress is kept, so no play is lost. Rows never move
    between partitions.
    """
    lake.events.recover()
    days = lake.event_days(first_day, last_day)
    existing = lake.events.read(days)
    counts_before = materialize(_count_rows_per_day(existing, "rows_before"))
    lake.events.rewrite(deduplicate(existing, ["event_date", *EVENT_KEY]))
    lake.catalog.register_days(days)

    counts_after = (
        lake.events.read(days)
        .groupBy("event_date")
        .agg(count("*").alias("rows_after"), count_if(is_play()).alias("plays_after"))
    )
    return lake.report("compaction", counts_before.join(counts_after, "event_date"))


def quarantine_lines(lake: Lake, lines: str | None = None) -> DataFrame:
    """Quarantine and return every raw line that cannot be parsed into a dated event.

    The job also reports accepted and rejected line counts per folder, and fails if the accepted
    and quarantined counts do not reconcile with the input count.
    """
    parsed_lines = parse_lines(lake.read_raw_lines(lines))
    with cached(
        parsed_lines.select("line_id", "folder_date", "reason", "line")
    ) as validation_results:
        rejected = lake.quarantine("raw_lines", get_rejected_lines(validation_results))
        line_counts = validation_results.groupBy("folder_date").agg(
            count("*").alias("lines"),
            count_if(isnull("reason")).alias("accepted"),
            count("reason").alias("rejected"),
        )
        line_counts = lake.report("raw_line_balance", line_counts)
    expected_count = (
        line_counts.agg(F.sum(col("lines") - col("accepted"))).first()[0] or 0
    )
    actual_count = rejected.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{expected_count} lines were not accepted, but {actual_count} are in quarantine."
        )
    return rejected


def _count_rows_per_day(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy("event_date").agg(count("*").alias(count_col))


def late_event_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge the snapshot's raw lines into its events and return the daily row counts."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.events.replace(snapshot.events)
    return merge_late_events(lake, snapshot.path("raw_event_lines"))


def curated_partition_compaction(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compact the snapshot's events and return the daily row counts before and after."""
    lake = Lake.sandbox(spark)
    lake.events.replace(Snapshot(spark, snapshot_dir).events)
    return compact_events(lake)


def raw_event_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the snapshot's invalid raw lines with their rejection reason and original text."""
    lines_path = Snapshot(spark, snapshot_dir).path("raw_event_lines")
    return quarantine_lines(Lake.sandbox(spark), lines_path)
