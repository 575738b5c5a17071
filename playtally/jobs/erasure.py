"""Erase the events of visitors who have been inactive since a cutoff date.

Active visitors are derived from the partitions on or after the cutoff, which the job never
modifies. A restart therefore retains the same visitors, and no list of erased visitors is stored.
"""

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from playtally.functions.times import utc_date
from playtally.ingest.events import parse_lines
from playtally.operators.joins import lookup
from playtally.operators.json_text import with_parsed_json
from playtally.operators.reuse import materialize, shuffle_cleanup
from playtally.schemas import DATE, STRING, build_struct
from playtally.session import create_scratch_folder, reserve_scratch_schema
from playtally.sources import files
from playtally.sources.lake import Lake
from playtally.sources.landing import read_raw_lines
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import (
    Day,
    PartitionedTable,
    collect_distinct_values,
    nearest_date,
    create_empty_df,
)

_SNAPSHOT_CUTOFF = date(2024, 3, 1)


class IncompleteErasure(RuntimeError):
    """Raised when rows to erase remain in ``folders``, which only the lake's owner may clear."""

    def __init__(self, folders: list[str]):
        super().__init__("\n".join(["Rows of lapsed visitors remain in:", *folders]))
        self.folders = folders


@dataclass(frozen=True)
class _Zone:
    """A date-partitioned lake zone of typed events or raw text lines."""

    name: str
    table: PartitionedTable

    def read(self, days: list[Day]) -> DataFrame:
        """Read the given partitions, including ``visitor_id`` and ``event_date`` columns."""
        df = self._stored(days)
        return df if "visitor_id" in df.columns else _with_visitor_id(df)

    def count(self, days: list[Day], count_col: str) -> DataFrame:
        """Count the rows in each of the given partitions without parsing them."""
        return (
            self._stored(days).groupBy("event_date").agg(F.count("*").alias(count_col))
        )

    def days_before(self, cutoff: date) -> list[Day]:
        """List the partitions before ``cutoff``, which are eligible for erasure."""
        return [day for day in self.table.partitions() if nearest_date(day) < cutoff]

    def days_since(self, cutoff: date) -> list[Day]:
        """List the partitions on or after ``cutoff``, whose visitors count as active."""
        return [day for day in self.table.partitions() if nearest_date(day) >= cutoff]

    def _stored(self, days: list[Day]) -> DataFrame:
        if self.table.file_format != "text":
            return self.table.read(days)
        lines = read_raw_lines(self.table.spark, self.table.path, days)
        return lines.select("line", col("folder_date").alias("event_date"))


def erase_lapsed_visitors(
    lake: Lake, cutoff: date, sandbox: files.OwnedFolder | None = None
) -> DataFrame:
    """Erase rows before ``cutoff`` whose visitor is null or inactive since then, in both zones.

    Only affected partitions are rewritten, and retained raw lines keep their original text even if
    malformed. Saves and returns before/after row counts and erased visitor counts per zone and day.

    A partition with no retained rows is unregistered. Its folder is deleted only if it is inside
    the ``sandbox`` where this run created the lake. Otherwise the job finishes its other work, then
    raises an ``IncompleteErasure`` listing the folder. The page stream's output is reported
    the same way, since only that stream may modify its files. Copies outside the zones' tables,
    such as summaries, are not modified.
    """
    zones = [_Zone("curated", lake.events), _Zone("raw", _get_raw_text_table(lake))]
    for zone in zones:
        zone.table.recover()
        # If a zone were missing, visitors active only in that zone would be treated as lapsed.
        if not files.exists(lake.spark, zone.table.path):
            raise FileNotFoundError(
                f"There is no {zone.name} zone at {zone.table.path}."
            )

    zone_reports, uncleared_folders = [], []
    with shuffle_cleanup(lake.spark):
        streamed_visits = _read_streamed_visits(lake)
        recent_dfs = [zone.read(zone.days_since(cutoff)) for zone in zones]
        recent_dfs.append(streamed_visits.filter(col("event_date") >= cutoff))
        recent_visitors = reduce(
            DataFrame.union, (df.select("visitor_id") for df in recent_dfs)
        )
        active_visitors = materialize(recent_visitors.dropna().distinct())

        for zone in zones:
            plan = materialize(_plan_erasure(zone, active_visitors, cutoff))
            affected = plan.filter(col("rows_kept") < col("rows_before"))
            days_to_rewrite = collect_distinct_values(
                affected.filter(col("rows_kept") > 0), "event_date"
            )
            days_to_drop = collect_distinct_values(
                affected.filter(col("rows_kept") == 0), "event_date"
            )
            if days_to_rewrite:
                identified_rows = zone.read(days_to_rewrite).dropna(subset="visitor_id")
                zone.table.rewrite(
                    lookup(
                        identified_rows, active_visitors, ["visitor_id"], "left_semi"
                    )
                )
            if zone.table is lake.events:
                lake.catalog.register_days(days_to_rewrite)
                lake.catalog.drop_partitions(days_to_drop)
            uncleared_folders += _delete_sandbox_folders(
                [zone.table.folder(day) for day in days_to_drop], sandbox
            )
            zone_reports.append(
                _build_erasure_report(zone, plan, days_to_rewrite + days_to_drop)
            )

        old_visits = streamed_visits.filter(col("event_date") < cutoff)
        if not lookup(
            old_visits, active_visitors, ["visitor_id"], "left_anti"
        ).isEmpty():
            uncleared_folders.append(lake.landed_events_path)

    report = lake.report("erasure", reduce(DataFrame.union, zone_reports))
    if uncleared_folders:
        raise IncompleteErasure(uncleared_folders)
    return report


def _get_raw_text_table(lake: Lake) -> PartitionedTable:
    return replace(
        lake.raw_events,
        schema=build_struct(line=STRING, event_date=DATE),
        file_format="text",
    )


def _with_visitor_id(lines: DataFrame) -> DataFrame:
    parsed = with_parsed_json(
        lines, "fields", col("line"), build_struct(visitor_id=STRING)
    )
    return parsed.withColumn("visitor_id", col("fields.visitor_id")).drop("fields")


def _read_streamed_visits(lake: Lake) -> DataFrame:
    """Read the page stream's visits. Lacking date partitions, they use event or else landing time."""
    if not files.exists(lake.spark, lake.landed_events_path):
        return create_empty_df(
            lake.spark, build_struct(visitor_id=STRING, event_date=DATE)
        )
    events = parse_lines(read_raw_lines(lake.spark, lake.landed_events_path))
    event_date = coalesce("event_date", utc_date("landed_at"))
    return events.select("visitor_id", event_date.alias("event_date"))


def _plan_erasure(zone: _Zone, active_visitors: DataFrame, cutoff: date) -> DataFrame:
    """Count the total rows, rows to retain and lapsed visitors in each partition."""
    visit_counts = (
        zone.read(zone.days_before(cutoff)).groupBy("event_date", "visitor_id").count()
    )
    is_lapsed = isnull("stays")
    counts_before_cutoff = (
        lookup(
            visit_counts,
            active_visitors.withColumn("stays", lit(True)),
            ["visitor_id"],
            "left",
        )
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("rows_before"),
            F.sum(when(is_lapsed, 0).otherwise(col("count"))).alias("rows_kept"),
            F.count(when(is_lapsed, col("visitor_id"))).alias("visitors_erased"),
        )
    )
    counts_since_cutoff = zone.count(zone.days_since(cutoff), "rows")
    return counts_before_cutoff.union(
        counts_since_cutoff.select("event_date", "rows", "rows", lit(0))
    )


def _delete_sandbox_folders(
    folders: list[str], sandbox: files.OwnedFolder | None
) -> list[str]:
    """Delete the folders that are inside this run's sandbox and return the rest."""
    sandbox_folders = [
        folder
        for folder in folders
        if sandbox and folder.startswith(f"{sandbox.path}/")
    ]
    for folder in sandbox_folders:
        sandbox.remove(folder.removeprefix(f"{sandbox.path}/"))
    return [folder for folder in folders if folder not in sandbox_folders]


def _build_erasure_report(
    zone: _Zone, plan: DataFrame, affected_days: list[Day]
) -> DataFrame:
    """Build a zone's per-day report, recounting the rows in ``affected_days`` from storage."""
    unchanged_count = when(col("rows_kept") == col("rows_before"), col("rows_before"))
    return plan.join(
        zone.count(affected_days, "rows_now"), "event_date", "left"
    ).select(
        lit(zone.name).alias("zone"),
        col("event_date").alias("day"),
        "rows_before",
        coalesce(unchanged_count, "rows_now", lit(0)).alias("rows_after"),
        "visitors_erased",
    )


def lapsed_visitor_erasure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Erase visitors inactive since March 2024 and return the counts per zone and day."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = create_scratch_folder(spark, "lake")
    lake = Lake(spark, sandbox.path, reserve_scratch_schema(spark))
    lake.events.append(snapshot.events)
    lake.catalog.register_all_days()
    # A line feed would split the text record. Use a carriage return, which JSON treats the same.
    line = F.replace("line", lit("\n"), lit("\r")).alias("line")
    lines = snapshot.read("raw_event_lines").select(
        line, col("folder_date").alias("event_date")
    )
    _get_raw_text_table(lake).append(lines)
    return erase_lapsed_visitors(lake, _SNAPSHOT_CUTOFF, sandbox)
