"""Jobs that set up the catalog and keep its partitions in sync with storage."""

from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from playtally.jobs.media import curate_media
from playtally.plans.marts import VIEWS
from playtally.schemas import DATE, STRING, build_struct
from playtally.sources.catalog import EVENTS_TABLE, MEDIA_TABLE
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import collect_distinct_values, create_small_df


def set_up_catalog(lake: Lake) -> None:
    """Register the schema, both tables with all their partitions, and the three mart views."""
    lake.catalog.register_all_days()
    lake.catalog.register_media()
    for view, template in VIEWS.items():
        lake.catalog.replace_view(view, template)


def restore_snapshot(lake: Lake, snapshot: str) -> None:
    """Load a snapshot's events and video records into the lake and set up its catalog."""
    source = Snapshot(lake.spark, snapshot)
    lake.events.replace_partitions(source.events)
    lake.raw_media.upsert(source.media)
    curate_media(lake)
    set_up_catalog(lake)


def describe_catalog(lake: Lake) -> DataFrame:
    """Return the row count of each table and view, as queried through the catalog."""
    object_kinds = {
        EVENTS_TABLE: "table",
        MEDIA_TABLE: "table",
        **dict.fromkeys(VIEWS, "view"),
    }
    count_dfs = (
        lake.catalog.table(name).agg(
            lit(name).alias("object_name"),
            lit(kind).alias("object_kind"),
            count("*").alias("row_count"),
        )
        for name, kind in object_kinds.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def repair_partitions(lake: Lake) -> DataFrame:
    """Add, relocate and drop catalog partitions to match the date partitions in storage.

    Returns the action taken and the resulting row count per date. Data files are not modified.
    """
    lake.catalog.declare_events()
    return _repair_partitions(lake, lake.catalog.registered_folders())


def _repair_partitions(lake: Lake, catalog_locations: dict[date, str]) -> DataFrame:
    stored_days = set(collect_distinct_values(lake.events.read(), "event_date"))
    matched_days = stored_days & catalog_locations.keys()
    days_to_relocate = {
        day
        for day in matched_days
        if catalog_locations[day] != f"{lake.events.folder(day)}/"
    }
    days_by_action = {
        "dropped": catalog_locations.keys() - stored_days,
        "added": stored_days - matched_days,
        "relocated": days_to_relocate,
        "kept": matched_days - days_to_relocate,
    }
    lake.catalog.drop_partitions(days_by_action["dropped"])
    for day in days_to_relocate:
        lake.catalog.relocate_partition(day)
    lake.catalog.register_days(days_by_action["added"])

    action_rows = [
        (day, action) for action, days in days_by_action.items() for day in days
    ]
    row_counts_df = lake.catalog.table(EVENTS_TABLE).groupBy("event_date").count()
    report_df = (
        create_small_df(
            lake.spark, action_rows, build_struct(event_date=DATE, action=STRING)
        )
        .join(row_counts_df, "event_date", "left")
        .select("event_date", "action", coalesce("count", lit(0)).alias("visible_rows"))
    )
    return lake.report("partition_repair", report_df)


def warehouse_catalog_setup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Restore the snapshot into a sandbox and return the row count of each table and view."""
    lake = Lake.sandbox(spark)
    restore_snapshot(lake, snapshot_dir)
    return describe_catalog(lake)


def partition_registration_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the actions needed to sync the snapshot's catalog with its stored partitions."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.events.replace(snapshot.events)
    # The collected listing has one row per day. Escape the paths so they stay inside the sandbox.
    catalog_locations = {
        day: f"{lake.root}/{quote(folder, safe='/=').replace('.', '%2E')}"
        for day, folder in snapshot.read("catalog_partitions").collect()
    }
    lake.catalog.add_partitions(catalog_locations)
    return _repair_partitions(lake, catalog_locations)
