"""Consolidate events from all sources into a single deduplicated table."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.functions.times import parse_timestamp, utc_date
from playtally.ingest.events import (
    EVENT_KEY,
    parse_lines,
    get_rejected_lines,
    get_valid_events,
)
from playtally.ingest.pages import parse_pages, explode_events
from playtally.operators.reuse import materialize
from playtally.sources.lake import Lake
from playtally.sources.landing import read_event_pages
from playtally.sources.snapshot import Snapshot

_SOURCE_FLAGS = ("in_stored", "in_pages", "in_raw")
_DETAIL_COLUMNS = ("watched_percent", "ip_address", "country")
_EVENT_LINEAGE_SCHEMA = StructType(
    [
        *schemas.EVENT,
        *schemas.build_struct(**dict.fromkeys(_SOURCE_FLAGS, schemas.BOOLEAN)),
    ]
)


def consolidate_events(lake: Lake, pages: str, lines: str | None = None) -> DataFrame:
    """Rebuild the curated table from its own rows, valid ``pages`` and the raw zone or ``lines``.

    Events are deduplicated by highest progress, partitioned by UTC date and returned with source
    lineage flags. Valid pages from failed runs are included. Invalid pages, rejected lines and
    events without a timestamp are quarantined. The existing table stays available until the new one
    is complete, and the job is safe to rerun at any point.
    """
    responses = parse_pages(read_event_pages(lake.spark, pages))
    responses = materialize(
        responses.withColumn("body", when(isnull("events"), col("body")))
    )
    lake.quarantine(
        "consolidation/pages", responses.filter(isnull("events")).drop("events")
    )
    parsed_lines = materialize(
        parse_lines(lake.read_raw_lines(lines)).drop("time_text")
    )
    lake.quarantine("consolidation/lines", get_rejected_lines(parsed_lines))

    page_events = explode_events(responses)
    timestamp = parse_timestamp("event_timestamp")
    lake.quarantine("consolidation/page_events", page_events.filter(timestamp.isNull()))
    stored_events = lake.events.read_for_update()
    _quarantine_undated(lake, stored_events.filter(isnull("event_timestamp")))

    sources = (
        stored_events,
        page_events.withColumn("event_timestamp", timestamp),
        get_valid_events(parsed_lines),
    )
    tagged_sources = (
        events.select(
            *EVENT_KEY,
            struct(*_DETAIL_COLUMNS).alias("details"),
            lit(name).alias("source"),
        )
        for name, events in zip(_SOURCE_FLAGS, sources)
    )
    consolidated_events = (
        reduce(DataFrame.union, tagged_sources)
        .dropna(subset="event_timestamp")
        .groupBy(*EVENT_KEY)
        .agg(
            F.max("details").alias("details"),
            *(bool_or(col("source") == name).alias(name) for name in _SOURCE_FLAGS),
        )
        .select("*", "details.*", utc_date("event_timestamp").alias("event_date"))
    )
    table = replace(lake.events, schema=_EVENT_LINEAGE_SCHEMA)
    table.replace(consolidated_events)
    lake.catalog.register_all_days()
    return table.read()


def _quarantine_undated(lake: Lake, undated_events: DataFrame) -> None:
    """Append undated events to quarantine. Overwriting could lose the only copy of these rows."""
    quarantine_table = replace(
        lake.events, path=lake.quarantine_path("consolidation/stored_events")
    )
    quarantine_table.append(undated_events.exceptAll(quarantine_table.read()))


def event_lake_consolidation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Consolidate the snapshot's stored events, pages and raw lines, and return the result."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.events.replace(snapshot.events)
    return consolidate_events(
        lake, snapshot.path("event_pages"), snapshot.path("raw_event_lines")
    )
