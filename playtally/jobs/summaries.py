"""Summary tables that are refreshed incrementally instead of rebuilt."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from playtally import schemas
from playtally.functions.engagement import all_not_null
from playtally.functions.ordering import recency_key
from playtally.ingest.events import parse_lines, get_valid_events
from playtally.operators.joins import lookup
from playtally.operators.ranking import first_per_key
from playtally.operators.reuse import cached
from playtally.plans.marts import media_daily
from playtally.plans.sketches import daily_reach_sketches, roll_up_reach
from playtally.schemas import BINARY, DATE, DOUBLE, STRING, TIMESTAMP, build_struct
from playtally.sources.keyed import KeyedTable
from playtally.sources.lake import Lake
from playtally.sources.landing import read_raw_lines
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import PartitionedTable, collect_distinct_values

LAST_SEEN_SCHEMA = build_struct(
    visitor_id=STRING,
    country=STRING,
    ip_address=STRING,
    last_seen=TIMESTAMP,
    event_key=STRING,
)
_INCOMING_EVENT_SCHEMA = build_struct(
    media_id=STRING, visitor_id=STRING, watched_percent=DOUBLE, event_date=DATE
)
_REACH_SKETCH_SCHEMA = build_struct(channel=STRING, viewers=BINARY, event_date=DATE)


class EngagementSummary:
    """A materialized daily video mart that supports incremental updates.

    Distinct counts are not additive, so dates with new events are recomputed. To support this,
    the maximum ``watched_percent`` of added events is stored per visitor, video and date.
    """

    def __init__(self, lake: Lake):
        self._summary = lake.daily_table("media_daily", schemas.MEDIA_DAY, "event_date")
        self._arrivals = lake.daily_table(
            "media_daily_arrivals", _INCOMING_EVENT_SCHEMA, "event_date"
        )

    def read(self) -> DataFrame:
        """Read the summary."""
        return self._summary.read()

    def rebuild(self, base: DataFrame) -> None:
        """Recompute all partitions from the ``base`` events and all previously added events."""
        combined_df = base.select(*_INCOMING_EVENT_SCHEMA.names).unionByName(
            self._arrivals.read()
        )
        self._summary.replace(media_daily(combined_df))

    def add(self, events: DataFrame, base: DataFrame | None = None) -> None:
        """Add events idempotently, reading and overwriting only the affected date partitions."""
        max_progress_df = events.groupBy("media_id", "visitor_id", "event_date").agg(
            F.max("watched_percent").alias("watched_percent")
        )
        with cached(max_progress_df) as incoming_df:
            affected_days = collect_distinct_values(incoming_df, "event_date")
            existing_df = self._arrivals.read(affected_days)
            combined_df = existing_df.unionByName(incoming_df)
            if base is not None:
                affected_base_df = base.filter(col("event_date").isin(affected_days))
                combined_df = combined_df.unionByName(
                    affected_base_df.select(*_INCOMING_EVENT_SCHEMA.names)
                )
            self._summary.replace_partitions(media_daily(combined_df))
            self._arrivals.append(
                lookup(
                    incoming_df, existing_df, _INCOMING_EVENT_SCHEMA.names, "left_anti"
                )
            )


def build_engagement_summary(lake: Lake) -> None:
    """Build and store the daily video mart from the full curated table."""
    EngagementSummary(lake).rebuild(lake.read_events())


def refresh_engagement_summary(lake: Lake, lines: str) -> None:
    """Incrementally refresh the daily video mart from the raw events at the path ``lines``."""
    EngagementSummary(lake).add(_read_raw_events(lake, lines), base=lake.read_events())


def get_latest_visitor_records(events: DataFrame) -> DataFrame:
    """Return the latest record for each visitor, given either events or last-seen records."""
    last_seen_df = events.withColumnRenamed("event_timestamp", "last_seen").select(
        *LAST_SEEN_SCHEMA.names
    )
    newest_first = recency_key("last_seen", "event_key", "country", "ip_address")
    return first_per_key(last_seen_df, ["visitor_id"], [newest_first])


def open_visitor_table(lake: Lake) -> KeyedTable:
    """Open the table of last-seen records, keyed by ``visitor_id``."""
    return lake.keyed_table("visitors", LAST_SEEN_SCHEMA, "visitor_id")


def upsert_visitors(lake: Lake, events: DataFrame) -> DataFrame:
    """Insert new visitors, update those with newer ``events``, and return the changed rows."""
    action = when(isnull("stored_at"), "inserted").when(
        col("last_seen") > col("stored_at"), "updated"
    )

    def capture_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        timestamps_df = existing_df.select(
            "visitor_id", col("last_seen").alias("stored_at")
        )
        joined_df = lookup(
            incoming_df, timestamps_df, ["visitor_id"], "left"
        ).withColumn("action", action)
        return lake.report(
            "visitor_changes",
            joined_df.filter(all_not_null("action")).drop("stored_at"),
        )

    latest_df = get_latest_visitor_records(
        events.filter(all_not_null("visitor_id", "event_timestamp"))
    )
    open_visitor_table(lake).merge(latest_df, capture_changes)
    return lake.spark.read.parquet(lake.report_path("visitor_changes"))


def refresh_visitors(lake: Lake, lines: str | None = None) -> DataFrame:
    """Update the visitor table from raw ``lines`` if given, otherwise from the full curated table."""
    return upsert_visitors(
        lake, _read_raw_events(lake, lines) if lines else lake.read_events()
    )


def reach_sketches(lake: Lake) -> PartitionedTable:
    """Open the table of daily viewer sketches per channel. Each sketch is a few kilobytes."""
    return lake.daily_table("reach_sketches", _REACH_SKETCH_SCHEMA, "event_date")


def refresh_reach(lake: Lake, day: date | None = None) -> DataFrame:
    """Rebuild the sketches for ``day`` (default: all days) and roll up reach over all sketches."""
    events = lake.read_events(day, day)
    reach_sketches(lake).replace_partitions(
        daily_reach_sketches(events, lake.read_media())
    )
    return roll_up_reach(reach_sketches(lake).read())


def _read_raw_events(lake: Lake, lines: str) -> DataFrame:
    return get_valid_events(parse_lines(read_raw_lines(lake.spark, lines)))


def media_daily_incremental_refresh(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Return the daily video mart after ingesting the raw events, with affected rows flagged."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    new_events = _read_raw_events(lake, snapshot.path("raw_event_lines"))
    summary = EngagementSummary(lake)
    summary.rebuild(snapshot.events)
    summary.add(new_events, base=snapshot.events)

    join_keys = ["event_date", "media_id"]
    refreshed_keys_df = new_events.select(
        *join_keys, lit(True).alias("refreshed")
    ).distinct()
    return lookup(summary.read(), refreshed_keys_df, join_keys, "left").fillna(
        {"refreshed": False}
    )


def visitor_info_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the visitor table after upserting the raw events, with the action for each row."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    upsert_visitors(lake, snapshot.events)
    raw_path = snapshot.path("raw_event_lines")
    changes_df = refresh_visitors(lake, raw_path).select("visitor_id", "action")
    visitors_df = open_visitor_table(lake).read().drop("event_key")
    return lookup(visitors_df, changes_df, ["visitor_id"], "left").fillna(
        {"action": "kept"}
    )


def approx_reach_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate weekly, monthly and all-time viewers per channel from stored daily sketches."""
    snapshot = Snapshot(spark, snapshot_dir)
    sketch_table = reach_sketches(Lake.sandbox(spark))
    sketch_table.replace(daily_reach_sketches(snapshot.events, snapshot.media))
    return roll_up_reach(sketch_table.read())
