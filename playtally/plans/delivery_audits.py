"""Data quality checks for delivered API pages and raw zone lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    schema_of_variant,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, VariantType

from playtally import schemas
from playtally.functions.engagement import all_not_null
from playtally.functions.times import date_range, utc_date, parse_local_date
from playtally.ingest.events import EVENT_KEY, parse_lines, get_valid_events
from playtally.ingest.pages import PAGE_SIZE, parse_pages
from playtally.operators.joins import lookup
from playtally.operators.json_text import with_parsed_json
from playtally.operators.reuse import materialize
from playtally.sources.snapshot import Snapshot

_LISTING_KEY = ("run_id", "media_id")


def audit_listings(
    pages: DataFrame, listing: Sequence[str] = _LISTING_KEY
) -> DataFrame:
    """Check whether the paginated listing for each run and video is complete.

    A complete listing has no invalid or missing pages, and its last page is the only one with
    fewer than ``PAGE_SIZE`` events.
    """
    page_length = array_size("events")
    listings = (
        parse_pages(pages)
        .groupBy(*listing)
        .agg(
            count("*").alias("page_count"),
            count_if(page_length.isNull()).alias("bad_pages"),
            count_if(col("page_no") >= 1).alias("numbered_pages"),
            F.max("page_no").alias("last_page"),
            F.min(when(page_length < PAGE_SIZE, col("page_no"))).alias(
                "first_short_page"
            ),
            coalesce(F.sum(page_length), lit(0)).alias("event_count"),
        )
    )
    missing_pages = greatest("last_page", lit(0)) - col("numbered_pages")
    has_valid_end = col("first_short_page").eqNullSafe(col("last_page"))
    return listings.select(
        *listing,
        "page_count",
        "bad_pages",
        missing_pages.alias("missing_pages"),
        "event_count",
        ((col("bad_pages") == 0) & (missing_pages == 0) & has_valid_end).alias(
            "complete"
        ),
    )


def find_missing_listings(
    pages: DataFrame, tracked: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the (day, tracked video) pairs in a date range that need to be refetched.

    A pair is delivered once a successful run returns a complete listing for it. Otherwise the
    ``reason`` is ``not_requested``, ``incomplete``, or ``run_failed`` if a complete listing was
    part of a failed run. On a day with no pages, every video is missing. Only the missing days of
    each video are exploded into rows.
    """
    days = lit(date_range(first_day, last_day))
    daily_pages = pages.filter(col("start_date").between(first_day, last_day))
    listings = materialize(audit_listings(daily_pages, ("start_date", *_LISTING_KEY)))
    runs = listings.groupBy("start_date", "run_id").agg(
        (F.sum("bad_pages") > 0).alias("failed")
    )
    attempts = (
        lookup(listings, runs, ["start_date", "run_id"])
        .groupBy("start_date", "media_id")
        .agg(
            count("*").alias("attempts"),
            bool_or("complete").alias("complete"),
            bool_or(col("complete") & ~col("failed")).alias("delivered"),
        )
    )
    day_states = collect_list(struct("start_date", struct("attempts", "complete")))
    videos = attempts.groupBy("media_id").agg(
        collect_list(when(col("delivered"), col("start_date"))).alias("delivered"),
        map_from_entries(day_states).alias("states"),
    )
    missing_days = coalesce(array_except(days, "delivered"), days)
    state = col("states")[col("start_date")]
    reason = when(state.isNull(), "not_requested").when(state["complete"], "run_failed")
    return (
        lookup(tracked, videos, ["media_id"], "left")
        .withColumn("start_date", explode(missing_days))
        .select(
            "start_date",
            "media_id",
            reason.otherwise("incomplete").alias("reason"),
            zeroifnull(state["attempts"]).alias("attempts"),
        )
    )


def field_drift(lines: DataFrame) -> DataFrame:
    """Count top-level fields by JSON type per date partition, including those not in the schema."""
    variant_type = schema_of_variant("value")
    json_type = (
        when(variant_type == "STRING", "string")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    # Count each line once, using its first exploded field or the null row of an empty object.
    is_first_field = coalesce("index", lit(0)) == 0
    counts = (
        with_parsed_json(
            lines, "fields", col("line"), MapType(schemas.STRING, VariantType())
        )
        .filter(all_not_null("fields"))
        .select(
            "folder_date",
            posexplode_outer("fields").alias("index", "field_name", "value"),
        )
        .groupBy("folder_date", "field_name", json_type.alias("json_type"))
        .agg(count("*").alias("line_count"), count_if(is_first_field).alias("opened"))
    )
    counts = materialize(counts)
    folder_totals = counts.groupBy("folder_date").agg(
        F.sum("opened").alias("folder_lines")
    )
    return lookup(
        counts.filter(all_not_null("field_name")), folder_totals, ["folder_date"]
    ).select(
        "folder_date",
        "field_name",
        "json_type",
        "line_count",
        (col("line_count") / col("folder_lines")).alias("line_share"),
        col("field_name").isin(schemas.RAW_EVENT.names).alias("declared"),
    )


def date_drift(lines: DataFrame) -> DataFrame:
    """Measure the offset between partition date and UTC event date, and the arrival delay."""
    return (
        parse_lines(lines)
        .filter(isnull("reason"))
        .groupBy("folder_date", datediff("folder_date", "event_date").alias("days_off"))
        .agg(
            count("*").alias("line_count"),
            count_if(parse_local_date("time_text") != col("event_date")).alias(
                "offset_shifted"
            ),
            F.max(datediff(utc_date("landed_at"), "event_date")).alias(
                "max_landing_days"
            ),
        )
    )


def reconcile(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Count events per UTC date that are only in the raw zone, only in the curated table, or both.

    Uses a union and aggregation instead of a full outer join, so both sides are shuffled once and
    duplicates are combined map-side.
    """
    raw = get_valid_events(parse_lines(lines)).withColumn("is_raw", lit(True))
    curated = events.filter(all_not_null("event_timestamp")).withColumn(
        "is_raw", lit(False)
    )
    is_raw = col("is_raw")
    progress = col("watched_percent")
    events_by_key = (
        raw.unionByName(curated)
        .groupBy(*EVENT_KEY)
        .agg(
            bool_or(is_raw).alias("in_raw"),
            bool_or(~is_raw).alias("in_curated"),
            F.max(when(is_raw, progress)).alias("raw_progress"),
            F.max(when(~is_raw, progress)).alias("curated_progress"),
        )
    )
    in_both = col("in_raw") & col("in_curated")
    progress_matches = col("raw_progress").eqNullSafe(col("curated_progress"))
    return events_by_key.groupBy(utc_date("event_timestamp").alias("utc_date")).agg(
        count_if(in_both).alias("in_both"),
        count_if(~col("in_curated")).alias("raw_only"),
        count_if(~col("in_raw")).alias("curated_only"),
        count_if(in_both & ~progress_matches).alias("progress_differs"),
    )


def event_page_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each paginated listing's completeness and its invalid and missing page counts."""
    return audit_listings(Snapshot(spark, snapshot_dir).read("event_pages"))


def event_refetch_worklist(
    spark: SparkSession,
    snapshot_dir: str,
    first_day: date = date(2024, 3, 30),
    last_day: date = date(2024, 4, 8),
) -> DataFrame:
    """List the (day, tracked video) pairs in a date range that need refetching, with the reason."""
    snapshot = Snapshot(spark, snapshot_dir)
    pages = snapshot.read("event_pages")
    tracked = snapshot.read("tracked_media")
    return find_missing_listings(pages, tracked, first_day, last_day)


def raw_field_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each raw date partition to detect schema drift early."""
    return field_drift(Snapshot(spark, snapshot_dir).read("raw_event_lines"))


def event_date_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report partition offsets and arrival delays in days, to size the reprocessing window."""
    return date_drift(Snapshot(spark, snapshot_dir).read("raw_event_lines"))


def raw_curated_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report daily counts of raw-only events, curated-only events and progress mismatches."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reconcile(snapshot.read("raw_event_lines"), snapshot.events)
