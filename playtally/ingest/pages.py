"""Extract raw events from landed pages of the event listing API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType

from playtally import schemas
from playtally.operators.joins import lookup
from playtally.operators.json_text import with_parsed_json
from playtally.sources.landing import HTTP_OK

# Number of events on a full page; a shorter page marks the end of pagination.
PAGE_SIZE = 100

_RUN_KEY = ["start_date", "run_id"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``events``, which is null unless the request succeeded and its body is a JSON array."""
    success_body = when(col("http_status") == HTTP_OK, col("body"))
    return with_parsed_json(pages, "events", success_body, ArrayType(schemas.API_EVENT))


def summarize_runs(parsed_pages: DataFrame) -> DataFrame:
    """Count the pages and events of each fetch run, per requested day.

    Any invalid page marks the run as failed: a run stops at its first failure, so there is no way
    to know how much of the requested data it fetched.
    """
    return (
        parsed_pages.groupBy(*_RUN_KEY)
        .agg(
            count("*").alias("page_count"),
            count_if(isnull("events")).alias("bad_pages"),
            coalesce(F.sum(array_size("events")), lit(0)).alias("event_count"),
        )
        .withColumn("failed", col("bad_pages") > 0)
    )


def explode_events(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per event, using the raw zone's column names."""
    page_cols = ["run_id", "media_id", "start_date", "page_no"]
    return parsed_pages.select(
        *page_cols, posexplode("events").alias("index", "event")
    ).select(
        *page_cols,
        (col("index") + 1).alias("position"),
        col("event.visitor_key").alias("visitor_id"),
        col("event.ip").alias("ip_address"),
        "event.country",
        "event.event_key",
        col("event.percent_viewed").alias("watched_percent"),
        col("event.received_at").alias("event_timestamp"),
    )


def get_successful_run_events(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return events from the runs that ``summarize_runs`` did not mark as failed."""
    failed_runs = runs.filter("failed").select(*_RUN_KEY)
    return explode_events(lookup(parsed_pages, failed_runs, _RUN_KEY, "left_anti"))
