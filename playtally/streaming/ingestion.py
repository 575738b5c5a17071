"""Streaming ingestion of event pages and curation of raw lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from playtally.ingest.events import parse_lines, get_rejected_lines, get_valid_events
from playtally.ingest.pages import parse_pages, explode_events
from playtally.jobs.maintenance import find_new_events
from playtally.operators.reuse import cached
from playtally.schemas import DOUBLE, INT, LONG, STRING, build_struct
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import collect_distinct_values
from playtally.streaming.runner import for_each_batch, start, await_queries

LANDED_EVENT = build_struct(
    run_id=LONG,
    media_id=STRING,
    page_no=INT,
    position=INT,
    visitor_id=STRING,
    ip_address=STRING,
    country=STRING,
    event_key=STRING,
    watched_percent=DOUBLE,
    event_timestamp=STRING,
)


def start_page_landing(
    lake: Lake, pages: DataFrame, every: timedelta | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start streams that append events from valid pages as JSON Lines and quarantine invalid pages.

    A stream cannot wait for a run to complete, so each page is validated independently. Both
    outputs use Spark's file sink, whose metadata log hides files from uncommitted batches.
    """
    parsed = parse_pages(pages)
    event_writer = (
        explode_events(parsed).select(*LANDED_EVENT.names).writeStream.format("json")
    )
    quarantine_writer = (
        parsed.filter(isnull("events")).drop("events").writeStream.format("parquet")
    )
    return (
        start(
            event_writer.option("path", lake.landed_events_path),
            lake,
            "page_events",
            every,
        ),
        start(
            quarantine_writer.option("path", lake.quarantine_path("pages")),
            lake,
            "bad_pages",
            every,
        ),
    )


def read_landed_events(lake: Lake) -> DataFrame:
    """Read the events written by the page landing stream."""
    return lake.spark.read.schema(LANDED_EVENT).json(lake.landed_events_path)


def start_event_curation(
    lake: Lake, lines: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that parses raw lines and appends new, valid events to the curated table.

    An event's key includes its timestamp, so each batch is deduplicated against only the partitions
    that hold events for its days. This catches duplicates regardless of how late they arrive or
    which job wrote the original, and makes replays idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(parse_lines(batch).drop("time_text")) as parsed:
            rejected = get_rejected_lines(parsed)
            if not rejected.isEmpty():
                lake.quarantine(f"stream_lines/batch={batch_id}", rejected)
            valid_events = get_valid_events(parsed)
            days = collect_distinct_values(valid_events, "event_date")
            lake.events.append(find_new_events(lake, valid_events, days))
        lake.catalog.register_days(days)

    return start(for_each_batch(lines, process_batch), lake, "event_curation", every)


def stream_page_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's pages and return the raw events with their position in the page."""
    lake = Lake.sandbox(spark)
    await_queries(
        *start_page_landing(lake, Snapshot(spark, snapshot_dir).stream("event_pages"))
    )
    return read_landed_events(lake)


def stream_event_curation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's raw lines and return the curated events table."""
    lake = Lake.sandbox(spark)
    await_queries(
        start_event_curation(
            lake, Snapshot(spark, snapshot_dir).stream("raw_event_lines")
        )
    )
    return lake.events.read()
