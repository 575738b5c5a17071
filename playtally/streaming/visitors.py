"""Streaming visitor tables: latest location and sessions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    count,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.engagement import SESSION_GAP, any_play, all_not_null
from playtally.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from playtally.jobs.summaries import LAST_SEEN_SCHEMA, get_latest_visitor_records
from playtally.operators.joins import lookup
from playtally.operators.timeline import sessionize
from playtally.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, build_struct
from playtally.sources.keyed import KeyedTable
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.streaming.runner import for_each_batch, start, await_queries

_SESSION = build_struct(
    visitor_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_rows=LONG,
    played=BOOLEAN,
    absorbed=BOOLEAN,
    end_day=DATE,
)
_SESSION_KEY = ("end_day", "visitor_id", "session_end")
_LONG_SESSION_PARTITION = date.max


def live_visitors(lake: Lake) -> KeyedTable:
    """Open the visitor table maintained by the stream."""
    return lake.keyed_table("live_visitors", LAST_SEEN_SCHEMA, "visitor_id")


def start_visitor_info(
    lake: Lake, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that maintains each visitor's latest country and IP address.

    Stored rows include every column used to order events, so they can be ranked alongside new
    events and the result does not depend on arrival order.
    """

    def process_batch(batch: DataFrame, _: str) -> None:
        live_visitors(lake).merge(
            get_latest_visitor_records(batch),
            lambda stored, incoming: get_latest_visitor_records(
                stored.unionByName(incoming)
            ),
        )

    return start(for_each_batch(events, process_batch), lake, "visitor_info", every)


def read_sessions(lake: Lake) -> DataFrame:
    """Read the sessions built by the stream, including those that may still be open."""
    return _open_sessions(lake).read().drop("absorbed", "end_day")


def start_sessions(
    lake: Lake, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes out-of-order events, merging sessions a late event bridges.

    Sessions are partitioned by end date, except the few longer than a day, which share a dedicated
    partition. However late an event is, only that partition and the days around the event are read.
    """

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        _open_sessions(lake).merge(
            _aggregate_spans(batch),
            _merge_sessions,
            batch_id,
            reach=_build_session_lookup_keys,
        )

    return start(for_each_batch(events, process_batch), lake, "sessions", every)


def _open_sessions(lake: Lake) -> KeyedTable:
    return lake.keyed_by_day(
        "live_sessions", _SESSION, *_SESSION_KEY, removed="absorbed"
    )


def _build_session_lookup_keys(spans: DataFrame) -> DataFrame:
    """Build the (visitor, partition) keys of all stored sessions the spans could merge with."""
    first_day = utc_date(shift_timestamp("session_start", -SESSION_GAP))
    last_day = utc_date(shift_timestamp("session_end", SESSION_GAP + DAY))
    partitions = array_append(
        sequence(first_day, last_day), lit(_LONG_SESSION_PARTITION)
    )
    return spans.select("visitor_id", explode(partitions).alias("end_day"))


def _aggregate_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one span per visitor and time bucket.

    Buckets are ``SESSION_GAP`` wide, so a visitor's events in one bucket always share a session.
    """
    return (
        events.filter(all_not_null("visitor_id", "event_timestamp"))
        .groupBy(
            "visitor_id", time_bucket("event_timestamp", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            count("*").alias("event_rows"),
            any_play().alias("played"),
        )
        .drop("slot")
    )


def _merge_sessions(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge new spans into stored sessions, adding ``absorbed`` tombstones for superseded keys."""
    intervals = stored.unionByName(spans, allowMissingColumns=True)
    is_long = micros_between("session_start", "session_end") > to_micros(DAY)
    sessions = (
        sessionize(
            intervals, ["visitor_id"], "session_start", "session_end", SESSION_GAP
        )
        .groupBy("visitor_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_rows").alias("event_rows"),
            bool_or("played").alias("played"),
            lit(False).alias("absorbed"),
        )
        .withColumn(
            "end_day",
            when(is_long, _LONG_SESSION_PARTITION).otherwise(utc_date("session_end")),
        )
        .drop("session_no")
    )
    superseded = lookup(
        stored, sessions.select(*_SESSION_KEY), _SESSION_KEY, "left_anti"
    )
    return sessions.unionByName(superseded.withColumn("absorbed", lit(True)))


def stream_visitor_latest_info(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's events and return each visitor's last-seen location and time."""
    lake = Lake.sandbox(spark)
    await_queries(
        start_visitor_info(lake, Snapshot(spark, snapshot_dir).stream("player_events"))
    )
    return live_visitors(lake).read().drop("event_key")


def stream_visitor_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's events and return each visitor's sessions."""
    lake = Lake.sandbox(spark)
    await_queries(
        start_sessions(lake, Snapshot(spark, snapshot_dir).stream("player_events"))
    )
    return read_sessions(lake)
