"""Streaming engagement metrics for videos and channels."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.engagement import any_play, cap_progress, is_play, all_not_null
from playtally.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from playtally.operators.joins import lookup
from playtally.operators.reuse import materialize
from playtally.operators.timeline import assign_overlapping_slices
from playtally.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MEDIA_DAY,
    STRING,
    TIMESTAMP,
    build_struct,
)
from playtally.sources.keyed import KeyedTable
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.streaming.runner import for_each_batch, start, await_queries

# Maximum time between an idle load (a load without playback) and the play attributed to it.
MAX_PLAY_DELAY = HOUR

_VIDEO_DAY_KEY = ["event_date", "media_id"]
_AUDIENCE_MEMBER = build_struct(
    event_date=DATE, media_id=STRING, visitor_id=STRING, played=BOOLEAN
)
_WINDOW_KEY = ["day", "window_start", "channel"]
_CHANNEL_WINDOW = build_struct(
    window_start=TIMESTAMP,
    channel=STRING,
    event_rows=LONG,
    play_rows=LONG,
    progress=DOUBLE,
    day=DATE,
)
_VISITOR_ACTIVITY = build_struct(
    media_id=STRING, visitor_id=STRING, at=TIMESTAMP, played=BOOLEAN, day=DATE
)
_IDLE_LOAD = build_struct(
    media_id=STRING,
    visitor_id=STRING,
    loaded_at=TIMESTAMP,
    played_at=TIMESTAMP,
    day=DATE,
)


def open_live_engagement(lake: Lake) -> KeyedTable:
    """Open the daily video mart maintained by the stream."""
    return lake.keyed_by_day("live_media_daily", MEDIA_DAY, *_VIDEO_DAY_KEY)


def start_daily_engagement(
    lake: Lake, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that maintains exact daily unique loads, plays and play rate per video.

    Visitors who loaded or played are stored per video and day. Each batch looks up its visitors in
    that state and counts only first loads and first plays, which avoids a full distinct count.
    """
    keys = [*_VIDEO_DAY_KEY, "visitor_id"]
    audiences = lake.keyed_by_day("live_media_audiences", _AUDIENCE_MEMBER, *keys)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        def update_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            previous = stored.withColumnRenamed("played", "had_played")
            changed_visitors = lookup(incoming, previous, keys, "left").filter(
                isnull("had_played") | (col("played") & ~col("had_played"))
            )
            visitor_increment = all_not_null("visitor_id").cast("long")
            increments = changed_visitors.select(
                *_VIDEO_DAY_KEY,
                when(col("played"), visitor_increment).alias("unique_plays"),
                when(isnull("had_played"), visitor_increment)
                .otherwise(0)
                .alias("unique_loads"),
            )
            open_live_engagement(lake).merge(increments, _apply_increments, batch_id)
            return changed_visitors

        audiences.merge(
            batch.groupBy(*keys).agg(any_play().alias("played")),
            update_counts,
            batch_id,
        )

    return start(for_each_batch(events, process_batch), lake, "daily_engagement", every)


def _apply_increments(stored: DataFrame, gains: DataFrame) -> DataFrame:
    totals = _merge_totals(
        stored, gains, _VIDEO_DAY_KEY, ["unique_plays", "unique_loads"]
    )
    return totals.withColumn(
        "play_rate", F.round(try_divide("unique_plays", "unique_loads"), 3)
    )


def _merge_totals(
    stored: DataFrame, new: DataFrame, keys: list[str], sums: list[str]
) -> DataFrame:
    combined = stored.select(*keys, *sums).unionByName(new.select(*keys, *sums))
    return combined.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in sums)
    )


def read_channel_windows(lake: Lake) -> DataFrame:
    """Read each channel's metrics for every one-hour sliding window."""
    mean_progress = try_divide("progress", "play_rows").alias("mean_progress")
    windows = _open_channel_windows(lake).read()
    return windows.select(
        "window_start", "channel", "event_rows", "play_rows", mean_progress
    )


def start_channel_windows(
    lake: Lake, events: DataFrame, media: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that aggregates events, plays and progress per channel and sliding window.

    Windows are one hour long and slide every 15 minutes. Each batch adds to the stored totals of
    its windows, regardless of their age. ``media`` is materialized at startup because the nightly
    run may overwrite it while the stream is running.
    """
    channels = materialize(media.select("media_id", "channel"))
    add_totals = partial(
        _merge_totals, keys=_WINDOW_KEY, sums=["event_rows", "play_rows", "progress"]
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        totals = (
            lookup(
                batch.filter(all_not_null("event_timestamp")), channels, ["media_id"]
            )
            .groupBy(window("event_timestamp", "60 minutes", "15 minutes"), "channel")
            .agg(
                count("*").alias("event_rows"),
                count_if(is_play()).alias("play_rows"),
                F.sum(when(is_play(), cap_progress(col("watched_percent")))).alias(
                    "progress"
                ),
            )
            .withColumns(
                {"window_start": col("window.start"), "day": utc_date("window.start")}
            )
        )
        _open_channel_windows(lake).merge(totals, add_totals, batch_id)

    return start(for_each_batch(events, process_batch), lake, "channel_windows", every)


def _open_channel_windows(lake: Lake) -> KeyedTable:
    return lake.keyed_by_day("channel_windows", _CHANNEL_WINDOW, *_WINDOW_KEY)


def idle_loads(lake: Lake) -> KeyedTable:
    """Open the table of loads without playback, partitioned by UTC ``day``."""
    return lake.keyed_by_day(
        "idle_loads", _IDLE_LOAD, "day", "media_id", "visitor_id", "loaded_at"
    )


def match_loads_to_plays(moments: DataFrame) -> DataFrame:
    """Match each idle load to the next play of its video and visitor within ``MAX_PLAY_DELAY``.

    A running minimum in descending time order finds that play without a range join.
    """
    lookahead_window = (
        Window.partitionBy("media_id", "visitor_id", "slice")
        .orderBy(desc("at"), "played")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_delay = micros_between("at", "next_play") <= to_micros(MAX_PLAY_DELAY)
    return (
        assign_overlapping_slices(
            moments, "at", reach=MAX_PLAY_DELAY, width=4 * MAX_PLAY_DELAY
        )
        .filter(col("owned") | col("played"))
        .withColumn(
            "next_play", F.min(when(col("played"), col("at"))).over(lookahead_window)
        )
        .filter(~col("played"))
        .withColumns(
            {"loaded_at": col("at"), "played_at": when(within_delay, col("next_play"))}
        )
        .select(*_IDLE_LOAD.names)
    )


def start_load_to_play(
    lake: Lake, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that stores idle loads and sets ``played_at`` when a matching play arrives.

    Deduplicated load and play timestamps are stored by day. Each batch recomputes matches only for
    its own (video, visitor) pairs, and only on the days whose loads it can affect: its own days,
    plus the previous day for a play just after midnight.
    """
    activity_log = lake.keyed_by_day(
        "load_and_play_moments",
        _VISITOR_ACTIVITY,
        "day",
        "media_id",
        "visitor_id",
        "at",
        "played",
    )

    def upsert_matches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        affected_keys = _build_day_lookup_keys(incoming, days_after=0)
        matched = match_loads_to_plays(stored.unionByName(incoming).distinct())
        idle_loads(lake).upsert(
            lookup(matched, affected_keys, affected_keys.columns, "left_semi")
        )
        return incoming

    def process_batch(batch: DataFrame, _: str) -> None:
        activity = batch.filter(all_not_null("visitor_id", "event_timestamp")).select(
            "media_id",
            "visitor_id",
            col("event_timestamp").alias("at"),
            coalesce(is_play(), lit(False)).alias("played"),
            utc_date("event_timestamp").alias("day"),
        )
        activity_log.merge(
            activity.distinct(),
            upsert_matches,
            reach=partial(_build_day_lookup_keys, days_after=1),
        )

    return start(for_each_batch(events, process_batch), lake, "load_to_play", every)


def _build_day_lookup_keys(moments: DataFrame, days_after: int) -> DataFrame:
    """Build distinct (video, visitor, day) lookup keys for the given events.

    The days range from ``MAX_PLAY_DELAY`` before each event to ``days_after`` days after it.
    """
    days = sequence(
        utc_date(shift_timestamp("at", -MAX_PLAY_DELAY)), date_add("day", days_after)
    )
    return moments.select(
        "media_id", "visitor_id", explode(days).alias("day")
    ).distinct()


def stream_media_engagement_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's events and return the daily video mart."""
    lake = Lake.sandbox(spark)
    await_queries(
        start_daily_engagement(
            lake, Snapshot(spark, snapshot_dir).stream("player_events")
        )
    )
    return open_live_engagement(lake).read()


def stream_channel_activity_windows(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Stream the snapshot's events and return channel activity per one-hour sliding window."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    await_queries(
        start_channel_windows(lake, snapshot.stream("player_events"), snapshot.media)
    )
    return read_channel_windows(lake)


def stream_load_to_play(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's events and return each idle load with its next play within an hour."""
    lake = Lake.sandbox(spark)
    await_queries(
        start_load_to_play(lake, Snapshot(spark, snapshot_dir).stream("player_events"))
    )
    return idle_loads(lake).read().drop("day")
