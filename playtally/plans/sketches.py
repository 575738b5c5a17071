"""Approximate metrics from mergeable sketches, for when shuffling every visitor ID is too costly.

A sketch has a bounded size, and each map task emits one per group regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
    xxhash64,
)

from playtally.functions.engagement import (
    any_play,
    is_play,
    is_viewer_play,
    all_not_null,
)
from playtally.functions.times import week_start, year_month
from playtally.operators.joins import lookup, with_media
from playtally.operators.ranking import number_rows
from playtally.operators.reuse import materialize
from playtally.sources.snapshot import Snapshot

# Log2 of the sketch sizes. Both give a relative standard error of about 0.8%.
HLL_PRECISION = 14
THETA_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_GROUPS = 256

_SKETCH_PAIRS_PER_TASK = 1024


def _visitor_hash(condition: Column) -> Column:
    """Hash ``visitor_id`` on matching rows, because sketches would skip an empty-string ID."""
    return when(condition, xxhash64("visitor_id"))


def estimate_media_daily(events: DataFrame) -> DataFrame:
    """Estimate each video's daily unique loads and plays with a single shuffle of sketches."""
    approx_loads, approx_plays = (
        hll_sketch_estimate(hll_sketch_agg(_visitor_hash(condition), HLL_PRECISION))
        for condition in (all_not_null("visitor_id"), is_viewer_play())
    )
    return events.groupBy("event_date", "media_id").agg(
        approx_loads.alias("approx_loads"),
        when(any_play(), least(approx_plays, approx_loads)).alias("approx_plays"),
    )


def daily_reach_sketches(events: DataFrame, media: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of viewers per channel and day."""
    return (
        with_media(events.filter(is_viewer_play()), media, "channel")
        .groupBy("channel", "event_date")
        .agg(hll_sketch_agg(_visitor_hash(is_play()), HLL_PRECISION).alias("viewers"))
    )


def roll_up_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each channel's weekly, monthly and all-time viewers."""
    period_starts = {
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("channel", "grain", "start")
        .agg(
            coalesce("start", F.min("event_date")).alias("period_start"),
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
        )
        .drop("start")
    )


def channel_overlap(events: DataFrame, media: DataFrame) -> DataFrame:
    """Estimate the union and intersection of viewers for each channel pair using theta sketches.

    Events are aggregated to one sketch per channel before pairing. Channels are numbered and each
    is equi-joined to all lower positions, so pairing costs one lookup per output row.
    """
    sketches = materialize(
        with_media(
            events.filter(is_viewer_play()),
            media.filter(all_not_null("channel")),
            "channel",
        )
        .groupBy("channel")
        .agg(
            theta_sketch_agg(_visitor_hash(is_play()), THETA_PRECISION).alias("viewers")
        )
    )
    numbered = number_rows(sketches, [], "channel", substring("channel", 1, 2)).select(
        "position", "channel", "viewers"
    )
    # Each pair holds two sketches, so scale the partition count with pairs rather than channels.
    num_partitions = 1 + sketches.count() ** 2 // (2 * _SKETCH_PAIRS_PER_TASK)
    repartitioned = numbered.filter(col("position") > 1).repartition(
        num_partitions, "channel"
    )
    exploded = repartitioned.select(
        col("channel").alias("channel_b"),
        col("viewers").alias("b"),
        explode(sequence(lit(1), col("position") - 1)).alias("position"),
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return lookup(
        exploded, numbered.toDF("position", "channel_a", "a"), ["position"]
    ).select(
        "channel_a",
        "channel_b",
        union_size.alias("approx_union"),
        least(intersection_size, union_size).alias("approx_shared"),
    )


def watch_time_quantiles(events: DataFrame, media: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds watched per view, for each channel and month."""
    views = (
        events.filter(is_play())
        .groupBy("event_date", "media_id", "visitor_id", "event_key")
        .agg(F.max("watched_percent").alias("progress"))
    )
    watch_seconds = col("progress") * col("duration")
    estimates = percentile_approx(
        watch_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_media(views, media.filter(all_not_null("duration")), "channel", "duration")
        .groupBy("channel", year_month("event_date").alias("year_month"))
        .agg(
            count("*").alias("view_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def heavy_addresses(
    events: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Find heavy-hitter IP addresses with at least ``share`` of all events, without exact counts.

    No address below ``share - slack`` is returned, and the count error is at most ``slack`` times
    the total, regardless of row order: a frequent-items sketch with ``n`` counters has an error
    below ``3.5 / n``. Partial sketches are merged in two stages, so no task receives them all.
    """
    num_counters = round(8 / slack)
    threshold = share - slack / 2
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("ip_address"), lit(num_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(1 / (share - slack)) + 1)
    )
    return (
        events.filter(all_not_null("ip_address"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("row_count"))
        # All rows share one group, but unlike a global aggregate, empty input produces no row.
        .groupBy(col("row_count") > 0)
        .agg(top_k.alias("leaders"), F.sum("row_count").alias("all_rows"))
        .select(inline("leaders").alias("ip_address", "approx_rows"), "all_rows")
        .filter(col("approx_rows") >= threshold * col("all_rows"))
        .drop("all_rows")
    )


def approx_media_engagement_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate unique loads and plays per video and day."""
    return estimate_media_daily(Snapshot(spark, snapshot_dir).events)


def approx_channel_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the combined and shared viewer counts for each pair of channels."""
    snapshot = Snapshot(spark, snapshot_dir)
    return channel_overlap(snapshot.events, snapshot.media)


def approx_watch_time_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of seconds watched per view, by channel and month."""
    snapshot = Snapshot(spark, snapshot_dir)
    return watch_time_quantiles(snapshot.events, snapshot.media)


def approx_heavy_addresses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate which IP addresses, such as gateways and crawlers, send at least 0.5% of events."""
    return heavy_addresses(Snapshot(spark, snapshot_dir).events)
