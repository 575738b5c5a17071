"""Forecast daily plays per channel."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playtally.functions.engagement import is_viewer_play
from playtally.operators.joins import lookup, with_media
from playtally.operators.reuse import materialize
from playtally.sources.snapshot import Snapshot

# Half-lives in days. The full history is used, with weights that decay exponentially with age.
_LEVEL_HALF_LIFE = 42
_SHARE_HALF_LIFE = 21
# Expected plays on a weekday at which a channel's own seasonality and the prior have equal weight.
_SEASONALITY_PRIOR_PLAYS = 200


def channel_daily_plays(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count distinct (video, viewer) pairs per channel, for each day the channel has events."""
    viewer = when(is_viewer_play(), col("visitor_id"))
    plays_df = events.groupBy("event_date", "media_id").agg(
        count_distinct(viewer).alias("plays")
    )
    return (
        with_media(plays_df, media, "channel")
        .groupBy("channel", "event_date")
        .agg(F.sum("plays").alias("plays"))
    )


def forecast_plays(
    events: DataFrame, media: DataFrame, cutoff: date, days: int = 14
) -> DataFrame:
    """Return forecast and actual plays per channel for ``days`` days starting at ``cutoff``.

    A single channel is too noisy to show a trend, so the forecast is top-down: the overall total is
    modelled with weekly seasonality and a linear trend, then allocated by each channel's recent
    share. Days with no loads are treated as outages and excluded from training.
    """
    daily_df = materialize(channel_daily_plays(events, media))
    date_cols = {
        "day": datediff("event_date", lit(cutoff)),
        "weekday": F.weekday("event_date"),
    }
    history_df = daily_df.withColumns(date_cols).filter(col("day") < 0)
    totals_df = history_df.groupBy("weekday", "day").agg(F.sum("plays").alias("plays"))

    horizon = sequence(lit(cutoff), lit(cutoff + timedelta(days=days - 1)))
    forecast_df = (
        daily_df.filter((col("event_date") < cutoff) & (col("plays") > 0))
        .select("channel")
        .distinct()
        .withColumn("event_date", explode(horizon))
        .withColumns(date_cols)
    )
    forecast_df = lookup(forecast_df, daily_df, ["channel", "event_date"], "left")
    forecast_df = lookup(
        forecast_df, _fit_weekday_trends(totals_df), ["weekday"], "left"
    )
    forecast_df = lookup(
        forecast_df, _compute_channel_shares(history_df), ["channel", "weekday"], "left"
    )

    fallback_total = totals_df.agg(_recency_weighted_mean("plays")).scalar()
    total = coalesce(col("level") + col("slope") * col("day"), fallback_total)
    return forecast_df.select(
        "channel",
        "event_date",
        coalesce("plays", lit(0)).alias("actual_plays"),
        F.round(greatest(total * col("share"), lit(0.0)), 3).alias("forecast_plays"),
    )


def _recency_weight(half_life: int) -> Column:
    return F.pow(lit(2.0), col("day") / half_life)


def _recency_weighted_mean(column: str) -> Column:
    weight = _recency_weight(_LEVEL_HALF_LIFE)
    return try_divide(F.sum(weight * col(column)), F.sum(weight))


def _fit_weekday_trends(totals: DataFrame) -> DataFrame:
    """Fit a linear trend per weekday with shared relative growth; ``level`` is the day 0 value."""
    weight = _recency_weight(_LEVEL_HALF_LIFE)
    means_df = totals.groupBy("weekday").agg(
        _recency_weighted_mean("plays").alias("mean"),
        _recency_weighted_mean("day").alias("centre"),
    )
    day_offset = F.round(col("day") - col("centre"), 6)
    deviation = try_divide("plays", "mean") - 1
    slope = try_divide(
        F.sum(weight * day_offset * deviation), F.sum(weight * day_offset * day_offset)
    )
    growth_rate = lookup(totals, means_df, ["weekday"]).agg(zeroifnull(slope)).scalar()
    return (
        means_df.withColumn("slope", col("mean") * growth_rate)
        .withColumn("level", col("mean") - col("slope") * col("centre"))
        .select("weekday", "slope", "level")
    )


def _compute_channel_shares(history: DataFrame) -> DataFrame:
    """Compute each channel's recency-weighted weekday shares, shrunk towards its weekly share."""
    weighted_plays = col("plays") * _recency_weight(_SHARE_HALF_LIFE)
    weekday_sums = [
        F.sum(when(col("weekday") == weekday, weighted_plays).otherwise(0.0))
        for weekday in range(7)
    ]
    channel_totals_df = history.groupBy("channel").agg(
        F.sum(weighted_plays).alias("week_plays"),
        array(*weekday_sums).alias("by_weekday"),
    )
    global_totals = history.agg(
        struct(
            F.sum(weighted_plays).alias("week"),
            array(*weekday_sums).alias("by_weekday"),
        )
    ).scalar()
    week_share = try_divide("week_plays", "everyone.week")
    expected = week_share * get("everyone.by_weekday", "weekday")
    seasonality = (col("plays") + _SEASONALITY_PRIOR_PLAYS) / (
        expected + _SEASONALITY_PRIOR_PLAYS
    )
    return (
        channel_totals_df.withColumn("everyone", global_totals)
        .select("*", posexplode("by_weekday").alias("weekday", "plays"))
        .select("channel", "weekday", (week_share * seasonality).alias("share"))
    )


def channel_plays_forecast(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2024, 3, 18)
) -> DataFrame:
    """Return forecast and actual daily plays per channel for two weeks starting at ``cutoff``."""
    snapshot = Snapshot(spark, snapshot_dir)
    return forecast_plays(snapshot.events, snapshot.media, cutoff)
