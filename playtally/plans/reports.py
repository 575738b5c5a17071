"""The dashboard's three reports and their drill-downs."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count_if,
    dayofmonth,
    desc,
    grouping,
    lit,
    rint,
    try_divide,
    when,
)

from playtally.functions.engagement import (
    any_play,
    is_play,
    is_viewer_play,
    all_not_null,
    watched_millis,
)
from playtally.functions.ordering import recency_key
from playtally.functions.times import year_month
from playtally.operators.joins import lookup, with_media
from playtally.operators.ranking import top_per_key
from playtally.plans.marts import media_daily
from playtally.sources.snapshot import Snapshot


def plays_by_month(media_days: DataFrame, media: DataFrame) -> DataFrame:
    """Sum daily unique plays per title and month.

    A visitor is counted again for each day they played, and videos with the same title are grouped
    together. For a video's distinct monthly viewers, see ``monthly_audience``.
    """
    return (
        with_media(media_days, media, "name")
        .groupBy("name", year_month("event_date").alias("year_month"))
        .agg(F.sum("unique_plays").alias("unique_plays"))
        .orderBy(asc_nulls_last("name"), "year_month")
    )


def play_rate_by_channel(media_days: DataFrame, media: DataFrame) -> DataFrame:
    """Average each channel's daily play rates as a whole percentage, excluding days without plays.

    Rates are summed as whole thousandths to avoid floating-point error, so a mean ending in exactly
    .5 always rounds up.
    """
    thousandths = F.sum(rint(col("play_rate") * 1000))
    percent = try_divide(thousandths, F.count("play_rate") * 10)
    return (
        with_media(media_days, media, "channel")
        .groupBy("channel")
        .agg(F.round(percent).alias("average_play_rate"))
    )


def viewers_by_country(events: DataFrame) -> DataFrame:
    """Count distinct viewers by their latest event's country, with each country's percentage share.

    This is equivalent to joining the visitor marts, but a single aggregation per visitor computes
    both the viewer flag and the latest country.
    """
    counts = (
        events.filter(all_not_null("visitor_id"))
        .groupBy("visitor_id")
        .agg(
            bool_or(is_play() & all_not_null("event_key")).alias("is_viewer"),
            F.min(recency_key("event_timestamp", "event_key", "country")).alias(
                "latest"
            ),
        )
        .filter("is_viewer")
        .groupBy("latest.country")
        .agg(F.count("*").alias("country_viewers"))
    )
    total_viewers = counts.agg(F.sum("country_viewers")).scalar()
    share = F.round(col("country_viewers") * 100 / total_viewers, 2)
    return counts.withColumn("percent_viewers", share)


def top_countries(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` countries by share of viewers, in descending order."""
    sort_order = [desc("percent_viewers"), asc_nulls_last("country")]
    return viewers_by_country(events).orderBy(*sort_order).limit(count)


def monthly_audience(events: DataFrame) -> DataFrame:
    """Count distinct visitors and viewers per video and month, with mean play days per viewer."""
    # A day-of-month bitmask counts each visitor's distinct play days without an extra aggregation.
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("event_date"))
    play_days = bit_count(bit_or(when(is_viewer_play(), day_bit).otherwise(0)))
    return (
        events.groupBy(
            "media_id", year_month("event_date").alias("year_month"), "visitor_id"
        )
        .agg(play_days.alias("play_days"))
        .groupBy("media_id", "year_month")
        .agg(
            F.count("visitor_id").alias("visitors"),
            count_if(col("play_days") > 0).alias("viewers"),
            F.sum("play_days").alias("summed_daily_plays"),
        )
        .withColumn("days_per_viewer", try_divide("summed_daily_plays", "viewers"))
    )


def monthly_watch_millis(plays_with_duration: DataFrame) -> DataFrame:
    """Sum milliseconds watched per video and month, over plays with a non-null ``duration``.

    As in the visitor mart, each distinct progress event of a load counts once per day.
    """
    millis = watched_millis(col("watched_percent"), col("duration"))
    load_keys = ["event_date", "media_id", "visitor_id", "event_key"]
    return (
        plays_with_duration.filter(all_not_null("duration"))
        .select(*load_keys, millis.alias("millis"))
        .distinct()
        .groupBy("media_id", year_month("event_date").alias("year_month"))
        .agg(F.count("*").alias("counted_plays"), F.sum("millis").alias("millis"))
    )


def most_watched(events: DataFrame, media: DataFrame, count: int = 10) -> DataFrame:
    """Return the top videos by watch time per channel and month, with their share of the total."""
    group_keys = ["channel", "year_month"]
    plays_with_duration = with_media(events.filter(is_viewer_play()), media, "duration")
    video_totals = with_media(
        monthly_watch_millis(plays_with_duration), media, "channel"
    )
    channel_totals = video_totals.groupBy(*group_keys).agg(
        F.sum("millis").alias("channel_millis")
    )
    top_videos = top_per_key(
        video_totals, group_keys, [desc("millis"), "media_id"], count
    )
    return lookup(top_videos, channel_totals, group_keys).select(
        *group_keys,
        "position",
        "media_id",
        (col("millis") / 1000).alias("watch_time"),
        try_divide("millis", "channel_millis").alias("channel_share"),
    )


def audience_cube(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count distinct visitors and viewers for every subtotal of channel, country and month.

    Events are pre-aggregated to one row per visitor and dimension combination, so the eight
    grouping sets expand those rows rather than the raw events. The ``all_*`` flags distinguish
    subtotals from null dimension values.
    """
    dim_flags = {
        "channel": "all_channels",
        "country": "all_countries",
        "year_month": "all_months",
    }
    subsets = [
        subset
        for size in range(len(dim_flags) + 1)
        for subset in combinations(dim_flags, size)
    ]
    return (
        with_media(events, media, "channel")
        .withColumn("year_month", year_month("event_date"))
        .groupBy(*dim_flags, "visitor_id")
        .agg(any_play().alias("played"))
        .groupingSets(
            [[*subset, "visitor_id"] for subset in subsets], *dim_flags, "visitor_id"
        )
        .agg(
            *[
                (grouping(column) == 1).alias(flag)
                for column, flag in dim_flags.items()
            ],
            bool_or("played").alias("played"),
        )
        .groupBy(*dim_flags.values(), *dim_flags)
        .agg(
            F.count("visitor_id").alias("visitors"),
            count_if(col("played") & all_not_null("visitor_id")).alias("viewers"),
        )
    )


def monthly_plays_by_name(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily unique plays summed per title and month, for the dashboard's line chart."""
    snapshot = Snapshot(spark, snapshot_dir)
    return plays_by_month(media_daily(snapshot.events), snapshot.media)


def channel_average_play_rate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each channel's mean daily play rate in percent, for the dashboard's bar chart."""
    snapshot = Snapshot(spark, snapshot_dir)
    return play_rate_by_channel(media_daily(snapshot.events), snapshot.media)


def top_countries_by_viewers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five countries by viewers' latest location, for the dashboard's table."""
    return top_countries(Snapshot(spark, snapshot_dir).events)


def country_viewer_shares(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the viewer count and share for every country, not just the dashboard's top five."""
    return viewers_by_country(Snapshot(spark, snapshot_dir).events)


def monthly_unique_viewers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's distinct monthly viewers alongside the dashboard's summed daily plays."""
    return monthly_audience(Snapshot(spark, snapshot_dir).events)


def top_media_by_watch_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top ten videos by watch time for each channel and month."""
    snapshot = Snapshot(spark, snapshot_dir)
    return most_watched(snapshot.events, snapshot.media)


def channel_country_month_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return exact visitor and viewer counts by channel, country and month, with all subtotals."""
    snapshot = Snapshot(spark, snapshot_dir)
    return audience_cube(snapshot.events, snapshot.media)
