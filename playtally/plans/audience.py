"""Audience metrics: active viewers, retention and household clustering.

Events are aggregated to days or weeks before any per-visitor window, so partition size is bounded
by the date range, even for high-volume visitors such as crawlers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from playtally.functions.engagement import is_viewer_play, all_not_null
from playtally.functions.times import week_start
from playtally.operators.graph import connected_components
from playtally.operators.joins import lookup, with_media
from playtally.operators.reuse import materialize
from playtally.plans.marts import visitor_daily
from playtally.sources.snapshot import Snapshot

ACTIVE_WINDOWS = (1, 7, 28)

# An IP address with more visitors than this is treated as an office or carrier gateway.
MAX_VISITORS_PER_HOME = 20


def active_viewers(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active viewer counts for every calendar day.

    Each active day covers the dates until the viewer's next active day, so a viewer is counted at
    most once per date. These rows are aggregated before being exploded over the covered dates,
    which makes the cost independent of the window length.
    """
    max_days = max(ACTIVE_WINDOWS)
    next_day = lead("event_date").over(
        Window.partitionBy("visitor_id").orderBy("event_date")
    )
    coverage = (
        events.filter(is_viewer_play())
        .select("visitor_id", "event_date")
        .distinct()
        .withColumn("days", least(datediff(next_day, "event_date"), lit(max_days)))
        .groupBy("event_date", "days")
        .agg(count("*").alias("viewers"))
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .select(
            date_add("event_date", col("age")).alias("event_date"), "age", "viewers"
        )
    )
    date_bounds = events.agg(
        F.min("event_date").alias("first"), F.max("event_date").alias("last")
    )
    calendar = date_bounds.select(
        explode(sequence("first", "last")).alias("event_date")
    )
    counts = [
        F.sum(when(col("age") < days, col("viewers")).otherwise(0)).alias(
            f"viewers_{days}d"
        )
        for days in ACTIVE_WINDOWS
    ]
    return (
        calendar.join(coverage, "event_date", "left")
        .groupBy("event_date")
        .agg(*counts)
        .withColumn("stickiness", try_divide("viewers_1d", f"viewers_{max_days}d"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for viewer cohorts defined by the week of their first play."""
    plays = events.filter(is_viewer_play()).withColumn("week", week_start("event_date"))
    last_week = plays.agg(F.max("week")).scalar()
    cohorts = (
        plays.select("visitor_id", "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("later"),
        )
        .count()
        .groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("later", "count"))).alias("by_week"))
    )
    weeks_observed = (datediff(last_week, "cohort_week") / 7).cast("int")
    active_count = coalesce(try_element_at("by_week", "weeks_later"), lit(0))
    return (
        cohorts.withColumn("weeks_observed", weeks_observed)
        .withColumn("weeks_later", explode(sequence(lit(0), "weeks_observed")))
        .select(
            "cohort_week",
            "weeks_later",
            col("by_week")[0].alias("cohort_size"),
            active_count.alias("active_viewers"),
        )
        .withColumn("retention", col("active_viewers") / col("cohort_size"))
    )


def viewer_origins(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count new, crossover and returning viewers per channel and day, based on earlier plays."""
    first_channel_date = F.min("event_date").over(
        Window.partitionBy("visitor_id", "channel")
    )
    first_play_date = F.min("event_date").over(Window.partitionBy("visitor_id"))
    seen_in_channel = col("seen_here")
    seen_in_any_channel = col("seen_anywhere")
    return (
        with_media(events.filter(is_viewer_play()), media, "channel")
        .select("visitor_id", "channel", "event_date")
        .distinct()
        .withColumn("seen_anywhere", first_play_date < col("event_date"))
        .withColumn("seen_here", first_channel_date < col("event_date"))
        .groupBy("event_date", "channel")
        .agg(
            count_if(~seen_in_any_channel).alias("new_viewers"),
            count_if(seen_in_any_channel & ~seen_in_channel).alias("crossover_viewers"),
            count_if(seen_in_channel).alias("returning_viewers"),
        )
    )


def lifetime_profiles(events: DataFrame, media: DataFrame) -> DataFrame:
    """Aggregate the visitor mart to one row per visitor.

    Grouping sets compute per-day and per-video subtotals in one pass. The per-day rows provide the
    active days; the per-video rows provide the favourite video and the totals.
    """
    is_video_row = all_not_null("media_id")
    plays = col("unique_plays")
    favourite = F.min(when(is_video_row & (plays > 0), struct(-plays, "media_id")))
    grouping_sets = [["visitor_id", "event_date"], ["visitor_id", "media_id"]]
    return (
        visitor_daily(events.filter(all_not_null("visitor_id")), media)
        .groupingSets(grouping_sets, "visitor_id", "event_date", "media_id")
        .agg(
            F.sum("unique_loads").alias("unique_loads"),
            F.sum(plays).alias("unique_plays"),
            F.sum(rint(col("watch_time") * 1000)).alias("millis"),
        )
        .groupBy("visitor_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("event_date").alias("active_days"),
            F.sum(when(is_video_row, col("unique_loads"))).alias("unique_loads"),
            F.sum(when(is_video_row, plays)).alias("unique_plays"),
            (F.sum(when(is_video_row, col("millis"))) / 1000).alias("watch_time"),
            favourite["media_id"].alias("favourite_media_id"),
        )
    )


def households(
    events: DataFrame, max_visitors: int = MAX_VISITORS_PER_HOME
) -> DataFrame:
    """Cluster visitors into households using connected components over shared IP addresses.

    Each visitor is linked to the smallest visitor ID at the same address, which yields the same
    components as linking all pairs. A household's ID is its smallest visitor ID.
    """
    visitor_ips = materialize(
        events.filter(all_not_null("visitor_id"))
        .select("visitor_id", "ip_address")
        .distinct()
    )
    known_ips = visitor_ips.filter(all_not_null("ip_address"))
    home_ips = (
        known_ips.groupBy("ip_address")
        .agg(F.min("visitor_id").alias("target"), count("*").alias("visitors"))
        .filter(col("visitors").between(2, max_visitors))
    )
    edges = lookup(known_ips, home_ips, ["ip_address"]).withColumnRenamed(
        "visitor_id", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "visitor_id")
    household_summary = components.groupBy("component").agg(
        F.min("visitor_id").alias("household_id"), count("*").alias("household_size")
    )
    members = lookup(components, household_summary, ["component"])
    visitors = visitor_ips.select("visitor_id").distinct()
    return lookup(visitors, members, ["visitor_id"], "left").select(
        "visitor_id",
        coalesce("household_id", "visitor_id").alias("household_id"),
        coalesce("household_size", lit(1)).alias("household_size"),
    )


def household_reach(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count distinct viewers (browsers) and households per channel."""
    plays = with_media(events.filter(is_viewer_play()), media, "channel")
    return (
        lookup(
            plays.select("channel", "visitor_id").distinct(),
            households(events),
            ["visitor_id"],
        )
        .groupBy("channel")
        .agg(
            count("*").alias("viewers"),
            count_distinct("household_id").alias("households"),
        )
    )


def rolling_active_viewers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 28-day active viewer counts and the stickiness ratio."""
    return active_viewers(Snapshot(spark, snapshot_dir).events)


def viewer_cohort_retention(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return retention rates by week for each weekly cohort of new viewers."""
    return cohort_retention(Snapshot(spark, snapshot_dir).events)


def new_and_returning_viewers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count each channel's daily viewers as new, crossover (from another channel) or returning."""
    snapshot = Snapshot(spark, snapshot_dir)
    return viewer_origins(snapshot.events, snapshot.media)


def visitor_lifetime_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each visitor's active date range, loads, plays, watch time and favourite video."""
    snapshot = Snapshot(spark, snapshot_dir)
    return lifetime_profiles(snapshot.events, snapshot.media)


def visitor_household_clusters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign each visitor to a household based on shared IP addresses."""
    return households(Snapshot(spark, snapshot_dir).events)


def channel_household_reach(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each channel's reach in households and in browsers."""
    snapshot = Snapshot(spark, snapshot_dir)
    return household_reach(snapshot.events, snapshot.media)
