"""Video engagement metrics: retention, viewing times, concurrency and trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from playtally.functions.engagement import (
    any_play,
    cap_progress,
    is_play,
    is_viewer_play,
    all_not_null,
    watched_millis,
)
from playtally.functions.times import parse_timestamp, utc_date, utc_hour, week_start
from playtally.operators.joins import with_media
from playtally.operators.timeline import compute_peak_concurrency
from playtally.sources.snapshot import Snapshot

# Identifies a view: one player load, which can emit multiple events across multiple days.
VIEW_KEY = ("media_id", "visitor_id", "event_key")

RETENTION_MARKS = range(10, 101, 10)

# Longer than any table's time range, but small enough that the end timestamp cannot overflow.
_MAX_DURATION_MILLIS = 1e15


def retention_curve(events: DataFrame) -> DataFrame:
    """Compute the fraction of each video's started views that reached each 10% milestone."""
    milestone_counts = [
        struct(
            lit(mark).alias("mark"),
            count_if(col("progress") >= mark / 100).alias("reached"),
        )
        for mark in RETENTION_MARKS
    ]
    return (
        events.filter(is_play() & all_not_null("event_key"))
        .groupBy(*VIEW_KEY)
        .agg(F.max("watched_percent").alias("progress"))
        .groupBy("media_id")
        .agg(count("*").alias("started"), array(*milestone_counts).alias("marks"))
        .select("media_id", "started", inline("marks"))
        .select("media_id", "mark", "started", "reached")
        .withColumn("retention", col("reached") / col("started"))
    )


def weekly_trend(events: DataFrame) -> DataFrame:
    """Compute each video's weekly viewers, growth and cumulative reach since its first play.

    Reach is a running sum of first-time viewers, which avoids accumulating a set of viewer IDs.
    All windows operate on weekly rows, so their size is bounded by the number of weeks.
    """
    plays = events.filter(is_viewer_play()).withColumn("week", week_start("event_date"))
    last_week = plays.agg(F.max("week")).scalar()
    first_week = F.min("week").over(Window.partitionBy("media_id", "visitor_id"))
    active_weeks = (
        plays.select("media_id", "visitor_id", "week")
        .distinct()
        .withColumn("is_new", col("week") == first_week)
        .groupBy("media_id", "week")
        .agg(count("*").alias("viewers"), count_if("is_new").alias("new_viewers"))
    )

    active_week_window = Window.partitionBy("media_id").orderBy("week")
    gap_end = coalesce(date_sub(lead("week").over(active_week_window), 7), last_week)
    gap_weeks = (datediff(gap_end, "week") / 7).cast("int")
    all_weeks = (
        active_weeks.withColumns(
            {
                "reach": F.sum("new_viewers").over(active_week_window),
                "quiet_weeks": gap_weeks,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "quiet_weeks")))
        .withColumn("week_start", date_add("week", col("offset") * 7))
        .withColumn("viewers", when(col("offset") == 0, col("viewers")).otherwise(0))
    )

    prev_viewers = lag("viewers").over(
        Window.partitionBy("media_id").orderBy("week_start")
    )
    growth = try_divide(col("viewers") - prev_viewers, prev_viewers)
    return all_weeks.select(
        "media_id", "week_start", "viewers", growth.alias("growth"), "reach"
    )


def engagement_by_age(events: DataFrame, media: DataFrame) -> DataFrame:
    """Sum daily unique loads and plays by channel and video age in whole weeks.

    ``media`` can be either raw records or the curated table.
    """
    is_string = dict(media.dtypes)["created_at"] == "string"
    created_on = utc_date(parse_timestamp("created_at") if is_string else "created_at")
    daily_counts = (
        events.filter(all_not_null("visitor_id"))
        .groupBy("event_date", "media_id", "visitor_id")
        .agg(any_play().alias("played"))
        .groupBy("event_date", "media_id")
        .agg(count("*").alias("loads"), count_if("played").alias("plays"))
    )
    return (
        with_media(
            daily_counts,
            media.withColumn("created_on", created_on),
            "channel",
            "created_on",
        )
        .withColumn("age", datediff("event_date", "created_on"))
        .filter(col("age") >= 0)
        .groupBy("channel", (col("age") / 7).cast("int").alias("age_week"))
        .agg(
            count_distinct("media_id").alias("videos"),
            F.sum("loads").alias("unique_loads"),
            F.sum("plays").alias("unique_plays"),
        )
    )


def play_spikes(
    events: DataFrame, baseline_days: int = 14, factor: int = 3, min_plays: int = 5
) -> DataFrame:
    """Find days on which a video's unique plays exceed ``factor`` times its trailing average.

    Days without plays count as 0. The first ``baseline_days`` days of the table are excluded
    because their baseline is incomplete.
    """
    first_day = events.agg(F.min("event_date")).scalar()
    baseline_window = (
        Window.partitionBy("media_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    plays = col("unique_plays")
    recent_plays = col("recent_plays")
    return (
        events.filter(is_viewer_play())
        .groupBy("media_id", "event_date")
        .agg(count_distinct("visitor_id").alias("unique_plays"))
        .withColumn(
            "recent_plays", coalesce(F.sum(plays).over(baseline_window), lit(0))
        )
        .filter(datediff("event_date", first_day) >= baseline_days)
        .filter((plays >= min_plays) & (plays * baseline_days > recent_plays * factor))
        .select(
            "media_id",
            "event_date",
            plays,
            (recent_plays / baseline_days).alias("baseline"),
        )
    )


def concurrent_plays(events: DataFrame, media: DataFrame) -> DataFrame:
    """Compute each video's peak concurrent views and when that peak first occurred.

    A view starts at its first play event and lasts for its maximum progress times the video's
    duration.
    """
    views = (
        events.filter(is_play() & all_not_null("event_key", "event_timestamp"))
        .groupBy(*VIEW_KEY)
        .agg(
            F.min("event_timestamp").alias("start"),
            F.max("watched_percent").alias("progress"),
        )
    )
    duration_millis = watched_millis(cap_progress(col("progress")), col("duration"))
    duration_micros = least("millis", lit(_MAX_DURATION_MILLIS)).cast("long") * 1000
    end = timestamp_micros(unix_micros("start") + duration_micros)
    intervals = (
        with_media(views, media, "duration")
        .withColumn("millis", duration_millis)
        .filter(col("millis") > 0)
        .withColumn("end", end)
    )
    peaks = compute_peak_concurrency(intervals, ["media_id"], "start", "end")
    return peaks.withColumnRenamed("span_count", "view_count")


def hourly_heatmap(events: DataFrame, media: DataFrame) -> DataFrame:
    """Count each channel's loads and plays by the UTC weekday and hour the view started."""
    views = (
        events.filter(all_not_null("event_key", "event_timestamp"))
        .groupBy(*VIEW_KEY)
        .agg(F.min("event_timestamp").alias("start"), any_play().alias("played"))
    )
    weekday = F.weekday(utc_date("start")) + 1
    return (
        with_media(views, media, "channel")
        .groupBy(
            "channel", weekday.alias("weekday"), utc_hour("start").alias("utc_hour")
        )
        .agg(count("*").alias("loads"), count_if("played").alias("plays"))
        .withColumn("play_rate", F.round(col("plays") / col("loads"), 3))
    )


def audience_retention_curve(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's audience retention in ten percent increments."""
    return retention_curve(Snapshot(spark, snapshot_dir).events)


def media_weekly_trend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's weekly viewers, week-over-week growth and cumulative reach."""
    return weekly_trend(Snapshot(spark, snapshot_dir).events)


def plays_by_media_age(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each channel's loads and plays by video age in weeks."""
    snapshot = Snapshot(spark, snapshot_dir)
    return engagement_by_age(snapshot.events, snapshot.media)


def play_spike_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the days on which a video's unique plays exceeded three times its trailing average."""
    return play_spikes(Snapshot(spark, snapshot_dir).events)


def peak_concurrent_plays(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's peak concurrent views and the time of the peak."""
    snapshot = Snapshot(spark, snapshot_dir)
    return concurrent_plays(snapshot.events, snapshot.media)


def viewing_hours_heatmap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each channel's loads and play rate by weekday and hour, for scheduling releases."""
    snapshot = Snapshot(spark, snapshot_dir)
    return hourly_heatmap(snapshot.events, snapshot.media)
