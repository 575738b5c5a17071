"""The three data marts used by analysts and the dashboard.

They are written in SQL because the catalog stores views as text; the functions run the same SQL,
so a view and its function stay consistent. Each mart scans the events once. Distinct counts group
by the counted column first, which spreads a hot video or visitor key across tasks to avoid skew.
Filters on a daily mart's ``event_date`` are pushed down to the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playtally.functions.engagement import PLAY_THRESHOLD
from playtally.sources.snapshot import Snapshot

MEDIA_DAILY_VIEW = "fact_media_engagement_daily"
VISITOR_DAILY_VIEW = "fact_visitor_engagement_daily"
VISITOR_INFO_VIEW = "visitor_info"

_MEDIA_DAILY_SQL = f"""
WITH audience AS (
    SELECT event_date, media_id, visitor_id, max(watched_percent) > {PLAY_THRESHOLD} AS played
    FROM {{events}}
    GROUP BY event_date, media_id, visitor_id
), counted AS (
    SELECT event_date, media_id,
           CASE WHEN bool_or(played) THEN count(visitor_id) FILTER (WHERE played) END AS viewers,
           count(visitor_id) AS visitors
    FROM audience
    GROUP BY event_date, media_id
)
SELECT event_date, media_id, viewers AS unique_plays, visitors AS unique_loads,
       round(try_divide(viewers, visitors), 3) AS play_rate
FROM counted
"""

# The join is null-safe for the reasons given in ``operators.joins.lookup``.
_VISITOR_DAILY_SQL = f"""
WITH credited AS (
    SELECT *, watched_percent > {PLAY_THRESHOLD} AND visitor_id IS NOT NULL AS played
    FROM {{events}}
), reports AS (
    SELECT DISTINCT event_date, e.media_id, visitor_id, event_key, played,
           CASE WHEN played THEN rint(round(watched_percent * m.duration, 3) * 1000) END AS millis
    FROM credited AS e
    LEFT JOIN {{media}} AS m ON e.media_id <=> m.media_id
), player_loads AS (
    SELECT event_date, media_id, visitor_id, event_key,
           bool_or(played) AS played, sum(millis) AS millis
    FROM reports
    GROUP BY event_date, media_id, visitor_id, event_key
), counted AS (
    SELECT event_date, media_id, visitor_id, sum(millis) AS millis,
           count(event_key) FILTER (WHERE played) AS started, count(event_key) AS loaded
    FROM player_loads
    GROUP BY event_date, media_id, visitor_id
)
SELECT event_date, media_id, visitor_id, started AS unique_plays, loaded AS unique_loads,
       coalesce(round(try_divide(started, loaded), 3), 0) AS play_rate,
       coalesce(millis / 1000, 0) AS watch_time
FROM counted
"""

# Spark also applies the rank limit before the shuffle, so a hot visitor key such as a crawler
# shuffles only one row per map task.
_VISITOR_INFO_SQL = """
SELECT visitor_id, country, ip_address
FROM (
    SELECT *, row_number() OVER newest_first AS recency
    FROM {events}
    WINDOW newest_first AS (
        PARTITION BY visitor_id
        ORDER BY event_timestamp DESC NULLS LAST,
                 event_key NULLS LAST, country NULLS LAST, ip_address NULLS LAST
    )
)
WHERE recency = 1
"""

VIEWS = {
    MEDIA_DAILY_VIEW: _MEDIA_DAILY_SQL,
    VISITOR_DAILY_VIEW: _VISITOR_DAILY_SQL,
    VISITOR_INFO_VIEW: _VISITOR_INFO_SQL,
}


def media_daily(events: DataFrame) -> DataFrame:
    """Count the distinct visitors who loaded and who played each video per day.

    On a day without any play, ``unique_plays`` and ``play_rate`` are null rather than 0, which
    excludes those days from averages.
    """
    return events.sparkSession.sql(_MEDIA_DAILY_SQL, events=events)


def visitor_daily(events: DataFrame, media: DataFrame) -> DataFrame:
    """Aggregate loads, plays and watch time in seconds per visitor, video and day.

    Every distinct progress event of a load adds to ``watch_time``. Plays without a visitor ID are
    not attributed: the null-visitor row keeps its load count and has 0 for the other measures.
    """
    return events.sparkSession.sql(_VISITOR_DAILY_SQL, events=events, media=media)


def visitor_info(events: DataFrame) -> DataFrame:
    """Return the country and IP address of each visitor's latest event, including non-plays."""
    return events.sparkSession.sql(_VISITOR_INFO_SQL, events=events)


def summarize_loaded_engagement(events: DataFrame) -> DataFrame:
    """Summarize an ingestion run with curated rows, unique loads and plays per video and day."""
    group_keys = ["event_date", "media_id"]
    row_counts = events.groupBy(*group_keys).agg(count("*").alias("curated_rows"))
    return row_counts.join(media_daily(events), group_keys).select(
        *group_keys, "curated_rows", "unique_loads", "unique_plays"
    )


def media_engagement_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily unique loads, unique plays and play rate per video, and register a temp view."""
    return _register_view(
        MEDIA_DAILY_VIEW, media_daily(Snapshot(spark, snapshot_dir).events)
    )


def visitor_engagement_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily loads, plays and watch time per visitor and video, and register a temp view."""
    snapshot = Snapshot(spark, snapshot_dir)
    return _register_view(
        VISITOR_DAILY_VIEW, visitor_daily(snapshot.events, snapshot.media)
    )


def visitor_latest_info(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each visitor's latest country and IP address, and register a temp view."""
    return _register_view(
        VISITOR_INFO_VIEW, visitor_info(Snapshot(spark, snapshot_dir).events)
    )


def _register_view(name: str, mart: DataFrame) -> DataFrame:
    mart.createOrReplaceTempView(name)
    return mart
