"""Commands, analyses and streams exposed by the CLI."""

import inspect
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.functions.times import DAY, date_range
from playtally.jobs import (
    daily,
    history,
    maintenance,
    nightly,
    publishing,
    summaries,
    warehouse,
)
from playtally.jobs.consolidation import consolidate_events
from playtally.jobs.erasure import erase_lapsed_visitors
from playtally.jobs.media import curate_media, record_versions, refresh_media
from playtally.jobs.release import read_live_report, release_nights
from playtally.jobs.restatement import build_visitor_engagement, restate_watch_time
from playtally.models import engagement, forecast, recommendations, returns, segments
from playtally.plans import (
    affinity,
    audience,
    delivery_audits,
    event_audits,
    journeys,
    marts,
    metadata,
    reports,
    robots,
    sketches,
    videos,
)
from playtally.registry import discover_named_queries
from playtally.sources import landing
from playtally.sources.lake import Lake
from playtally.streaming.engagement import (
    start_channel_windows,
    start_daily_engagement,
    start_load_to_play,
)
from playtally.streaming.ingestion import start_event_curation, start_page_landing
from playtally.streaming.media import start_media_upsert
from playtally.streaming.runner import await_queries
from playtally.streaming.visitors import start_sessions, start_visitor_info

ANALYSES = {
    "media-daily": marts.media_daily,
    "visitor-daily": marts.visitor_daily,
    "visitor-info": marts.visitor_info,
    "plays-by-month": reports.plays_by_month,
    "play-rate-by-channel": reports.play_rate_by_channel,
    "top-countries": reports.top_countries,
    "viewers-by-country": reports.viewers_by_country,
    "monthly-audience": reports.monthly_audience,
    "most-watched": reports.most_watched,
    "audience-cube": reports.audience_cube,
    "audit-listings": delivery_audits.audit_listings,
    "field-drift": delivery_audits.field_drift,
    "date-drift": delivery_audits.date_drift,
    "reconcile": delivery_audits.reconcile,
    "compare-dedup-rules": event_audits.compare_dedup_rules,
    "profile-quality": event_audits.profile_quality,
    "progress-conflicts": event_audits.progress_conflicts,
    "inflated-watch-time": event_audits.inflated_watch_time,
    "audit-coverage": event_audits.audit_coverage,
    "event-gaps": event_audits.event_gaps,
    "asset-inventory": metadata.asset_inventory,
    "versioned-watch-time": metadata.versioned_watch_time,
    "retention-curve": videos.retention_curve,
    "weekly-trend": videos.weekly_trend,
    "engagement-by-age": videos.engagement_by_age,
    "play-spikes": videos.play_spikes,
    "concurrent-plays": videos.concurrent_plays,
    "hourly-heatmap": videos.hourly_heatmap,
    "active-viewers": audience.active_viewers,
    "cohort-retention": audience.cohort_retention,
    "viewer-origins": audience.viewer_origins,
    "lifetime-profiles": audience.lifetime_profiles,
    "households": audience.households,
    "household-reach": audience.household_reach,
    "sessions": journeys.sessions,
    "transitions": journeys.transitions,
    "journey-rank": journeys.journey_rank,
    "country-history": journeys.country_history,
    "plays-by-country": journeys.plays_by_country,
    "related-media": affinity.related_media,
    "co-viewed-sets": affinity.co_viewed_sets,
    "similar-audiences": affinity.similar_audiences,
    "audience-communities": affinity.audience_communities,
    "burst-visitors": robots.burst_visitors,
    "play-rate-without-robots": robots.play_rate_without_robots,
    "anomaly-scores": robots.anomaly_scores,
    "estimate-media-daily": sketches.estimate_media_daily,
    "channel-overlap": sketches.channel_overlap,
    "watch-time-quantiles": sketches.watch_time_quantiles,
    "heavy-addresses": sketches.heavy_addresses,
    "predict-plays": engagement.predict_plays,
    "predict-depth": engagement.predict_depth,
    "predict-returns": returns.predict_returns,
    "recommend": recommendations.store_recommendations,
    "segment-viewers": segments.segment_viewers,
    "forecast-plays": forecast.forecast_plays,
}

STREAMS = {
    "page-landing": start_page_landing,
    "event-curation": start_event_curation,
    "media-upsert": start_media_upsert,
    "daily-engagement": start_daily_engagement,
    "channel-windows": start_channel_windows,
    "load-to-play": start_load_to_play,
    "visitor-info": start_visitor_info,
    "sessions": start_sessions,
}


class MissingOption(ValueError):
    """Raised when an option required by the selected analysis or stream is missing."""


def analyze(
    lake: Lake,
    analysis: str,
    first_day: date | None = None,
    last_day: date | None = None,
    cutoff: date | None = None,
    pages: str | None = None,
    lines: str | None = None,
    documents: str | None = None,
    tracked: str | None = None,
) -> DataFrame:
    """Run a report, audit or model on the lake, optionally limited to a date range."""
    spark = lake.spark
    return _call_with_inputs(
        ANALYSES[analysis],
        # Load inputs that require an option first, so a missing option is the first error raised.
        pages=lambda: landing.read_event_pages(spark, _require_option("pages", pages)),
        documents=lambda: landing.read_media_documents(
            spark, _require_option("documents", documents)
        ),
        tracked=lambda: landing.read_tracked_media(
            spark, _require_option("tracked", tracked)
        ),
        lines=lambda: lake.read_raw_lines(lines),
        events=lambda: lake.read_events(first_day, last_day),
        media_days=lambda: marts.media_daily(lake.read_events(first_day, last_day)),
        media=lake.read_media,
        cutoff=lambda: cutoff or daily.yesterday() + DAY,
        folder=lambda: lake.model_path(analysis),
    )


def follow(
    lake: Lake,
    stream: str,
    source: str,
    tracked: str | None = None,
    every: timedelta | None = None,
) -> None:
    """Run a streaming job on the files at a source path, resuming from its checkpoint."""
    spark = lake.spark
    queries = _call_with_inputs(
        STREAMS[stream],
        lake=lambda: lake,
        every=lambda: every,
        events=lambda: landing.read_parquet(spark, source, schemas.EVENT, stream=True),
        pages=lambda: landing.read_event_pages(spark, source, stream=True),
        lines=lambda: landing.read_raw_lines(spark, source, stream=True),
        documents=lambda: landing.read_media_documents(spark, source, stream=True),
        media=lake.read_media,
        tracked=lambda: landing.read_tracked_media(
            spark, _require_option("tracked", tracked)
        ),
    )
    await_queries(*(queries if isinstance(queries, tuple) else [queries]))


def list_refetches(
    spark: SparkSession,
    pages: str,
    tracked: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """List the tracked videos to refetch for a date range (default: yesterday)."""
    last_day = last_day or daily.yesterday()
    first_day = first_day or last_day
    landed_pages = landing.read_event_pages(
        spark, pages, date_range(first_day, last_day)
    )
    tracked_media = landing.read_tracked_media(spark, tracked)
    return delivery_audits.find_missing_listings(
        landed_pages, tracked_media, first_day, last_day
    )


def erase_lapsed(lake: Lake, unseen_since: date) -> DataFrame:
    """Erase visitors inactive since the given date from the raw zone and the curated table.

    Directories that the job is not allowed to clear are listed, and the command fails until they
    are cleared manually.
    """
    return erase_lapsed_visitors(lake, unseen_since)


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the lake's tables and views."""
    warehouse.set_up_catalog(lake)
    previous_database = lake.spark.catalog.currentDatabase()
    lake.spark.catalog.setCurrentDatabase(lake.catalog.database)
    try:
        return lake.spark.sql(statement)
    finally:
        lake.spark.catalog.setCurrentDatabase(previous_database)


def run_query(spark: SparkSession, query: str, snapshot: str) -> DataFrame:
    """Run a named query on a snapshot, without touching any lake."""
    return discover_named_queries()[query](spark, snapshot)


COMMANDS = {
    "bootstrap": history.bootstrap,
    "bulk-load": history.load_history,
    "backfill": history.backfill_events,
    "consolidate": consolidate_events,
    "nightly": nightly.run_night,
    "release": release_nights,
    "live-report": read_live_report,
    "load-day": daily.load_day,
    "recurate-day": daily.recurate_day,
    "catch-up": daily.catch_up,
    "list-refetches": list_refetches,
    "refresh-media": refresh_media,
    "curate-media": curate_media,
    "record-versions": record_versions,
    "set-up-catalog": warehouse.set_up_catalog,
    "repair-partitions": warehouse.repair_partitions,
    "restore": warehouse.restore_snapshot,
    "merge-late": maintenance.merge_late_events,
    "compact": maintenance.compact_events,
    "quarantine": maintenance.quarantine_lines,
    "erase-lapsed": erase_lapsed,
    "build-summary": summaries.build_engagement_summary,
    "refresh-summary": summaries.refresh_engagement_summary,
    "build-visitor-days": build_visitor_engagement,
    "restate-watch-time": restate_watch_time,
    "refresh-visitors": summaries.refresh_visitors,
    "refresh-reach": summaries.refresh_reach,
    "refresh-dashboard": publishing.refresh_dashboard,
    "export": publishing.export_events,
    "analyze": analyze,
    "follow": follow,
    "sql": run_sql,
    "query": run_query,
}

# These commands continue past failed days and return per-day outcomes; the CLI raises at the end.
COMMANDS_WITH_OUTCOMES = ("catch-up", "release")


def _call_with_inputs(func, **loaders):
    """Call a function, loading only the inputs named in its signature."""
    parameters = inspect.signature(func).parameters
    return func(
        **{name: loader() for name, loader in loaders.items() if name in parameters}
    )


def _require_option(option: str, path: str | None) -> str:
    if path is None:
        raise MissingOption(f"this needs --{option}")
    return path
