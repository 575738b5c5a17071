"""Verify that approximate queries match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from playtally import schemas
from playtally.jobs.summaries import approx_reach_rollup
from playtally.plans import affinity, sketches
from playtally.sqltext import duckdb_sql
from tests.builders import MONDAY, event, make_df, video
from tests.comparing import connect

PLAYS_SQL = """
    FROM player_events JOIN media_records USING (media_id)
    WHERE watched_percent > 0.01 AND visitor_id IS NOT NULL
"""


def assert_counts_are_close(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[key] == exact for key, exact in exact_counts.items() if not exact
    )
    errors = [
        (abs(estimates[key] - exact), exact)
        for key, exact in exact_counts.items()
        if exact
    ]
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_daily_engagement(spark, snapshot):
    exact = connect(snapshot).sql(duckdb_sql("media_engagement_daily")).fetchall()
    rows = sketches.approx_media_engagement_daily(spark, str(snapshot)).collect()
    assert_counts_are_close(
        {r[:2]: r.approx_plays for r in rows}, {r[:2]: r[2] for r in exact}
    )
    assert_counts_are_close(
        {r[:2]: r.approx_loads for r in rows}, {r[:2]: r[3] for r in exact}
    )


def test_reach_rollup(spark, snapshot):
    count_exprs = "count(DISTINCT event_date), count(DISTINCT visitor_id)"
    period_starts = {
        grain: f"date_trunc('{grain}', event_date)::DATE" for grain in ("week", "month")
    }
    selects = [
        f"SELECT channel, '{grain}', {start}, {count_exprs} {PLAYS_SQL} GROUP BY ALL"
        for grain, start in {**period_starts, "all": "min(event_date)"}.items()
    ]
    exact = connect(snapshot).sql(" UNION ALL ".join(selects)).fetchall()
    rows = approx_reach_rollup(spark, str(snapshot)).collect()
    assert_counts_are_close(
        {row[:4]: row[4] for row in rows}, {row[:4]: row[4] for row in exact}
    )


def test_channel_overlap(spark, snapshot):
    query = f"SELECT channel, list(visitor_id) {PLAYS_SQL} AND channel IS NOT NULL GROUP BY ALL"
    viewers = {
        channel: set(ids) for channel, ids in connect(snapshot).sql(query).fetchall()
    }
    rows = sketches.approx_channel_overlap(spark, str(snapshot)).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(viewers), 2))
    for left, right, union, intersection in rows:
        exact_union = len(viewers[left] | viewers[right])
        assert abs(union - exact_union) <= 0.05 * exact_union + 2
        assert (
            abs(intersection - len(viewers[left] & viewers[right]))
            <= 0.08 * exact_union + 2
        )


def test_sketch_accuracy_at_high_cardinality(spark):
    events = spark.range(400_000).select(
        when(col("id") < 200_000, "m1").otherwise("m2").alias("media_id"),
        (col("id") % 300_000).cast("string").alias("visitor_id"),
        lit(1.0).alias("watched_percent"),
        lit(MONDAY).alias("event_date"),
    )
    media = make_df(
        spark, [video("m1"), video("m2", channel="Mail")], schemas.RAW_MEDIA
    )
    overlap = sketches.channel_overlap(events, media).first()
    assert overlap[2:] == pytest.approx((300_000, 100_000), rel=0.05)
    for row in sketches.estimate_media_daily(events).collect():
        assert row.approx_plays <= row.approx_loads == pytest.approx(200_000, rel=0.05)


def test_watch_time_quantiles(spark, snapshot):
    exact = connect(snapshot).sql("""
        SELECT channel, strftime(event_date, '%Y-%m'), list(seconds ORDER BY seconds)
        FROM (
            SELECT channel, event_date, max(watched_percent) * duration AS seconds
            FROM player_events JOIN media_records USING (media_id)
            WHERE watched_percent > 0.01 AND duration IS NOT NULL
            GROUP BY channel, duration, event_date, media_id, visitor_id, event_key
        )
        GROUP BY ALL
        """)
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    rows = sketches.approx_watch_time_quantiles(spark, str(snapshot)).collect()
    assert {row[:2]: row.view_count for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        seconds = groups[row[:2]]
        tolerance = 0.005 * row.view_count + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(seconds, row[name]) + 1
            max_rank = bisect_right(seconds, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(seconds)
                <= max_rank + tolerance
            )


def test_ip_heavy_hitters(spark, snapshot):
    query = "SELECT ip_address, count(ip_address) FROM player_events GROUP BY ALL"
    counts = dict(connect(snapshot).sql(query).fetchall())
    total = sum(counts.values())
    estimates = dict(sketches.approx_heavy_addresses(spark, str(snapshot)).collect())
    assert estimates.keys() >= {
        address for address, n in counts.items() if n >= 0.005 * total
    }
    for address, estimate in estimates.items():
        assert counts[address] >= 0.004 * total
        assert abs(estimate - counts[address]) <= 0.001 * total + 1


def test_ip_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    row_id = col("id")
    address = (
        when(row_id < 3000, "early")
        .when(row_id % 199 == 0, "spread")
        .when(row_id % 251 == 1, "too few")
        .otherwise(row_id.cast("string"))
    )
    estimates = sketches.heavy_addresses(
        spark.range(600_000).select(address.alias("ip_address"))
    )
    assert dict(estimates.collect()) == pytest.approx(
        {"early": 3000, "spread": 3000}, abs=600
    )


def test_similar_audiences(spark, snapshot):
    pairs = connect(snapshot).sql(duckdb_sql("audience_overlaps")).fetchall()
    exact = {
        (a, b, jaccard)
        for a, b, viewers, _, jaccard in pairs
        if a < b and viewers >= 5 and jaccard >= 0.2
    }
    actual = set(affinity.approx_similar_audiences(spark, str(snapshot)).collect())
    assert exact and actual <= exact
    assert len(exact - actual) <= max(0.1 * len(exact), 2)


def test_recall_for_large_audiences_at_similarity_threshold(spark):
    rng = random.Random(9)
    events = []
    for pair in range(40):
        a_only_count = rng.choice([0, 100, 400])
        events += [
            event(f"a{pair}", f"{pair}-{viewer}")
            for viewer in range(a_only_count + 200)
        ]
        events += [
            event(f"b{pair}", f"{pair}-{viewer}")
            for viewer in range(a_only_count, 1000)
        ]
    actual = affinity.similar_audiences(make_df(spark, events)).collect()
    assert len(actual) >= 38
    assert {row.similarity for row in actual} == {0.2}


def test_similarity_is_exact_for_small_audiences_with_shared_crawlers(spark):
    viewers = {
        f"m{n:03}": {"a", "b", "c", *(f"{n // 2}-{viewer}" for viewer in range(n % 25))}
        for n in range(300)
    }
    events = [event(media, viewer) for media in viewers for viewer in viewers[media]]
    pairs = combinations([media for media in viewers if len(viewers[media]) >= 5], 2)
    scored_pairs = [
        (a, b, len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b]))
        for a, b in pairs
    ]
    actual = affinity.similar_audiences(make_df(spark, events)).collect()
    assert sorted(actual) == [row for row in scored_pairs if row[2] >= 0.2]
