"""Test models against simple baselines on held-out days and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from playtally import schemas
from playtally.models import engagement, forecast, recommendations, returns, segments
from playtally.models.linear import LinearModel
from playtally.plans.robots import anomaly_scores, burst_visitors
from playtally.sources.snapshot import Snapshot
from tests.builders import at, day, event, make_df, video
from tests.comparing import assert_same_rows, connect

CUTOFF = date(2024, 3, 1)
CASES_SQL = """
    SELECT event_date, media_id, visitor_id, coalesce(max(watched_percent) > 0.01, false) AS played,
           least(max(watched_percent), 1) AS depth
    FROM player_events WHERE visitor_id IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def cases(data_dir):
    cases_pdf = connect(data_dir / "sf0.01").sql(CASES_SQL).df()
    return cases_pdf.assign(is_past=cases_pdf.event_date.dt.date < CUTOFF)


def perturb_future_events(events_df, cutoff=CUTOFF):
    perturbed_col = when(col("event_date") >= cutoff, 1.0).otherwise(
        col("watched_percent")
    )
    return events_df.withColumn("watched_percent", perturbed_col)


def collect_predictions(scored_df, key_length: int) -> dict:
    return {row[:key_length]: row[-1] for row in scored_df.collect()}


def log_loss(played, probability) -> float:
    return -np.mean(np.log(np.where(played, probability, 1 - probability)))


def test_play_propensity_beats_base_rate_without_leakage(spark, tables, cases, lake):
    scored_df = engagement.predict_plays(
        tables.events, tables.media, CUTOFF, lake.model_path("a")
    )
    scored_pdf = scored_df.toPandas()
    assert sorted(scored_pdf.played) == sorted(cases[~cases.is_past].played)
    baseline_loss = log_loss(scored_pdf.played, cases[cases.is_past].played.mean())
    assert log_loss(scored_pdf.played, scored_pdf.probability) <= 0.97 * baseline_loss

    loaded_model = engagement.TrackRecordModel.load(spark, lake.model_path("a"))
    assert_same_rows(
        loaded_model.predict(scored_df.drop("probability"), tables.media), scored_df
    )

    perturbed_df = perturb_future_events(tables.events)
    rescored_df = engagement.predict_plays(
        perturbed_df, tables.media, CUTOFF, lake.model_path("b")
    )
    assert collect_predictions(rescored_df, 3) == collect_predictions(scored_df, 3)


def test_watch_depth_beats_mean_baseline(spark, tables, cases):
    scored_pdf = engagement.watch_depth_model(spark, tables.folder).toPandas()
    plays_pdf = cases[cases.played]
    assert sorted(scored_pdf.depth) == sorted(plays_pdf[~plays_pdf.is_past].depth)
    baseline_mse = np.mean(
        (scored_pdf.depth - plays_pdf[plays_pdf.is_past].depth.mean()) ** 2
    )
    assert (
        np.mean((scored_pdf.depth - scored_pdf.predicted_depth) ** 2)
        <= 0.95 * baseline_mse
    )


def test_return_model_ranks_returning_viewers_higher_without_leakage(
    tables, cases, lake
):
    scored_df = returns.predict_returns(tables.events, CUTOFF, lake.model_path("a"))
    scored_pdf = scored_df.toPandas()
    plays_pdf = cases[cases.played]
    train_ids = set(plays_pdf[plays_pdf.is_past].visitor_id)
    holdout_ids = set(plays_pdf[~plays_pdf.is_past].visitor_id)
    assert sorted(scored_pdf.visitor_id) == sorted(train_ids)
    assert set(scored_pdf[scored_pdf.came_back].visitor_id) == train_ids & holdout_ids
    n_pos = scored_pdf.came_back.sum()
    n_neg = (~scored_pdf.came_back).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.came_back].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.7

    loaded_model = LinearModel.load(tables.spark, lake.model_path("a"))
    assert_same_rows(
        returns.score_returns(loaded_model, returns.play_days(tables.events), CUTOFF),
        scored_df,
    )

    rescored_df = returns.predict_returns(
        perturb_future_events(tables.events), CUTOFF, lake.model_path("b")
    )
    assert collect_predictions(rescored_df, 1) == collect_predictions(scored_df, 1)


@pytest.mark.parametrize(
    "query",
    [
        engagement.play_propensity_model,
        engagement.watch_depth_model,
        returns.viewer_return_model,
    ],
)
def test_predictions_stay_in_range_on_edge_cases(spark, awkward, query):
    rows = query(spark, str(awkward)).collect()
    assert rows and all(0 < row[-1] < 1 for row in rows)


def test_play_probability_defaults_to_half_without_training_data(spark, lake):
    media_df = make_df(spark, [video()], schemas.RAW_MEDIA)
    scored_df = engagement.predict_plays(
        make_df(spark, [event()]), media_df, CUTOFF, lake.model_path("a")
    )
    assert scored_df.first().probability == pytest.approx(0.5)


def test_recommendations_beat_popularity_baseline(spark, tables, cases):
    seen, holdout = defaultdict(set), set()
    for case in cases[cases.played].itertuples():
        if case.is_past:
            seen[case.visitor_id].add(case.media_id)
        else:
            holdout.add((case.visitor_id, case.media_id))
    viewer_counts = Counter(media_id for videos in seen.values() for media_id in videos)
    ranked_media = sorted(
        viewer_counts, key=lambda media_id: (-viewer_counts[media_id], media_id)
    )
    baseline = {
        (v, m) for v in seen for m in [m for m in ranked_media if m not in seen[v]][:10]
    }

    rows = recommendations.media_recommendations(spark, tables.folder).collect()
    recommended = {(row.visitor_id, row.media_id) for row in rows}
    assert {row[:2] for row in rows} == {
        (v, rank) for v in seen for rank in range(1, 11)
    }
    assert len(recommended) == len(rows)
    assert all(
        media_id in viewer_counts and media_id not in seen[visitor]
        for visitor, media_id in recommended
    )
    assert len(recommended & holdout) > 1.25 * len(baseline & holdout)


def test_recommends_remaining_unseen_media_to_heavy_viewers(spark):
    catalogue = [f"m{i:03}" for i in range(300)]
    events = [event(media_id, "all") for media_id in catalogue]
    events += [event(media_id, "most") for media_id in catalogue[3:]]
    events += [
        event("m000", "one"),
        event("idle", "one", progress=0),
        event("anonymous", None),
    ]
    rows = recommendations.recommend(make_df(spark, events)).collect()
    assert Counter(row.visitor_id for row in rows) == {"most": 3, "one": 10}
    assert {row.media_id for row in rows if row.visitor_id == "most"} == set(
        catalogue[:3]
    )


def test_recommendations_match_brute_force_when_scored_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLAYS_PER_PART", 4)
    monkeypatch.setattr(recommendations, "_CHART_PAGE", 5)
    rng = random.Random(3)
    visitors = [f"v{i}" for i in range(60)]
    audiences = {
        f"m{size:02}": set(rng.sample(visitors, size)) for size in range(1, 31)
    }
    viewers = set.union(*audiences.values())
    scores = defaultdict(Counter)
    for media_id, audience in audiences.items():
        neighbours = [
            (
                -len(audience & other_audience) / len(audience | other_audience),
                other_id,
                len(audience & other_audience),
            )
            for other_id, other_audience in audiences.items()
            if other_id != media_id and len(audience & other_audience) >= 2
        ]
        for _, other_id, shared_count in sorted(neighbours)[:3]:
            for viewer in audience:
                scores[viewer][other_id] += round(
                    shared_count / (len(audience) + 20) * 1e6
                )
    expected = []
    for viewer in viewers:
        unseen_sizes = {
            media_id: len(audience)
            for media_id, audience in audiences.items()
            if viewer not in audience
        }
        damping = np.sqrt(len(audiences) - len(unseen_sizes))
        ranked = sorted(
            (-size / len(viewers) - scores[viewer][media_id] / 1e6 / damping, media_id)
            for media_id, size in unseen_sizes.items()
        )
        expected += [
            (viewer, rank, row[1]) for rank, row in enumerate(ranked[:10], start=1)
        ]

    events = [
        event(media_id, viewer)
        for media_id, audience in audiences.items()
        for viewer in audience
    ]
    assert_same_rows(
        recommendations.recommend(make_df(spark, events), neighbours=3), expected
    )


def test_segments_have_low_inertia_and_match_summary(spark, tables, cases, lake):
    segments_pdf = segments.segment_viewers(
        tables.events, lake.model_path("s")
    ).toPandas()
    segments_pdf = segments_pdf.set_index("visitor_id").sort_index()
    features = cases.assign(depth=cases.depth.where(cases.played)).groupby("visitor_id")
    features = features.agg(
        n=("played", "size"), share=("played", "mean"), depth=("depth", "mean")
    )
    assert np.allclose(
        segments_pdf.drop(columns="segment"), features.dropna().to_numpy(float)
    )

    points = np.column_stack(
        [np.log(segments_pdf.loads), segments_pdf.play_share, segments_pdf.mean_depth]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments_pdf.segment) >= 0.95
    assert (
        distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.5 * (points**2).sum()
    )

    summary_df = spark.read.parquet(f"{lake.model_path('s')}/summary").select(
        "segment", "viewers"
    )
    assert dict(summary_df.collect()) == Counter(segments_pdf.segment)


def test_identical_viewers_share_a_segment(spark, lake):
    events_df = make_df(spark, [event(visitor=f"v{i}", progress=0.1) for i in range(3)])
    segments_df = segments.segment_viewers(events_df, lake.model_path("s"))
    assert {row.segment for row in segments_df.collect()} == {0}


def test_forecast_beats_channel_mean_baseline_without_leakage(spark, data_dir):
    cutoff = date(2024, 3, 18)
    snapshot = Snapshot(spark, str(data_dir / "sf0.1"))
    conn = connect(data_dir / "sf0.1")
    plays = conn.sql(
        "SELECT channel, event_date, count(DISTINCT (media_id, visitor_id))"
        " FROM player_events JOIN media_records USING (media_id)"
        " WHERE watched_percent > 0.01 AND visitor_id IS NOT NULL GROUP BY ALL"
    ).fetchall()
    train_days = (
        cutoff - conn.sql("SELECT min(event_date) FROM player_events").fetchall()[0][0]
    ).days
    means = Counter()
    for channel, event_date, count in plays:
        means[channel] += count / train_days * (event_date < cutoff)

    forecast_df = forecast.channel_plays_forecast(spark, snapshot.folder)
    rows = forecast_df.collect()
    assert len(rows) == 14 * len(+means)
    holdout = {row for row in plays if row[1] >= cutoff}
    assert {row[:3] for row in rows if row.actual_plays} == holdout
    abs_error = sum(abs(row.actual_plays - row.forecast_plays) for row in rows)
    assert abs_error <= 0.85 * sum(
        abs(row.actual_plays - means[row.channel]) for row in rows
    )

    reforecast_df = forecast.forecast_plays(
        perturb_future_events(snapshot.events, cutoff), snapshot.media, cutoff
    )
    assert collect_predictions(reforecast_df, 2) == collect_predictions(forecast_df, 2)


def test_forecast_preserves_weekly_seasonality_despite_outage(spark):
    events = [
        event(visitor=f"v{viewer}", when=at(days=offset))
        for offset in range(28)
        for viewer in range(2 if offset % 7 >= 5 else 10)
        if offset != 23
    ]
    media_df = make_df(spark, [video(channel=None)], schemas.RAW_MEDIA)
    forecast_df = forecast.forecast_plays(
        make_df(spark, events), media_df, day(28), days=7
    )
    assert [
        row.forecast_plays for row in forecast_df.orderBy("event_date").collect()
    ] == pytest.approx([10] * 5 + [2] * 2)


def test_low_rate_bots_get_highest_anomaly_scores_without_bursts(spark):
    rng = random.Random(10)
    events = [
        event(visitor=None),
        event(visitor="undated", when=None, key=None, progress=None),
    ]
    for person in range(150):
        for load in range(rng.randrange(1, 40)):
            event_ts = at(days=load // 4 * 3, hours=19, minutes=rng.uniform(0, 70))
            progress = rng.choice([0, rng.random(), rng.random()])
            events.append(
                event("m1", f"person{person}", f"k{load}", progress, event_ts)
            )
    for load in range(120):
        evening_ts = at(days=load // 4, hours=19, minutes=rng.uniform(0, 70))
        events += [
            event("m1", "clockwork", f"k{load}", rng.random(), at(minutes=20 * load)),
            event(
                "m1",
                "proxy",
                f"k{load}",
                rng.random(),
                evening_ts,
                ip_address=f"10.0.0.{load}",
            ),
            event("m1", "replayer", f"k{load}", 0.25, evening_ts),
        ]

    scores = (
        anomaly_scores(make_df(spark, events)).orderBy(desc("anomaly_score")).collect()
    )
    assert len(scores) == 154 and all(row.anomaly_score >= 0 for row in scores)
    main_signals = {row.visitor_id: row.main_signal for row in scores[:3]}
    assert main_signals.pop("clockwork") in ("regularity", "stamina")
    assert main_signals == {"proxy": "address_churn", "replayer": "monotony"}
    assert burst_visitors(make_df(spark, events)).isEmpty()


def test_forecast_includes_channels_without_recent_plays(spark):
    events = [event(when=at(days=offset)) for offset in range(120)]
    events += [event("old", f"v{viewer}", when=at(days=3)) for viewer in range(30)]
    media_df = make_df(spark, [video(), video("old", channel="Old")], schemas.RAW_MEDIA)
    rows = forecast.forecast_plays(
        make_df(spark, events), media_df, day(120), days=1
    ).collect()
    forecast_by_channel = {row.channel: row.forecast_plays for row in rows}
    assert 0 < forecast_by_channel["Old"] < forecast_by_channel["Web"] / 5


def test_anomalies_are_scored_when_all_visitors_have_few_loads(spark):
    rng = random.Random(4)
    events = [
        event(
            "m1",
            f"person{person}",
            f"k{load}",
            rng.random(),
            at(hours=rng.uniform(0, 99)),
        )
        for person in range(80)
        for load in range(4)
    ]
    events += [
        event(
            "m1", "robot", f"k{load}", 0.25, at(hours=load), ip_address=f"10.0.0.{load}"
        )
        for load in range(4)
    ]
    top_row = (
        anomaly_scores(make_df(spark, events)).orderBy(desc("anomaly_score")).first()
    )
    assert top_row.visitor_id == "robot"
    assert min(top_row.timing_score, top_row.address_score, top_row.progress_score) > 0
