"""Viewer retention model that predicts which viewers will return."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from playtally.functions.engagement import is_viewer_play, all_not_null
from playtally.models.linear import LinearModel
from playtally.operators.reuse import materialize
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot

HORIZON = timedelta(days=31)

_FEATURE_COUNT = 6


def play_days(events: DataFrame) -> DataFrame:
    """Count the distinct videos played per viewer and day."""
    return (
        events.filter(is_viewer_play())
        .groupBy("visitor_id", "event_date")
        .agg(count_distinct("media_id").alias("videos"))
    )


def fit_return_model(daily_plays: DataFrame, cutoff: date) -> LinearModel:
    """Fit a logistic regression, using the last horizon before ``cutoff`` as the label window."""
    history = daily_plays.filter(col("event_date") < cutoff)
    examples = _build_viewer_features(history, cutoff - HORIZON).withColumnRenamed(
        "came_back", "label"
    )
    return LinearModel.fit(examples, _FEATURE_COUNT, "binomial")


def score_returns(
    model: LinearModel, daily_plays: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each existing viewer's probability of playing in the horizon starting at ``cutoff``.

    ``came_back`` is the outcome observed in ``daily_plays``; it does not affect the prediction.
    """
    scored = model.predict(_build_viewer_features(daily_plays, cutoff))
    return scored.withColumnRenamed("prediction", "probability")


def predict_returns(events: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Fit and save the model as of ``cutoff``, and score the viewers who played before then."""
    daily_plays = materialize(play_days(events))
    model = fit_return_model(daily_plays, cutoff)
    model.save(events.sparkSession, folder)
    return score_returns(model, daily_plays, cutoff)


def _build_viewer_features(daily_plays: DataFrame, cutoff: date) -> DataFrame:
    """Build each viewer's recency, frequency and tenure features and ``came_back`` label."""
    age = datediff(lit(cutoff), "event_date")
    days_before_cutoff = when(age > 0, age)
    features = array(
        log(F.min(days_before_cutoff)),
        F.min(days_before_cutoff) / HORIZON.days,
        log(F.max(days_before_cutoff)),
        log(count(days_before_cutoff)),
        log1p(count_if(days_before_cutoff <= HORIZON.days)),
        log(F.sum(when(age > 0, col("videos")))),
    )
    return (
        daily_plays.groupBy("visitor_id")
        .agg(
            F.max(when(age > 0, col("event_date"))).alias("last_play_date"),
            bool_or((age <= 0) & (-age < HORIZON.days)).alias("came_back"),
            features.alias("features"),
        )
        .filter(all_not_null("last_play_date"))
    )


def viewer_return_model(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Compute the return probability and observed outcome for viewers seen before ``cutoff``."""
    folder = Lake.sandbox(spark).model_path("returns")
    return predict_returns(Snapshot(spark, snapshot_dir).events, cutoff, folder)
