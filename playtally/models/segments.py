"""Behavioural segmentation of viewers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from playtally.models.engagement import build_daily_examples
from playtally.operators.reuse import materialize
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import save

_FEATURE_COLUMNS = ("loads", "play_share", "mean_depth")
# A standard deviation below this is rounding error, so the feature is treated as constant.
_EPSILON = 1e-12


def compute_viewer_features(events: DataFrame) -> DataFrame:
    """Compute each viewer's number of daily loads, share of loads played and mean play depth."""
    return (
        build_daily_examples(events)
        .groupBy("visitor_id")
        .agg(
            count("*").alias("loads"),
            (count_if("played") / count("*")).alias("play_share"),
            avg(when(col("played"), col("depth"))).alias("mean_depth"),
        )
        .filter(col("play_share") > 0)
    )


def segment_viewers(
    events: DataFrame, folder: str, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster viewers with k-means on standardised features, with ``loads`` log-transformed.

    Saves and returns each viewer's segment, and saves each segment's size and feature means.
    """
    viewer_features = materialize(compute_viewer_features(events))
    feature_cols = [log("loads"), col("play_share"), col("mean_depth")]
    viewer_count, means, stddevs = viewer_features.agg(
        count("*"),
        array(*map(avg, feature_cols)),
        array(*map(stddev_pop, feature_cols)),
    ).first()

    assignments = viewer_features.withColumn("segment", lit(0))
    if viewer_count:
        scaled = [
            (feature - mean) / stddev if stddev > _EPSILON else lit(0.0)
            for feature, mean, stddev in zip(feature_cols, means, stddevs)
        ]
        vectors = viewer_features.withColumn(
            "features", array_to_vector(array(*scaled))
        )
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
        )
        assignments = kmeans.fit(vectors).transform(vectors).drop("features")

    assignments = save(assignments, f"{folder}/viewers")
    summary = assignments.groupBy("segment").agg(
        count("*").alias("viewers"),
        *[avg(name).alias(name) for name in _FEATURE_COLUMNS],
    )
    save(summary, f"{folder}/summary")
    return assignments


def viewer_segments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each viewer's features and assignment to one of four behavioural segments."""
    folder = Lake.sandbox(spark).model_path("segments")
    return segment_viewers(Snapshot(spark, snapshot_dir).events, folder)
