"""Predict whether a visitor will play a video, and how much of it they will watch.

Both models use target encoding: smoothed historical label means per visitor, video and channel.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    struct,
    weekday,
)

from playtally.functions.engagement import any_play, cap_progress, all_not_null
from playtally.models.linear import LinearModel
from playtally.operators.joins import lookup, with_media
from playtally.operators.reuse import materialize
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import save

EXAMPLE_KEY = ("event_date", "media_id", "visitor_id")

# Target-encoded columns, each with the example count at which its mean and prior have equal weight.
_PRIOR_COUNTS = {"visitor_id": 4, "media_id": 15, "channel": 50}
_FEATURE_COUNT = 6


def build_daily_examples(events: DataFrame) -> DataFrame:
    """Build one example per day, video and visitor, with a ``played`` flag and watch ``depth``."""
    return (
        events.filter(all_not_null("visitor_id"))
        .groupBy(*EXAMPLE_KEY)
        .agg(
            any_play().alias("played"),
            cap_progress(F.max("watched_percent")).alias("depth"),
        )
    )


@dataclass(frozen=True)
class TrackRecordModel:
    """A linear model over smoothed target encodings, saved together with its label statistics.

    The statistics (``records``) are a table separate from the linear model, so they scale with the
    number of visitors. Unseen visitors use the global mean, and unseen videos their channel's mean.
    """

    records: DataFrame
    linear: LinearModel

    @classmethod
    def fit(
        cls, examples: DataFrame, media: DataFrame, family: str, folder: str
    ) -> "TrackRecordModel":
        """Fit the model to the examples' ``label`` and save it under ``folder``."""
        enriched_df = with_media(examples, media, "channel", "duration", how="left")
        entity_keys = [
            struct(lit(name).alias("subject"), col(name).alias("key"))
            for name in _PRIOR_COUNTS
        ]
        stats_df = (
            enriched_df.select(inline(array(*entity_keys)), "label")
            .groupBy("subject", "key")
            .agg(F.count("*").alias("cases"), F.sum("label").alias("total"))
        )
        stats_df = save(stats_df, f"{folder}/records", partition_by=["subject"])
        # Leave-one-out encoding matches inference, where an example is never in its own statistics.
        training_df = _with_features(enriched_df, stats_df, own_label=col("label"))
        linear = LinearModel.fit(training_df, _FEATURE_COUNT, family)
        linear.save(examples.sparkSession, folder)
        return cls(stats_df, linear)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrackRecordModel":
        """Load the model saved under ``folder``."""
        schema = "subject string, key string, cases bigint, total double"
        stats_df = spark.read.schema(schema).parquet(f"{folder}/records")
        return cls(stats_df, LinearModel.load(spark, folder))

    def predict(self, examples: DataFrame, media: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, using only each example's date, video and visitor."""
        enriched_df = with_media(examples, media, "channel", "duration", how="left")
        scored_df = self.linear.predict(_with_features(enriched_df, self.records))
        return scored_df.select(*examples.columns, "prediction")


def predict_plays(
    events: DataFrame, media: DataFrame, cutoff: date, folder: str
) -> DataFrame:
    """Train and save a play propensity model on loads before ``cutoff``, then score the rest."""
    scored_df = _fit_and_score(
        build_daily_examples(events), "played", "binomial", media, cutoff, folder
    )
    return scored_df.withColumnRenamed("prediction", "probability")


def predict_depth(
    events: DataFrame, media: DataFrame, cutoff: date, folder: str
) -> DataFrame:
    """Train and save a watch depth model on plays before ``cutoff``, then score the rest."""
    plays_df = build_daily_examples(events).filter("played")
    scored_df = _fit_and_score(plays_df, "depth", "gaussian", media, cutoff, folder)
    return scored_df.withColumnRenamed("prediction", "predicted_depth")


def _fit_and_score(
    examples: DataFrame,
    label_col: str,
    family: str,
    media: DataFrame,
    cutoff: date,
    folder: str,
) -> DataFrame:
    history_df = examples.filter(col("event_date") < cutoff)
    training_df = materialize(
        history_df.select(*EXAMPLE_KEY, col(label_col).cast("double").alias("label"))
    )
    model = TrackRecordModel.fit(training_df, media, family, folder)
    return model.predict(
        examples.filter(col("event_date") >= cutoff).select(*EXAMPLE_KEY, label_col),
        media,
    )


def _with_features(
    examples: DataFrame, label_stats: DataFrame, own_label: Column | None = None
) -> DataFrame:
    channel_stats_df = label_stats.filter(col("subject") == "channel")
    total, count = channel_stats_df.agg(F.sum("total"), F.sum("cases")).first()
    global_mean = lit(((total or 0) + 1) / ((count or 0) + 2))
    for entity in _PRIOR_COUNTS:
        stats_df = label_stats.filter(col("subject") == entity).select(
            "key", "cases", "total"
        )
        stats_df = stats_df.toDF(entity, f"{entity}_cases", f"{entity}_total")
        examples = lookup(examples, stats_df, [entity], "left")

    def target_encode(
        entity: str, prior: Column, excluded_label: Column | None
    ) -> Column:
        label_count = coalesce(f"{entity}_cases", lit(0))
        label_sum = coalesce(f"{entity}_total", lit(0.0))
        if excluded_label is not None:
            label_count = label_count - 1
            label_sum = label_sum - excluded_label
        return (label_sum + _PRIOR_COUNTS[entity] * prior) / (
            label_count + _PRIOR_COUNTS[entity]
        )

    # With few channels, leave-one-out encoding of the channel mean would leak the label.
    channel_mean = target_encode("channel", global_mean, None)
    video_mean = target_encode("media_id", channel_mean, own_label)
    visitor_mean = target_encode("visitor_id", global_mean, own_label)
    features = array(
        *[
            _logit(mean) - _logit(global_mean)
            for mean in (channel_mean, video_mean, visitor_mean)
        ],
        coalesce(log(col("duration") / 300), lit(0.0)),
        isnull(log("duration")).cast("double"),
        (weekday("event_date") >= 5).cast("double"),
    )
    return examples.withColumn("features", features)


def _logit(proportion: Column) -> Column:
    clipped = least(greatest(proportion, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))


def play_propensity_model(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the play probability and actual outcome for each load on or after ``cutoff``."""
    snapshot = Snapshot(spark, snapshot_dir)
    folder = Lake.sandbox(spark).model_path("plays")
    return predict_plays(snapshot.events, snapshot.media, cutoff, folder)


def watch_depth_model(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the predicted and actual fraction watched for each play on or after ``cutoff``."""
    snapshot = Snapshot(spark, snapshot_dir)
    folder = Lake.sandbox(spark).model_path("depth")
    return predict_depth(snapshot.events, snapshot.media, cutoff, folder)
