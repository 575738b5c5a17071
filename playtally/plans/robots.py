"""Bot detection based on load bursts and behavioural anomaly scores."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    hypot,
    isnull,
    lag,
    least,
    lit,
    log,
    percentile,
    sqrt,
    stddev,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from playtally.functions.engagement import any_play, cap_progress, is_play, all_not_null
from playtally.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
    utc_hour,
)
from playtally.operators.joins import lookup, with_media
from playtally.operators.reuse import materialize
from playtally.operators.timeline import assign_overlapping_slices
from playtally.sources.snapshot import Snapshot

# The signals in each component of the anomaly score. A higher value is always more suspicious.
SIGNALS = {
    "timing_score": ("pace", "regularity", "stamina"),
    "address_score": ("address_churn",),
    "progress_score": ("idleness", "monotony"),
}

# Sample sizes at which the evidence weight is 0.5: the number of loads and, for dispersion
# signals, the degrees of freedom (n - 1).
_HALF_EVIDENCE_LOADS = 10
_HALF_EVIDENCE_VALUES = 5
# Maps each dispersion signal to the column that holds its sample size.
_SPREAD_SAMPLE_COLUMNS = {"regularity": "pauses", "monotony": "plays"}
# Lower bound on the estimated standard deviation, for signals with near-zero variance.
_MIN_SPREAD = 0.05
# The 90th percentile of a standard normal distribution.
_NORMAL_P90 = 1.2816


def burst_visitors(
    events: DataFrame, window: timedelta = MINUTE, min_loads: int = 20
) -> DataFrame:
    """Find visitors with at least ``min_loads`` loads within a sliding ``window``.

    The load count per window is the difference of two running totals. This takes one pass, whereas
    a sliding frame would be recomputed for each load, which is quadratic in the size of a burst.
    """
    load_counts = (
        events.filter(all_not_null("visitor_id", "event_key", "event_timestamp"))
        .groupBy("visitor_id", "event_key")
        .agg(F.min("event_timestamp").alias("start"))
        .groupBy("visitor_id", "start")
        .agg(count("*").alias("at_once"))
    )
    slice_window = Window.partitionBy("visitor_id", "slice").orderBy(
        unix_micros("start")
    )
    total_at_end, total_at_start = (
        F.sum("at_once").over(
            slice_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for upper_bound in (to_micros(window) - 1, Window.currentRow)
    )
    return (
        assign_overlapping_slices(load_counts, "start", reach=window, width=15 * window)
        .withColumn("loads", total_at_end - total_at_start + col("at_once"))
        .filter("owned")
        .groupBy("visitor_id")
        .agg(
            F.max("loads").alias("peak_loads"),
            F.min(struct(-col("loads"), "start"))["start"].alias("peak_start"),
            F.sum("at_once").alias("total_loads"),
        )
        .filter(col("peak_loads") >= min_loads)
    )


def play_rate_without_robots(events: DataFrame, media: DataFrame) -> DataFrame:
    """Compute each channel's overall play rate with and without bots found by burst detection."""
    bots = burst_visitors(events).select("visitor_id", lit(True).alias("robot"))
    loads = (
        events.filter(all_not_null("visitor_id"))
        .groupBy("event_date", "media_id", "visitor_id")
        .agg(any_play().cast("int").alias("played"))
    )
    return (
        lookup(with_media(loads, media, "channel"), bots, ["visitor_id"], "left")
        .groupBy("channel")
        .agg(
            count("*").alias("unique_loads"),
            count("robot").alias("robot_loads"),
            avg("played").alias("play_rate"),
            avg(when(isnull("robot"), col("played"))).alias("human_play_rate"),
        )
    )


def compute_behaviour_signals(events: DataFrame) -> DataFrame:
    """Compute the per-visitor signals that distinguish bots from humans.

    - ``pace``: log of loads per active minute;
    - ``regularity``: negated standard deviation of the log gaps between active minutes;
    - ``stamina``: log of active hours per active day;
    - ``address_churn``: distinct IP addresses beyond the first, per load;
    - ``idleness``: share of loads that were not played;
    - ``monotony``: negated standard deviation of play progress.

    A signal is null when there is not enough data to compute it.
    """
    loads = materialize(
        events.filter(all_not_null("visitor_id"))
        .groupBy("visitor_id", "media_id", "event_key", "ip_address")
        .agg(
            F.min("event_timestamp").alias("start"),
            F.max("watched_percent").alias("progress"),
        )
    )
    play_progress = when(is_play("progress"), cap_progress(col("progress")))
    usage_signals = loads.groupBy("visitor_id").agg(
        count("*").alias("loads"),
        ((count_distinct("ip_address") - 1) / count("*")).alias("address_churn"),
        (1 - count(play_progress) / count("*")).alias("idleness"),
        count(play_progress).alias("plays"),
        (-stddev(play_progress)).alias("monotony"),
    )
    return lookup(
        usage_signals,
        _compute_timing_signals(loads.filter(all_not_null("start"))),
        ["visitor_id"],
        "left",
    )


def _compute_timing_signals(loads: DataFrame) -> DataFrame:
    """Compute the ``pace``, ``regularity`` and ``stamina`` signals per visitor.

    To keep window partitions small, active minutes are sorted per visitor and day, and the window
    across days sorts only one row per day.
    """
    log_gap = log(micros_between("previous", "start"))
    day_window = Window.partitionBy("visitor_id", "day").orderBy("start")
    daily_stats = (
        loads.groupBy(
            "visitor_id", utc_date("start").alias("day"), time_bucket("start", MINUTE)
        )
        .agg(F.min("start").alias("start"), count("*").alias("loads"))
        .withColumn("previous", lag("start").over(day_window))
        .groupBy("visitor_id", "day")
        .agg(
            F.min("start").alias("start"),
            F.max("start").alias("end"),
            F.sum("loads").alias("loads"),
            count("*").alias("minutes"),
            bit_count(bit_or(F.pow(2, utc_hour("start")).cast("int"))).alias("hours"),
            F.sum(log_gap).alias("pause_sum"),
            F.sum(log_gap * log_gap).alias("square_sum"),
        )
    )
    gap_count = F.sum("minutes") - 1
    log_gap_sum = F.sum(zeroifnull("pause_sum") + zeroifnull(log_gap))
    square_sum = F.sum(zeroifnull("square_sum") + zeroifnull(log_gap * log_gap))
    variance = try_divide(
        square_sum - try_divide(log_gap_sum * log_gap_sum, gap_count), gap_count - 1
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    return (
        daily_stats.withColumn("previous", lag("end").over(visitor_window))
        .groupBy("visitor_id")
        .agg(
            log(F.sum("loads") / F.sum("minutes")).alias("pace"),
            gap_count.alias("pauses"),
            (-sqrt(F.abs(variance))).alias("regularity"),
            log(avg("hours")).alias("stamina"),
        )
    )


def anomaly_scores(events: DataFrame) -> DataFrame:
    """Score how bot-like each visitor is, in standard deviations above the baseline.

    Each signal's centre and scale are estimated from percentiles, which are robust to bot outliers.
    A visitor's contribution to the percentiles and their own z-score are both weighted by the
    signal's evidence weight. ``main_signal`` names the largest contributor to the score.
    """
    signals = materialize(compute_behaviour_signals(events))
    signal_names = [name for group in SIGNALS.values() for name in group]
    baselines = signals.agg(
        *[_weighted_percentiles(name).alias(name) for name in signal_names]
    ).first()
    weighted_scores = {
        name: _evidence_weight(name) * _positive_z_score(name, baselines[name])
        for name in signal_names
    }
    top_signal = greatest(
        *[
            struct(col(name).alias("excess"), lit(name).alias("name"))
            for name in signal_names
        ]
    )
    return signals.withColumns(weighted_scores).select(
        "visitor_id",
        "loads",
        *[
            _euclidean_norm(group).alias(component)
            for component, group in SIGNALS.items()
        ],
        _euclidean_norm(signal_names).alias("anomaly_score"),
        when(top_signal["excess"] > 0, top_signal["name"]).alias("main_signal"),
    )


def _evidence_weight(signal: str) -> Column:
    """Return a weight from 0 to 1 that grows with the visitor's sample size for the signal."""
    load_weight = col("loads") / (col("loads") + _HALF_EVIDENCE_LOADS)
    if signal not in _SPREAD_SAMPLE_COLUMNS:
        return load_weight
    degrees_of_freedom = greatest(col(_SPREAD_SAMPLE_COLUMNS[signal]) - 1, lit(0))
    return least(
        load_weight, degrees_of_freedom / (degrees_of_freedom + _HALF_EVIDENCE_VALUES)
    )


def _weighted_percentiles(signal: str) -> Column:
    """Return the signal's evidence-weighted median and 90th percentile.

    Rounding limits the aggregation buffer to a few thousand distinct values.
    """
    return percentile(
        F.round(signal, 3), [0.5, 0.9], ceil(100 * _evidence_weight(signal))
    )


def _positive_z_score(signal: str, percentiles: list[float] | None) -> Column:
    if percentiles is None:
        return lit(0.0)
    median, p90 = percentiles
    scale = max((p90 - median) / _NORMAL_P90, _MIN_SPREAD)
    return greatest((col(signal) - median) / scale, lit(0.0))


def _euclidean_norm(columns) -> Column:
    return reduce(hypot, map(col, columns))


def burst_visitor_detection(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return visitors with 20 or more player loads within a minute."""
    return burst_visitors(Snapshot(spark, snapshot_dir).events)


def robot_free_play_rate(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each channel's play rate with and without bots found by burst detection."""
    snapshot = Snapshot(spark, snapshot_dir)
    return play_rate_without_robots(snapshot.events, snapshot.media)


def visitor_anomaly_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return timing, IP address and progress anomaly scores per visitor, even without a burst."""
    return anomaly_scores(Snapshot(spark, snapshot_dir).events)
