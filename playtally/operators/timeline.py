"""Skew-resistant operators on time-ordered rows per key.

Partitioning a window by visitor or video alone sends all rows of a crawler or popular video to one
task. These operators sort rows only within (key, time slice) and combine slices using one or two
summary rows each, so the largest window is bounded by the time range rather than by traffic.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from playtally.functions.times import HOUR, to_micros, micros_between, time_bucket


def assign_overlapping_slices(
    df: DataFrame, time_col: str, reach: timedelta, width: timedelta
) -> DataFrame:
    """Assign rows to time slices, replicating boundary rows into the adjacent slice.

    Adds ``slice`` and ``owned``, which is false on replicas. In a window over (key, slice), an
    owned row sees every row up to ``reach`` after it, or before it if ``reach`` is negative.
    """
    if abs(reach) > width:
        raise ValueError("A slice must be at least as wide as the reach.")
    own_slice = time_bucket(time_col, width)
    overlap_slice = time_bucket(
        timestamp_micros(unix_micros(time_col) - to_micros(reach)), width
    )
    slices = when(own_slice == overlap_slice, array(own_slice)).otherwise(
        array(own_slice, overlap_slice)
    )
    return df.withColumn("slice", explode(slices)).withColumn(
        "owned", col("slice") == own_slice
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add a 1-based ``session_no`` that groups each key's intervals at most ``max_gap`` apart.

    Pass intervals rather than raw events. All events in a slice of width ``max_gap`` belong to the
    same session, so they can be pre-aggregated into one interval, which bounds the rows per key.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    latest_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        micros_between(latest_end, start_col) > to_micros(max_gap), lit(True)
    )
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_no", count_if("_opens").over(key_window).cast("int"))
        .drop("_opens")
    )


def collapse_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    width: timedelta = HOUR,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same value into a validity interval.

    ``df`` must have one row per (key, time) and no nulls in ``value_col``. Returns the keys, the
    value, ``valid_from``, ``valid_to`` (the next run's start, null for the last) and ``row_count``.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    previous_value = lag(value_col).over(slice_window)
    slice_runs = (
        df.withColumn("slice", time_bucket(time_col, width))
        .withColumns(
            {
                "leads": previous_value.isNull(),
                "changes": ~previous_value.eqNullSafe(col(value_col)),
                "next_time": lead(time_col).over(slice_window),
            }
        )
        .withColumn("run", count_if("changes").over(slice_window))
        .groupBy(*keys, "slice", "run", value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by("next_time", time_col).alias("valid_to"),
            count("*").alias("row_count"),
            bool_or("leads").alias("leads"),
        )
    )
    # Only a slice's first and last runs can span slices, so they share a partition per key (null
    # lane). Interior runs are already final and may be numerous, so they stay partitioned by slice.
    is_interior = ~col("leads") & col("valid_to").isNotNull()
    merge_window = Window.partitionBy(*keys, "lane").orderBy("valid_from")
    return (
        slice_runs.withColumn("lane", when(is_interior, col("slice")))
        .withColumns(
            {
                "changes": ~(
                    col("leads")
                    & lag(value_col).over(merge_window).eqNullSafe(col(value_col))
                ),
                "valid_to": coalesce("valid_to", lead("valid_from").over(merge_window)),
            }
        )
        .withColumn("run", count_if("changes").over(merge_window))
        .groupBy(*keys, "lane", "run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("lane", "run")
    )


def compute_peak_concurrency(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    width: timedelta = HOUR,
) -> DataFrame:
    """Compute the maximum number of concurrent intervals per key. End times are exclusive.

    Returns the keys, ``span_count``, ``peak`` and ``peak_at``, the time the peak is first reached.
    Each slice's peak is computed relative to its starting concurrency, which is the cumulative net
    change of all preceding slices.
    """
    endpoints = inline(
        array(
            struct(col(start_col).alias("at"), lit(1).alias("step")),
            struct(col(end_col).alias("at"), lit(-1).alias("step")),
        )
    )
    deltas = (
        intervals.select(*keys, endpoints)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("span_count"))
        .withColumn("slice", time_bucket("at", width))
    )
    earliest_peak = F.min(struct((-col("level")).alias("depth"), "at"))
    aggregates = [F.sum("span_count").alias("span_count"), F.max("level").alias("peak")]
    slice_window = Window.partitionBy(*keys, "slice").orderBy("at")
    slice_peaks = (
        deltas.withColumn("level", F.sum("step").over(slice_window))
        .groupBy(*keys, "slice")
        .agg(*aggregates, earliest_peak["at"].alias("at"), F.sum("step").alias("net"))
    )
    starting_level = F.sum("net").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - col("net")
    return (
        slice_peaks.withColumn("level", starting_level + col("peak"))
        .groupBy(*keys)
        .agg(*aggregates, earliest_peak["at"].alias("peak_at"))
    )
