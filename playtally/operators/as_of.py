"""As-of (point-in-time) joins against versioned values."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    first,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from playtally.functions.times import HOUR, time_bucket
from playtally.operators.joins import lookup
from playtally.operators.reuse import materialize

MAX_INTERVAL_JOIN_VERSIONS = 32


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    hot_key_threshold: int = MAX_INTERVAL_JOIN_VERSIONS,
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest version at or before its ``time_col``.

    ``versions`` must have one row per key and timestamp, with non-null ``time_col`` and
    ``value_col``. Rows older than every version get the first one; keys without versions get null.

    Most keys have at most ``hot_key_threshold`` versions and use an interval join. Its cost is rows
    times versions, so keys with more versions use a union and sort instead.
    """
    versions = materialize(versions.select(*keys, time_col, value_col))
    hot_keys = (
        versions.groupBy(*keys)
        .count()
        .filter(col("count") > hot_key_threshold)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return _join_by_interval(
            df, _build_validity_intervals(versions, keys, time_col), keys, time_col
        )

    # Each hot key gets one unbounded interval that flags its rows for removal. An anti-join before
    # the interval join would share its partitioning, so neither could split skewed partitions.
    intervals = _build_validity_intervals(
        lookup(versions, hot_keys, keys, "left_anti"), keys, time_col
    )
    flagged = intervals.unionByName(
        hot_keys.withColumn("_busy", lit(True)), allowMissingColumns=True
    )
    regular_rows = (
        _join_by_interval(df, flagged, keys, time_col)
        .filter(isnull("_busy"))
        .drop("_busy")
    )

    hot_rows, hot_versions = (
        lookup(side, hot_keys, keys, "left_semi") for side in (df, versions)
    )
    lookup_times = hot_rows.select(*keys, time_col).distinct()
    resolved = _join_by_sorting(
        lookup_times, hot_versions, keys, time_col, value_col, bucket_width
    )
    return regular_rows.unionByName(lookup(hot_rows, resolved, [*keys, time_col]))


def _build_validity_intervals(
    versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compute each version's validity interval ``[_from, _until)``; null means unbounded."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    start = when(row_number().over(window) > 1, col(time_col))
    return versions.withColumns(
        {"_from": start, "_until": lead(time_col).over(window)}
    ).drop(time_col)


def _join_by_interval(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    return (
        lookup(df, intervals, keys, "left")
        .filter(isnull("_from") | (col(time_col) >= col("_from")))
        .filter(isnull("_until") | (col(time_col) < col("_until")))
        .drop("_from", "_until")
    )


def _join_by_sorting(
    lookup_times: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_width: timedelta,
) -> DataFrame:
    """Forward-fill values to lookup times within time buckets, each seeded with its start value."""
    timeline = lookup_times.unionByName(versions, allowMissingColumns=True).withColumns(
        {"_slice": time_bucket(time_col, bucket_width), "_is_moment": isnull(value_col)}
    )
    version_time = when(~col("_is_moment"), col(time_col))
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_value = coalesce(
        last("_closing", ignorenulls=True).over(preceding_window),
        first("_opening", ignorenulls=True).over(full_window),
    )
    seed_rows = (
        timeline.groupBy(*keys, "_slice")
        .agg(
            min_by(value_col, version_time).alias("_opening"),
            max_by(value_col, version_time).alias("_closing"),
        )
        .select(*keys, "_slice", start_value.alias(value_col))
    )

    fill_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first(time_col), "_is_moment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .filter("_is_moment")
        .select(*keys, time_col, value_col)
    )
