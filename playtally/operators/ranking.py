"""Top-N selection, deduplication and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, row_number

from playtally.operators.joins import lookup


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a rank limit before the shuffle as well as after it, so a hot key sends at most
    ``limit`` rows from each map task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, position).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def number_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column
) -> DataFrame:
    """Assign row numbers per key without sorting all of a key's rows in one task.

    Adds the 1-based ``position`` and ``successor``, the next row's value of ``order_col``.
    ``bucket`` splits the sort order into ranges and must be non-decreasing in ``order_col``. Rows
    are numbered within their bucket; the per-key window processes only one summary row per bucket.
    """
    bucketed = df.withColumn("_band", bucket)
    key_window = Window.partitionBy(*keys).orderBy("_band")
    bucket_offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(count("*").alias("_size"), F.min(order_col).alias("_first"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(key_window) - col("_size")).alias("_offset"),
            lead("_first").over(key_window).alias("_next_first"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(order_col)
    return lookup(bucketed, bucket_offsets, [*keys, "_band"]).select(
        *df.columns,
        (col("_offset") + row_number().over(bucket_window)).alias("position"),
        coalesce(lead(order_col).over(bucket_window), "_next_first").alias("successor"),
    )
