"""Utilities for reusing a computed DataFrame, all tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playtally.session import (
    create_scratch_folder,
    reserve_scratch_schema,
    temporary_settings,
)
from playtally.sources.files import OwnedFolder

# By default, Spark keeps a query's shuffle files until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each query deletes its shuffle files on completion."""
    return temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def materialize(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to the cluster's shared scratch space and read it back.

    This truncates lineage in iterative jobs and gives the optimizer accurate size statistics for
    choosing between broadcast and shuffle joins. If ``release_shuffles`` is set, the executors'
    shuffle files are deleted as soon as the write completes.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    with shuffle_cleanup(spark) if release_shuffles else nullcontext():
        rows.write.parquet(f"{folder.path}/rows")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _folders[materialized] = folder
    return materialized


def advance(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's result and delete the scratch folder of ``previous``."""
    materialized = materialize(rows)
    if previous in _folders:
        _folders.pop(previous).remove()
    return materialized


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize rows as a bucketed table, so joins and aggregations on ``key`` avoid a shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "buckets").path
    schema = reserve_scratch_schema(spark)
    spark.sql(f"CREATE SCHEMA {schema} LOCATION :folder", {"folder": folder})
    with shuffle_cleanup(spark):
        writer = rows.write.format("parquet").option("compression", "zstd")
        writer.bucketBy(num_buckets, key).saveAsTable(
            f"{schema}.rows", path=f"{folder}/rows"
        )
    return spark.table(f"{schema}.rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
