"""Spark session setup for the CLI, and per-run scratch space management."""

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from playtally.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These do not affect results; they display timestamps in UTC and mitigate skew in large runs.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch or iteration reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, data is small and the driver can list folders quickly without a Spark job.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}

_run_folders: dict[str, OwnedFolder] = {}
_run_schemas: dict[str, SparkSession] = {}


def build_session(
    app_name: str = "playtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if _is_local(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for name, value in {**LOCAL_SETTINGS, **shuffle_conf}.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the actions in a ``with`` block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session, which runs on a
    single machine, falls back to a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="playtally-")
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty folder in this run's scratch space under the shared folder."""
    parent = shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = OwnedFolder(spark, parent, "playtally")
    return OwnedFolder(spark, _run_folders[parent].path, label)


def reserve_scratch_schema(spark: SparkSession) -> str:
    """Reserve a new catalog schema name for tables in this run's scratch space."""
    name = f"sandbox_{uuid4().hex}"
    _run_schemas[name] = spark
    return name


def release_scratch() -> None:
    """Delete this run's scratch schemas and folders. Call after all results are consumed."""
    while _run_schemas:
        name, spark = _run_schemas.popitem()
        spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")
    while _run_folders:
        _, folder = _run_folders.popitem()
        folder.remove()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
