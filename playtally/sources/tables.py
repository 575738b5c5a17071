"""File-based Parquet and JSON tables that jobs can update safely.

Tables are plain Hive-partitioned files that any engine can read. Concurrent writers to a table are
not supported.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playtally.schemas import DATE
from playtally.session import temporary_settings
from playtally.sources import files

MAX_ROWS_PER_FILE = 5_000_000

# Spark's default JSON timestamp format truncates to milliseconds.
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {"lineSep": "\n"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}

_WRITE_SETTINGS = {
    # The rebalance hint requires adaptive query execution.
    "spark.sql.adaptive.enabled": "true",
    # Opening a file has a fixed cost regardless of size, so parallelize even small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}

# UTC offsets can shift a timestamp into the year 0 or 10000. Those are outside Python's date
# range, so such days are kept in Spark's string representation.
Day = date | str
Partition = Day | int

_DATE_PATTERN = re.compile(r"(\d{4}|\+\d{5})-\d\d-\d\d", re.ASCII)


def parse_day(text: str) -> Day | None:
    """Parse a date string in Spark's format, returning ``None`` if it is invalid."""
    if not _DATE_PATTERN.fullmatch(text):
        return None
    try:
        return text if text.startswith(("0000", "+")) else date.fromisoformat(text)
    except ValueError:
        return None


def nearest_date(day: Day) -> date:
    """Convert a day to a date, clamping out-of-range values to ``date.min`` or ``date.max``."""
    if isinstance(day, date):
        return day
    return date.max if day.startswith("+") else date.min


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame for job metadata, using Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    columns = [list(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct non-null values of a low-cardinality column, such as a day or bucket."""
    values = df.select(column).dropna().distinct()
    if values.schema[0].dataType != DATE:
        return sorted(row[0] for row in values.collect())
    date_rows = values.select(col(column).cast("string")).collect()
    return sorted((parse_day(row[0]) for row in date_rows), key=nearest_date)


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a single date or integer column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    file_format: str = "parquet"
    sort_by: Sequence[str] = ()
    max_rows_per_file: int = MAX_ROWS_PER_FILE

    def folder(self, partition: Partition) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.partition_by}={partition}"

    def partitions(self) -> list[Partition]:
        """List the existing partitions, ignoring directories without a valid partition name."""
        prefix = f"{self.partition_by}="
        names = files.list_child_names(self.spark, self.path)
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        if self.schema[self.partition_by].dataType == DATE:
            return sorted(filter(None, map(parse_day, values)), key=nearest_date)
        return sorted(
            int(value) for value in values if re.fullmatch("0|[1-9][0-9]*", value)
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or scan only the given partitions. Missing data is treated as empty."""
        selected = self.partitions()
        if partitions is not None:
            requested = set(partitions)
            selected = [partition for partition in selected if partition in requested]
        if not selected:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(basePath=self.path, **_FORMAT_OPTIONS[self.file_format])
            .load([self.folder(partition) for partition in selected])
            .select(*self.schema.names)
        )

    def read_for_update(
        self, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Recover any interrupted rewrite, then read. Intended for the table's writer only."""
        self.recover()
        return self.read(partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        self.recover()
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. It stays readable during the write, so ``df`` may read it."""
        files.replace_folder(
            self.spark,
            self.path,
            lambda tmp_dir: replace(self, path=tmp_dir)._write(df, "append"),
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Use this for data that can be recomputed from another source. For data derived from this
        table itself, use ``rewrite``.
        """
        self.recover()
        self._write(df, "overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, without risking data loss.

        Spark overwrites a partition by deleting the old directory and then moving in the new one.
        The rows are therefore fully staged first, in their final layout, so that ``recover`` can
        retry an interrupted overwrite from the staged copy.
        """
        self.recover()
        staging = files.OwnedFolder(self.spark, f"{self.path}/_staging", "rewrite")
        replace(self, path=f"{staging.path}/rows", file_format="parquet")._write(
            df, "append"
        )
        files.touch(self.spark, f"{staging.path}/ready")
        self._publish(staging.path)
        # Delete the marker first, so recovery never treats a partially deleted copy as complete.
        staging.remove("ready")
        staging.remove()

    def recover(self) -> None:
        """Complete any replace or rewrite that was fully staged but not published."""
        files.recover_folder_swap(self.spark, self.path)
        for name in files.list_child_names(self.spark, f"{self.path}/_staging"):
            staging_path = f"{self.path}/_staging/{name}"
            markers = files.list_child_names(self.spark, staging_path)
            if "ready" in markers and "recovered" not in markers:
                self._publish(staging_path)
                files.touch(self.spark, f"{staging_path}/recovered")

    def _publish(self, staging_path: str) -> None:
        staged = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        self._write(staged, "overwrite", laid_out=True)

    def _write(self, df: DataFrame, mode: str, laid_out: bool = False) -> None:
        df = df.select(*self.schema.names)
        if not laid_out:
            # Rebalancing coalesces a small partition into one file and splits a skewed one across
            # tasks. Repartitioning by the column would send the largest day to a single task.
            df = df.hint("rebalance", self.partition_by)
        with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
            (
                df.sortWithinPartitions(self.partition_by, *self.sort_by)
                .write.format(self.file_format)
                .mode(mode)
                .partitionBy(self.partition_by)
                .options(
                    partitionOverwriteMode="dynamic",
                    maxRecordsPerFile=self.max_rows_per_file,
                )
                .options(**_FORMAT_OPTIONS[self.file_format])
                .save(self.path)
            )
