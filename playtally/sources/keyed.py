"""Merge-on-read tables with one current row per key, where updates write only changed rows.

A changed row is appended with the next version number for its key, and readers select the latest
version. A partition is compacted to its current rows only once the appended files cost as much to
read as the base files, so the amortized cost of an update is proportional to its size.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.operators.joins import lookup
from playtally.operators.ranking import first_per_key
from playtally.operators.reuse import cached
from playtally.schemas import INT, LONG, STRING, build_struct
from playtally.sources import files
from playtally.sources.tables import (
    Partition,
    PartitionedTable,
    collect_distinct_values,
)

# Minimum number of appends before a partition is compacted, and the minimum cost of each in bytes.
WRITES_BEFORE_FOLDING = 16
_FILE_OPEN_COST_BYTES = 4 * 2**20

_MAX_FILTER_KEYS = 1000


class KeyedTable:
    """A table whose ``keys`` determine the partition. Rows flagged ``removed`` are tombstones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str,
        file_format: str = "parquet",
        removed: str | None = None,
    ):
        self.path = path
        self._columns = schema.names
        self._keys = list(keys)
        self._removed = removed
        storage_schema = StructType(
            [*schema, *build_struct(row_version=LONG, change_id=STRING)]
        )
        self._table = PartitionedTable(
            spark, path, storage_schema, partition_by, file_format, keys
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._current(self._table.read()).select(*self._columns)

    def read_for_update(self) -> DataFrame:
        """Recover any interrupted compaction, then read. Intended for the table's writer."""
        self._table.recover()
        return self.read()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must have unique keys."""
        self._table.replace(self._stamped(df, lit(1), None))

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must have unique keys."""
        self.merge(df, lambda _, source_df: source_df)

    def merge(
        self,
        source_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
        reach: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write the new or changed rows returned by ``combine(target_df, source_df)``.

        ``target_df`` holds the current rows that match the source keys, or that match the values
        of ``reach(source_df)`` if given. These must cover every key that ``combine`` returns. Only
        the matching partitions are scanned, and no other rows are ranked or written.

        Retrying with the same ``change_id``, before any other change, sees the same table state as
        the first attempt. This makes count increments idempotent when a micro-batch is replayed.
        """
        self._table.recover()
        if not self._table.partitions():
            initial_df = combine(self.read(), source_df)
            self._table.append(self._stamped(initial_df, lit(1), change_id))
            return
        with cached(source_df):
            keys_df = self._placed(
                reach(source_df) if reach else source_df.select(*self._keys)
            )
            partitions, scan_filter = self._whereabouts(keys_df)
            self._fold(partitions, change_id)
            scanned_df = self._before(partitions, change_id).filter(scan_filter)
            matched_df = lookup(scanned_df, keys_df, keys_df.columns, "left_semi")
            with cached(self._latest(matched_df)) as target_df:
                merged_df = combine(
                    self._existing(target_df).select(*self._columns), source_df
                )
                row_struct = struct(*self._columns)
                previous_df = target_df.select(
                    *self._keys, "row_version", row_struct.alias("stored_row")
                )
                changed_df = lookup(merged_df, previous_df, self._keys, "left").filter(
                    ~row_struct.eqNullSafe(col("stored_row"))
                )
                next_version = coalesce("row_version", lit(0)) + 1
                self._table.append(self._stamped(changed_df, next_version, change_id))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to add the partition column when it is not one of the keys."""
        return df

    def _whereabouts(self, keys_df: DataFrame) -> tuple[list[Partition], Column]:
        """Return the partitions that may contain the given keys, and a filter for the scan."""
        return collect_distinct_values(keys_df, self._table.partition_by), lit(True)

    def _stamped(
        self, df: DataFrame, version: Column, change_id: str | None
    ) -> DataFrame:
        metadata = {
            "row_version": version.cast(LONG),
            "change_id": lit(change_id).cast(STRING),
        }
        return self._placed(df).withColumns(metadata)

    def _before(
        self, partitions: Sequence[Partition], change_id: str | None
    ) -> DataFrame:
        df = self._table.read(partitions)
        return (
            df
            if change_id is None
            else df.filter(~col("change_id").eqNullSafe(change_id))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._keys, [desc_nulls_last("row_version")])

    def _existing(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(self._removed)) if self._removed else df

    def _current(self, df: DataFrame) -> DataFrame:
        is_single_write = len({_parse_write_id(file) for file in df.inputFiles()}) <= 1
        return self._existing(df if is_single_write else self._latest(df))

    def _fold(self, partitions: Sequence[Partition], change_id: str | None) -> None:
        if to_compact := [
            partition for partition in partitions if self._is_due(partition)
        ]:
            self._table.rewrite(self._current(self._before(to_compact, change_id)))

    def _is_due(self, partition: Partition) -> bool:
        spark = self._table.spark
        folder = self._table.folder(partition)
        if files.count_children(spark, folder) <= WRITES_BEFORE_FOLDING:
            return False
        bytes_by_write = Counter()
        for name, size in files.get_file_sizes(spark, folder).items():
            bytes_by_write[_parse_write_id(name)] += size
        *delta_sizes, base_size = sorted(bytes_by_write.values())
        delta_cost = sum(max(size, _FILE_OPEN_COST_BYTES) for size in delta_sizes)
        return len(delta_sizes) >= WRITES_BEFORE_FOLDING and delta_cost >= base_size


class BucketedTable(KeyedTable):
    """A keyed table that is hash-partitioned on its first key column.

    A partition per key would create millions of small files. The bucket count is part of the folder
    names, so opening a table with a different count fails instead of writing duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int,
        file_format: str = "parquet",
    ):
        bucket_col = f"bucket_of_{buckets}"
        for name in files.list_child_names(spark, path):
            if name.startswith("bucket_of_") and not name.startswith(f"{bucket_col}="):
                raise ValueError(
                    f"{path} is split by {name}, not into {buckets} buckets."
                )
        bucketed_schema = StructType([*schema, *build_struct(**{bucket_col: INT})])
        super().__init__(spark, path, bucketed_schema, keys, bucket_col, file_format)
        self._columns = schema.names
        self._buckets = buckets

    def _placed(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(self._keys[0]), lit(self._buckets)).cast(INT)
        return df.withColumn(self._table.partition_by, bucket)

    def _whereabouts(self, keys_df: DataFrame) -> tuple[list[Partition], Column]:
        """Push down an IN filter for small key sets, so the scan skips pages in sorted files."""
        key = col(self._keys[0])
        key_rows = (
            keys_df.select(key, self._table.partition_by)
            .distinct()
            .head(_MAX_FILTER_KEYS + 1)
        )
        if len(key_rows) > _MAX_FILTER_KEYS:
            return super()._whereabouts(keys_df)
        key_filter = key.isin([value for value, _ in key_rows if value is not None])
        return sorted({bucket for _, bucket in key_rows}), key_filter | key.isNull()


def _parse_write_id(file: str) -> str:
    """Extract the write ID from a file name of the form ``part-<task>-<id>.<suffixes>``."""
    return file.rpartition("/")[2].split("-", 2)[-1].partition(".")[0]
