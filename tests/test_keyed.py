"""Test incremental writes, compaction and idempotent replays for keyed tables."""

import pytest
from pyspark.sql import functions as F

from playtally.schemas import BOOLEAN, DATE, LONG, build_struct
from playtally.sources import keyed
from playtally.sources.tables import PartitionedTable
from tests.builders import data_files, day, count_parquet_rows, make_df_from_tuples
from tests.comparing import assert_same_rows
from tests.failing import stopping_at

COUNTS_SCHEMA = build_struct(key=LONG, total=LONG)


def add(table, spark, rows, change_id):
    def sum_totals(existing_df, incoming_df):
        return (
            existing_df.union(incoming_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total"))
        )

    table.merge(
        make_df_from_tuples(spark, rows, "key long, total long"), sum_totals, change_id
    )


def test_upsert_writes_only_changed_rows(spark, lake):
    table = lake.keyed_table("counts", COUNTS_SCHEMA, "key")
    table.upsert(spark.range(1_000_000).selectExpr("id AS key", "0L AS total"))
    files_before = data_files(table.path)
    table.upsert(spark.range(200).selectExpr("id AS key", "id % 2 AS total"))
    assert (
        files_before <= data_files(table.path)
        and count_parquet_rows(data_files(table.path) - files_before) == 100
    )
    assert_same_rows(table.read().groupBy("total").count(), [(0, 999_900), (1, 100)])

    with pytest.raises(ValueError, match="is split by"):
        keyed.BucketedTable(spark, table.path, COUNTS_SCHEMA, ["key"], buckets=3)


def test_replays_are_idempotent_across_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed, "WRITES_BEFORE_FOLDING", 2)
    table = keyed.BucketedTable(
        spark, lake.derived_path("counts"), COUNTS_SCHEMA, ["key"], buckets=1
    )
    for change_id in "aab":
        add(table, spark, [(None, 1), (ord(change_id), 1)], change_id)
    with stopping_at(PartitionedTable, "_publish"):
        add(table, spark, [(None, 1), (ord("b"), 1)], "b")
    for change_id in "bcc":
        add(table, spark, [(None, 1), (ord(change_id), 1)], change_id)
    assert_same_rows(table.read(), [(None, 3), (97, 1), (98, 1), (99, 1)])
    assert len(data_files(table.path)) <= 3


def test_soft_deleted_key_is_hidden_and_can_be_reinserted(spark, lake):
    schema = build_struct(day=DATE, key=LONG, gone=BOOLEAN)
    table = lake.keyed_by_day("flags", schema, "day", "key", removed="gone")
    for is_deleted in (False, True, False):
        table.upsert(
            make_df_from_tuples(spark, [(day(0), 1, is_deleted)], schema.toDDL())
        )
        assert table.read().isEmpty() == is_deleted
    table.upsert(make_df_from_tuples(spark, [(day(1), 1, False)], schema.toDDL()))
    assert table.read().count() == 2
