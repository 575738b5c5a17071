"""Tests for table storage: write scope and crash recovery."""

import shutil
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from playtally import session
from playtally.operators.reuse import advance, materialize
from playtally.sources import files
from playtally.sources.lake import Lake
from playtally.sources.tables import PartitionedTable
from tests.builders import at, data_files, day, event, make_df, local_path, write_text
from tests.comparing import assert_same_rows
from tests.failing import stopping_at


@pytest.fixture
def two_days(spark):
    return make_df(
        spark, [event(visitor=f"v{n}", when=at(days=n % 2)) for n in range(10)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_round_trip_preserves_rows(spark, lake, file_format):
    rows = [
        event("0000000007", "", None, 1, at(microseconds=1), country=" de\n"),
        event("😀", None, '"\\', 0.1 + 0.2, None, ip_address=None),
    ]
    table = replace(lake.events, file_format=file_format)
    table.replace(make_df(spark, rows * 2))
    assert table.read().dtypes == make_df(spark, rows).dtypes
    assert Counter(table.read().collect()) == Counter(
        make_df(spark, rows * 2).collect()
    )


def test_replace_partitions_preserves_other_partitions(spark, lake, two_days):
    lake.events.replace(two_days)
    original_files = data_files(lake.events.folder(day(0)))
    lake.events.replace_partitions(make_df(spark, [event(when=at(days=1))]))
    lake.events.replace_partitions(make_df(spark, []))
    assert data_files(lake.events.folder(day(0))) == original_files
    assert lake.events.read([day(1), day(5)]).count() == 1


def test_write_respects_max_rows_per_file(lake, two_days):
    replace(lake.events, max_rows_per_file=2).replace(two_days)
    assert len(data_files(lake.events.folder(day(0)))) == 3


def test_rewrite_interrupted_mid_swap_recovers_exactly_once(spark, lake, two_days):
    table = lake.events
    table.replace(two_days)
    with stopping_at(PartitionedTable, "_publish"):
        table.rewrite(table.read().withColumn("country", lit("FR")))
    # Simulate the worst case: an old partition is deleted but its replacement is not yet published.
    shutil.rmtree(local_path(table.folder(day(0))))

    assert_same_rows(table.read_for_update(), two_days.withColumn("country", lit("FR")))
    table.append(make_df(spark, [event()]))
    assert table.read_for_update().count() == 11


def test_rewrite_staging_failure_leaves_table_unchanged(lake, two_days):
    lake.events.replace(two_days)
    with pytest.raises(Exception, match="broken row"):
        failing_df = lake.events.read().filter(raise_error("broken row").isNull())
        lake.events.rewrite(failing_df)
    assert_same_rows(lake.events.read_for_update(), two_days)


def test_self_overwrite_recovers_from_crash_between_moves(lake, two_days):
    lake.events.replace(two_days)
    with stopping_at(files, "move", after=True):
        lake.events.replace(lake.events.read([day(1)]))
    assert_same_rows(
        lake.events.read_for_update(), two_days.filter(col("event_date") == day(1))
    )


def test_release_scratch_deletes_only_current_run_data(
    spark, two_days, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(session, "_run_folders", {})
    monkeypatch.setattr(session, "_run_schemas", {})
    write_text(tmp_path / "someone_elses", "keep")
    assert all(str(tmp_path) in path for path in materialize(two_days).inputFiles())
    sandbox = Lake.sandbox(spark)
    sandbox.catalog.declare_events()

    session.release_scratch()
    assert [path.name for path in tmp_path.iterdir()] == ["someone_elses"]
    assert not spark.catalog.databaseExists(sandbox.catalog.database)


def test_advance_deletes_previous_iteration_and_preserves_source(lake, two_days):
    lake.events.replace(two_days)
    source_df = lake.events.read()
    first_df = advance(source_df, source_df)
    first_files = list(map(local_path, first_df.inputFiles()))
    assert_same_rows(advance(first_df, first_df.distinct()), source_df)
    assert first_files and not any(path.exists() for path in first_files)


def test_shared_folder_requires_checkpoint_setting_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_SETTING: "/shared"}
    )
    assert session.shared_folder(spark_stub) == "/shared"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
