"""Test named queries against their reference SQL on realistic, edge-case and empty tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from playtally.registry import discover_named_queries
from playtally.sources.snapshot import TABLES
from playtally.sqltext import sql_files
from tests.builders import write_table
from tests.comparing import assert_matches_sql

QUERIES = discover_named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(folder, table, [])
    return folder


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the plan for every write, including those in jobs, micro-batches and iterations."""

    def with_explain(write_fn):
        return lambda writer, *args, **kwargs: writer._df.explain() or write_fn(
            writer, *args, **kwargs
        )

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_without_python_udfs_or_cross_joins(
    spark, snapshot, name, explained_writes, capsys
):
    result_df = QUERIES[name](spark, str(snapshot))
    assert_matches_sql(result_df, name, snapshot)
    result_df.explain()
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_handles_empty_tables(spark, empty, name):
    result_df = QUERIES[name](spark, str(empty))
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, empty)
    else:
        assert result_df.collect() == []
