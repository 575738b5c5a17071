"""Test projection-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import neighbours
from playtally.llm.neighbours import ProjectionIndex, chi_square_quantile
from tests.llm.samples import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "probability, freedom, tabled",
    [(0.95, 1, 3.841), (0.9, 12, 18.549), (0.5, 7, 6.346)],
)
def test_chi_square_quantile_matches_reference_values(probability, freedom, tabled):
    assert chi_square_quantile(probability, freedom) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("spread", [0.0, 0.7])
def test_recall_is_high_and_scores_are_exact(spark, spread):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, spread, (3000, 1))
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = ProjectionIndex.build(vectors, shard_values=30_000)
    actual = index.search(
        vectors.filter("vec_id % 20 = 0"), 10, block_queries=64
    ).collect()

    scores = matrix @ matrix.T - np.diag(np.full(3000, np.inf))
    exact_top_k = {
        (q, int(v)) for q in range(0, 3000, 20) for v in np.argsort(-scores[q])[:10]
    }
    assert index.shards == 3 and len(actual) == len(exact_top_k)
    assert len(
        exact_top_k & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(exact_top_k)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id]) for row in actual
    )
    by_score = sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert [row.rank for row in by_score] == list(range(1, 11)) * 150


def test_early_termination_skips_most_candidates_in_clustered_shard(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.standard_normal((50, 32)), 80, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(4000), "embedding": matrix.tolist()})
    table = table.append_column("dimensions", [[32] * 4000]).append_column(
        "shard", [[0] * 4000]
    )
    verified = []
    original_verify = neighbours._ShardIndex.verify
    monkeypatch.setattr(
        neighbours._ShardIndex,
        "verify",
        lambda *args: verified.extend(args[2]) or original_verify(*args),
    )
    actual = neighbours._search_tree(
        5, 0.9, neighbours._build_tree(12, 0, table), table[::100]
    )
    assert len(actual) == 5 * 40 and len(verified) < 0.1 * 4000 * 40


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *((vec_id, [1.0, 0.0]) for vec_id in (0, 7, 5, 5)),
        (8, [-3.0, 0.0]),
        (8, [-4.0, 0.0]),
        (9, [1e200, 1.0]),
        (None, [9.0, 9.0]),
        (11, None),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [math.nan, 1.0]),
        (15, [-math.inf, 1.0]),
        (16, []),
        (17, [1.0, 1.0, 1.0]),
    ]
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    result_df = ProjectionIndex.build(vectors).search(
        vectors.filter("vec_id = 0 or vec_id > 10"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 9, 1e200),
        (0, 2, 5, 1.0),
        (0, 3, 7, 1.0),
        (0, 4, 8, -3.0),
    ]


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors = make_df(
        spark, [(vec_id, [0.3, -0.1, 0.7]) for vec_id in range(900)], VECTOR_SCHEMA
    )
    result_df = ProjectionIndex.build(vectors, shard_values=1000).search(
        vectors.filter("vec_id = 1"), 3
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def test_search_is_independent_of_query_block_size(spark):
    matrix = np.random.default_rng(8).standard_normal((600, 12))
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = ProjectionIndex.build(vectors, shard_values=800)
    queries = vectors.filter("vec_id < 40")
    single_block, multi_block = (
        index.search(queries, 5, block_queries=size).collect() for size in (40, 7)
    )
    assert len(single_block) == 200 and sorted(single_block) == sorted(multi_block)


def test_returns_no_rows_for_empty_index_or_queries(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert ProjectionIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert ProjectionIndex.build(single_row_df).search(empty_df, 3).collect() == []
