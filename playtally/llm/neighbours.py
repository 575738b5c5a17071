"""Approximate nearest neighbour search by inner product, using stable projections and kd-trees.

Implements SRS (Sun, Wang, Qin, Zhang and Lin, 2014). An extra coordinate gives all vectors in a
shard the same norm, which reduces maximum inner product search to nearest neighbour search. The
vectors are projected onto m Gaussian directions, which scale a squared distance by a chi-square
variable with m degrees of freedom. A kd-tree yields candidates in order of projected distance, and
each is verified against the original vectors. The search stops once any vector better than the
k-th best would, with the given confidence, have been projected closer than all remaining
candidates. Each true neighbour is therefore found with at least that probability, for any data.

Vectors are hash-partitioned by id into shards of bounded size, and queries into blocks, so
duplicate vectors cause no skew. Each task searches one shard for one block. The index is replicated
for every block, so blocks are as large as their size limit and the number of cores allow.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    isnan,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from playtally.llm import tasks
from playtally.operators.ranking import top_per_key
from playtally.operators.reuse import materialize

SHARD_VALUES = 2**19
BLOCK_QUERIES = 4096

_LEAF_VECTORS = 64
_INITIAL_LEAF_BATCH = 16
_MAX_BATCH_SIZE = 2048
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ProjectionIndex:
    """A table of serialized kd-trees, with one row per (``dimensions``, ``shard``) pair."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        projections: int = 16,
        seed: int = 0,
        shard_values: int = SHARD_VALUES,
    ) -> "ProjectionIndex":
        """Index ``vec_id`` and ``embedding`` rows in shards of about ``shard_values`` values.

        Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains
        a null or non-finite value. Duplicate ids keep the lexicographically greatest vector. Other
        columns are ignored. Empty input produces an empty index.
        """
        valid_vectors = _get_valid_vectors(vectors)
        total_values = valid_vectors.agg(F.sum("dimensions")).first()[0] or 1
        num_shards = math.ceil(total_values / shard_values)
        trees = tasks.map_groups(
            valid_vectors.withColumn("shard", _hash_partition_id(num_shards)),
            ["dimensions", "shard"],
            partial(_build_tree, projections, seed),
            "dimensions int, shard int, tree binary",
        )
        return cls(materialize(trees, release_shuffles=True), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.95,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries are validated and deduplicated like the indexed rows. Candidates are vectors with
        the same dimension and a different id; if there are fewer than ``k``, all are returned. The
        score is the exact inner product in double precision, and ties go to the smaller ``vec_id``.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and the confidence between 0 and 1.")
        valid_queries = materialize(_get_valid_vectors(queries))
        num_queries = valid_queries.count()
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            1,
            math.ceil(num_queries / block_queries),
            min(num_queries, num_cores // self.shards),
        )
        valid_queries = valid_queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        trees = self.trees.withColumn("block", _explode_partition_ids(num_blocks))
        search_fn = partial(_search_tree, k, confidence)
        candidates = tasks.map_cogroups(
            trees,
            valid_queries,
            ["dimensions", "shard", "block"],
            search_fn,
            _NEIGHBOURS_SCHEMA,
        )
        top_k = top_per_key(
            candidates, ["query_id"], [col("score").desc(), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma series."""

    def cdf(value: float) -> float:
        orders = degrees_of_freedom / 2 + np.arange(100 + int(2 * value))
        log_terms = (
            orders * math.log(value / 2)
            - value / 2
            - [math.lgamma(n + 1) for n in orders]
        )
        return np.exp(log_terms).sum()

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id. Deduplication only shuffles vectors with duplicate ids."""

    def is_invalid(value: Column) -> Column:
        return value.isNull() | isnan(value) | (F.abs(value) == math.inf)

    rows = vectors.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = rows.filter(is_nonzero & ~exists("embedding", is_invalid))
    duplicate_ids = (
        rows.groupBy("vec_id").count().filter(col("count") > 1).select("vec_id")
    )
    if not duplicate_ids.isEmpty():
        duplicates = valid_vectors.join(duplicate_ids, "vec_id", "left_semi")
        deduplicated = duplicates.groupBy("vec_id").agg(F.max("embedding"))
        valid_vectors = valid_vectors.join(duplicate_ids, "vec_id", "left_anti").union(
            deduplicated
        )
    return valid_vectors.withColumn("dimensions", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _build_kd_leaves(points: np.ndarray) -> np.ndarray:
    """Median-split on the highest-variance axis; return point indices per leaf, padded with -1."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= _LEAF_VECTORS:
            leaves.append(indices)
            continue
        axis = points[indices].std(axis=0).argmax()
        stack += np.array_split(
            indices[np.argsort(points[indices, axis], kind="stable")], 2
        )
    members = np.full((len(leaves), max(map(len, leaves))), -1)
    for row, leaf in zip(members, leaves):
        row[: len(leaf)] = leaf
    return members


def _build_tree(projections: int, seed: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    embeddings = _to_embedding_matrix(rows)
    # Divide by the largest absolute value first so that squaring extreme values cannot overflow.
    max_abs = float(np.abs(embeddings).max())
    scaled = embeddings.astype(np.float64) / max_abs
    max_norm = math.sqrt(_squared_norms(scaled).max())
    scaled /= max_norm
    augmented = np.c_[scaled, np.sqrt(np.maximum(0, 1 - _squared_norms(scaled)))]
    rng = np.random.default_rng([seed, rows["shard"][0].as_py()])
    directions = rng.standard_normal((augmented.shape[1], projections))
    points = (augmented @ directions).astype(np.float32)
    members = _build_kd_leaves(points)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        ids=rows["vec_id"].to_numpy(),
        vectors=embeddings,
        length=max_abs * max_norm,
        directions=directions[:-1],
        members=members,
        points=points[np.where(members < 0, members[:, :1], members)],
    )
    keys = rows.select(["dimensions", "shard"]).slice(0, 1)
    return keys.append_column("tree", pa.array([buffer.getvalue()]))


class _ShardIndex:
    """One shard's vectors, sorted by id, and the kd-tree leaves holding their projections."""

    def __init__(self, serialized: bytes):
        arrays = np.load(io.BytesIO(serialized))
        self.ids = arrays["ids"]
        self.vectors = arrays["vectors"].astype(np.float64)
        self.scaled = (self.vectors / arrays["length"]).astype(np.float32)
        self.directions = arrays["directions"].astype(np.float32)
        self.members = arrays["members"]
        self.points = arrays["points"]
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)
        # Padding entries get an infinite norm so that no query matches them.
        self.squares = np.where(self.members < 0, np.inf, _squared_norms(self.points))

    def search(
        self, query_id: int, query: np.ndarray, k: int, distance_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the query's top ``k`` neighbours in this shard.

        The search stops when the projected squared distance exceeds ``distance_factor`` times the
        squared distance of the k-th best. Candidates within float32 rounding error of the top ``k``
        are rescored exactly at the end.
        """
        unit_query = (query / np.hypot.reduce(query, initial=0)).astype(np.float32)
        tolerance = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        top_indices = np.zeros(0, int)
        scores = np.zeros(0, np.float32)
        max_distance = np.inf
        for distances, members in self._nearest_first(unit_query @ self.directions):
            candidates = members[
                (distances <= max_distance) & (self.ids[members] != query_id)
            ]
            top_indices = np.concatenate([top_indices, candidates])
            scores = np.concatenate([scores, self.verify(unit_query, candidates)])
            if len(top_indices) >= k:
                min_score = np.partition(scores, -k)[-k] - tolerance
                top_indices = top_indices[scores >= min_score]
                scores = scores[scores >= min_score]
                # Between unit vectors, the squared distance is 2 - 2 * their inner product.
                max_distance = distance_factor * (2 - 2 * min_score)
            if distances[-1] > max_distance:
                break
        # Unlike matmul, einsum rounds identical vectors to identical scores.
        exact_scores = np.einsum("ij,j->i", self.vectors[top_indices], query)
        order = np.lexsort((top_indices, -exact_scores))[:k]
        return self.ids[top_indices[order]], exact_scores[order]

    def verify(self, unit_query: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return full-dimensional inner products with the query, divided by the shard's max norm."""
        return self.scaled.take(members, axis=0) @ unit_query

    def _nearest_first(
        self, query_point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of members ordered by squared distance, visiting leaves lazily."""
        leaf_distances = _squared_norms(
            query_point - query_point.clip(self.low, self.high)
        )
        unvisited = np.argsort(leaf_distances)
        num_leaves = _INITIAL_LEAF_BATCH
        batch_size = _LEAF_VECTORS
        distances = np.zeros(0, np.float32)
        members = np.zeros(0, int)
        while len(unvisited):
            leaves = unvisited[:num_leaves]
            unvisited = unvisited[num_leaves:]
            num_leaves = 8 * num_leaves
            products = self.points[leaves].reshape(-1, len(query_point)) @ (
                2 * query_point
            )
            distances = np.append(
                distances,
                self.squares[leaves].ravel() - products + query_point @ query_point,
            )
            members = np.append(members, self.members[leaves])
            next_leaf_distance = (
                leaf_distances[unvisited[0]]
                if len(unvisited)
                else np.finfo(np.float32).max
            )
            is_ready = distances <= next_leaf_distance
            order = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(order):
                batch = order[:batch_size]
                order = order[batch_size:]
                batch_size = min(4 * batch_size, _MAX_BATCH_SIZE)
                yield distances[batch], members[batch]
            distances = distances[~is_ready]
            members = members[~is_ready]


def _search_tree(
    k: int, confidence: float, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table({})
    index = _ShardIndex(shard["tree"][0].as_py())
    distance_factor = chi_square_quantile(confidence, index.directions.shape[1])
    query_ids = block["vec_id"].to_numpy()
    queries = _to_embedding_matrix(block).astype(np.float64)
    ids, scores = zip(
        *(index.search(*query, k, distance_factor) for query in zip(query_ids, queries))
    )
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(neighbour_ids) for neighbour_ids in ids]
            ),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
