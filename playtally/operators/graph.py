"""Graph algorithms over edge lists with the columns ``source`` and ``target``.

Each iteration uses joins and aggregations with map-side combining, so adjacency lists are never
collected in one task. Lineage is truncated by writing to the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playtally.operators.joins import lookup
from playtally.operators.reuse import advance, materialize

_MAX_RANK_ITERATIONS = 1200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with a ``component``, identified by one of its nodes.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration merges every node
    into the node with the lowest hash within two hops. The graph shrinks by a constant factor in
    expectation, so even a long chain takes a logarithmic number of iterations, and fully contracted
    components add no cost to later ones.
    """
    remaining = materialize(_canonicalize_edges(edges))
    label_mappings = []
    while not remaining.isEmpty():
        labels = materialize(_min_hash_labels(remaining, seed=len(label_mappings)))
        label_mappings.append(labels)
        remaining = advance(
            remaining, _canonicalize_edges(_contract(remaining, labels))
        )
    return _compose_labels(label_mappings or [remaining]).toDF("node", "component")


def communities(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a connected ``community`` to increase modularity by edge ``weight``.

    At each level, every node selects the neighbour with the highest modularity gain. It points to
    that neighbour only if the neighbour has the higher weighted degree, which prevents cycles.
    Nodes with the same root are merged. This repeats until no edge has a positive gain.
    """
    reversed_edges = edges.select("target", "source", "weight")
    graph = materialize(
        _sum_weights(edges.select("source", "target", "weight").union(reversed_edges))
    )
    total_weight = graph.agg(F.sum("weight")).first()[0] or 1.0
    label_mappings = []
    while True:
        nodes = graph.select("source", "source").toDF("node", "community").distinct()
        pointers = materialize(_best_neighbours(graph, total_weight))
        if pointers.isEmpty():
            return _compose_labels(label_mappings or [nodes])
        roots = _resolve_roots(
            _break_pointer_chains(pointers, seed=len(label_mappings))
        )
        label_mappings.append(_relabel(nodes, "community", roots))
        graph = materialize(_sum_weights(_contract(graph, roots)))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    steps_per_check: int = 6,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, accurate to within ``tolerance``.

    ``edges`` has a positive ``weight`` per distinct pair. An edge with a null source only declares
    its target as a node. Dangling nodes distribute their score over all nodes.

    One step is ``x <- base + damping * P'x``. For any ``base``, the fixed point is PageRank up to
    scale, and if a step changes no score by more than ``e * base``, every score is within relative
    error ``e`` of it. This is the convergence criterion, with half the tolerance reserved for
    normalisation. At each check, ``base`` is adjusted so that a step preserves the total score,
    which removes the slowest-decaying error component.

    Joins are hinted to always shuffle. Otherwise Spark would broadcast the scores whenever they are
    small enough, sending all of them through the driver in every step.
    """
    edges = materialize(edges)
    links = edges.dropna(subset="source")
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    nodes = (
        edges.select(explode(array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    # Zero-weight self-loops keep every node in each step's output and carry its previous score.
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(0.0)
    )
    link_transitions = lookup(
        links, out_weights.hint("shuffle_hash"), ["source"]
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    transitions = materialize(link_transitions.union(self_loops))

    scores = transitions.filter(col("share") == 0).select(
        col("source").alias("node"), lit(1.0).alias("score")
    )
    base = 1 - damping
    for _ in range(_MAX_RANK_ITERATIONS // steps_per_check):
        next_scores = scores
        for _ in range(steps_per_check):
            next_scores = _page_rank_step(transitions, next_scores, base)
        scores = advance(scores, next_scores)
        node_count, total, previous_total, max_delta = scores.agg(
            count("*"),
            F.sum("score"),
            F.sum("before"),
            F.max(F.abs(col("score") - col("before"))),
        ).first()
        if node_count == 0 or max_delta <= base * tolerance / (2 + tolerance):
            return scores.select("node", (col("score") / (total or 1.0)).alias("score"))
        base += (previous_total - total) / node_count
    raise ArithmeticError(f"PageRank did not converge in {_MAX_RANK_ITERATIONS} steps.")


def _page_rank_step(
    transitions: DataFrame, scores: DataFrame, base: float
) -> DataFrame:
    source_scores = scores.select(col("node").alias("source"), "score")
    return (
        lookup(transitions, source_scores.hint("shuffle_hash"), ["source"])
        .groupBy(col("target").alias("node"))
        .agg(
            (base + F.sum(col("share") * col("score"))).alias("score"),
            F.max(when(col("share") == 0, col("score"))).alias("before"),
        )
    )


def _min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash within two hops."""
    neighbours = edges.union(edges.select("target", "source"))
    priorities = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("source", "target")
    ]
    one_hop_min = neighbours.groupBy("target").agg(
        F.min(least(*priorities)).alias("lot")
    )
    return (
        lookup(neighbours, one_hop_min, ["target"])
        .groupBy(col("source").alias("node"))
        .agg(F.min("lot")["node"].alias("leader"))
    )


def _best_neighbours(edges: DataFrame, total_weight: float) -> DataFrame:
    """Return each node's highest-gain neighbour as ``community``, if it ranks higher by degree."""
    weighted_degrees = edges.groupBy("source").agg(F.sum("weight"))
    for endpoint in ("source", "target"):
        edges = lookup(
            edges, weighted_degrees.toDF(endpoint, f"{endpoint}_mass"), [endpoint]
        )
    gain = col("weight") - col("source_mass") * col("target_mass") / total_weight
    has_higher_degree = struct("target_mass", "target") > struct(
        "source_mass", "source"
    )
    is_candidate = (col("source") != col("target")) & (gain > 0)
    best = F.min(
        when(is_candidate, struct(-gain, "target", has_higher_degree.alias("heavier")))
    )
    label = when(best["heavier"], best["target"])
    return edges.groupBy("source").agg(label).toDF("node", "community").dropna()


def _break_pointer_chains(pointers: DataFrame, seed: int) -> DataFrame:
    """Turn about half of the parent nodes into roots so that long chains do not merge at once."""
    is_sampled = pmod(xxhash64(lit(seed), "community"), lit(2)) == 0
    roots = (
        pointers.filter(is_sampled).select(col("community").alias("node")).distinct()
    )
    return lookup(pointers, roots, ["node"], "left_anti")


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping."""
    while True:
        parents = pointers.select(
            col("node").alias("community"), col("community").alias("next")
        )
        joined = materialize(lookup(pointers, parents, ["community"], "left"))
        pointers = joined.select(
            "node", coalesce("next", "community").alias("community")
        )
        if joined.dropna(subset="next").isEmpty():
            return pointers


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(_relabel(edges, "source", labels), "target", labels)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = ("source", "target")
    return (
        edges.filter(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _sum_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compose_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final labels, starting from the last and smallest."""
    *earlier_mappings, labels = label_mappings
    for mapping in reversed(earlier_mappings):
        labels = _relabel(mapping, mapping.columns[1], labels)
    return materialize(labels)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the two-column ``labels``, leaving unmatched values unchanged."""
    labelled = lookup(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
