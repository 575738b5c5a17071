"""Video similarity and clustering based on audience overlap."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from playtally.functions.engagement import is_viewer_play
from playtally.operators.graph import communities
from playtally.operators.itemsets import find_frequent_itemsets
from playtally.operators.joins import lookup
from playtally.operators.overlap import (
    count_shared_members,
    join_item_attributes,
    jaccard,
    find_nearest_sets,
    find_overlapping_pairs,
    compute_set_sizes,
)
from playtally.operators.ranking import top_per_key
from playtally.operators.reuse import materialize
from playtally.sources.snapshot import Snapshot

# Sketches are sized so that a pair at the similarity threshold shares this many entries on average.
_EXPECTED_OVERLAP = 16
# A pair at the threshold has less than a 1% chance of sharing fewer entries than this.
_REQUIRED_OVERLAP = 7


def materialize_audience_links(events: DataFrame) -> DataFrame:
    """Materialize the distinct video (``item``) and viewer (``member``) pairs from play events."""
    plays = events.filter(is_viewer_play()).select("media_id", "visitor_id")
    return materialize(plays.distinct().toDF("item", "member"))


def related_media(events: DataFrame, count: int = 5, min_shared: int = 2) -> DataFrame:
    """Rank each video's related videos by the Jaccard similarity of their audiences."""
    return find_nearest_sets(
        materialize_audience_links(events), count, min_shared
    ).withColumnsRenamed(
        {"item": "media_id", "other": "related_media_id", "shared": "shared_viewers"}
    )


def co_viewed_sets(
    events: DataFrame, min_viewers: int = 20, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of videos with at least ``min_viewers`` viewers in common."""
    return find_frequent_itemsets(
        materialize_audience_links(events), min_viewers, max_size
    ).select(
        array_join("items", ",").alias("media_ids"),
        size("items").alias("set_size"),
        col("support").alias("viewers"),
    )


def similar_audiences(
    events: DataFrame, min_similarity: float = 0.2, min_viewers: int = 5
) -> DataFrame:
    """Find video pairs whose audiences have a Jaccard similarity of at least ``min_similarity``.

    Each video is represented by a bottom-k sketch (the viewers with the lowest hashes), so search
    cost is independent of its popularity. Candidate pairs with enough sketch overlap are verified
    against the full audiences, so there are no false positives. False negatives are rare and never
    occur when both audiences fit in the sketch.
    """
    sketch_size = math.ceil(_EXPECTED_OVERLAP / min_similarity)
    links = materialize_audience_links(events)
    sizes = materialize(compute_set_sizes(links).filter(col("size") >= min_viewers))
    eligible_links = lookup(links, sizes, ["item"], "left_semi")
    sketches = top_per_key(
        eligible_links, ["item"], [xxhash64("member"), "member"], sketch_size
    )

    # Audiences of sizes a and b must share this fraction of a + b, minus an epsilon for rounding.
    overlap_ratio = min_similarity / (1 + min_similarity) - 1e-12
    min_overlap = least(
        ceil((col("size") + min_viewers) * overlap_ratio), lit(_REQUIRED_OVERLAP)
    )
    pairs = find_overlapping_pairs(
        materialize(sketches.drop("position")),
        min_shared=min(math.ceil(2 * min_viewers * overlap_ratio), _REQUIRED_OVERLAP),
        needs=sizes.select("item", min_overlap.alias("needed")),
    )

    min_size = least("size", "other_size")
    max_size = greatest("size", "other_size")
    is_candidate = when(max_size <= sketch_size, jaccard() >= min_similarity).otherwise(
        (col("shared") >= _REQUIRED_OVERLAP) & (min_size / max_size >= min_similarity)
    )
    candidates = join_item_attributes(pairs, sizes).filter(is_candidate)
    return (
        join_item_attributes(count_shared_members(candidates, links), sizes)
        .select("item", "other", jaccard())
        .toDF("media_a", "media_b", "similarity")
        .filter(col("similarity") >= min_similarity)
    )


def audience_communities(events: DataFrame, neighbours: int = 10) -> DataFrame:
    """Cluster played videos into communities by modularity on their nearest-neighbour graph.

    A community's ID is that of its video with the most viewers. ``cohesion`` is the fraction of a
    video's outgoing edge weight within its community; low values indicate videos that span topics.
    A video that shares fewer than two viewers with every other is a singleton with null cohesion.
    """
    links = materialize_audience_links(events)
    # Integer-valued weights sum exactly, which keeps tie-breaking deterministic.
    weight = ceil(col("similarity") * 10_000).cast("double")
    nearest = find_nearest_sets(links, neighbours, min_shared=2)
    edges = materialize(
        nearest.select("item", "other", weight).toDF("source", "target", "weight")
    )
    labels = communities(edges).toDF("item", "community")

    internal_weight = when(
        col("community") == col("other_community"), col("weight")
    ).otherwise(0)
    assignments = (
        join_item_attributes(edges.toDF("item", "other", "weight"), labels)
        .groupBy("item", "community")
        .agg((F.sum(internal_weight) / F.sum("weight")).alias("cohesion"))
    )
    videos = lookup(compute_set_sizes(links), assignments, ["item"], "left")
    videos = materialize(videos.withColumn("community", coalesce("community", "item")))
    community_summary = videos.groupBy("community").agg(
        F.min(struct(-col("size"), "item"))["item"].alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup(videos, community_summary, ["community"]).select(
        col("item").alias("media_id"),
        "community_id",
        "community_size",
        col("size").alias("viewers"),
        "cohesion",
    )


def related_media_by_audience(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's top five related videos by audience similarity."""
    return related_media(Snapshot(spark, snapshot_dir).events)


def co_viewed_media_sets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return candidate bundles of two to four videos with at least 20 viewers in common."""
    return co_viewed_sets(Snapshot(spark, snapshot_dir).events)


def media_audience_communities(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign each video to a community by audience overlap, regardless of channel."""
    return audience_communities(Snapshot(spark, snapshot_dir).events)


def approx_similar_audiences(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find video pairs with similar audiences using sketches, and return their exact similarity."""
    return similar_audiences(Snapshot(spark, snapshot_dir).events)
