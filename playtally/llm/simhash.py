"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated before the search. The top levels of each tree are built from a sample
and partition all points into overlapping shards; each shard then builds and searches its subtree.
The sample only affects shard balance: every close pair is found regardless of what is sampled. Each
shard emits one edge per matched point instead of all pairs, and the edges are then merged into
connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from playtally.llm import tasks
from playtally.llm.corpus import Corpus
from playtally.llm.vantage_tree import (
    HALF_MASKS,
    DistanceCriterion,
    VantageTree,
    cluster_close_points,
)
from playtally.operators.graph import connected_components
from playtally.operators.joins import lookup
from playtally.operators.reuse import materialize

SHARD_POINTS = 2**14
MAX_SAMPLE_SIZE = 2**20

_SEED = 42
_SAMPLED_PER_SHARD = 128
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: str, shingle: int = 3) -> int:
    """Compute a text's 64-bit SimHash: the strict bitwise majority of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle`` words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    documents: DataFrame | Corpus,
    shingle: int = 3,
    max_distance: int = 3,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, its group's minimum id.

    Two documents match if their fingerprints are within Hamming distance ``max_distance``, and
    groups are the connected components of these matches. Texts are never truncated. Null texts and
    texts with no words have fingerprint 0 and are matched like any other. See ``Corpus`` for how
    null ids, duplicate ids and extra columns are handled. Empty input returns no rows.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    texts_df = Corpus.of(documents).texts
    fingerprints_df = tasks.map_batches(
        texts_df,
        partial(_fingerprint_batches, shingle),
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(materialize(fingerprints_df), max_distance, shard_points)


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns."""
    corpus = Corpus.of(documents)
    groups_df = find_near_duplicate_groups(corpus, shingle, max_distance)
    duplicate_ids_df = groups_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return corpus.without(materialize(duplicate_ids_df))


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a signed 64-bit ``fingerprint``.

    Each shard holds about ``shard_points`` points. If that would require a sample larger than
    ``MAX_SAMPLE_SIZE``, each shard holds about 1/8192 of all points instead.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("Fingerprints differ in 0 to 64 bits.")
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    num_points = points_df.count()
    sample_fraction = min(
        1.0, _SAMPLED_PER_SHARD / shard_points, MAX_SAMPLE_SIZE / max(num_points, 1)
    )
    sample_df = points_df.filter(
        pmod(xxhash64("fingerprint"), lit(2**40)) < sample_fraction * 2**40
    )
    sample = np.sort(_fingerprints_as_uint64(sample_df.select("fingerprint").toArrow()))
    tops = [
        VantageTree.grow(
            sample, DistanceCriterion(half_mask, max_distance), _SAMPLED_PER_SHARD
        )
        for half_mask in HALF_MASKS
    ]

    assign_shards = partial(
        _assign_shards, fingerprints_df.sparkSession.sparkContext.broadcast(tops)
    )
    sharded_df = tasks.map_batches(
        points_df, assign_shards, "fingerprint long, node long, tree int, shard int"
    )
    search_shard = partial(_search_shard, max_distance)
    edges_df = tasks.map_groups(
        sharded_df, ["tree", "shard"], search_shard, "source long, target long"
    )

    components_df = connected_components(edges_df)
    min_nodes_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    node_labels_df = lookup(components_df, min_nodes_df, ["component"]).select(
        "node", "least"
    )
    labels_df = points_df.join(node_labels_df, "node", "left").select(
        "fingerprint", coalesce("least", "node").alias("component_id")
    )
    return lookup(fingerprints_df, labels_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _fingerprint_batches(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tasks.slice_batches(batches):
        fingerprints = [
            fingerprint(text, shingle) for text in tasks.to_strings(batch["text"])
        ]
        signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": signed_fingerprints}
        )


def _assign_shards(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Combine batches to amortize the per-node overhead of a tree traversal.
    while buffered_batches := list(islice(batches, 100)):
        points = pa.concat_batches(buffered_batches)
        for tree_id, tree in enumerate(tops.value):
            leaf_ids, leaf_indices = zip(*tree.leaves(_fingerprints_as_uint64(points)))
            shard_ids = np.repeat(
                np.array(leaf_ids, np.int32), [len(indices) for indices in leaf_indices]
            )
            sharded_points = points.take(np.concatenate(leaf_indices))
            sharded_points = sharded_points.append_column(
                "tree", pa.array(np.full_like(shard_ids, tree_id))
            )
            yield sharded_points.append_column("shard", pa.array(shard_ids))


def _search_shard(max_distance: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    criterion = DistanceCriterion(HALF_MASKS[shard["tree"][0].as_py()], max_distance)
    representatives = nodes[
        cluster_close_points(_fingerprints_as_uint64(shard), criterion)
    ]
    return pa.table({"source": nodes, "target": representatives}).filter(
        nodes != representatives
    )
