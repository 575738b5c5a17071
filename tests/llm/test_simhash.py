"""Test SimHash against a reference implementation and vantage-point search against brute force."""

import numpy as np
import pytest
import xxhash

from playtally.llm import simhash
from playtally.llm.vantage_tree import HALF_MASKS, DistanceCriterion, VantageTree
from tests.llm.samples import (
    deduplicate_by_id,
    make_df,
    collect_by_key,
    edge_case_rows,
    generate_text,
)


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)


def reference_components(
    ids: list[int], points: np.ndarray, max_distance: int
) -> dict[int, int]:
    labels = np.array(ids)
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return dict(zip(ids, labels.tolist()))


def generate_chained_points(seed: int, count: int, bits: int = 64) -> np.ndarray:
    """Generate chains of random points, most within Hamming distance 5 of an earlier point."""
    rng = np.random.default_rng(seed)
    points = rng.integers(2**bits, size=count, dtype=np.uint64)
    for i in range(count // 3, count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(bits, rng.integers(6), replace=False)
        )
        points[i] = points[rng.integers(i)] ^ np.uint64(flip_mask)
    return rng.permutation(points)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "É é x y\x1cz w",
        "la " * 70_000,
        generate_text(1, 99),
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text) == reference_fingerprint(text)


@pytest.mark.parametrize("bits, distance", [(64, 3), (64, 4), (22, 3), (64, 0)])
def test_sharding_preserves_connected_components(spark, bits, distance):
    points = generate_chained_points(distance, 3000, bits)
    fingerprints = spark.createDataFrame(
        list(enumerate(points.view(np.int64).tolist())), "doc_id long, fingerprint long"
    )
    actual = collect_by_key(
        simhash.group_fingerprints(fingerprints, distance, shard_points=600)
    )
    expected = reference_components(list(range(3000)), points, distance)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize("bits", [64, 32])
def test_leaf_size_is_bounded_even_if_half_the_bits_are_constant(bits):
    points = np.random.default_rng(1).integers(2**bits, size=20_000, dtype=np.uint64)
    tree = VantageTree.grow(points, DistanceCriterion(HALF_MASKS[1], 3), 500)
    leaf_sizes = np.array([len(members) for _, members in tree.leaves(points)])
    assert leaf_sizes.max() <= 500
    assert (leaf_sizes**2).sum() < (0.1 if bits == 64 else 0.6) * len(points) ** 2


def test_keeps_one_document_per_near_duplicate_group(spark):
    base_text = generate_text(7, 3000)
    rows = [(doc_id, f"{base_text} tail{doc_id}") for doc_id in range(10, 40)]
    rows += [
        (doc_id, generate_text(doc_id % 5, 40)) for doc_id in range(100, 400)
    ] + edge_case_rows()
    texts = deduplicate_by_id(rows)
    documents = make_df(spark, rows)
    fingerprints = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    expected = reference_components(list(texts), fingerprints, 3)
    assert expected[39] == 10 and expected[9003] == 9001

    actual = collect_by_key(simhash.find_near_duplicate_groups(documents))
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    deduped = simhash.drop_near_duplicates(documents)
    assert deduped.columns == documents.columns and collect_by_key(
        deduped
    ).keys() == set(expected.values())


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_df(spark, [])).collect() == []
