"""Test set overlaps against brute force, treating no, some or all members as heavy hitters."""

import random
from itertools import combinations

import pytest

from playtally.operators import overlap
from playtally.operators.itemsets import find_frequent_itemsets
from playtally.operators.overlap import find_nearest_sets, find_overlapping_pairs
from tests.builders import make_df_from_tuples
from tests.comparing import assert_same_rows

parametrize_list_limit = pytest.mark.parametrize("list_limit", [1, 6, 1000])


@pytest.fixture(scope="module")
def sets() -> dict[str, set[str]]:
    rng = random.Random(7)
    items = [f"m{i:02}" for i in range(40)]
    members_by_item = {item: {"crawler", "twin"} for item in items}
    for i, degree in enumerate([20, 15, 9, *[1, 2, 3, 4, 5, 6] * 8]):
        for item in rng.sample(items[:25], degree):
            members_by_item[item].add(f"v{i}")
    return {**members_by_item, "alone": {"hermit"}, "crawled": {"crawler"}}


def make_links_df(spark, sets):
    links = [(item, member) for item, members in sets.items() for member in members]
    return make_df_from_tuples(spark, links, "item string, member string")


@parametrize_list_limit
@pytest.mark.parametrize("min_shared", [1, 4])
def test_overlapping_pairs(spark, sets, min_shared, list_limit):
    counts = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)]
    expected = [row for row in counts if row[2] >= min_shared]
    assert_same_rows(
        find_overlapping_pairs(make_links_df(spark, sets), min_shared, list_limit),
        expected,
    )


@parametrize_list_limit
def test_nearest_sets(spark, sets, list_limit):
    expected = []
    for item, members in sets.items():
        candidates = [
            (
                other_item,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other_item, other_members in sets.items()
            if other_item != item and len(members & other_members) >= 2
        ]
        neighbours = sorted(candidates, key=lambda row: (-row[2], row[0]))[:3]
        expected += [(item, rank, *row) for rank, row in enumerate(neighbours, start=1)]
    assert_same_rows(
        find_nearest_sets(make_links_df(spark, sets), 3, 2, list_limit), expected
    )


@parametrize_list_limit
def test_frequent_itemsets(spark, sets, list_limit):
    supports = {
        items: len(set.intersection(*map(sets.get, items)))
        for size in (2, 3, 4)
        for items in combinations(sorted(sets), size)
    }
    expected = [
        (list(items), support) for items, support in supports.items() if support >= 5
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_same_rows(
        find_frequent_itemsets(make_links_df(spark, sets), 5, 4, list_limit), expected
    )


def test_candidate_count_stays_linear_with_full_catalogue_crawlers(spark, monkeypatch):
    catalogue = {f"m{i:04}": {"a", "b", "c", f"fan{i // 2}"} for i in range(3000)}
    candidate_dfs = []
    original_fn = overlap._meet

    def record_candidates(*args):
        candidate_dfs.append(original_fn(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_meet", record_candidates)

    assert find_nearest_sets(make_links_df(spark, catalogue), 5, 2).count() == 5 * len(
        catalogue
    )
    assert candidate_dfs[0].count() <= 12 * len(catalogue)


def test_heavy_hitter_does_not_prevent_pruning_unrelated_pairs(spark, monkeypatch):
    sets = {f"m{i:03}": {f"v{i // 20}"} for i in range(200)}
    sets |= {f"x{i:02}": {"busy"} for i in range(21)}
    for pair_index, items in enumerate([("m000", "m001"), ("x00", "x01")]):
        for item in items:
            sets[item].add(f"fan{pair_index}")
    materialized_dfs = []
    materialize = overlap.materialize
    monkeypatch.setattr(
        overlap,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    pairs_df = find_nearest_sets(
        make_links_df(spark, sets), 3, 2, list_limit=20
    ).select("item", "other")
    assert_same_rows(
        pairs_df, [("m000", "m001"), ("m001", "m000"), ("x00", "x01"), ("x01", "x00")]
    )
    assert max(df.count() for df in materialized_dfs) <= len(sets)
