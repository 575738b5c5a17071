"""Frequent itemset mining, up to a maximum size, over distinct ``(item, member)`` links."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, sort_array, when

from playtally.operators.joins import lookup
from playtally.operators.overlap import (
    MAX_LIGHT_DEGREE,
    join_item_attributes,
    find_overlapping_pairs,
    compute_set_sizes,
)
from playtally.operators.reuse import materialize


def find_frequent_itemsets(
    links: DataFrame,
    min_support: int,
    max_size: int,
    list_limit: int = MAX_LIGHT_DEGREE,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items supported by at least ``min_support`` members.

    Returns the sorted ``items`` and their ``support``. Materialize ``links``, as it is read twice.

    MLlib's FP-growth has no limit on itemset size, so twenty viewers of a thirty-part series would
    produce a billion itemsets, and it needs each member's items in one row. This uses level-wise
    Apriori instead (Agrawal and Srikant, VLDB 1994): an itemset is counted only if its subsets are
    frequent, and only among members that support its prefix. Items are ordered by ascending
    frequency, which limits both the supporting members and the extensions of each prefix.
    """
    sizes = materialize(compute_set_sizes(links).filter(col("size") >= min_support))
    frequent_links = materialize(
        lookup(links, sizes, ["item"]).select("item", "member", "size")
    )
    members = frequent_links.groupBy("member").agg(
        (count("*") > list_limit).alias("heavy")
    )
    links = materialize(lookup(frequent_links, members, ["member"]))

    pairs = join_item_attributes(
        find_overlapping_pairs(frequent_links.drop("size"), min_support, list_limit),
        sizes,
    )
    is_ordered = col("size") <= col("other_size")
    level = materialize(
        pairs.select(
            when(is_ordered, col("item")).otherwise(col("other")).alias("item_1"),
            when(is_ordered, col("other")).otherwise(col("item")).alias("item_2"),
            col("shared").alias("support"),
        )
    )
    levels = [level]
    supporting_members = _extend_supporting_members(
        links.withColumnRenamed("item", "item_1"), level.drop("support"), links
    )
    for size in range(3, max_size + 1):
        candidates = _generate_candidates(level.drop("support"))
        supporting_members = _extend_supporting_members(
            supporting_members, candidates, links
        )
        if size < max_size:
            supporting_members = materialize(supporting_members)
        counts = supporting_members.groupBy(*candidates.columns).agg(
            count("*").alias("support")
        )
        level = materialize(counts.filter(col("support") >= min_support))
        levels.append(level)

    return reduce(DataFrame.unionByName, map(_to_item_arrays, levels))


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate the candidates of size k + 1 whose subsets of size k are all in ``itemsets``."""
    item_cols = [*itemsets.columns, f"item_{len(itemsets.columns) + 1}"]
    candidates = lookup(itemsets, itemsets.toDF(*item_cols[1:]), item_cols[1:-1])
    for omitted_col in item_cols[1:-1]:
        subset = [name for name in item_cols if name != omitted_col]
        candidates = lookup(candidates, itemsets.toDF(*subset), subset, "left_semi")
    return candidates.select(*item_cols)


def _extend_supporting_members(
    prefix_members: DataFrame, itemsets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the members that support each itemset's prefix and also have its last item.

    Most members are joined to their own few items first, so their cost does not grow with the
    number of itemsets. Only ``heavy`` members, which can have far more items, join itemsets first.
    """
    *prefix_cols, last_col = itemsets.columns
    member_items = links.toDF(last_col, "member", "last_size", "heavy")
    light = (
        lookup(
            prefix_members.filter("NOT heavy"),
            member_items.filter("NOT heavy").drop("heavy"),
            ["member"],
        )
        .filter(col("last_size") >= col("size"))
        .transform(lookup, itemsets, itemsets.columns, "left_semi")
    )
    heavy_candidates = lookup(prefix_members.filter("heavy"), itemsets, prefix_cols)
    heavy = lookup(
        heavy_candidates,
        member_items.filter("heavy").drop("heavy"),
        [last_col, "member"],
    )
    extended = light.unionByName(heavy)
    return extended.select(
        *itemsets.columns, "member", col("last_size").alias("size"), "heavy"
    )


def _to_item_arrays(level: DataFrame) -> DataFrame:
    items = sort_array(array(*level.drop("support").columns))
    return level.select(items.alias("items"), "support")
