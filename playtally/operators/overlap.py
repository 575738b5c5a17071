"""Exact set overlap and similarity joins over distinct ``(item, member)`` links.

An item is a video and its members are its viewers. Generating each member's item pairs is quadratic
in its degree, and one crawler could cause a cross join of the whole catalogue. Members are therefore
split by degree. A *light* member has at most ``list_limit`` items, which are paired directly. A
*heavy* member's items are never collected or exhaustively paired: they are counted only for
candidate pairs, by joins that are linear in those pairs. No member is dropped and counts are exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.operators.joins import lookup
from playtally.operators.ranking import top_per_key
from playtally.operators.reuse import materialize

MAX_LIGHT_DEGREE = 256

_PAIRS_PER_TASK = 2**25
# Number of distinct keys that a task can aggregate in memory without spilling.
_COUNTS_PER_TASK = 2**21
_PAIR_COLUMNS = ["item", "other"]


def jaccard(shared: Column | str = "shared") -> Column:
    """Compute a pair's Jaccard similarity from ``shared``, ``size`` and ``other_size``."""
    shared = col(shared) if isinstance(shared, str) else shared
    return shared / (col("size") + col("other_size") - shared)


def compute_set_sizes(links: DataFrame) -> DataFrame:
    """Count each item's members, as ``size``."""
    return links.groupBy("item").agg(F.count("*").alias("size"))


def estimate_count_partitions(spark: SparkSession, keys: int) -> int:
    """Estimate the number of partitions for aggregating rows that are exploded after a shuffle."""
    return max(spark.sparkContext.defaultParallelism, keys // _COUNTS_PER_TASK)


def join_item_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join attributes to both items of each pair, naming the second item's ``other_<name>``."""
    other_cols = [
        "other" if name == "item" else f"other_{name}" for name in attributes.columns
    ]
    return lookup(
        lookup(pairs, attributes, ["item"]), attributes.toDF(*other_cols), ["other"]
    )


def count_shared_members(
    pairs: DataFrame, links: DataFrame, size: str = "size"
) -> DataFrame:
    """Count each pair's common members as ``shared``, dropping pairs with no overlap.

    Only the members of the smaller item, by ``size`` and ``other_<size>``, are looked up.
    """
    first_is_smaller = col(size) <= col(f"other_{size}")
    oriented = pairs.select(
        *_PAIR_COLUMNS,
        when(first_is_smaller, col("item")).otherwise(col("other")).alias("smaller"),
        when(first_is_smaller, col("other")).otherwise(col("item")).alias("larger"),
    )
    members = links.select("item", "member")
    probes = lookup(oriented, members.toDF("smaller", "member"), ["smaller"])
    matches = lookup(
        probes, members.toDF("larger", "member"), ["larger", "member"], "left_semi"
    )
    return matches.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def find_overlapping_pairs(
    links: DataFrame,
    min_shared: int,
    list_limit: int = MAX_LIGHT_DEGREE,
    needs: DataFrame | None = None,
) -> DataFrame:
    """Find all pairs ``item < other`` with at least ``min_shared`` members in common.

    Materialize ``links``, as it is read several times. A pair with no light member in common must
    share ``min_shared`` heavy ones, so it still matches after excluding each item's
    ``min_shared - 1`` highest-degree members (prefix filtering; Chaudhuri, Ganti and Kaushik,
    ICDE 2006).

    ``needs`` can set a higher overlap threshold, ``needed``, per ``item``. This shortens the item's
    prefix, and its pairs below that threshold may be omitted.
    """
    light, heavy = _split_members_by_degree(links, list_limit)
    pairs = _count_light_pairs(light, min_shared).drop("may_grow")
    if heavy is not None:
        prefix = _apply_prefix_filter(heavy, min_shared, needs)
        heavy_pairs = _meet(prefix, prefix, list_limit).filter(
            col("item") < col("other")
        )
        candidates = join_item_attributes(
            _sum_shared_counts(pairs, heavy_pairs), _build_heavy_profiles(links, heavy)
        )
        pairs = _add_heavy_counts(
            candidates.filter(_shared_upper_bound() >= min_shared), heavy
        )
    return pairs.filter(col("shared") >= min_shared)


def find_nearest_sets(
    links: DataFrame, count: int, min_shared: int, list_limit: int = MAX_LIGHT_DEGREE
) -> DataFrame:
    """Find each item's ``count`` nearest neighbours that share at least ``min_shared`` members.

    Returns ``item``, ``position``, ``other``, ``shared`` and the Jaccard ``similarity``; ties go to
    the smaller ``other``. Materialize ``links``, as it is read several times.

    Light members alone give a lower bound on the similarity of each item's last-ranked neighbour.
    Heavy members are counted only for pairs that could reach that bound. For heavy overlap, items
    with identical heavy members differ only in size, so only the smallest few become candidates.
    """
    light, heavy = _split_members_by_degree(links, list_limit)
    pairs = _count_light_pairs(light, min_shared)
    if heavy is None:
        pairs = _symmetrize_pairs(pairs.drop("may_grow"))
        return _rank_neighbours(pairs, compute_set_sizes(links), count, min_shared)

    pairs = _symmetrize_pairs(materialize(pairs))
    profiles = materialize(_build_heavy_profiles(links, heavy))
    sizes = profiles.select("item", "size")
    provisional = materialize(_rank_neighbours(pairs, sizes, count, min_shared))
    kth_neighbours = provisional.filter(col("position") == count)
    lower_bounds = kth_neighbours.select("item", col("similarity").alias("floor"))
    profiles = materialize(
        lookup(profiles, lower_bounds, ["item"], "left").fillna({"floor": 0.0})
    )

    eligible = profiles.filter(col("heavy") >= min_shared)
    query_items = eligible.filter(col("heavy") / col("size") >= col("floor"))
    representatives = top_per_key(
        eligible, ["heavy", "fingerprint"], ["size", "item"], count + 1
    )
    prefix = _apply_prefix_filter(heavy, min_shared)
    heavy_pairs = _meet(
        lookup(prefix, query_items.select("item"), ["item"], "left_semi"),
        lookup(prefix, representatives.select("item"), ["item"], "left_semi"),
        list_limit,
    )
    candidates = join_item_attributes(
        _sum_shared_counts(pairs.filter("may_grow"), heavy_pairs), profiles
    ).filter(
        (_shared_upper_bound() >= min_shared)
        & (jaccard(_shared_upper_bound()) >= col("floor"))
    )
    light_only_pairs = provisional.filter(~col("may_grow")).select(
        *_PAIR_COLUMNS, "shared"
    )
    return _rank_neighbours(
        _add_heavy_counts(candidates, heavy).union(light_only_pairs),
        sizes,
        count,
        min_shared,
    )


def _split_members_by_degree(
    links: DataFrame, list_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the light members' links, and the heavy members' links (if any) with their ``degree``.

    Light links are repartitioned according to the number of pairs that they generate. Each has its
    item's ``marks``, a 64-bit mask in which every heavy member sets one bit chosen by hash.
    """
    degrees = links.groupBy("member").agg(F.count("*").alias("degree"))
    degree = col("degree")
    is_heavy = degree > list_limit
    any_heavy, light_pair_count = degrees.agg(
        bool_or(is_heavy), F.sum(when(~is_heavy, degree * (degree - 1) / 2))
    ).first()
    num_partitions = estimate_count_partitions(
        links.sparkSession, int(light_pair_count or 0)
    )
    if not any_heavy:
        return (
            links.withColumn("marks", lit(0)).repartition(num_partitions, "member"),
            None,
        )

    heavy_members = materialize(degrees.filter(is_heavy))
    heavy = materialize(lookup(links, heavy_members, ["member"]))
    member_bit = expr("shiftleft(1L, pmod(hash(member), 64))")
    bitmasks = heavy.groupBy("item").agg(bit_or(member_bit).alias("marks"))
    light = lookup(
        lookup(links, heavy_members, ["member"], "left_anti"),
        bitmasks,
        ["item"],
        "left",
    )
    return light.fillna({"marks": 0}).repartition(num_partitions, "member"), heavy


def _count_light_pairs(light: DataFrame, min_shared: int) -> DataFrame:
    """Count the shared light members of each pair ``item < other`` that could reach ``min_shared``.

    ``may_grow`` is true if the items' bitmasks intersect. Otherwise they share no heavy member.
    """
    later_items = F.slice("items", col("index") + 2, F.size("items"))
    may_share_heavy = col("first.marks").bitwiseAND(col("second.marks")) != 0
    return (
        light.groupBy("member")
        .agg(sort_array(collect_list(struct("item", "marks"))).alias("items"))
        .select("items", posexplode("items").alias("index", "first"))
        .select("first", explode(later_items).alias("second"))
        .select(
            "first.item",
            col("second.item").alias("other"),
            may_share_heavy.alias("may_grow"),
        )
        .groupBy(*_PAIR_COLUMNS, "may_grow")
        .agg(F.count("*").alias("shared"))
        .filter(col("may_grow") | (col("shared") >= min_shared))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), reversed_pair)),
        *pairs.drop(*_PAIR_COLUMNS).columns,
    )


def _build_heavy_profiles(links: DataFrame, heavy: DataFrame) -> DataFrame:
    """Compute each item's ``size``, ``heavy`` member count and 128-bit heavy member fingerprint."""
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (0, 1)]
    profiles = heavy.groupBy("item").agg(
        F.count("*").alias("heavy"), array(*hashes).alias("fingerprint")
    )
    return lookup(compute_set_sizes(links), profiles, ["item"], "left").fillna(
        {"heavy": 0}
    )


def _apply_prefix_filter(
    heavy: DataFrame, min_shared: int, needs: DataFrame | None = None
) -> DataFrame:
    """Drop each item's t - 1 highest-degree members, where t is its overlap threshold."""
    max_threshold = (
        min_shared if needs is None else needs.agg(F.max("needed")).first()[0]
    )
    suffix = top_per_key(heavy, ["item"], [desc("degree"), "member"], max_threshold - 1)
    if needs is not None:
        suffix = lookup(suffix, needs, ["item"]).filter(col("position") < col("needed"))
    return lookup(
        heavy, suffix.select("item", "member"), ["item", "member"], "left_anti"
    )


def _meet(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    """Generate candidate pairs that share a heavy member, salting the join into bounded blocks."""
    num_blocks = ceil(col("degree") / block_size)
    salted = left.select(
        "item", "member", pmod(xxhash64("item"), num_blocks).alias("block")
    )
    replicated = right.select(
        col("item").alias("other"),
        "member",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
    )
    # Partition by the much larger output size; Spark would broadcast or coalesce by input size.
    max_pairs = left.agg(F.sum("degree")).first()[0] or 0
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism, max_pairs // _PAIRS_PER_TASK
    )
    return (
        salted.repartition(num_partitions, "member", "block")
        .join(
            replicated.repartition(num_partitions, "member", "block").hint("merge"),
            ["member", "block"],
        )
        .filter(col("item") != col("other"))
        .select(*_PAIR_COLUMNS, lit(0).alias("shared"))
    )


def _shared_upper_bound() -> Column:
    return col("shared") + least("heavy", "other_heavy")


def _sum_shared_counts(pairs: DataFrame, extra_pairs: DataFrame) -> DataFrame:
    counts = pairs.select(*_PAIR_COLUMNS, "shared").unionByName(extra_pairs)
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _add_heavy_counts(candidates: DataFrame, heavy: DataFrame) -> DataFrame:
    candidates = materialize(
        candidates.select(*_PAIR_COLUMNS, "shared", "heavy", "other_heavy")
    )
    return _sum_shared_counts(
        candidates, count_shared_members(candidates, heavy, size="heavy")
    )


def _rank_neighbours(
    pairs: DataFrame, sizes: DataFrame, count: int, min_shared: int
) -> DataFrame:
    pairs_with_sizes = join_item_attributes(
        pairs.filter(col("shared") >= min_shared), sizes
    )
    scored = pairs_with_sizes.withColumn("similarity", jaccard())
    ranked = top_per_key(scored, ["item"], [desc("similarity"), "other"], count)
    return ranked.select("item", "position", *pairs.drop("item").columns, "similarity")
