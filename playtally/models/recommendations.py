"""Video recommendations using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from playtally.operators.joins import lookup
from playtally.operators.overlap import (
    estimate_count_partitions,
    join_item_attributes,
    find_nearest_sets,
    compute_set_sizes,
)
from playtally.operators.ranking import number_rows, top_per_key
from playtally.operators.reuse import materialize
from playtally.plans.affinity import materialize_audience_links
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import save

# Added to a video's viewer count to damp neighbour scores that are based on few viewers.
_SHRINKAGE = 20
# Number of hash buckets used to spread out the ranking of videos with equal viewer counts.
_TIE_BANDS = 16
# Number of videos per page of the popularity ranking.
_CHART_PAGE = 32
# A viewer's candidates are aggregated in one salt bucket per this many played videos.
_PLAYS_PER_PART = 256
# Score that a video assigns to itself, which excludes it for viewers who already played it.
_EXCLUDED_SCORE = float("-inf")


def recommend(events: DataFrame, count: int = 10, neighbours: int = 20) -> DataFrame:
    """Recommend ``count`` unplayed videos per viewer, or all of them if fewer remain.

    A video's score is its share of all viewers, plus a contribution from each played video that has
    it as a neighbour: the share of that video's viewers who played both. Viewers are never scored
    against the whole catalogue. A video without contributions can only qualify on popularity, so
    only the ``count + played`` most viewed videos are needed as extra candidates.

    Candidates are shuffled by viewer as short arrays that contain all scoring inputs. They are
    exploded, aggregated and limited to the top ``count`` before the next shuffle.
    """
    links = materialize_audience_links(events)
    sizes = materialize(compute_set_sizes(links))
    viewers = materialize(links.groupBy("member").agg(F.count("*").alias("played")))
    totals = viewers.agg(F.count("*"), F.sum("played"), F.max("played")).first()
    viewer_count, total_plays, max_played = (total or 0 for total in totals)

    similar = lookup(
        lookup(links, viewers, ["member"]),
        _build_candidate_lists(links, sizes, neighbours),
        ["item"],
    )
    max_rank = col("played") + count
    pages = viewers.withColumn(
        "top", explode(sequence(lit(1), max_rank, lit(_CHART_PAGE)))
    )
    popular = lookup(
        pages, _build_popularity_pages(sizes, max_played + count), ["top"]
    ).select(
        "member",
        "played",
        F.slice("ballot", 1, max_rank - col("top") + 1).alias("ballot"),
    )

    num_partitions = estimate_count_partitions(
        events.sparkSession, total_plays * (neighbours + 2) + viewer_count * count
    )
    unplayed = _sum_candidate_scores(
        similar.drop("item").unionByName(popular), num_partitions
    ).filter(col("votes") > _EXCLUDED_SCORE)
    score = col("size") / max(viewer_count, 1) + col("votes") / 1e6 / sqrt("played")
    ranked = top_per_key(unplayed, ["member"], [score.desc(), "item"], count)
    return ranked.select("member", "position", "item").toDF(
        "visitor_id", "position", "media_id"
    )


def store_recommendations(events: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Save and return the recommendations computed from the events before ``cutoff``."""
    history = events.filter(col("event_date") < cutoff)
    return save(recommend(history), f"{folder}/recommendations")


def _build_candidate_lists(
    links: DataFrame, sizes: DataFrame, neighbours: int
) -> DataFrame:
    """Materialize each video's neighbour scores and self-exclusion entry as the ``ballot`` array.

    Scores are scaled by 1e6 and rounded to whole numbers so that their sums are exact.
    """
    score = col("shared") / (col("size") + _SHRINKAGE)
    nearest = join_item_attributes(
        find_nearest_sets(links, neighbours, min_shared=2), sizes
    )
    scores = nearest.select("item", "other", "other_size", rint(score * 1e6))
    exclusions = sizes.select("item", "item", "size", lit(_EXCLUDED_SCORE))
    entries = scores.union(exclusions).toDF("voter", "item", "size", "votes")
    candidates = entries.groupBy("voter").agg(
        collect_list(struct("item", "size", "votes"))
    )
    return materialize(candidates.toDF("item", "ballot"))


def _build_popularity_pages(sizes: DataFrame, max_rank: int) -> DataFrame:
    """Materialize the most viewed videos as sorted pages from rank ``top``, with zero ``votes``."""
    bucket = struct(-col("size"), pmod(xxhash64("item"), lit(_TIE_BANDS)))
    ordered = sizes.withColumn("order", struct(bucket, "item"))
    ranked = number_rows(ordered, [], "order", bucket).filter(
        col("position") <= max_rank
    )
    page_start = col("position") - (col("position") - 1) % _CHART_PAGE
    entry = struct("item", "size", lit(0.0).alias("votes")).alias("entry")
    page = sort_array(collect_list(struct("position", entry)))["entry"]
    return materialize(
        ranked.groupBy(page_start.alias("top")).agg(page.alias("ballot"))
    )


def _sum_candidate_scores(candidates: DataFrame, num_partitions: int) -> DataFrame:
    """Sum ``votes`` per viewer and candidate in a single shuffle.

    To limit skew, a highly active viewer's candidates are salted by item hash. Each candidate array
    is replicated to every salt bucket that one of its items falls in.
    """
    num_salts = ceil(col("played") / _PLAYS_PER_PART)

    def compute_salt(item: Column) -> Column:
        return pmod(xxhash64(item), num_salts)

    salts = array_distinct(transform("ballot.item", compute_salt))
    return (
        candidates.withColumn(
            "part", explode(when(num_salts > 1, salts).otherwise(lit([0])))
        )
        .repartition(num_partitions, "member", "part")
        .select("member", "part", "played", inline("ballot"))
        .filter(col("part") == compute_salt(col("item")))
        .groupBy("member", "part", "played", "item", "size")
        .agg(F.sum("votes").alias("votes"))
    )


def media_recommendations(
    spark: SparkSession, snapshot_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the top ten unplayed videos for each viewer, ranked as of ``cutoff``."""
    folder = Lake.sandbox(spark).model_path("recommender")
    return store_recommendations(Snapshot(spark, snapshot_dir).events, cutoff, folder)
