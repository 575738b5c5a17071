"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed hashes the words under the ones of a mask and ignores those under its zeros, so it survives a
substitution there (Ma, Tromp and Li, 2002). The seeds of documents and of benchmark items are
joined, and each hit is verified against the words around it.

The corpus is read once and never shuffled. A Bloom filter of bounded size drops the seeds that
cannot be in the benchmark, and the few others carry their surroundings into the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, lit, xxhash64

from playtally.llm import tasks
from playtally.llm.arrays import hash64, offsets_to_segment_ids
from playtally.llm.corpus import Corpus, text_or_empty
from playtally.llm.words import Words
from playtally.operators.reuse import materialize

MOST_FILTER_BYTES = 2**25

_SEEDS_SCHEMA = "id long, position long, seed long, around binary, cell long, bits long"
_VERIFIED_HITS_SCHEMA = "doc_id long, item_id long, shift long, first_word long, end_word long, changed long"


def _get_mask_positions(mask: str) -> list[int]:
    return [place for place, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """When a document overlaps an item. Words are compared without case and punctuation.

    They overlap if ``window`` consecutive words of each differ in at most ``substitutions`` places.
    An item shorter than that overlaps if it occurs whole with at most ``short_substitutions``,
    unless it has fewer than ``shortest`` words and so could occur by chance. The ``masks`` are
    checked to miss no such overlap, at any of those lengths.
    """

    window: int = 13
    substitutions: int = 3
    shortest: int = 8
    masks: tuple[str, ...] = ("110111", "111011", "1101000011")

    def __post_init__(self):
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("A mask must start and end with 1.")
        if min(map(len, self.masks)) > self.shortest:
            raise ValueError(f"No mask fits an item of {self.shortest} words.")
        self._check_masks(self.window, self.substitutions)
        for length in range(self.shortest, self.window):
            self._check_masks(length, self.short_substitutions)

    @property
    def short_substitutions(self) -> int:
        """The words that may differ in an item shorter than the window: one, if any may at all."""
        return min(1, self.substitutions)

    def _check_masks(self, length: int, substitutions: int) -> None:
        placements = [
            {start + place for place in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for changed in combinations(range(length), substitutions):
            if not any(kept.isdisjoint(changed) for kept in placements):
                raise ValueError(
                    f"The masks miss {length} words that are changed at {changed}."
                )


def find_overlaps(
    documents: DataFrame | Corpus,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """List where whole documents overlap the items of ``benchmark`` (``item_id``, ``text``).

    Returns a row per document, item and alignment: ``doc_id``, ``item_id``, the document's words
    from ``first_word`` up to ``end_word``, and the fewest ``substitutions`` in any window of them.
    Null and empty texts overlap nothing. Items may have null or repeated ids, and equal items are
    each reported. Null and repeated ids of documents, and other columns, are as in ``Corpus``.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    known = materialize(
        tasks.map_batches(items, partial(_generate_seeds, rule, None), _SEEDS_SCHEMA)
    )
    texts = Corpus.of(documents).texts.withColumnRenamed("doc_id", "id")
    sieve = benchmark.sparkSession.sparkContext.broadcast(_build_bloom_filter(known))
    seen = tasks.map_batches(
        texts, partial(_generate_seeds, rule, sieve), _SEEDS_SCHEMA
    )
    hits = seen.select(col("id").alias("doc_id"), "position", "seed", "around").join(
        known.select("id", "position", "seed", "around").toDF(
            "item_id", "item_position", "seed", "item_around"
        ),
        "seed",
    )
    return (
        tasks.map_batches(hits, partial(_verify_hits, rule), _VERIFIED_HITS_SCHEMA)
        .groupBy("doc_id", "item_id", "shift")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("changed").alias("substitutions"),
        )
        .drop("shift")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Tell of each ``doc_id`` whether it is ``contaminated``, by the rules of ``find_overlaps``.

    Also gives its ``n_overlaps``, in which items of equal text count once, and the words in its
    ``longest_overlap``. With an empty benchmark all documents are clean, and no documents give no
    rows.
    """
    corpus = Corpus.of(documents)
    overlaps = find_overlaps(corpus, _deduplicate_items(benchmark), rule)
    lengths = overlaps.select(
        "doc_id", (col("end_word") - col("first_word")).alias("words")
    )
    return (
        lengths.union(corpus.texts.select("doc_id", lit(0)))
        .groupBy("doc_id")
        .agg(
            (F.max("words") > 0).alias("contaminated"),
            count_if(col("words") > 0).alias("n_overlaps"),
            F.max("words").alias("longest_overlap"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Keep the documents for which ``find_overlaps`` finds nothing, with all their columns."""
    corpus = Corpus.of(documents)
    overlaps = find_overlaps(corpus, _deduplicate_items(benchmark), rule)
    # Once their size is known, few ids are broadcast and spare the texts a shuffle.
    return corpus.without(materialize(overlaps.select("doc_id").distinct()))


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Keep each text once, so that its copies are not paired with every document that holds it."""
    texts = benchmark.select(text_or_empty().alias("text")).distinct()
    return texts.withColumn("item_id", xxhash64("text"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Set each seed's three bits in its cell. A full filter only lets more seeds into the join."""
    cells = min(1 << seeds.count().bit_length(), MOST_FILTER_BYTES // 8)
    merged = seeds.groupBy(col("cell") % cells).agg(bit_or("bits")).toArrow()
    sieve = np.zeros(cells, np.int64)
    sieve[merged[0].to_numpy()] = merged[1].to_numpy()
    return sieve


def _generate_seeds(
    rule: OverlapRule, sieve: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Give the seeds that pass the sieve, each with the words of all windows that can hold it."""
    reach = np.arange(1 - rule.window, rule.window)
    for batch in tasks.slice_batches(batches):
        words = Words.normalised(tasks.to_strings(batch["text"]))
        hashes, bounds = hash64(words.hashes()), words.bounds
        text = offsets_to_segment_ids(bounds)
        words_left = bounds[1:][text] - np.arange(len(hashes))
        for number, mask in enumerate(rule.masks):
            places = np.array(_get_mask_positions(mask))
            factors = hash64(places, seed=number) | np.uint64(1)
            seeds = hash64(
                sum(np.roll(hashes, -at) * by for at, by in zip(places, factors))
            )
            seeds = seeds.view(np.int64)
            cell = seeds >> 18 & 2**40 - 1
            bits = 1 << (seeds & 63) | 1 << (seeds >> 6 & 63) | 1 << (seeds >> 12 & 63)
            wanted = words_left >= len(mask)
            if sieve is not None:
                wanted &= sieve.value[cell & len(sieve.value) - 1] & bits == bits
            at = np.flatnonzero(wanted)

            # A word is the odd low half of its hash, and 0 stands for what lies outside the text.
            near, own = at[:, None] + reach, text[at, None]
            inside = (near >= bounds[own]) & (near < bounds[own + 1])
            around = (hashes.take(near, mode="clip").astype("<u4") | 1) * inside
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text[at]),
                    "position": at - bounds[text[at]],
                    "seed": seeds[at],
                    "around": tasks.to_binary_column(
                        around, np.arange(len(at) + 1) * len(reach)
                    ),
                    "cell": cell[at],
                    "bits": bits[at],
                }
            )


def _verify_hits(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Slide the window over each hit, and keep the hits at which the rule is met."""
    for hits in batches:
        ours, theirs = (
            np.frombuffer(b"".join(hits[side].to_pylist()), "<u4").reshape(
                len(hits), -1
            )
            for side in ("around", "item_around")
        )
        shared = (ours > 0) & (theirs > 0)
        equal = shared & (ours == theirs)
        changed = rule.window - sliding_window_view(equal, rule.window, axis=1).sum(
            axis=2
        )
        fitting = sliding_window_view(shared, rule.window, axis=1).all(axis=2)
        fitting &= changed <= rule.substitutions
        first = fitting.argmax(axis=1)
        end = 2 * rule.window - 1 - fitting[:, ::-1].argmax(axis=1)
        fewest = np.where(fitting, changed, rule.window).min(axis=1)

        length = (theirs > 0).sum(axis=1)
        item_start = (theirs > 0).argmax(axis=1)
        differing = length - equal.sum(axis=1)
        whole = (
            (length >= rule.shortest)
            & (length < rule.window)
            & (shared.sum(axis=1) == length)
        )
        whole &= differing <= rule.short_substitutions
        position = hits["position"].to_numpy()
        origin = position + 1 - rule.window
        yield pa.record_batch(
            {
                "doc_id": hits["doc_id"],
                "item_id": hits["item_id"],
                "shift": position - hits["item_position"].to_numpy(),
                "first_word": origin + np.where(whole, item_start, first),
                "end_word": origin + np.where(whole, item_start + length, end),
                "changed": np.where(whole, differing, fewest),
            }
        ).filter(whole | fitting.any(axis=1))
