"""Substring deduplication by doubling the window length at each level.

A window of words can only be a duplicate if both of its halves are. The first level therefore
checks all short windows, and each later level doubles the length and checks only the windows whose
halves were both duplicates.

The corpus is materialized once, in chunks of consecutive ids. At each level, a chunk sends a digest
of each distinct candidate window to that window's hash bucket. The bucket responds with whether the
window occurs in another chunk, and whether it occurs in an earlier one. No text or position lists
are shuffled, and even a very frequent passage adds only one digest per chunk to its bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playtally.llm import tasks
from playtally.llm.arrays import (
    lengths_to_offsets,
    hash64,
    offsets_to_segment_ids,
    segment_sums,
)
from playtally.llm.corpus import Corpus
from playtally.llm.words import Words
from playtally.operators.reuse import materialize, materialize_bucketed
from playtally.sources.tables import create_empty_df

CHUNK_BYTES = 2**22
BUCKET_WINDOWS = 2**19

_MAX_FIRST_LEVEL_LENGTH = 6
_CHUNKS_PER_TASK = 4
_BYTES_PER_WORD = 6
_MAX_TABLE_BUCKETS = 100_000

# One row per chunk also stores the chunk's candidate bitmap (one bit per word) and candidate count.
_REQUESTS_SCHEMA = (
    "chunk long, bucket long, candidates binary, windows long, digests binary"
)
_RESPONSES_SCHEMA = (
    "chunk long, bucket long, candidates binary, windows long, verdicts binary"
)
_ONLY_HERE, _FIRST_HERE, _EARLIER = range(3)
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class _Level:
    """The bucket responses (``answers``) and candidate count (``windows``) for one ``length``."""

    length: int
    answers: DataFrame
    windows: int


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. Occurrences are ordered by ``doc_id``, then by start
    position, so the first occurrence of a passage is kept. Duplicates are detected on the original
    input. Doubling stops at ``window``, since longer duplicates consist of windows of that length.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` spans as code point offsets. Nothing is removed from null, empty or short
    texts, and long texts are never split. See ``Corpus`` for how null ids, duplicate ids and extra
    columns are handled. Empty input returns no rows. Windows are compared by hash, with a false
    positive rate of about 1 in 2**45.
    """
    chunks_df, estimated_words = _store_chunks(Corpus.of(documents), chunk_bytes)
    *_, last_level = _iter_levels(
        chunks_df,
        estimated_words,
        iter(_get_level_lengths(window)),
        window,
        bucket_windows,
    )
    remove_spans = partial(_remove_duplicate_spans, last_level.length)
    return tasks.map_cogroups(
        chunks_df, last_level.answers, ["chunk"], remove_spans, _CLEANED_SCHEMA
    )


def profile_duplicate_substrings(
    documents: DataFrame,
    min_window: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Count duplicate windows at increasing lengths to help choose a window size.

    The length starts at ``min_window`` words and doubles until no candidates remain. Returns
    ``doc_id``, ``length`` and ``repeated_windows``, the number of the document's windows of that
    length that also occur elsewhere. Zero counts are omitted. Edge cases are handled as in
    ``remove_duplicate_substrings``.
    """
    chunks_df, estimated_words = _store_chunks(Corpus.of(documents), chunk_bytes)
    lengths = iter(
        [
            *_get_level_lengths(min_window),
            *(min_window << step for step in range(1, 40)),
        ]
    )
    schema = "doc_id long, length long, repeated_windows long"
    count_dfs = [
        tasks.map_cogroups(
            chunks_df,
            level.answers,
            ["chunk"],
            partial(_count_duplicate_windows, level.length),
            schema,
        )
        for level in _iter_levels(
            chunks_df, estimated_words, lengths, min_window, bucket_windows
        )
    ]
    return reduce(DataFrame.union, count_dfs).filter(col("length") >= min_window)


def _get_level_lengths(window: int) -> list[int]:
    """Return each level's length up to ``window``. Halves of an odd length overlap by one word."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    if window <= _MAX_FIRST_LEVEL_LENGTH:
        return [window]
    return [*_get_level_lengths((window + 1) // 2), window]


def _store_chunks(corpus: Corpus, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Store the corpus bucketed by chunk to avoid reshuffling it, and estimate its word count."""
    num_partitions = corpus.parts_of(chunk_bytes * _CHUNKS_PER_TASK)
    sorted_df = corpus.texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    schema = "doc_id long, text string, chunk long"
    chunks_df = tasks.map_batches(
        sorted_df, partial(_assign_chunk_ids, chunk_bytes), schema
    )
    bucketed_df = materialize_bucketed(
        chunks_df, "chunk", min(2 * num_partitions, _MAX_TABLE_BUCKETS)
    )
    return (
        bucketed_df,
        num_partitions * _CHUNKS_PER_TASK * chunk_bytes // _BYTES_PER_WORD,
    )


def _assign_chunk_ids(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted documents into chunks, each keyed by its first ``doc_id`` to preserve order."""
    for batch in tasks.slice_batches(batches, chunk_bytes):
        yield batch.append_column("chunk", pa.repeat(batch["doc_id"][0], len(batch)))


def _iter_levels(
    chunks_df: DataFrame,
    estimated_words: int,
    lengths: Iterator[int],
    min_exact_length: int,
    bucket_windows: int,
) -> Iterator[_Level]:
    """Yield one level per length, stopping early once a level has no candidates.

    Levels below ``min_exact_length`` only prune candidates, so 32-bit digests are sufficient.
    """
    empty_df = create_empty_df(
        chunks_df.sparkSession, StructType.fromDDL(_RESPONSES_SCHEMA)
    )
    level = _Level(0, empty_df, max(1, estimated_words))
    while level.windows and (length := next(lengths, None)):
        buckets = math.ceil(level.windows / bucket_windows)
        digest_dtype = np.dtype("<u8" if length >= min_exact_length else "<u4")
        build_requests = partial(_ask, level.length, length, buckets, digest_dtype)
        requests_df = tasks.map_cogroups(
            chunks_df, level.answers, ["chunk"], build_requests, _REQUESTS_SCHEMA
        )
        responses_df = tasks.map_groups(
            requests_df,
            ["bucket"],
            partial(_check_duplicate_digests, digest_dtype),
            _RESPONSES_SCHEMA,
        )
        responses_df = materialize(responses_df, release_shuffles=True)
        level = _Level(
            length, responses_df, responses_df.agg(F.sum("windows")).first()[0] or 0
        )
        yield level


class _Chunk:
    """A chunk's documents sorted by ``doc_id``, with their word hashes and offsets."""

    def __init__(self, documents: pa.Table):
        self.documents = documents.sort_by("doc_id")
        texts = self.documents["text"]
        hashes, word_counts, starts, ends = [], [], [], []
        for row_slice in tasks.slices(texts):
            words = Words.verbatim(tasks.to_strings(texts[row_slice]))
            hashes.append(words.hashes())
            word_counts.append(np.diff(words.bounds))
            text_starts = np.repeat(words.text_starts[:-1], word_counts[-1])
            starts.append(words.starts - text_starts)
            ends.append(words.ends - text_starts)
        self.words = np.concatenate(hashes)
        self.starts = np.concatenate(starts)
        self.ends = np.concatenate(ends)
        self.bounds = lengths_to_offsets(np.concatenate(word_counts))
        self.owner = offsets_to_segment_ids(self.bounds)
        self._names = {1: self.words}

    def names(self, length: int) -> np.ndarray:
        """Return the hash of the window at each position, computed from its two halves' hashes."""
        if length not in self._names:
            left, right = self._halves(length)
            self._names[length] = hash64(left, seed=length) + right
        return self._names[length]

    def digests(self, length: int, positions: np.ndarray) -> np.ndarray:
        """Return a second hash of the windows at ``positions``, independent of ``names``."""
        left, right = self._halves(length)
        return hash64(right[positions]) + left[positions]

    def candidates(
        self, length: int, half: int, is_duplicate_half: np.ndarray
    ) -> np.ndarray:
        """Return a mask of windows that fit in one document and have two duplicate halves."""
        fits_in_document = (
            np.arange(len(self.words)) + length <= self.bounds[1:][self.owner]
        )
        return (
            fits_in_document
            & is_duplicate_half
            & np.roll(is_duplicate_half, half - length)
        )

    def verdicts(self, length: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: windows that occur more than once, and those that also occur earlier."""
        is_duplicate, occurs_earlier = np.zeros((2, len(self.words)), bool)
        if not len(answers):
            return is_duplicate, occurs_earlier
        answers = answers.sort_by("bucket")
        candidate_bitmap = np.frombuffer(
            answers["candidates"].drop_null()[0].as_py(), np.uint8
        )
        positions = np.flatnonzero(np.unpackbits(candidate_bitmap))
        statuses, _ = tasks.from_binary_column(answers["verdicts"], np.dtype(np.uint8))
        positions, group_offsets = self.group(length, positions)
        group_sizes = np.diff(group_offsets)
        first_positions = np.minimum.reduceat(positions, group_offsets[:-1])
        is_duplicate[positions] = np.repeat(
            (statuses != _ONLY_HERE) | (group_sizes > 1), group_sizes
        )
        occurs_earlier[positions] = True
        occurs_earlier[first_positions] = statuses == _EARLIER
        return is_duplicate, occurs_earlier

    def group(
        self, length: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by window hash, and the offsets of the equal-hash groups."""
        hashes = self.names(length)[positions]
        order = np.argsort(hashes)
        hashes = hashes[order]
        return positions[order], np.flatnonzero(
            np.r_[True, hashes[1:] != hashes[:-1], True]
        )

    def _halves(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        half = (length + 1) // 2
        return self.names(half), np.roll(self.names(half), half - length)


def _ask(
    half: int,
    length: int,
    buckets: int,
    digest: np.dtype,
    documents: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Derive a chunk's candidates from the previous level and build a digest request per bucket."""
    if half and not len(answers):
        return pa.table({})
    chunk = _Chunk(documents)
    is_duplicate_half = (
        chunk.verdicts(half, answers)[0] if half else np.ones(len(chunk.words), bool)
    )
    is_candidate = chunk.candidates(length, half, is_duplicate_half)
    if not is_candidate.any():
        return pa.table({})
    positions, group_offsets = chunk.group(length, np.flatnonzero(is_candidate))
    distinct_positions = positions[group_offsets[:-1]]
    # Buckets are hash ranges, so responses sorted by bucket are also sorted by window hash.
    high_bits = chunk.names(length)[distinct_positions] >> np.uint64(32)
    bucket_ids = (high_bits * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    bucket_offsets = np.flatnonzero(
        np.r_[True, bucket_ids[1:] != bucket_ids[:-1], True]
    )
    chunk_id = documents["chunk"][0]
    num_rows = len(bucket_offsets) - 1
    is_metadata_row = (
        np.arange(num_rows) == int(hash64(np.array([chunk_id.as_py()]))[0]) % num_rows
    )
    candidate_bitmap = pa.array([np.packbits(is_candidate).tobytes()])
    return pa.table(
        {
            "chunk": pa.repeat(chunk_id, num_rows),
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "candidates": candidate_bitmap.take(
                pa.array(np.zeros(num_rows, int), mask=~is_metadata_row)
            ),
            "windows": is_metadata_row * len(positions),
            "digests": tasks.to_binary_column(
                chunk.digests(length, distinct_positions).astype(digest), bucket_offsets
            ),
        }
    )


def _check_duplicate_digests(digest: np.dtype, questions: pa.Table) -> pa.Table:
    """Classify each digest as unique to its chunk, first seen there, or seen in an earlier chunk."""
    questions = questions.sort_by("chunk")
    digests, row_offsets = tasks.from_binary_column(questions["digests"], digest)
    order = np.argsort(digests)
    sorted_digests = digests[order]
    group_offsets = np.flatnonzero(
        np.r_[True, sorted_digests[1:] != sorted_digests[:-1], True]
    )
    first_indices = np.minimum.reduceat(order, group_offsets[:-1])
    statuses = np.full(len(digests), _EARLIER, np.uint8)
    statuses[first_indices] = np.where(
        np.diff(group_offsets) > 1, _FIRST_HERE, _ONLY_HERE
    )
    responses = questions.drop_columns("digests")
    return responses.append_column(
        "verdicts", tasks.to_binary_column(statuses, row_offsets)
    )


def _count_duplicate_windows(
    length: int, documents: pa.Table, answers: pa.Table
) -> pa.Table:
    if not len(answers):
        return pa.table({})
    chunk = _Chunk(documents)
    counts = segment_sums(chunk.verdicts(length, answers)[0], chunk.bounds)
    columns = {
        "doc_id": chunk.documents["doc_id"],
        "length": np.full(len(counts), length),
        "repeated_windows": counts,
    }
    return pa.table(columns).filter(counts > 0)


def _remove_duplicate_spans(
    length: int, documents: pa.Table, answers: pa.Table
) -> pa.Table:
    chunk = _Chunk(documents)
    cumulative_starts = np.cumsum(chunk.verdicts(length, answers)[1])
    is_removed = (
        cumulative_starts
        > np.r_[np.zeros(length, int), cumulative_starts][: len(cumulative_starts)]
    )
    continues_span = (
        is_removed[:-1] & is_removed[1:] & (chunk.owner[:-1] == chunk.owner[1:])
    )
    first_word_indices = np.flatnonzero(
        is_removed & ~np.r_[False, continues_span][: len(is_removed)]
    )
    last_word_indices = np.flatnonzero(
        is_removed & ~np.r_[continues_span, False][: len(is_removed)]
    )
    starts = chunk.starts[first_word_indices]
    ends = chunk.ends[last_word_indices]
    span_offsets = np.searchsorted(first_word_indices, chunk.bounds)

    texts = tasks.to_strings(chunk.documents["text"])
    for row in np.flatnonzero(np.diff(span_offsets)).tolist():
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [0, *ends[span_slice].tolist()], [*starts[span_slice].tolist(), None]
        )
        texts[row] = "".join([texts[row][start:end] for start, end in retained_ranges])
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": chunk.documents["doc_id"],
            "text": texts,
            "n_words": np.diff(chunk.bounds),
            "n_removed": segment_sums(is_removed, chunk.bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
