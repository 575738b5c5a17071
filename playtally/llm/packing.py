"""Pack documents into nearly full training sequences with balanced compute cost.

With attention restricted to each piece, a sequence's cost is a linear term for the dense layers
plus a quadratic term for attention, summed over its pieces. Balancing this cost across sequences
avoids stragglers among the training workers.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.llm import tasks
from playtally.llm.arrays import lengths_to_offsets, concat_ranges
from playtally.llm.corpus import Corpus
from playtally.llm.tokenizing import ENCODE_BYTES, encoder_for, broadcast_vocabulary

POOL_TEXT_BYTES = 2**21

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double"
)


@dataclass(frozen=True)
class Packer:
    """Greedy bin packer that balances compute cost across sequences.

    A piece of n tokens costs ``n + quadratic * n**2``. For a transformer with hidden size d, the
    weight is about ``1 / (12 * d)`` under causal attention; the default assumes d = 512. Pieces are
    never split to fill a gap of fewer than ``smallest_gap`` tokens.
    """

    capacity: int = 1024
    quadratic: float = 1 / 6144
    smallest_gap: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.quadratic < 0 or self.smallest_gap < 1:
            raise ValueError(f"{self} cannot pack anything.")

    def cost(self, length):
        """Estimate the compute cost of a piece from its length. Accepts a scalar or an array."""
        return length + self.quadratic * length * length

    def assign(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign pieces, given longest first, to the lowest-cost sequence with enough space.

        Starts with the minimum number of sequences for the total token count; ties go to the lowest
        index. Pieces that fit nowhere are then split across the largest gaps, and a new sequence is
        added only when no gap is large enough. Returns tuples of (piece index, offset in piece,
        length, sequence index, offset in sequence).
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        used_tokens = [0] * num_sequences
        available_heap = [(0.0, sequence) for sequence in range(num_sequences)]
        deferred_heap: list[tuple[int, float, int]] = []
        assignments, unassigned = [], []
        for piece, length in enumerate(lengths):
            while deferred_heap and deferred_heap[0][0] + length <= self.capacity:
                heapq.heappush(available_heap, heapq.heappop(deferred_heap)[1:])
            if not available_heap:
                unassigned.append(piece)
                continue
            cost, sequence = heapq.heappop(available_heap)
            assignments.append((piece, 0, length, sequence, used_tokens[sequence]))
            used_tokens[sequence] += length
            heapq.heappush(
                deferred_heap,
                (used_tokens[sequence], cost + self.cost(length), sequence),
            )

        usage_heap = sorted(zip(used_tokens, range(num_sequences)))
        for piece in unassigned:
            piece_offset = 0
            while piece_offset < lengths[piece]:
                if self.capacity - usage_heap[0][0] < min(
                    self.smallest_gap, lengths[piece] - piece_offset
                ):
                    heapq.heappush(usage_heap, (0, len(usage_heap)))
                offset, sequence = usage_heap[0]
                length = min(lengths[piece] - piece_offset, self.capacity - offset)
                assignments.append((piece, piece_offset, length, sequence, offset))
                heapq.heapreplace(usage_heap, (offset + length, sequence))
                piece_offset += length
        return assignments


def pack(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    packer: Packer = Packer(),
    pool_text_bytes: int = POOL_TEXT_BYTES,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize full texts with the ``vocabulary`` file and pack each token into exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``cost``, and ``ids`` (an array, or binary with 32
    bits per id if ``as_bytes`` is set). Sequence ids are unique but not consecutive.

    Documents longer than a sequence are first split at every multiple of the capacity. Pieces are
    then hash-partitioned into pools of bounded size that are packed independently, so no single
    source or very long text causes skew. Pieces of equal length are ordered by ``doc_id`` and
    ``start``, and the result is independent of input partitioning. Null or empty text is encoded as
    just ``end_id``. Null ids, duplicate ids and other columns are handled as in ``Corpus``. Empty
    input produces empty output.
    """
    corpus = Corpus.of(documents)
    vocabulary_broadcast = broadcast_vocabulary(documents.sparkSession, vocabulary)
    chunks = tasks.map_batches(
        corpus.texts,
        partial(_tokenize_and_chunk, vocabulary_broadcast, end_id, packer.capacity),
        _CHUNKS_SCHEMA,
    )
    pool_id = pmod(xxhash64("doc_id", "start"), lit(corpus.parts_of(pool_text_bytes)))
    pooled_chunks = chunks.withColumn("pool", pool_id)
    schema = f"{_PIECES_SCHEMA}, ids {tasks.id_column_type(as_bytes)}"
    return tasks.map_groups(
        pooled_chunks, ["pool"], partial(_pack_pool, packer, as_bytes), schema
    )


def build_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = Packer.capacity
) -> DataFrame:
    """Group pieces into training rows: ``sequence_id``, ``ids``, ``piece_lengths`` and ``cost``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        "cost",
    )


def _tokenize_and_chunk(
    vocabulary: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in tasks.slice_batches(batches, ENCODE_BYTES):
        ids, offsets = encoder_for(vocabulary.value).encode(batch["text"], end_id)
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // capacity)
        starts = concat_ranges(0, chunk_counts) * capacity
        doc_tokens = np.repeat(token_counts, chunk_counts)
        lengths = np.minimum(doc_tokens - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens,
                "ids": tasks.to_binary_column(ids, lengths_to_offsets(lengths)),
            }
        )


def _pack_pool(packer: Packer, as_bytes: bool, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    lengths = pool["length"].to_numpy()
    piece, piece_offset, length, sequence, offset = np.array(
        packer.assign(lengths.tolist())
    ).T
    bytes_per_id = pc.binary_length(pool["ids"][0]).as_py() // lengths[0]
    ids = np.frombuffer(b"".join(pool["ids"].to_pylist()), f"<u{bytes_per_id}")
    ids = ids[concat_ranges(lengths_to_offsets(lengths)[piece] + piece_offset, length)]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + piece_offset,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
            "offset": offset,
            "cost": packer.cost(length.astype(np.float64)),
            "ids": tasks.to_id_column(ids, lengths_to_offsets(length), as_bytes),
        }
    )
