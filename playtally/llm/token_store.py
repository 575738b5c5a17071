"""Token ids stored as raw binary shards, with constant-time lookup by document id.

A store is a folder with the following layout. All numbers are little-endian.

``ids/*.bin``
    Shards containing only token ids: 16-bit if the vocabulary fits, otherwise 32-bit. When read in
    the order of ``shards``, documents are sorted by ascending ``doc_id``.
``index/*.mph``
    Index partitions. A key's partition is its fingerprint modulo the partition count. Each file has
    three 64-bit counts (levels, bitmap words, keys), a minimal perfect hash function, and one entry
    per slot: fingerprint, shard, offset and length. The fingerprint is a bijective hash of the id,
    so missing keys are always detected.
``documents``, ``shards``, ``parts``
    Parquet manifests of the documents, shard files and index files. ``parts`` is written last.

Every task attempt writes uniquely named files, and the manifests list only those from the attempt
that Spark commits. A lost executor can leave orphaned files behind, but cannot corrupt the store.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from playtally.llm import tasks
from playtally.llm.arrays import lengths_to_offsets, hash64
from playtally.llm.corpus import Corpus
from playtally.llm.perfect_hash import PerfectHash
from playtally.llm.tokenizing import ENCODE_BYTES, encoder_for, broadcast_vocabulary
from playtally.sources import files

SHARD_TEXT_BYTES = 2**25
PART_KEYS = 2**15
MAX_FILES = 2**17

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
_HEADER_BYTES = 24
_READ_TOKENS = 2**21

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, file string, id_bytes int, offset long, length long"
)
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, length long"


@dataclass(frozen=True)
class TokenStore:
    """A handle to a store. It holds only file metadata, and ``get`` needs no Spark session."""

    folder: str
    id_bytes: int
    part_files: dict[int, str]
    part_count: int
    shard_files: dict[int, str]
    shard_starts: dict[int, int]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: str,
        end_id: int,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        part_keys: int = PART_KEYS,
    ) -> "TokenStore":
        """Tokenize full texts with the ``vocabulary`` file and write them to a new ``folder``.

        Each document ends with ``end_id``, which is the only token for a null or empty text. Long
        texts are never split across shards. See ``Corpus`` for how null ids, duplicate ids and
        extra columns are handled. Empty input creates an empty store. Shard and index partition
        sizes are approximate, and increase only to keep each file count within ``MAX_FILES``.
        """
        spark = documents.sparkSession
        folder = files.qualify_path(spark, folder)
        if files.list_child_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty.")
        for name in ("ids", "index"):
            files.make_folder(spark, f"{folder}/{name}")

        corpus = Corpus.of(documents)
        num_shards = min(corpus.parts_of(shard_text_bytes), MAX_FILES)
        sorted_df = (
            corpus.texts.repartitionByRange(num_shards, "doc_id")
            .sortWithinPartitions("doc_id")
            .withColumn("shard", spark_partition_id())
        )
        write_shard = partial(
            _write_shard, folder, broadcast_vocabulary(spark, vocabulary), end_id
        )
        tasks.map_batches(sorted_df, write_shard, _DOCUMENTS_SCHEMA).write.parquet(
            f"{folder}/documents"
        )

        doc_manifest_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{folder}/documents"
        )
        shard_manifest_df = doc_manifest_df.groupBy("shard", "file", "id_bytes").agg(
            F.sum("length").alias("tokens")
        )
        shard_manifest_df.write.parquet(f"{folder}/shards")

        num_parts = min(max(1, math.ceil(corpus.count / part_keys)), MAX_FILES)
        index_entries_df = _assign_index_parts(
            doc_manifest_df.drop("file", "id_bytes"), num_parts
        )
        write_part = partial(_write_index_part, folder, num_parts)
        index_manifest_df = tasks.map_groups(
            index_entries_df, ["part"], write_part, "part long, of long, file string"
        )
        index_manifest_df.write.parquet(f"{folder}/parts")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a store by collecting its index and shard manifests (up to ``MAX_FILES`` rows each)."""
        parts = spark.read.parquet(f"{folder}/parts").collect()
        shards = sorted(spark.read.parquet(f"{folder}/shards").collect())
        starts = lengths_to_offsets([row.tokens for row in shards]).tolist()
        return cls(
            folder=files.qualify_path(spark, folder),
            id_bytes=shards[0].id_bytes if shards else 2,
            part_files={row.part: row.file for row in parts},
            part_count=parts[0].of if parts else 1,
            shard_files={row.shard: row.file for row in shards},
            shard_starts={row.shard: start for row, start in zip(shards, starts)},
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            spark.read.schema(_DOCUMENTS_SCHEMA)
            .parquet(f"{self.folder}/documents")
            .select("doc_id")
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if it is not in the store.

        Takes two reads once the index partition's hash function is cached.
        """
        fingerprint = hash64(np.array([doc_id], np.int64))
        matched_indices, entries = self._entries(
            int(fingerprint[0]) % self.part_count, fingerprint
        )
        if not len(matched_indices):
            return None
        return self._read(
            int(entries["shard"][0]), entries["offset"], entries["length"]
        )

    def fetch(self, keys: DataFrame, as_bytes: bool = False) -> DataFrame:
        """Look up each row's ``doc_id`` in the index and read its token ids from the shard.

        Returns ``doc_id``, ``start`` (the total token count of all preceding documents) and
        ``ids``, as a list or, with ``as_bytes``, as packed 32-bit integers. Null and unknown keys
        are dropped, and keys are deduplicated. Only keys and offsets are shuffled.
        """
        distinct_keys_df = keys.select(col("doc_id").cast("long")).dropna().distinct()
        partitioned_df = _assign_index_parts(distinct_keys_df, self.part_count).hint(
            "rebalance", "part"
        )
        locations_df = tasks.map_batches(
            partitioned_df.sortWithinPartitions("part"), self._locate, _LOCATIONS_SCHEMA
        )
        # These rows are small but trigger large reads, so set the partition count explicitly.
        num_partitions = max(
            len(self.shard_files), keys.sparkSession.sparkContext.defaultParallelism
        )
        offset_bucket = floor(col("offset") / (_READ_TOKENS // 16))
        sorted_df = locations_df.repartition(
            num_partitions, "shard", offset_bucket
        ).sortWithinPartitions("shard", "offset")
        schema = f"doc_id long, start long, ids {tasks.id_column_type(as_bytes)}"
        return tasks.map_batches(sorted_df, partial(self._load, as_bytes), schema)

    def _entries(
        self, part: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the fingerprints found in an index partition, and their entries."""
        if part not in self.part_files:
            return np.zeros(0, np.int64), np.zeros(0, _INDEX_ENTRY_DTYPE)
        perfect_hash, entries_offset = _load_perfect_hash(
            self.folder, self.part_files[part]
        )
        slots = perfect_hash.slots(fingerprints)
        candidate_indices = np.flatnonzero(slots >= 0)
        if not len(candidate_indices):
            return candidate_indices, np.zeros(0, _INDEX_ENTRY_DTYPE)
        start_slot = int(slots[candidate_indices].min())
        end_slot = int(slots[candidate_indices].max()) + 1
        with tasks.open_file(self.folder, self.part_files[part]) as file:
            data = file.read_at(
                (end_slot - start_slot) * _INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + start_slot * _INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(data, _INDEX_ENTRY_DTYPE)[
            slots[candidate_indices] - start_slot
        ]
        is_match = entries["fingerprint"] == fingerprints[candidate_indices]
        return candidate_indices[is_match], entries[is_match]

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read documents from one shard in offset order, merging adjacent ranges into one read."""
        ends = offsets + lengths
        has_gap = offsets[1:] != ends[:-1]
        spans = zip(
            offsets[np.r_[True, has_gap]].tolist(), ends[np.r_[has_gap, True]].tolist()
        )
        id_bytes = self.id_bytes
        with tasks.open_file(self.folder, self.shard_files[shard]) as file:
            data = [
                file.read_at((end - start) * id_bytes, start * id_bytes)
                for start, end in spans
            ]
        ids = np.frombuffer(b"".join(data), f"<u{id_bytes}")
        if len(ids) != lengths.sum():
            raise OSError(f"{self.folder}/{self.shard_files[shard]} is cut short.")
        return ids

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in _split_batch_by_value(batch, batch["part"].to_numpy()):
                doc_ids = keys["doc_id"].to_numpy()
                matched_indices, entries = self._entries(
                    keys["part"][0].as_py(), hash64(doc_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[matched_indices],
                        "shard": entries["shard"].astype(np.int32),
                        "offset": entries["offset"].astype(np.int64),
                        "length": entries["length"].astype(np.int64),
                    }
                )

    def _load(
        self, as_bytes: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_group_ids = np.cumsum(batch["length"].to_numpy()) // _READ_TOKENS
            for locations in _split_batch_by_value(
                batch, read_group_ids + batch["shard"].to_numpy()
            ):
                shard = locations["shard"][0].as_py()
                offsets = locations["offset"].to_numpy()
                lengths = locations["length"].to_numpy()
                ids = self._read(shard, offsets, lengths)
                yield pa.record_batch(
                    {
                        "doc_id": locations["doc_id"],
                        "start": self.shard_starts[shard] + offsets,
                        "ids": tasks.to_id_column(
                            ids, lengths_to_offsets(lengths), as_bytes
                        ),
                    }
                )


def _split_batch_by_value(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of equal ``values``, which must be sorted."""
    for start, count in zip(
        *np.unique(values, return_index=True, return_counts=True)[1:]
    ):
        yield batch.slice(start, count)


def _assign_index_parts(df: DataFrame, parts: int) -> DataFrame:
    def add_part_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_ids = hash64(batch["doc_id"].to_numpy()) % np.uint64(parts)
            yield batch.append_column("part", pa.array(part_ids.astype(np.int32)))

    return tasks.map_batches(df, add_part_column, f"{df.schema.toDDL()}, part int")


def _write_shard(
    folder: str, vocabulary: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one sorted partition into a shard file and yield each document's location."""
    batches = tasks.slice_batches(batches, ENCODE_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = encoder_for(vocabulary.value)
    name = f"ids/{first_batch['shard'][0].as_py():06d}-{uuid4().hex}.bin"
    tokens_written = 0
    with tasks.create_file(folder, name) as file:
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            file.write(ids.tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(name, len(batch)),
                    "id_bytes": np.full(len(batch), ids.itemsize, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "length": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _write_index_part(folder: str, parts: int, documents: pa.Table) -> pa.Table:
    fingerprints = hash64(documents["doc_id"].to_numpy())
    perfect_hash = PerfectHash.build(fingerprints)
    slots = perfect_hash.slots(fingerprints)
    entries = np.zeros(len(slots), _INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for column in ("shard", "offset", "length"):
        entries[column][slots] = documents[column].to_numpy()

    part = documents["part"][0].as_py()
    name = f"index/{part:06d}-{uuid4().hex}.mph"
    header = np.array(
        [len(perfect_hash.level_words), len(perfect_hash.words), len(entries)], "<u8"
    )
    with tasks.create_file(folder, name) as file:
        for section in (header, perfect_hash.level_words, perfect_hash.words, entries):
            file.write(section.tobytes())
    return pa.table({"part": [part], "of": [parts], "file": [name]})


@lru_cache(maxsize=4096)
def _load_perfect_hash(folder: str, name: str) -> tuple[PerfectHash, int]:
    """Return an index partition's hash function and the byte offset of its first entry."""
    with tasks.open_file(folder, name) as file:
        num_levels, num_words, _ = np.frombuffer(
            file.read(_HEADER_BYTES), "<u8"
        ).tolist()
        hash_data = np.frombuffer(file.read(8 * (num_levels + num_words)), "<u8")
    return (
        PerfectHash(hash_data[:num_levels], hash_data[num_levels:]),
        _HEADER_BYTES + hash_data.nbytes,
    )
