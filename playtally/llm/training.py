"""Training utilities shared by both classifiers: a bounded labelled sample and an optimiser."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from playtally.llm import tasks
from playtally.llm.arrays import hash64
from playtally.llm.corpus import text_or_empty
from playtally.llm.words import Words
from playtally.operators.reuse import materialize

_SKETCH_SIZE = 12


def held_out() -> Column:
    """Flag the documents in the 20% test split, based on a checksum of ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


@dataclass(frozen=True)
class Sample:
    """A sample of full texts with binary labels, small enough to train on one machine."""

    texts: pa.ChunkedArray
    labels: np.ndarray

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        max_rows: int = 20_000,
        max_bytes: int = 2**26,
    ) -> "Sample":
        """Sample at most ``max_rows`` labelled documents, totalling at most ``max_bytes`` of text.

        Documents are selected in ``doc_id`` hash order, so the sample is uniform and independent
        of partitioning. Rows with a null id or label are dropped. Duplicate ids resolve to the
        maximum label and the maximum text. Null text is treated as empty. Texts larger than an
        eighth of ``max_bytes`` are excluded.
        """
        labels_df = labels.select(
            "doc_id", (col(label_col).cast("int") > 0).alias("label")
        ).dropna()
        sampled_labels_df = (
            labels_df.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .withColumn("lot", xxhash64("doc_id"))
            .orderBy("lot")
            .limit(max_rows)
        )
        sampled_df = materialize(
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("lot", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("bytes", octet_length("text"))
            .filter(col("bytes") <= max_bytes // 8)
        )
        sizes = sampled_df.select("lot", "bytes").toArrow().sort_by("lot")
        row_limit = np.searchsorted(
            np.cumsum(sizes["bytes"].to_numpy()), max_bytes, side="right"
        )
        if row_limit < len(sizes):
            sampled_df = sampled_df.filter(col("lot") < sizes["lot"][row_limit].as_py())
        sample = sampled_df.select("lot", "text", "label").toArrow().sort_by("lot")
        return cls(sample["text"], sample["label"].to_numpy().astype(np.float64))

    def without_copies(self) -> "Sample":
        """Drop near-duplicates of earlier texts with the same label, using a bottom-k sketch."""
        seen, keep_mask = set(), []
        for texts, labels in self.slices():
            words = Words.normalised(texts)
            for hashes, label in zip(
                np.split(words.hashes(), words.bounds[1:-1]), labels
            ):
                trigrams = np.unique(
                    hash64(hash64(hashes[:-2]) + hash64(hashes[1:-1], 1) + hashes[2:])
                )
                sketch = {
                    (trigram, label) for trigram in trigrams[:_SKETCH_SIZE].tolist()
                }
                keep_mask.append(2 * len(sketch & seen) <= len(sketch))
                seen |= sketch
        return Sample(
            self.texts.filter(pa.array(keep_mask, pa.bool_())), self.labels[keep_mask]
        )

    def slices(self) -> Iterator[tuple[list[str], np.ndarray]]:
        """Yield the texts and their labels in batches."""
        for batch_slice in tasks.slices(self.texts):
            yield tasks.to_strings(self.texts[batch_slice]), self.labels[batch_slice]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), using learning rate decay and lower bounds."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1.05 - step / steps) * update, lower_bounds
        )
    return params
