"""Document validation and deduplication for operators keyed on ``doc_id``."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, to_json

from playtally.operators.ranking import first_per_key


@dataclass(frozen=True)
class Corpus:
    """A collection of documents with one row per ``doc_id``.

    Rows with a null ``doc_id`` are dropped. Rows that share an id are deduplicated, keeping the one
    whose text sorts highest. Null text is treated as empty. Other columns are passed through and
    cannot cause name collisions.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: "DataFrame | Corpus") -> "Corpus":
        """Build a corpus, scanning only ``doc_id``. Only rows with duplicate ids are ranked."""
        if isinstance(documents, Corpus):
            return documents
        valid_df = documents.filter(col("doc_id").isNotNull())
        id_counts_df = valid_df.groupBy("doc_id").agg(F.count("*").alias("copies"))
        doc_count, max_copies = id_counts_df.agg(F.count("*"), F.max("copies")).first()
        if doc_count and max_copies > 1:
            duplicate_ids_df = id_counts_df.filter(col("copies") > 1).select("doc_id")
            duplicates_df = _wrap_in_struct(valid_df).join(
                duplicate_ids_df, "doc_id", "left_semi"
            )
            order_by = [col("row.text").desc_nulls_last(), to_json("row")]
            deduplicated_df = first_per_key(duplicates_df, ["doc_id"], order_by).select(
                "row.*"
            )
            valid_df = (
                cls(valid_df, doc_count)
                .without(duplicate_ids_df)
                .union(deduplicated_df)
            )
        return cls(valid_df, doc_count)

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, both non-null."""
        return self.rows.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )

    def parts_of(self, target_bytes: int) -> int:
        """Return the number of partitions needed at about ``target_bytes`` each (at least one)."""
        total_bytes = self.texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
        return max(1, math.ceil(total_bytes / target_bytes))

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
        remaining_df = _wrap_in_struct(self.rows).join(
            excluded_df.select("doc_id"), "doc_id", "left_anti"
        )
        return remaining_df.select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def _wrap_in_struct(df: DataFrame) -> DataFrame:
    return df.select("doc_id", struct("*").alias("row"))
