"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the snapshot directory that
contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, regardless of name. Every stage processes the full text, treats null text as empty, and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playtally.llm import (
    decontamination,
    packing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from playtally.llm.tokenizing import vocabulary_path
from playtally.operators.reuse import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the snapshot's labels and drop rows scoring 0.5 or higher.

    Rows are scored independently, including those with null or duplicate IDs. Empty texts are kept.
    """
    model = toxicity.ToxicityModel.fit(
        queries.draw_training_sample(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. All empty texts form one cluster.

    Rows with a null ID are dropped. For duplicate IDs, only the text that sorts last is compared.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty texts are kept.

    Rows with a null ID are dropped. For duplicate IDs, only the text that sorts last is checked.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, and recompute ``n_chars`` if present.

    All rows are kept, including those with null or duplicate IDs. Null text stays null and has a
    null length.
    """
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their IDs.

    Empty text becomes a single end token. Rows with a null ID are dropped. For duplicate IDs, only
    the text that sorts last is packed.
    """
    return packing.pack(
        docs, vocabulary_path(queries.PACKING_VOCABULARY), queries.PACKING_END_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), release_shuffles=True)
    return docs
