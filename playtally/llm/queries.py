"""Queries that run each operator on a full snapshot table with production parameters.

A snapshot is a directory with the Parquet tables ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings``. When an operator returns texts, spans or ids, its query returns their
checksums so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from playtally.llm import decontamination, packing, secret_scan, simhash, substrings
from playtally.llm.neighbours import ProjectionIndex
from playtally.llm.quality import QualityModel, score_quality
from playtally.llm.token_store import TokenStore
from playtally.llm.tokenizing import vocabulary_path
from playtally.llm.toxicity import ToxicityModel, score_toxicity
from playtally.llm.training import Sample, held_out
from playtally.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from playtally.session import create_scratch_folder

STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a snapshot."""
    return spark.read.parquet(f"{snapshot_dir}/{table_name}.parquet")


def draw_training_sample(
    spark: SparkSession, snapshot_dir: str, label_col: str
) -> Sample:
    """Draw a classifier training sample for ``label_col``, excluding held-out documents."""
    labels = read_table(spark, snapshot_dir, "labels").filter(~held_out())
    return Sample.draw(read_table(spark, snapshot_dir, "documents"), labels, label_col)


def benchmark_contamination(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with words swapped."""
    return decontamination.flag_contaminated(
        read_table(spark, snapshot_dir, "documents"),
        read_table(spark, snapshot_dir, "benchmark"),
    )


def stored_token_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    documents = read_table(spark, snapshot_dir, "documents")
    store_dir = create_scratch_folder(spark, "tokens").path
    store = TokenStore.write(
        documents, store_dir, vocabulary_path(STORE_VOCABULARY), STORE_END_ID
    )
    return store.fetch(store.keys(spark), as_bytes=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece."""
    documents = read_table(spark, snapshot_dir, "documents")
    vocabulary = vocabulary_path(PACKING_VOCABULARY)
    pieces = packing.pack(documents, vocabulary, PACKING_END_ID, as_bytes=True)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def url_verdicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its words."""
    return classify_urls(read_table(spark, snapshot_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count and hash each document's plaintext secret spans, and list all spans, encoded or not.

    A span covers the full match, so an assignment's span starts at the key name.
    """

    def to_span(finding: Column) -> Column:
        start = finding["match_start"]
        kind = finding["kind"]
        end = finding["end"]
        precedence = array_position(lit(secret_scan.KINDS), kind)
        return struct(
            start, precedence, end, concat_ws(":", kind, start, end).alias("spelled")
        )

    def format_spans(findings_col: str) -> Column:
        return array_join(sort_array(transform(findings_col, to_span))["spelled"], ",")

    def count_plaintext(kind: str) -> Column:
        return size(F.filter("plain", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    scanned = secret_scan.find_secrets(read_table(spark, snapshot_dir, "documents"))
    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["encodings"]) == 0
    )
    return scanned.withColumn("plain", plaintext_findings).select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, snapshot_dir, "embeddings")
    return ProjectionIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    model = ToxicityModel.fit(draw_training_sample(spark, snapshot_dir, "toxic"))
    return score_toxicity(read_table(spark, snapshot_dir, "documents"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("offending_sentences"),
    )


def quality_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out from training."""
    model = QualityModel.fit(draw_training_sample(spark, snapshot_dir, "quality"))
    return score_quality(read_table(spark, snapshot_dir, "documents"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        size(F.filter("lines", lambda line: line["good"] < 0.5)).alias("bad_lines"),
    )


def simhash_components(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    documents = read_table(spark, snapshot_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash each remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, snapshot_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
