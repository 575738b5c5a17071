"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "copies",
        "chunk",
        "bucket",
        "shard",
        "part",
        "pool",
        "start",
        "length",
        "ids",
    ),
    *(
        "score",
        "predicted",
        "toxic",
        "quality",
        "label",
        "fingerprint",
        "component_id",
        "node",
    ),
    *("seed", "item_id", "findings", "host", "verdict", "_position"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, blank and very long texts, repeated rows, a contested id and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text(1, 60_000)),
        (9005, "twice the same row"),
        (9005, "twice the same row"),
        (9006, "a contested id"),
        (9006, "the greatest text wins"),
        (9006, None),
        (None, "no id at all"),
        (None, None),
        (-(2**63), "Ünïcödé\u00a0ΟΔΟΣ 漢字かな \U0001f600 nul\x00byte\u2028end"),
        (2**63 - 1, "x" * 30_000),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def deduplicate_by_id(rows: list[tuple[int | None, str | None]]) -> dict[int, str]:
    """Return the lexicographically largest text per non-null ID, treating null text as empty."""
    text_by_id: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            text_by_id[doc_id] = max(text_by_id.get(doc_id, ""), text or "")
    return dict(sorted(text_by_id.items()))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
