"""Cached per-folder summaries (digests) that avoid rescanning a folder until its files change."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.operators.reuse import materialize
from playtally.sources import files
from playtally.sources.tables import save


def refresh_folder_digests(
    spark: SparkSession,
    path: str,
    root: str,
    folders: Sequence[str],
    summarize: Callable[[list[str]], DataFrame],
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Incrementally refresh and return the digests at ``path`` for ``folders`` under ``root``.

    ``summarize`` receives the names of new or changed folders and returns a DataFrame with a
    ``folder`` column. ``prune`` may drop redundant rows. Digests can always be rebuilt, so losing
    them, including through an interrupted write, only costs recomputation time.
    """
    manifest = f"{path}/_folders.json"
    old_stats = (
        json.loads(files.read_bytes(spark, manifest))
        if files.exists(spark, manifest)
        else {}
    )
    new_stats = {
        f"{root}/{name}": list(files.get_folder_stats(spark, f"{root}/{name}"))
        for name in folders
    }
    if old_stats == new_stats:
        return spark.read.parquet(path)
    unchanged = [
        name
        for name in folders
        if old_stats.get(f"{root}/{name}") == new_stats[f"{root}/{name}"]
    ]
    digests_df = summarize([name for name in folders if name not in unchanged])
    if unchanged:
        unchanged_df = spark.read.parquet(path).filter(col("folder").isin(unchanged))
        digests_df = materialize(digests_df.unionByName(unchanged_df))
    saved_df = save(prune(digests_df), path)
    files.write_bytes(spark, f"{manifest}.draft", json.dumps(new_stats).encode())
    files.move(spark, f"{manifest}.draft", manifest)
    return saved_df
