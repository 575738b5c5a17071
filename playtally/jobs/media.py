"""Refresh and curate video metadata."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playtally import schemas
from playtally.ingest.media import (
    UPSERT_DECISIONS,
    merge_latest_responses,
    latest_answers,
    plan_refresh,
    parse_record_timestamps,
)
from playtally.plans.metadata import build_version_history
from playtally.sources import files
from playtally.sources.catalog import MEDIA_TABLE
from playtally.sources.digests import refresh_folder_digests
from playtally.sources.lake import Lake
from playtally.sources.landing import (
    list_fetch_folders,
    read_fetch_folders,
    read_media_documents,
    read_parquet,
    read_tracked_media,
)
from playtally.sources.snapshot import Snapshot
from playtally.sources.tables import create_empty_df, save

log = logging.getLogger(__name__)


def refresh_media(lake: Lake, documents: str, tracked: str) -> DataFrame:
    """Upsert each tracked video's raw record from its latest API response; return the decisions.

    ``documents`` and ``tracked`` are the paths to the landed responses and the tracked video list.
    Videos without a valid response are reported and left unchanged. Untracked videos are also left
    unchanged. If responses are partitioned by fetch date, only folders with new files are parsed.
    """
    # The raw store may be missing only if the installation has no media table yet.
    is_initial_load = not lake.raw_media.exists() and not files.list_child_names(
        lake.spark, lake.media_path
    )
    existing = (
        create_empty_df(lake.spark, schemas.RAW_MEDIA)
        if is_initial_load
        else lake.raw_media.read()
    )
    tracked_videos = read_tracked_media(lake.spark, tracked)
    plan = lake.report(
        "media_refresh",
        plan_refresh(_load_latest_responses(lake, documents), tracked_videos, existing),
    )
    if not plan.filter(col("decision") == "skip").isEmpty():
        log.warning(
            "Some videos have no usable answer; see %s",
            lake.report_path("media_refresh"),
        )
    changes = plan.filter(col("decision").isin(*UPSERT_DECISIONS))
    lake.raw_media.upsert(changes.select(*schemas.RAW_MEDIA.names))
    return plan.select("media_id", "decision", "fetch_id", "failed_fetches")


def _load_latest_responses(lake: Lake, documents: str) -> DataFrame:
    spark = lake.spark
    folders = list_fetch_folders(lake.spark, documents)
    if not folders:
        return latest_answers(read_media_documents(spark, documents))

    def summarize_folders(folder_names: list[str]) -> DataFrame:
        return latest_answers(
            read_fetch_folders(spark, documents, folder_names), "folder"
        )

    digest_path = lake.state_path("media_answers")
    return merge_latest_responses(
        refresh_folder_digests(
            spark,
            digest_path,
            documents,
            folders,
            summarize_folders,
            _compact_responses,
        )
    )


def _compact_responses(answers: DataFrame) -> DataFrame:
    """Reduce one row per video and fetch date to each video's latest response and failure counts."""
    latest_fetch = F.max("fetched").over(Window.partitionBy("media_id"))
    compacted = answers.withColumn(
        "answer", when(col("fetched") == latest_fetch, col("answer"))
    )
    return compacted.filter(col("answer").isNotNull() | (col("failed_fetches") > 0))


def curate_media(lake: Lake, records: str | None = None) -> None:
    """Rebuild the typed media table from the raw store or the Parquet table at ``records``.

    If the source is missing or the write fails, the job fails and the old table is left unchanged.
    """
    replace_media(lake, read_records(lake, records))


def read_records(lake: Lake, records: str | None = None) -> DataFrame:
    """Read the raw video records, failing fast if the source does not exist."""
    if records is None:
        return lake.raw_media.read()
    return read_parquet(lake.spark, records, schemas.RAW_MEDIA)


def replace_media(lake: Lake, records: DataFrame) -> None:
    """Replace the media table from the given raw records and register it in the catalog.

    Sorting by ``media_id`` lets a lookup skip all but one file using file statistics. Partitioning
    by video would prune equally well but create one small file per video.
    """
    typed_records = parse_record_timestamps(records).orderBy("media_id")
    files.replace_folder(lake.spark, lake.media_path, typed_records.write.parquet)
    lake.catalog.register_media()


def record_versions(lake: Lake, documents: str) -> DataFrame:
    """Save and return each video's version history, built from the responses at ``documents``."""
    history = build_version_history(read_media_documents(lake.spark, documents))
    return save(history, lake.derived_path("media_versions"))


def media_metadata_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the snapshot's video records after refreshing them from its landed responses."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    lake.raw_media.upsert(snapshot.media)
    refresh_media(
        lake, snapshot.path("media_documents"), snapshot.path("tracked_media")
    )
    return lake.raw_media.read()


def media_table_curation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the typed media table built from the snapshot's video records."""
    lake = Lake.sandbox(spark)
    lake.raw_media.upsert(Snapshot(spark, snapshot_dir).media)
    curate_media(lake)
    return lake.catalog.table(MEDIA_TABLE)


def media_version_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each video's title and duration history, with a validity interval per version."""
    documents_path = Snapshot(spark, snapshot_dir).path("media_documents")
    return record_versions(Lake.sandbox(spark), documents_path)
