"""Readers for the landing zone: API responses, raw event lines and the list of tracked videos.

A path ending in ``.parquet`` is a table with one row per response or line. Any other path is a
directory of raw files, in the layout documented on each reader. Both formats return the same
columns. With ``stream=True`` a reader returns a streaming DataFrame that picks up new files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.schemas import DATE, LONG, STRING, build_struct
from playtally.sources import files
from playtally.sources.tables import collect_distinct_values, create_empty_df, parse_day

HTTP_OK = 200

# Approximate input size of each micro-batch when a stream processes a backlog.
STREAM_BATCH_BYTES = 64 * 2**30


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, stream: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    if stream and files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so wrap a single file in a glob.
        parent, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    return _reader(spark, schema, stream).parquet(path).select(*schema.names)


def read_event_pages(
    spark: SparkSession,
    path: str,
    days: Sequence[date | None] | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read paginated event API responses from the landing zone.

    In the file layout, each file holds the body of one successful response and is stored at
    ``[start_date=D/][run_id=R/]media_id=M/<page number>.json``. Pages without a start date belong
    to bulk runs, and pages without a run id are treated as a single run. If ``days`` is given, only
    those partitions are listed and read; a ``None`` entry selects the bulk runs.
    """
    if _is_table(path):
        pages = read_parquet(spark, path, schemas.EVENT_PAGE, stream)
        if days is None:
            return pages
        day_filter = col("start_date").isin([day for day in days if day])
        return pages.filter(
            day_filter | isnull("start_date") if None in days else day_filter
        )
    input_paths = path
    if days is not None:
        input_paths = [
            f"{path}/{name}"
            for name, day in _list_dated_children(spark, path, "start_date").items()
            if day in days
        ]
        if not input_paths:
            return create_empty_df(spark, schemas.EVENT_PAGE)
    return _read_whole_files(spark, input_paths, stream).select(
        coalesce(_extract_partition_value("run_id").try_cast(LONG), lit(0)).alias(
            "run_id"
        ),
        _extract_partition_value("media_id").alias("media_id"),
        _extract_partition_value("start_date").try_cast(DATE).alias("start_date"),
        regexp_extract("file", r"(\d+)\.json\z", 1).try_cast("int").alias("page_no"),
        "fetched_at",
        "http_status",
        "body",
    )


def list_landed_days(spark: SparkSession, path: str) -> list[date]:
    """List the days that have event pages, without listing the individual page files."""
    if _is_table(path):
        return collect_distinct_values(read_event_pages(spark, path), "start_date")
    return sorted(
        filter(None, _list_dated_children(spark, path, "start_date").values())
    )


def read_media_documents(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read video detail API responses from the landing zone.

    In the file layout, each file holds the body of one successful response and is stored at
    ``[fetch_date=D/]media_id=M/<name>.json``.
    """
    if _is_table(path):
        return read_parquet(spark, path, schemas.MEDIA_DOCUMENT, stream)
    return _as_documents(_read_whole_files(spark, path, stream)).drop("folder")


def list_fetch_folders(spark: SparkSession, path: str) -> list[str]:
    """List the video document folders if all are ``fetch_date`` partitions, else return ``[]``."""
    children = (
        {} if _is_table(path) else _list_dated_children(spark, path, "fetch_date")
    )
    return list(children) if all(children.values()) else []


def read_fetch_folders(
    spark: SparkSession, path: str, folder_names: Sequence[str]
) -> DataFrame:
    """Read video documents from a subset of ``list_fetch_folders``, adding a ``folder`` column."""
    if not folder_names:
        return create_empty_df(
            spark, StructType([*schemas.MEDIA_DOCUMENT, *build_struct(folder=STRING)])
        )
    input_paths = [f"{path}/{name}" for name in folder_names]
    return _as_documents(_read_whole_files(spark, input_paths, stream=False))


def read_tracked_media(spark: SparkSession, path: str) -> DataFrame:
    """Read the tracked videos and their channels from Parquet or JSON Lines."""
    if _is_table(path):
        return read_parquet(spark, path, schemas.TRACKED_MEDIA)
    tracked = (
        spark.read.schema(schemas.TRACKED_MEDIA).option("mode", "FAILFAST").json(path)
    )
    grouped = tracked.dropna(subset="media_id").groupBy("media_id")
    return grouped.agg(F.min("channel").alias("channel"))


def read_raw_lines(
    spark: SparkSession,
    path: str,
    days: Sequence[date] | None = None,
    stream: bool = False,
) -> DataFrame:
    """Read the raw event zone as unparsed lines, so that malformed ones are preserved verbatim.

    The file layout is JSON Lines under ``event_date=D/``. If ``days`` is given, only those
    partitions are listed and read. Lines in files have no id, so batch reads generate one that is
    unique within the read.
    """
    if _is_table(path):
        lines = read_parquet(spark, path, schemas.RAW_LINE, stream)
        return lines if days is None else lines.filter(col("folder_date").isin(*days))

    input_paths = (
        [path] if days is None else [f"{path}/event_date={day}" for day in days]
    )
    input_paths = [
        input_path for input_path in input_paths if files.exists(spark, input_path)
    ]
    if not input_paths and days is not None:
        return create_empty_df(spark, schemas.RAW_LINE)
    text_lines = (
        _reader(spark, build_struct(value=STRING), stream)
        .options(recursiveFileLookup="true", lineSep="\n")
        .text(path if days is None else input_paths)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("line"),
        )
    )
    line_id = lit(None).cast(LONG) if stream else monotonically_increasing_id()
    return text_lines.select(
        line_id.alias("line_id"),
        _extract_partition_value("event_date").try_cast(DATE).alias("folder_date"),
        "landed_at",
        "line",
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_dated_children(
    spark: SparkSession, path: str, key: str
) -> dict[str, date | None]:
    """Map each direct child of a landing directory to the date in its ``key=D`` name, if any."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Nothing has landed at {path}.")
    return {
        name: (
            parse_day(name.removeprefix(f"{key}="))
            if name.startswith(f"{key}=")
            else None
        )
        for name in files.list_child_names(spark, path)
        if not name.startswith(("_", "."))
    }


def _as_documents(raw_files: DataFrame) -> DataFrame:
    return raw_files.select(
        xxhash64("file").alias("fetch_id"),
        _extract_partition_value("media_id").alias("media_id"),
        "fetched_at",
        "http_status",
        "body",
        concat(lit("fetch_date="), _extract_partition_value("fetch_date")).alias(
            "folder"
        ),
    )


def _reader(spark: SparkSession, schema: StructType, stream: bool):
    if stream:
        return spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", STREAM_BATCH_BYTES
        )
    return spark.read.schema(schema)


def _read_whole_files(
    spark: SparkSession, path: str | list[str], stream: bool
) -> DataFrame:
    return (
        _reader(spark, build_struct(value=STRING), stream)
        .options(wholetext="true", recursiveFileLookup="true", pathGlobFilter="*.json")
        .format("text")
        .load(path)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_modification_time").alias("fetched_at"),
            lit(HTTP_OK).alias("http_status"),
            col("value").alias("body"),
        )
    )


def _extract_partition_value(key: str) -> Column:
    """Extract the string value of the last ``key=value`` directory in the file path, or null."""
    return nullif(regexp_extract("file", f".*/{key}=([^/]+)/", 1), lit(""))
