"""Builders for small test inputs. All IDs, addresses and text are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources.snapshot import TABLES

MONDAY = date(2024, 3, 4)


def day(number: int) -> date:
    return MONDAY + timedelta(days=number)


def at(**offset: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from the start of ``MONDAY``."""
    return datetime(2024, 3, 4) + timedelta(**offset)


def event(
    media="m1", visitor="v1", key="k1", progress=0.5, when=at(hours=12), **others
) -> dict:
    return {
        "media_id": media,
        "visitor_id": visitor,
        "event_key": key,
        "watched_percent": progress,
        "event_timestamp": when,
        "ip_address": "192.0.2.1",
        "country": "DE",
        "event_date": when.date() if when else MONDAY,
        **others,
    }


def video(media="m1", **others) -> dict:
    return {
        "media_id": media,
        "name": "Intro",
        "channel": "Web",
        "duration": 100.0,
        **others,
    }


def api_event(
    visitor="v1", key="k1", progress=0.5, time="2024-03-04T12:00:00Z"
) -> dict:
    return dict(
        visitor_key=visitor, event_key=key, percent_viewed=progress, received_at=time
    )


def make_page(
    body, run_id=1, media="m1", start_date=MONDAY, number=1, status=200
) -> dict:
    return {
        "run_id": run_id,
        "media_id": media,
        "start_date": start_date,
        "page_no": number,
        "fetched_at": at(days=1),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_document(fetch_id, body, media="m1", status=200, fetched_at=None) -> dict:
    return {
        "fetch_id": fetch_id,
        "media_id": media,
        "fetched_at": fetched_at or at(minutes=fetch_id),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_raw_line(
    media="m1", visitor="v1", key="k1", progress=0.5, time="2024-03-04T12:00:00Z"
) -> str:
    field_names = (
        "media_id",
        "visitor_id",
        "event_key",
        "watched_percent",
        "event_timestamp",
    )
    return json.dumps(dict(zip(field_names, (media, visitor, key, progress, time))))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.EVENT
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write_table(
    snapshot_dir: Path, table: str, rows: Iterable[dict], file_stem: str = "part"
) -> str:
    """Write or overwrite one Parquet file in a snapshot table and return the table path."""
    table_dir = snapshot_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLES[table]), table_dir / f"{file_stem}.parquet"
    )
    return str(table_dir)


def write_text(path: Path | str, text: str) -> None:
    path = local_path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def local_path(location: Path | str) -> Path:
    return Path(str(location).removeprefix("file:"))


def data_files(location: str) -> set[Path]:
    """List the data files under a location; their names change whenever they are rewritten."""
    root = local_path(location)
    return {path for path in root.rglob("part-*") if "_staging" not in path.parts}


def count_parquet_rows(parquet_files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in parquet_files)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
