"""Access to snapshots: directories with a Parquet copy of each table in a deployment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.sources.landing import read_parquet

TABLES = {
    "player_events": schemas.EVENT,
    "raw_event_lines": schemas.RAW_LINE,
    "event_pages": schemas.EVENT_PAGE,
    "media_documents": schemas.MEDIA_DOCUMENT,
    "media_records": schemas.RAW_MEDIA,
    "tracked_media": schemas.TRACKED_MEDIA,
    "catalog_partitions": schemas.PARTITION_LISTING,
}


@dataclass(frozen=True)
class Snapshot:
    """Read-only input for the named queries. Each table is at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet(self.spark, self.path(table), TABLES[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_parquet(self.spark, self.path(table), TABLES[table], stream=True)

    @property
    def events(self) -> DataFrame:
        """The curated player events."""
        return self.read("player_events")

    @property
    def media(self) -> DataFrame:
        """The stored record of each video."""
        return self.read("media_records")
