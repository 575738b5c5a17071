"""Raw storage for video records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from playtally import schemas
from playtally.functions.times import parse_timestamp
from playtally.operators.joins import lookup
from playtally.operators.ranking import first_per_key
from playtally.sources import files
from playtally.sources.keyed import BucketedTable


class RawMediaStore:
    """A store with one JSON record per video.

    Records are written as JSON Lines in hash buckets under ``records/``. Standalone, possibly
    multi-line documents at ``media_id=M/<name>.json`` are also read, so an existing file-per-video
    store works without migration. An upserted record takes precedence over the video's document.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.path = path
        self._spark = spark
        self._records = BucketedTable(
            spark, f"{path}/records", schemas.RAW_MEDIA, ["media_id"], buckets, "json"
        )

    def exists(self) -> bool:
        """Return whether the store has ever been written to, even by an empty upsert."""
        return files.glob_exists(self._spark, f"{self.path}/{{records,media_id=*}}")

    def read(self) -> DataFrame:
        """Read each video's current record. Raise ``FileNotFoundError`` if the store is missing."""
        if not self.exists():
            raise FileNotFoundError(f"There is no raw media store at {self.path}.")
        records = self._records.read_for_update()
        if not files.glob_exists(self._spark, f"{self.path}/media_id=*"):
            return records
        unmatched = lookup(
            self._documents(), records.select("media_id"), ["media_id"], "left_anti"
        )
        return records.unionByName(unmatched)

    def upsert(self, records: DataFrame) -> None:
        """Insert or replace records by ``media_id``."""
        self._records.upsert(records)

    def _documents(self) -> DataFrame:
        documents = (
            self._spark.read.schema(schemas.RAW_MEDIA)
            .option("multiLine", "true")
            .json(f"{self.path}/media_id=*/*.json")
            .dropna(subset="media_id")
        )
        latest_first = [
            desc_nulls_last(parse_timestamp("updated_at")),
            *documents.columns,
        ]
        return first_per_key(documents, ["media_id"], latest_first)
