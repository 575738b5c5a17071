"""Data lake storage layout and table access."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.session import create_scratch_folder, reserve_scratch_schema
from playtally.sources import files
from playtally.sources.catalog import Catalog
from playtally.sources.keyed import BucketedTable, KeyedTable
from playtally.sources.landing import read_raw_lines
from playtally.sources.media_store import RawMediaStore
from playtally.sources.tables import Day, PartitionedTable, nearest_date, save

DEFAULT_DATABASE = "engagement"
DEFAULT_BUCKETS = 16


class Lake:
    """The storage paths and catalog schema of one deployment.

    ::

        raw/events/event_date=D/        events as delivered, in JSON lines
        raw/landed_events/              events appended by the page stream, in JSON lines
        raw/media_info/                 one JSON record per video
        curated/events/event_date=D/    typed, deduplicated events, in Parquet
        curated/media_info/             typed video records, in Parquet
        curated/_versions/              previous versions of rebuilt curated tables
        derived/<name>/                 aggregates maintained by batch and streaming jobs
        models/<name>/                  fitted models and their output
        reports/<name>/                 job run reports
        quarantine/<name>/              rejected input records
        state/<name>/                   stream checkpoints and job completion records

    ``raw`` and ``curated`` override those zones' default paths under ``root``. ``buckets`` is the
    bucket count of each bucketed table; set it once, so that a bucket holds a few gigabytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        raw: str | None = None,
        curated: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.buckets = buckets
        raw = files.qualify_path(spark, raw) if raw else f"{self.root}/raw"
        curated = (
            files.qualify_path(spark, curated) if curated else f"{self.root}/curated"
        )

        self.raw_events = PartitionedTable(
            spark, f"{raw}/events", schemas.RAW_EVENT, "event_date", "json"
        )
        self.landed_events_path = f"{raw}/landed_events"
        self.raw_media = RawMediaStore(spark, f"{raw}/media_info", buckets)
        self.events = PartitionedTable(
            spark,
            f"{curated}/events",
            schemas.EVENT,
            "event_date",
            sort_by=["media_id"],
        )
        self.media_path = f"{curated}/media_info"
        self.catalog = Catalog(
            spark, database, f"{self.root}/catalog", self.events, self.media_path
        )

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the run's scratch space, with its own catalog schema."""
        return cls(
            spark,
            create_scratch_folder(spark, "lake").path,
            reserve_scratch_schema(spark),
        )

    def read_events(
        self, start_day: date | None = None, end_day: date | None = None
    ) -> DataFrame:
        """Read curated events, listing only the partitions from ``start_day`` to ``end_day``.

        A missing table raises an error, so a mistyped path is not mistaken for an empty date range.
        """
        if not files.exists(self.spark, self.events.path):
            raise FileNotFoundError(
                f"There is no curated event table at {self.events.path}."
            )
        return self.events.read(self.event_days(start_day, end_day))

    def event_days(
        self, start_day: date | None = None, end_day: date | None = None
    ) -> list[Day]:
        """List the stored date partitions in an inclusive range; either bound may be omitted."""
        start_day, end_day = start_day or date.min, end_day or date.max
        stored_days = self.events.partitions()
        return [day for day in stored_days if start_day <= nearest_date(day) <= end_day]

    def read_raw_lines(self, path: str | None = None) -> DataFrame:
        """Read raw lines from ``path``, or by default from the raw zone and page stream output."""
        if path or not files.exists(self.spark, self.landed_events_path):
            return read_raw_lines(self.spark, path or self.raw_events.path)
        landed_df = read_raw_lines(self.spark, self.landed_events_path)
        if not files.exists(self.spark, self.raw_events.path):
            return landed_df
        combined_df = read_raw_lines(self.spark, self.raw_events.path).unionByName(
            landed_df
        )
        return combined_df.withColumn("line_id", monotonically_increasing_id())

    def read_media(self) -> DataFrame:
        """Read the curated media table, raising an error if it has never been written."""
        if not files.list_child_names(self.spark, self.media_path):
            raise FileNotFoundError(f"No media table was written to {self.media_path}.")
        return self.spark.read.schema(schemas.MEDIA).parquet(self.media_path)

    def derived_path(self, name: str) -> str:
        """Return the path of a derived table."""
        return f"{self.root}/derived/{name}"

    def model_path(self, name: str) -> str:
        """Return the path of a model and its output."""
        return f"{self.root}/models/{name}"

    def state_path(self, name: str) -> str:
        """Return the path of a checkpoint or job completion record."""
        return f"{self.root}/state/{name}"

    def report_path(self, name: str) -> str:
        """Return the path of a job's report."""
        return f"{self.root}/reports/{name}"

    def quarantine_path(self, name: str) -> str:
        """Return the path of a job's quarantined records."""
        return f"{self.root}/quarantine/{name}"

    def daily_table(
        self, name: str, schema: StructType, date_col: str
    ) -> PartitionedTable:
        """Open a derived table partitioned by ``date_col``."""
        return PartitionedTable(self.spark, self.derived_path(name), schema, date_col)

    def keyed_table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Open a derived table that is upserted by ``keys`` and bucketed by the first key."""
        return BucketedTable(
            self.spark, self.derived_path(name), schema, keys, self.buckets
        )

    def keyed_by_day(
        self,
        name: str,
        schema: StructType,
        date_col: str,
        *keys: str,
        removed: str | None = None,
    ) -> KeyedTable:
        """Open a derived table upserted by ``date_col`` and ``keys``, and partitioned by date."""
        path = self.derived_path(name)
        return KeyedTable(
            self.spark, path, schema, [date_col, *keys], date_col, removed=removed
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a job's report and return the saved DataFrame."""
        return save(df, self.report_path(name))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a job's quarantined records and return the saved DataFrame.

        Invalid rows are sparse, so they are rebalanced first to avoid writing one small file per
        input split.
        """
        return save(df.hint("rebalance"), self.quarantine_path(name))
