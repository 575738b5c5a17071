"""Catalog tables, partitions and views that expose the curated zone to analysts."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources import files
from playtally.sources.tables import Day, PartitionedTable, nearest_date, parse_day

EVENTS_TABLE = "events"
MEDIA_TABLE = "media_info"


@dataclass(frozen=True)
class Catalog:
    """A schema in the session catalog, backed by a lake's curated files.

    Both tables are external, so these operations never modify or delete data files.
    """

    spark: SparkSession
    database: str
    database_path: str
    events: PartitionedTable
    media_path: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a valid schema name.")

    def name(self, table: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"`{self.database}`.`{table}`"

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.name(name))

    def declare_events(self) -> None:
        """Create the schema and the event table if they do not exist."""
        self._declare(
            EVENTS_TABLE, schemas.EVENT, self.events.path, "PARTITIONED BY (event_date)"
        )

    def register_media(self) -> None:
        """Create the media table if it does not exist, and refresh its cached file listing."""
        self._declare(MEDIA_TABLE, schemas.MEDIA, self.media_path)
        self.spark.catalog.refreshTable(self.name(MEDIA_TABLE))

    def register_days(self, days: Iterable[Day]) -> None:
        """Register and refresh the given date partitions, skipping those missing from storage."""
        stored_days = sorted(
            set(days) & set(self.events.partitions()), key=nearest_date
        )
        self.add_partitions({day: self.events.folder(day) for day in stored_days})

    def register_all_days(self) -> None:
        """Register all stored date partitions and drop those missing from storage."""
        files.recover_folder_swap(self.spark, self.events.path)
        stored_days = self.events.partitions()
        self.register_days(stored_days)
        self.drop_partitions(set(self.registered_days()) - set(stored_days))

    def add_partitions(self, locations: Mapping[Day, str]) -> None:
        """Add partitions at the given locations in one statement, skipping existing ones."""
        self.declare_events()
        if locations:
            clauses = (
                f"{_partition_spec(day)} LOCATION {_quote(path)}"
                for day, path in locations.items()
            )
            self._alter_events(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        self.spark.catalog.refreshTable(self.name(EVENTS_TABLE))

    def relocate_partition(self, day: Day) -> None:
        """Reset a registered partition's location to its expected path."""
        self._alter_events(
            f"{_partition_spec(day)} SET LOCATION {_quote(self.events.folder(day))}"
        )

    def drop_partitions(self, days: Iterable[Day]) -> None:
        """Drop the given date partitions from the catalog."""
        clauses = ", ".join(_partition_spec(day) for day in days)
        if clauses:
            self._alter_events(f"DROP IF EXISTS {clauses}")

    def registered_days(self) -> list[Day]:
        """List the date partitions registered in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(EVENTS_TABLE)}").collect()
        return sorted(
            (parse_day(row[0].partition("=")[2]) for row in rows), key=nearest_date
        )

    def registered_folders(self) -> dict[Day, str]:
        """Return the catalog location of each registered partition, with a trailing slash."""
        days = self.registered_days()
        return {
            day: f"{self._location(EVENTS_TABLE, _partition_spec(day))}/"
            for day in days
        }

    def replace_view(self, view: str, template: str) -> None:
        """Create or replace a view from SQL with ``{events}`` and ``{media}`` placeholders."""
        query = template.format(
            events=self.name(EVENTS_TABLE), media=self.name(MEDIA_TABLE)
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def _declare(
        self, table: str, schema: StructType, path: str, partition_ddl: str = ""
    ) -> None:
        if self.spark.catalog.tableExists(self.name(table)):
            if self._location(table) != path:
                raise ValueError(f"{self.name(table)} exists, but not at {path}.")
            return
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.database}` LOCATION {_quote(self.database_path)}"
        )
        files.recover_folder_swap(self.spark, path)
        files.make_folder(self.spark, path)
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self.name(table)} ({columns}) "
            f"USING parquet {partition_ddl} LOCATION {_quote(path)}"
        )

    def _location(self, table: str, partition: str = "") -> str:
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name(table)} {partition}"
        ).collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return files.qualify_path(self.spark, location)

    def _alter_events(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(EVENTS_TABLE)} {clause}")


def _partition_spec(day: Day) -> str:
    return f"PARTITION (event_date = '{day}')"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
