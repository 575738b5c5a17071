"""Parse, validate and deduplicate raw JSON lines into curated events.

There are two curation rules, which produce different tables. The *history* rule partitions events
by UTC date, requires a valid timestamp, and deduplicates on four columns. The *daily* rule
partitions by the requested date, allows null timestamps, and deduplicates without ``event_key``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, when

from playtally import schemas
from playtally.functions.ordering import highest_progress_first
from playtally.functions.times import parse_timestamp, utc_date
from playtally.operators.json_text import with_parsed_json
from playtally.operators.ranking import first_per_key

# Deduplication keys for the history and daily rules.
EVENT_KEY = ("media_id", "visitor_id", "event_key", "event_timestamp")
DAILY_EVENT_KEY = ("media_id", "visitor_id", "event_timestamp")


def parse_lines(lines: DataFrame, need_time: bool = True) -> DataFrame:
    """Parse raw lines into events and tag invalid lines with a rejection reason.

    Returns the line's ID, folder date and landing time, the typed event with its UTC
    ``event_date``, the original ``time_text``, and ``reason``, which is null for valid lines.
    ``line`` is populated only for invalid lines, so the result is cheap to cache.
    """
    is_malformed = isnull("event")
    reason = (
        when(is_malformed & col("line").rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(is_malformed, "malformed")
        .when(isnull("event.media_id"), "no_media_id")
    )
    if need_time:
        reason = reason.when(isnull("event.event_timestamp"), "no_timestamp").when(
            isnull("event_timestamp"), "bad_timestamp"
        )
    # As with JSON parsing, a generator stops each downstream filter from reparsing the timestamp.
    timestamp = explode(array(parse_timestamp("event.event_timestamp")))
    return (
        with_parsed_json(lines, "event", col("line"), schemas.RAW_EVENT_FIELDS)
        .withColumn("event_timestamp", timestamp)
        .withColumn("reason", reason)
        .select(
            "line_id",
            "folder_date",
            "landed_at",
            "reason",
            when(col("reason").isNotNull(), col("line")).alias("line"),
            "event.media_id",
            "event.visitor_id",
            "event.event_key",
            "event.watched_percent",
            "event_timestamp",
            "event.ip_address",
            "event.country",
            utc_date("event_timestamp").alias("event_date"),
            col("event.event_timestamp").alias("time_text"),
        )
    )


def get_valid_events(parsed_lines: DataFrame) -> DataFrame:
    """Return events from valid lines in the curated schema, including duplicates."""
    return parsed_lines.filter(isnull("reason")).select(*schemas.EVENT.names)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines excluded by ``get_valid_events``, with the reason and original text."""
    return parsed_lines.dropna(subset="reason").select(
        "line_id", "folder_date", "reason", "line"
    )


def deduplicate(events: DataFrame, key_cols: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Keep the full row with the highest progress for each key, so that no play is lost."""
    return first_per_key(events, key_cols, highest_progress_first())


def curate_by_folder(parsed_lines: DataFrame) -> DataFrame:
    """Apply the daily curation rule to lines parsed with ``need_time=False``."""
    dated_lines = parsed_lines.withColumn("event_date", col("folder_date"))
    return deduplicate(get_valid_events(dated_lines), ["event_date", *DAILY_EVENT_KEY])
