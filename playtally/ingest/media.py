"""Transform landed video documents into raw records and then into the typed media table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, lit, max_by, struct, when

from playtally import schemas
from playtally.functions.media import channel_or_unknown, null_to_empty, playable_url
from playtally.functions.times import parse_timestamp
from playtally.operators.joins import lookup
from playtally.operators.json_text import with_parsed_json
from playtally.sources.landing import HTTP_OK

# The ``plan_refresh`` decisions that upsert the incoming record.
UPSERT_DECISIONS = ("insert", "replace", "replace_uncompared")


def fetch_order() -> Column:
    """Return a sort key that orders a video's responses by fetch time, then fetch ID."""
    return struct("fetched_at", "fetch_id")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``answer``, which is null unless the request succeeded and its body is a JSON object."""
    success_body = when(col("http_status") == HTTP_OK, col("body"))
    return with_parsed_json(documents, "answer", success_body, schemas.API_MEDIA)


def latest_answers(documents: DataFrame, *within: str) -> DataFrame:
    """Return each video's latest valid ``answer``, its ``fetched`` key and the failure count."""
    responses = parse_documents(documents).withColumns(
        {
            "fetched": when(col("answer").isNotNull(), fetch_order()),
            "failed_fetches": isnull("answer").cast("long"),
        }
    )
    return merge_latest_responses(responses, *within)


def merge_latest_responses(responses: DataFrame, *within: str) -> DataFrame:
    """Merge ``latest_answers`` results, keeping the latest response and summing failed fetches."""
    return responses.groupBy(*within, "media_id").agg(
        max_by("answer", "fetched").alias("answer"),
        F.max("fetched").alias("fetched"),
        F.sum("failed_fetches").alias("failed_fetches"),
    )


def plan_refresh(
    responses: DataFrame, tracked_media: DataFrame, stored_media: DataFrame
) -> DataFrame:
    """Decide whether to upsert each tracked video's row from ``latest_answers``.

    Returns the incoming raw record, ``fetch_id``, ``failed_fetches`` and a ``decision``:

    - ``skip``: there is no valid response;
    - ``insert``: the video is not stored yet;
    - ``replace``: the response has a later update timestamp than the stored record;
    - ``keep``: the response has the same or an earlier update timestamp;
    - ``replace_uncompared``: either timestamp is unparseable, so the incoming response is used.
    """
    stored_versions = stored_media.select(
        "media_id",
        lit(True).alias("is_stored"),
        parse_timestamp("updated_at").alias("stored_at"),
    )
    tracked_responses = lookup(tracked_media, responses, ["media_id"], "left")
    is_newer = parse_timestamp("answer.updated") > col("stored_at")
    decision = (
        when(isnull("answer"), "skip")
        .when(isnull("is_stored"), "insert")
        .when(is_newer.isNull(), "replace_uncompared")
        .when(is_newer, "replace")
        .otherwise("keep")
    )
    return lookup(tracked_responses, stored_versions, ["media_id"], "left").select(
        "media_id",
        "answer.id",
        null_to_empty("answer.name").alias("name"),
        playable_url(get("answer.assets", 0)["url"]).alias("url"),
        channel_or_unknown("channel").alias("channel"),
        "answer.duration",
        null_to_empty("answer.created").alias("created_at"),
        null_to_empty("answer.updated").alias("updated_at"),
        decision.alias("decision"),
        "fetched.fetch_id",
        coalesce("failed_fetches", lit(0)).alias("failed_fetches"),
    )


def parse_record_timestamps(records: DataFrame) -> DataFrame:
    """Parse ``created_at`` and ``updated_at`` as timestamps. Invalid values become null."""
    return records.withColumns(
        {name: parse_timestamp(name) for name in ("created_at", "updated_at")}
    )
