"""Streaming upserts of video documents into a media table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.engagement import all_not_null
from playtally.functions.media import channel_or_unknown, null_to_empty
from playtally.functions.times import parse_timestamp
from playtally.ingest.media import fetch_order, parse_documents
from playtally.operators.joins import lookup
from playtally.operators.ranking import first_per_key
from playtally.operators.reuse import cached
from playtally.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_struct
from playtally.sources.keyed import KeyedTable
from playtally.sources.lake import Lake
from playtally.sources.snapshot import Snapshot
from playtally.streaming.runner import for_each_batch, start, await_queries

_FIELDS = {
    "media_id": STRING,
    "fetch_id": LONG,
    "name": STRING,
    "channel": STRING,
    "duration": DOUBLE,
    "updated_at": TIMESTAMP,
}
_LIVE_MEDIA = build_struct(**_FIELDS)
_MEDIA_RESPONSE = build_struct(**_FIELDS, fetched_at=TIMESTAMP)


def live_media(lake: Lake) -> KeyedTable:
    """Open the media table maintained by the stream."""
    return lake.keyed_table("live_media", _LIVE_MEDIA, "media_id")


def resolve_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per video, as if newer updates were applied in fetch order.

    No sequential processing is needed. A response with a null ``updated_at`` overwrites any earlier
    response and is overwritten by any later one, so everything before the last such response is
    discarded. Among the rest, the latest ``updated_at`` wins, with ties broken by earliest fetch.
    """
    resets = (
        responses.filter(isnull("updated_at"))
        .groupBy("media_id")
        .agg(F.max(fetch_order()).alias("reset"))
    )
    candidates = lookup(responses, resets, ["media_id"], "left").filter(
        isnull("reset") | (fetch_order() >= col("reset"))
    )
    latest_first = [desc_nulls_last("updated_at"), fetch_order()]
    return first_per_key(candidates.drop("reset"), ["media_id"], latest_first)


def start_media_upsert(
    lake: Lake, documents: DataFrame, tracked: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that upserts each tracked video's record and quarantines invalid responses.

    An out-of-order response can change which earlier response takes precedence. The relevant fields
    of every response are therefore logged, and each batch recomputes its videos from that log.
    """
    response_log = lake.keyed_table(
        "live_media_answers", _MEDIA_RESPONSE, "media_id", "fetch_id"
    )

    def upsert_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        live_media(lake).upsert(resolve_latest_responses(stored.unionByName(incoming)))
        return incoming

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with cached(parse_documents(lookup(batch, tracked, ["media_id"]))) as parsed:
            rejected = parsed.filter(isnull("answer")).select(*batch.columns)
            if not rejected.isEmpty():
                lake.quarantine(f"stream_documents/batch={batch_id}", rejected)
            incoming = parsed.filter(all_not_null("answer")).select(
                "media_id",
                "fetch_id",
                null_to_empty("answer.name").alias("name"),
                channel_or_unknown("channel").alias("channel"),
                "answer.duration",
                parse_timestamp("answer.updated").alias("updated_at"),
                "fetched_at",
            )
            response_log.merge(
                incoming, upsert_latest, reach=lambda df: df.select("media_id")
            )

    return start(for_each_batch(documents, process_batch), lake, "media_upsert", every)


def stream_media_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream the snapshot's video documents into an empty media table and return the result."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = Lake.sandbox(spark)
    documents = snapshot.stream("media_documents")
    tracked = snapshot.read("tracked_media")
    await_queries(start_media_upsert(lake, documents, tracked))
    return live_media(lake).read()
