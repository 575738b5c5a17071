"""Explicit schemas for all data that the library reads or writes.

Schemas are never inferred. Inference requires an extra pass over the data and makes types depend
on the content: a day of whole-number progress values would be inferred as integers, and an
all-digit video ID as a number.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Response payloads from the video host's API.

API_EVENT = build_struct(
    visitor_key=STRING,
    ip=STRING,
    country=STRING,
    event_key=STRING,
    percent_viewed=DOUBLE,
    received_at=STRING,
)
API_MEDIA = build_struct(
    id=LONG,
    name=STRING,
    duration=DOUBLE,
    created=STRING,
    updated=STRING,
    assets=ArrayType(build_struct(url=STRING, type=STRING, file_size=LONG)),
)

# Fetcher output in the landing zone: one row per request, with the response body as a string.

EVENT_PAGE = build_struct(
    run_id=LONG,
    media_id=STRING,
    start_date=DATE,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
MEDIA_DOCUMENT = build_struct(
    fetch_id=LONG, media_id=STRING, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
TRACKED_MEDIA = build_struct(media_id=STRING, channel=STRING)

# The raw zone. API timestamps are kept as unparsed strings.

RAW_LINE = build_struct(
    line_id=LONG, folder_date=DATE, landed_at=TIMESTAMP, line=STRING
)
RAW_EVENT_FIELDS = build_struct(
    media_id=STRING,
    visitor_id=STRING,
    ip_address=STRING,
    country=STRING,
    event_key=STRING,
    watched_percent=DOUBLE,
    event_timestamp=STRING,
)
RAW_EVENT = StructType([*RAW_EVENT_FIELDS, StructField("event_date", DATE)])
RAW_MEDIA = build_struct(
    media_id=STRING,
    id=LONG,
    name=STRING,
    url=STRING,
    channel=STRING,
    duration=DOUBLE,
    created_at=STRING,
    updated_at=STRING,
)

# The curated zone and its catalog.

EVENT = build_struct(
    media_id=STRING,
    visitor_id=STRING,
    event_key=STRING,
    watched_percent=DOUBLE,
    event_timestamp=TIMESTAMP,
    ip_address=STRING,
    country=STRING,
    event_date=DATE,
)
MEDIA = build_struct(
    media_id=STRING,
    id=LONG,
    name=STRING,
    url=STRING,
    channel=STRING,
    duration=DOUBLE,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
PARTITION_LISTING = build_struct(event_date=DATE, folder=STRING)

# Aggregate tables.

MEDIA_DAY = build_struct(
    event_date=DATE,
    media_id=STRING,
    unique_plays=LONG,
    unique_loads=LONG,
    play_rate=DOUBLE,
)
