"""Tests for scalar column functions and strict JSON parsing. Malformed input is synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import ArrayType

from playtally import schemas
from playtally.functions.media import playable_url
from playtally.functions.times import (
    parse_timestamp,
    utc_date,
    utc_hour,
    parse_local_date,
)
from playtally.operators.json_text import with_parsed_json
from tests.builders import api_event, make_df_from_tuples


def evaluate(spark, texts, expression) -> dict:
    df = make_df_from_tuples(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_parse_timestamp_applies_offset_and_defaults_to_utc(spark):
    expected = {
        "2024-01-02T02:30:00Z": datetime(2024, 1, 2, 2, 30),
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T00:00:00.000001+05:30": datetime(2024, 2, 28, 18, 30, 0, 1),
        "2024-02-29T00:00:00.5Z": datetime(2024, 2, 29, 0, 0, 0, 500000),
    }
    assert evaluate(spark, expected, parse_timestamp("text")) == expected


def test_invalid_or_partial_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-01-02",
        "2024-01-02 02:30:00",
        " 2024-01-02T02:30:00Z",
        "2024-01-02T02:30:00Z\n",
        "2023-02-29T00:00:00Z",
        "2024-01-02T24:00:00Z",
        "2024-01-02T02:30:00+25:00",
        "0000-01-01T00:00:00Z",
    ]
    assert evaluate(spark, texts, parse_timestamp("text")) == dict.fromkeys(texts)
    assert evaluate(spark, texts, parse_local_date("text")) == dict.fromkeys(texts)


def test_local_and_utc_dates_differ_across_midnight(spark):
    timestamp = parse_timestamp("text")
    parts = struct(parse_local_date("text"), utc_date(timestamp), utc_hour(timestamp))
    expected = {
        "2024-01-01T23:30:00-05:00": (date(2024, 1, 1), date(2024, 1, 2), 4),
        "1969-12-31T23:59:59.999999Z": (date(1969, 12, 31), date(1969, 12, 31), 23),
    }
    assert evaluate(spark, expected, parts) == expected


def test_playable_url_replaces_only_lowercase_bin_suffix(spark):
    unchanged = {url: url for url in ("a.BIN", "a.bin?v=2", "a.bin\n", "cabin", "")}
    expected = {"a.bin": "a.mp4", "a.bin.bin": "a.bin.mp4", None: "", **unchanged}
    assert evaluate(spark, expected, playable_url("text")) == expected


@pytest.mark.parametrize(
    "value, schema",
    [
        ({**api_event(), "device": {"tags": [1, {"x": "]}"}]}}, schemas.API_EVENT),
        ([api_event(), {}, api_event(progress=1)], ArrayType(schemas.API_EVENT)),
        ({"assets": [{"url": "a"}, {"file_size": 3}], "id": 4}, schemas.API_MEDIA),
    ],
)
def test_json_validation_matches_strict_parser(spark, value, schema):
    payload = json.dumps(value)
    texts = {
        payload,
        f" {payload}\n",
        payload.replace('"', "'"),
        "null",
        "7",
        "{}",
        "[]",
    }
    texts |= {
        payload + suffix for suffix in ("}", "]", " x", payload, "," + payload, "]}")
    }
    injection_suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        f'],"":[{payload}',
        "]}} junk",
        ']},"x":{"":[1',
    ]
    texts |= {payload + suffix for suffix in injection_suffixes}
    texts |= {payload[:i] for i in range(len(payload))} | {
        payload[i:] for i in range(len(payload))
    }
    texts |= {payload[:i] + payload[i + 1 :] for i in range(len(payload))}

    def is_valid_payload(text: str) -> bool:
        try:
            return type(json.loads(text)) is type(value)
        except ValueError:
            return False

    df = make_df_from_tuples(spark, [(text,) for text in texts], "text string")
    parsed_df = with_parsed_json(df, "value", col("text"), schema).dropna()
    assert {row.text for row in parsed_df.collect()} == set(
        filter(is_valid_payload, texts)
    )
