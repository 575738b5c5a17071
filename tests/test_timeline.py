"""Compare time-sliced operators with plain Python, using slices narrower and wider than the data."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, floor

from playtally.operators.as_of import as_of_join
from playtally.operators.ranking import number_rows
from playtally.operators.timeline import (
    assign_overlapping_slices,
    compute_peak_concurrency,
    collapse_value_runs,
)
from tests.builders import at, make_df_from_tuples
from tests.comparing import assert_same_rows

KEYS = ["hot", "cold", None]

parametrize_width = pytest.mark.parametrize(
    "width", [timedelta(minutes=size) for size in (1, 17, 10_000)]
)


def sample_minutes_by_key(seed: int) -> dict:
    rng = random.Random(seed)
    return {
        key: sorted(rng.sample(range(300), count))
        for key, count in zip(KEYS, (200, 1, 15))
    }


@parametrize_width
def test_collapse_value_runs(spark, width):
    rng = random.Random(1)
    rows, expected = [], []
    for key, minutes in sample_minutes_by_key(2).items():
        key_rows = [(key, at(minutes=minute), rng.choice("aaab")) for minute in minutes]
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        rows += key_rows
        expected += [
            (key, run[0][2], run[0][1], end, len(run)) for run, end in zip(runs, ends)
        ]
    df = make_df_from_tuples(spark, rows, "key string, at timestamp, value string")
    assert_same_rows(collapse_value_runs(df, ["key"], "at", "value", width), expected)


@parametrize_width
def test_compute_peak_concurrency(spark, width):
    rng = random.Random(3)
    rows, expected = [], []
    for key, minutes in sample_minutes_by_key(4).items():
        intervals = [
            (start, start + rng.choice([1, 2, 5, 90])) for start in minutes * 2
        ]
        concurrency = {
            minute: sum(a <= minute < b for a, b in intervals) for minute in minutes
        }
        peak_minute = max(minutes, key=concurrency.get)
        rows += [(key, at(minutes=start), at(minutes=end)) for start, end in intervals]
        expected.append(
            (key, len(intervals), concurrency[peak_minute], at(minutes=peak_minute))
        )
    df = make_df_from_tuples(spark, rows, "key string, start timestamp, end timestamp")
    assert_same_rows(
        compute_peak_concurrency(df, ["key"], "start", "end", width), expected
    )


@parametrize_width
@pytest.mark.parametrize("few", [0, 20, 1000])
def test_as_of_join(spark, few, width):
    changes = sample_minutes_by_key(5)
    expected = [("unversioned", at(), None)]
    for key in KEYS:
        for minute in [*range(-5, 310, 3), 100, 100]:
            effective_value = max(
                (m for m in changes[key] if m <= minute), default=changes[key][0]
            )
            expected.append((key, at(minutes=minute), effective_value))
    df = make_df_from_tuples(
        spark, [row[:2] for row in expected], "key string, at timestamp"
    )
    versions = [
        (key, at(minutes=minute), minute) for key in KEYS for minute in changes[key]
    ]
    versions_df = make_df_from_tuples(
        spark, versions, "key string, at timestamp, value int"
    )
    assert_same_rows(
        as_of_join(df, versions_df, ["key"], "at", "value", few, width), expected
    )


def test_number_rows(spark):
    expected = [
        (key, value, row_number, next_value)
        for key, values in sample_minutes_by_key(6).items()
        for row_number, (value, next_value) in enumerate(
            zip(values, [*values[1:], None]), start=1
        )
    ]
    df = make_df_from_tuples(
        spark, [row[:2] for row in expected], "key string, value int"
    )
    assert_same_rows(
        number_rows(df, ["key"], "value", floor(col("value") / 7)), expected
    )


def test_rejects_overlap_larger_than_slice_width(spark):
    df = make_df_from_tuples(spark, [(at(),)], "at timestamp")
    with pytest.raises(ValueError):
        assign_overlapping_slices(
            df, "at", reach=timedelta(hours=-2), width=timedelta(hours=1)
        )
