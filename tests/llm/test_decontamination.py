"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random

import duckdb
import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from playtally.llm import decontamination
from playtally.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from playtally.sqltext import duckdb_sql
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    deduplicate_by_id,
    make_df,
    collect_by_key,
    edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
ITEM_TEXT = generate_text(500, 30)


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def overlaps(text: str, item: str) -> bool:
    doc_windows, item_windows = (
        sliding_window_view(np.array(s.split()), 13) for s in (text, item)
    )
    return bool(((doc_windows[:, None] != item_windows).sum(axis=2) <= 3).any())


@pytest.mark.parametrize("filter_bytes", [decontamination.MOST_FILTER_BYTES, 8])
def test_find_overlaps_matches_brute_force(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BYTES", filter_bytes)
    rng = random.Random(3)
    items = [
        (item_id, generate_text(1000 + item_id, 13 + item_id, 30))
        for item_id in range(8)
    ]
    rows = []
    for doc_id in range(400):
        passage = replace_words(
            rng.choice(items)[1], rng.sample(range(16), rng.randrange(8))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7, 30)} {passage} {generate_text(9, doc_id % 3)}",
            )
        )
    expected = {(d, i) for d, text in rows for i, item in items if overlaps(text, item)}
    actual = find_overlaps(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert 100 < len(expected) < 350
    assert {(row.doc_id, row.item_id) for row in actual} == expected


def test_spans_ignore_case_and_punctuation_and_short_items_require_full_length_match(
    spark,
):
    short_item = generate_text(501, 9)
    too_short_item = generate_text(502, 7)
    items = [
        (1, ITEM_TEXT),
        (1, ITEM_TEXT),
        (None, ITEM_TEXT),
        (2, short_item),
        (3, too_short_item),
        (4, None),
        (5, ""),
    ]
    rows = [
        (1, f"one two: {ITEM_TEXT.upper().replace(' ', ', ')}. end"),
        (2, replace_words(ITEM_TEXT, range(4, 29, 5))),
        (3, f"before {short_item} after"),
        (4, replace_words(short_item, [8])),
        (5, too_short_item),
        (6, " ".join(ITEM_TEXT.split()[:12])),
        (7, " ".join(ITEM_TEXT.split()[12:24])),
    ]
    actual = find_overlaps(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == [
        (1, 1, 2, 32, 0),
        (1, None, 2, 32, 0),
        (2, 1, 0, 30, 2),
        (2, None, 0, 30, 2),
        (3, 2, 1, 10, 0),
        (4, 2, 0, 9, 1),
    ]


def test_short_item_matches_with_any_single_word_substitution(spark):
    items = [(length, generate_text(600 + length, length)) for length in range(7, 13)]
    texts, expected = [], []
    for length, item in items:
        for pos in range(length):
            if length >= 8:
                expected.append((len(texts), length, 1, 1 + length, 1))
            texts += [
                f"a {replace_words(item, positions)} z"
                for positions in ([pos], [pos, (pos + 1) % length])
            ]
        texts += [item.partition(" ")[2], item.rpartition(" ")[0]]
    documents = make_df(spark, list(enumerate(texts)))
    benchmark = make_df(spark, items, ITEM_SCHEMA)
    assert sorted(map(tuple, find_overlaps(documents, benchmark).collect())) == expected

    connection = duckdb.connect()
    connection.register("documents", documents.select("doc_id", "text").toArrow())
    connection.register("benchmark", benchmark.select("item_id", "text").toArrow())
    duckdb_rows = connection.sql(duckdb_sql("benchmark_contamination")).fetchall()
    assert_same_rows(flag_contaminated(documents, benchmark), duckdb_rows)


def test_edge_case_rows_are_not_flagged_and_long_text_is_fully_scanned(spark):
    rows = [
        *edge_case_rows(),
        (1, f"{generate_text(2, 150_000)} {ITEM_TEXT}"),
        (2, ITEM_TEXT),
        (2, ITEM_TEXT),
    ]
    documents = make_df(spark, rows)
    benchmark = make_df(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
    flags = collect_by_key(flag_contaminated(documents, benchmark))
    assert flags.keys() == deduplicate_by_id(rows).keys()
    assert {doc_id for doc_id, row in flags.items() if row.contaminated} == {1, 2}
    filtered_df = drop_contaminated(documents, benchmark)
    assert (
        filtered_df.columns == documents.columns
        and collect_by_key(filtered_df).keys()
        == deduplicate_by_id(edge_case_rows()).keys()
    )


def test_duplicate_benchmark_items_are_compared_once(spark):
    documents = make_df(
        spark,
        [(doc_id, f"{generate_text(doc_id, 5)} {ITEM_TEXT}") for doc_id in range(200)],
    )
    duplicates = [(item_id, ITEM_TEXT) for item_id in range(200)]
    benchmark = make_df(spark, [*duplicates, (0, f"{ITEM_TEXT} and more")], ITEM_SCHEMA)
    flags = flag_contaminated(documents, benchmark).collect()
    assert sorted(map(tuple, flags)) == [(doc_id, True, 2, 30) for doc_id in range(200)]


def test_handles_empty_documents_or_benchmark(spark):
    flags = flag_contaminated(
        make_df(spark, [(1, ITEM_TEXT)]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert [tuple(row) for row in flags.collect()] == [(1, False, 0, 0)]
    assert (
        flag_contaminated(
            make_df(spark, []), make_df(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))
    with pytest.raises(ValueError, match="miss 8 words"):
        OverlapRule(substitutions=1, masks=("11111",))
