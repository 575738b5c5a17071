"""Test duplicate substring detection by length doubling against a brute-force window scan."""

from collections import Counter

import pytest

from playtally.llm.substrings import (
    remove_duplicate_substrings,
    profile_duplicate_substrings,
)
from tests.llm.samples import (
    deduplicate_by_id,
    make_df,
    collect_by_key,
    edge_case_rows,
    generate_text,
)

PASSAGE = generate_text(77, 60).split()
ROWS = [
    *((doc_id, generate_text(doc_id, 150, vocabulary=3)) for doc_id in range(40)),
    *(
        (
            100 + n,
            f"{generate_text(n, 30)} {' '.join(PASSAGE[:n])}\n{generate_text(-n - 99, 9)}",
        )
        for n in range(60)
    ),
    *((doc_id, generate_text(5, 45)) for doc_id in range(200, 260)),
    (300, "la " * 100),
    (301, " ".join(PASSAGE[:10])),
    (302, " ".join(PASSAGE[10:20])),
    (303, "\t\r\n".join(PASSAGE)),
    (304, " ".join(PASSAGE).upper()),
    (-5, generate_text(5, 45)),
    *edge_case_rows(),
]


def expected_remaining_words(
    texts: dict[int, str], window_size: int
) -> dict[int, list[bytes]]:
    seen, remaining = set(), {}
    for doc_id, text in texts.items():
        words, removed = text.encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        remaining[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
    return remaining


@pytest.mark.parametrize("window", [1, 13, 20])
def test_removes_all_but_first_occurrence(spark, window):
    texts = deduplicate_by_id(ROWS)
    actual = collect_by_key(
        remove_duplicate_substrings(
            make_df(spark, ROWS), window, 2**14, bucket_windows=2**13
        )
    )
    expected = expected_remaining_words(texts, window)
    assert {
        doc_id: row.text.encode().split() for doc_id, row in actual.items()
    } == expected
    for doc_id, row in actual.items():
        assert row.n_words == len(texts[doc_id].encode().split())
        removed_words = [
            texts[doc_id][start:end].encode().split() for start, end in row.removed
        ]
        assert (
            row.n_removed
            == row.n_words - len(expected[doc_id])
            == sum(map(len, removed_words))
        )


def test_window_length_doubles_until_no_duplicates_remain(spark):
    words = {
        doc_id: text.encode().split()
        for doc_id, text in deduplicate_by_id(ROWS).items()
    }
    expected = Counter()
    for length in (5, 10, 20, 40, 80, 160):
        windows = [
            (doc_id, hash(tuple(doc_words[start : start + length])))
            for doc_id, doc_words in words.items()
            for start in range(len(doc_words) - length + 1)
        ]
        counts = Counter(window for _, window in windows)
        expected.update(
            (doc_id, length) for doc_id, window in windows if counts[window] > 1
        )
    actual = profile_duplicate_substrings(
        make_df(spark, ROWS), chunk_bytes=2**15
    ).collect()
    assert {
        (row.doc_id, row.length): row.repeated_windows for row in actual
    } == expected


def test_corpus_without_duplicates_is_unchanged(spark):
    rows = [(1, generate_text(1, 50)), (2, None), (3, " two  words ")]
    actual = collect_by_key(remove_duplicate_substrings(make_df(spark, rows)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == deduplicate_by_id(
        rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_has_zero_word_counts(spark, rows):
    actual = remove_duplicate_substrings(make_df(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]
