"""Test vectorised word splitting against plain Python, and the handling of edge-case rows."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import tasks
from playtally.llm.corpus import Corpus
from playtally.llm.words import Words
from tests.llm.samples import deduplicate_by_id, make_df, edge_case_rows


def spelled(words: Words) -> list[str]:
    return [
        "".join(map(chr, words.characters[s:e]))
        for s, e in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\xa0é\U0001f600", max_size=30), max_size=6))
def test_verbatim_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.verbatim(texts)
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    actual = spelled(words)
    assert [
        actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(["Élan, “élan” ÉLAN! 漢字x"])
    assert spelled(words) == ["Élan", "élan", "ÉLAN", "漢", "字", "x"]
    assert len(set(words.hashes()[:3].tolist())) == 1


def test_prefix_hash_equals_hash_of_matching_word():
    prefix_hashes, word_hashes = Words.normalised(["walking walk"]).prefix_hashes(
        [4, None]
    )
    assert prefix_hashes[0] == prefix_hashes[1] == word_hashes[1] != word_hashes[0]


def test_slices_cover_all_rows_and_respect_row_boundaries():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "f"])
    assert tasks.slices(texts, 8) == [slice(0, 3), slice(3, 6)]
    assert tasks.slices(texts[:0]) == []


def test_corpus_deduplicates_by_id_and_preserves_columns(spark):
    documents = make_df(spark, edge_case_rows())
    corpus = Corpus.of(documents)
    assert sorted(map(tuple, corpus.texts.collect())) == list(
        deduplicate_by_id(edge_case_rows()).items()
    )
    assert corpus.count == len(deduplicate_by_id(edge_case_rows()))
    assert corpus.rows.columns == documents.columns
