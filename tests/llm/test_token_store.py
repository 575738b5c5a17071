"""Test encoding against the reference tokenizer, and exact round trips through the token store."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from playtally.llm.perfect_hash import PerfectHash
from playtally.llm.token_store import TokenStore
from playtally.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.samples import (
    deduplicate_by_id,
    make_df,
    collect_by_key,
    edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *(
        "a",
        "Bc",
        "'s",
        "'",
        "ll",
        "7",
        ".",
        ",",
        "!",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "é",
        "\u0301",
    ),
    *(
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "Σ",
        "İ",
        "漢",
        "\U0001f600",
        "<|endoftext|>",
    ),
]


@cache
def both_encoders(name: str) -> tuple[Encoder, Tokenizer]:
    path = vocabulary_path(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def encode_text(tokenizer: Tokenizer, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    assert encoder.cuts_words
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [encode_text(tokenizer, text, 1) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_latin_character_encoding_matches_tokenizer_at_any_word_position(name):
    encoder, tokenizer = both_encoders(name)
    text = "".join(
        f" {c} {c}{c} {c}ab ab{c}. a{c}b\n{c}x" for c in map(chr, range(0x300))
    )
    assert encoder.encode(pa.array([text]), 1)[0].tolist() == encode_text(
        tokenizer, text, 1
    )


def test_prepend_normalizer_disables_word_splitting():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["one two"]), 0)[0].tolist() == encode_text(
        tokenizer, "one two", 0
    )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.arange(count) * 7919 - 12345
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 640


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 4]))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        (doc_id * 37 % 301, generate_text(doc_id, doc_id % 90)) for doc_id in range(300)
    ] + edge_case_rows()
    store_dir = tmp_path_factory.mktemp("store") / "with space"
    vocabulary = vocabulary_path("word_bpe_49k.json")
    TokenStore.write(
        make_df(spark, rows), str(store_dir), vocabulary, 1, 100_000, part_keys=50
    )
    tokenizer = both_encoders("word_bpe_49k.json")[1]
    expected = {
        doc_id: encode_text(tokenizer, text, 1)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    return TokenStore.open(spark, str(store_dir)), store_dir, expected


def test_fetch_returns_token_ids_and_start_offset_for_every_document(spark, stored):
    store, _, expected = stored
    actual = collect_by_key(store.fetch(store.keys(spark)))
    assert {doc_id: row.ids for doc_id, row in actual.items()} == expected
    offsets = np.cumsum([0, *map(len, expected.values())])[:-1]
    assert [actual[doc_id].start for doc_id in expected] == offsets.tolist()


def test_shards_contain_raw_token_ids_ordered_by_doc_id(stored):
    store, store_dir, expected = stored
    assert len(store.shard_files) > 2 and len(store.part_files) > 2
    shards = [
        np.fromfile(store_dir / name, "<u2")
        for _, name in sorted(store.shard_files.items())
    ]
    assert np.concatenate(shards).tolist() == [
        i for ids in expected.values() for i in ids
    ]


def test_point_lookups_find_only_stored_keys(stored):
    store, _, expected = stored
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in expected.items())
    assert all(store.get(doc_id) is None for doc_id in range(1000, 2000))


def test_fetch_skips_unknown_keys_and_files_from_failed_attempts(spark, stored):
    store, store_dir, expected = stored
    (store_dir / "ids" / "000000-failed.bin").write_bytes(b"\xff" * 10)
    keys = spark.createDataFrame(
        [(5,), (5,), (None,), (777_777,), (200,)], "doc_id long"
    )
    actual = collect_by_key(TokenStore.open(spark, str(store_dir)).fetch(keys))
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        i: expected[i] for i in (5, 200)
    }


def test_write_fails_if_store_exists(spark, stored):
    with pytest.raises(FileExistsError):
        TokenStore.write(
            make_df(spark, []), str(stored[1]), vocabulary_path("word_bpe_49k.json"), 1
        )


def test_empty_input_creates_empty_store(spark, tmp_path):
    vocabulary = vocabulary_path("word_bpe_49k.json")
    store = TokenStore.write(make_df(spark, []), str(tmp_path), vocabulary, 1)
    assert store.get(1) is None
    assert store.fetch(make_df(spark, [(1, "")])).collect() == []
