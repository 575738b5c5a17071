"""Test each query on a full snapshot against SQL, brute force, a round trip or held-out labels."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from playtally.llm import queries
from playtally.llm.tokenizing import vocabulary_path
from playtally.sqltext import duckdb_sql
from tests.comparing import assert_same_rows, connect
from tests.llm.samples import collect_by_key
from tests.llm.test_simhash import reference_components, reference_fingerprint


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    documents = pd.read_parquet(folder / "documents.parquet").sort_values("doc_id")
    return dict(zip(documents.doc_id, documents.text.fillna("")))


def encode_texts(
    texts: dict[int, str], vocabulary: str, eos_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_passages]
)
def test_matches_sql(spark, folder, query):
    conn = connect(folder)
    for name in ("documents", "benchmark"):
        conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    result = query(spark, str(folder))
    expected = conn.sql(duckdb_sql(query.__name__))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_stored_token_ids_match_tokenizer(spark, folder, texts):
    expected, start = [], 0
    for doc_id, ids in encode_texts(texts, "word_bpe_49k.json", 1).items():
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, str(folder)), expected)


def test_packed_pieces_cover_all_tokens_with_little_padding(spark, folder, texts):
    ids = encode_texts(texts, "byte_bpe_50k.json", 0)
    pieces = queries.packed_pieces(spark, str(folder)).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        i: len(ids[i]) for i in ids
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 1020


def test_url_verdicts_use_longest_matching_rule(spark, folder):
    verdicts = queries.url_verdicts(spark, str(folder)).toPandas()
    assert len(verdicts) == len(pd.read_parquet(folder / "pages.parquet"))
    for page in verdicts.itertuples():
        matches = [
            rule
            for rule in queries.URL_RULES
            if f".{rule.name}" in page.host + page.path
        ]
        rule = max(matches, key=lambda rule: len(rule.name), default=None)
        assert (
            page.rule is None
            if rule is None
            else page[4:6] == (rule.name, rule.verdict)
        )


def test_secret_digests_are_consistent_with_spans_and_texts(spark, folder, texts):
    actual = collect_by_key(queries.secret_spans(spark, str(folder)))
    assert actual.keys() == texts.keys() and any(
        row.n_assign for row in actual.values()
    )
    for doc_id, row in actual.items():
        spans = [
            f"hex:{m.start()}:{m.end()}"
            for m in re.finditer("[0-9a-f]{24,}", texts[doc_id])
        ]
        assert re.findall("hex:[0-9:]+", row.spans) == spans and row.n_hex == len(spans)
        assert row.n_assign == row.spans.count("assign")
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_secret_spans_are_full_matches_ordered_by_start_offset(spark, tmp_path):
    # These are fake test credentials.
    hex_token = "ab12" * 6
    key = "AKIA" + "MADEUP00" * 2
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=short", (0, 0, 0), "", ""),
        ("é\U0001f600 PassWord: madeUp", (1, 0, 0), "assign:3:19", ""),
        (f'token = "{hex_token}"', (1, 0, 1), "assign:0:33,hex:9:33", ""),
        (f"{key}SECRET={key}", (1, 2, 0), "access:0:26,assign:20:47,access:27:47", ""),
        ("apikey=madeUp token%3DmadeUp", (1, 0, 0), "assign:0:13", ",assign:14:28"),
    ]
    documents = pd.DataFrame(
        enumerate(case[0] for case in cases), columns=["doc_id", "text"]
    )
    documents.to_parquet(tmp_path / "documents.parquet")
    actual = collect_by_key(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, (_, counts, plain_spans, encoded_spans) in enumerate(cases):
        digest = hashlib.sha256(plain_spans.encode()).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            *counts,
            digest,
            plain_spans + encoded_spans,
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_dir, scale):
    vectors = pd.read_parquet(data_dir / scale / "embeddings.parquet")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    top_k = ids[
        np.argsort(np.diag(np.full(len(ids), np.inf)) - matrix @ matrix.T)[:, :20]
    ]
    expected = {
        (query, hit)
        for query, hits in zip(ids, top_k)
        if query % 20 == 0
        for hit in hits
    }
    actual = queries.nearest_embeddings(spark, str(data_dir / scale)).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_accuracy_and_per_class_recall(spark, data_dir, query, label, least):
    scored = query(spark, str(data_dir / "sf0.1")).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1/labels.parquet")
    )
    is_correct = holdout.predicted == holdout[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(holdout[label]).mean().min() > least
    )


def test_held_out_labels_do_not_leak_into_training_sample(spark, folder, tmp_path):
    labels = pd.read_parquet(folder / "labels.parquet")
    labels.loc[
        [zlib.crc32(str(i).encode()) % 5 == 0 for i in labels.doc_id], "toxic"
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    original, flipped = (
        queries.draw_training_sample(spark, str(path), "toxic")
        for path in (folder, tmp_path)
    )
    assert (
        original.texts == flipped.texts
        and original.labels.tolist() == flipped.labels.tolist()
    )


def test_simhash_components_match_brute_force(spark, folder, texts):
    hashes = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    groups = reference_components(list(texts), hashes, 3)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in zip(texts, hashes)
    ]
    assert_same_rows(queries.simhash_components(spark, str(folder)), expected)
