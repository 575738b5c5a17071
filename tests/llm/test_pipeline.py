"""Test the corpus pipeline stage by stage on synthetic documents and end to end on a snapshot."""

from collections import defaultdict

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm.tokenizing import vocabulary_path
from playtally.operators.reuse import materialize
from tests.llm.samples import (
    deduplicate_by_id,
    make_df,
    collect_by_key,
    edge_case_rows,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def make_documents_df(spark, rows):
    return make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    passage = pd.read_parquet(f"{folder}/benchmark.parquet").text[0]
    # The insults and the password are synthetic test data.
    rows = [
        (1, generate_text(1, 900)),
        (2, f"{generate_text(2, 20)}. You stupid worthless idiot, pathetic moron."),
        (3, generate_text(1, 900).upper()),
        (4, f"{generate_text(4, 50)} {passage} {generate_text(5, 50)}"),
        (5, "Log in with password%3DmadeUp-123 today."),
    ]
    docs, doc_ids_by_stage = make_documents_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        doc_ids_by_stage.append(sorted(collect_by_key(docs)))
    assert doc_ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    ):
        tokens_by_doc[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: generate_text(1, 900),
        5: "Log in with password%3D[REDACTED] today.",
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    actual_ids = [
        row.doc_id
        for row in stage(
            spark, make_documents_df(spark, edge_case_rows()), folder
        ).collect()
    ]
    if name in ("toxicity", "secret_scan"):
        assert sorted(actual_ids, key=str) == sorted(
            (row[0] for row in edge_case_rows()), key=str
        )
    else:
        blank_duplicate_ids = {9002, 9003} if name == "simhash_near_dedup" else set()
        assert (
            set(actual_ids)
            == deduplicate_by_id(edge_case_rows()).keys() - blank_duplicate_ids
        )
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []


def test_end_to_end_keeps_most_clean_and_drops_most_toxic_documents(spark, folder):
    packed_doc_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    retention_rates = labels.doc_id.isin(packed_doc_ids).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.8 and retention_rates[1] < 0.25
