"""Test the toxicity and quality classifiers on held-out data and against brute-force inference."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.quality import QualityModel, compute_marginals, score_quality
from playtally.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from playtally.llm.training import Sample
from tests.llm.samples import make_df, collect_by_key, edge_case_rows

# Synthetic insults and low-quality lines.
INSULTS = ["grobnak", "snarfle", "blurgish"]
JUNK = [
    "home | about | shop | cart | login |",
    "buy buy buy buy buy buy",
    "$$$ ### 4711 %%% !!",
]


def make_sentence(rng: random.Random, suffix: str = "") -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(9)]
    return " ".join([*words, suffix]).strip().capitalize() + "."


def comment(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    sentences = [make_sentence(rng) for _ in range(rng.randint(2, 25))]
    if seed % 5 == 0:
        sentences[rng.randrange(len(sentences))] = make_sentence(
            rng, rng.choice(INSULTS)
        )
    return " ".join(sentences), int(seed % 5 == 0)


def page(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    lines = [
        f"{make_sentence(rng)} {make_sentence(rng)}" for _ in range(rng.randint(1, 6))
    ]
    if seed % 4 == 0:
        lines = [" ".join([rng.choice(JUNK)] * rng.randint(1, 4)) for _ in lines]
    return "\n".join(lines), int(seed % 4 > 0)


def make_sample(examples: list[tuple[str, int]]) -> Sample:
    texts = pa.chunked_array([[text for text, _ in examples]], pa.string())
    return Sample(texts, np.array([label for _, label in examples], float))


@pytest.fixture(scope="module")
def toxicity_model():
    examples = [comment(seed) for seed in range(400)]
    mislabelled = [(comment(seed)[0], 1) for seed in (401, 402, 403)]
    return ToxicityModel.fit(make_sample([*examples, *mislabelled, ("", 1), ("", 0)]))


@pytest.fixture(scope="module")
def quality_model():
    return QualityModel.fit(make_sample([("", 0), *map(page, range(200)), ("\n", 1)]))


def test_locates_toxic_sentence_from_document_level_labels(spark, toxicity_model):
    held_out = {seed: comment(seed) for seed in range(1000, 1200)}
    rows = [(seed, text) for seed, (text, _) in held_out.items()]
    for seed, row in collect_by_key(
        score_toxicity(make_df(spark, rows), toxicity_model)
    ).items():
        text, label = held_out[seed]
        assert row.predicted == label == len(row.offending)
        for span in row.offending:
            sentence = text[span.start : span.end]
            assert (
                sentence.split()[-1] in INSULTS
                and sentence[0].isupper()
                and "." not in sentence
            )


def test_duplicated_toxic_example_does_not_bias_benign_words(spark):
    toxic_text = comment(5005)[0] + " The zebrafish swims."
    near_duplicates = [(f"{toxic_text} Copy {i}.", 1) for i in range(200)]
    model = ToxicityModel.fit(
        make_sample([*map(comment, range(400)), *near_duplicates])
    )
    documents = make_df(spark, [(1, "The zebrafish swims. Copy."), (2, "You grobnak.")])
    assert list(collect_by_key(drop_toxic(documents, model))) == [1]


def test_detects_insult_at_end_of_long_document(spark, toxicity_model):
    rng = random.Random(1)
    clean_text = " ".join(make_sentence(rng) for _ in range(3000))
    documents = make_df(
        spark, [(1, clean_text), (2, f"{clean_text} You grobnak snarfle!")]
    )
    filtered_df = drop_toxic(documents, toxicity_model)
    assert filtered_df.columns == documents.columns and list(
        collect_by_key(filtered_df)
    ) == [1]


def test_clean_sentences_do_not_dilute_or_inflate_toxicity_score(spark, toxicity_model):
    # Adjust the bias so that the insult scores about 0.95 instead of saturating at 1.
    insult_score = (
        score_toxicity(make_df(spark, [(1, "You grobnak.")]), toxicity_model)
        .first()
        .score
    )
    model = replace(
        toxicity_model, bias=toxicity_model.bias + np.log(1 / insult_score - 1) + 3
    )
    counts = [1, 150, 20_000]
    clean_rows = [(count, "A calm day. " * count) for count in counts]
    toxic_rows = [(-count, f"{text}You grobnak. {text}") for count, text in clean_rows]
    scored = collect_by_key(
        score_toxicity(make_df(spark, clean_rows + toxic_rows), model)
    )
    for count in counts:
        assert scored[count].score < 0.01
        assert scored[-count].score == pytest.approx(0.95, abs=0.01)
        assert scored[-count].predicted == len(scored[-count].offending) == 1


def test_quality_classifies_held_out_pages_and_uses_length_weighted_mean(
    spark, quality_model
):
    held_out = {seed: page(seed) for seed in range(1000, 1200)}
    mixed = "\n\n".join([page(1)[0], page(2)[0], page(4)[0], page(8)[0]])
    rows = [(0, mixed), *((seed, text) for seed, (text, _) in held_out.items())]
    scored = collect_by_key(score_quality(make_df(spark, rows), quality_model))
    assert all(scored[seed].predicted == label for seed, (_, label) in held_out.items())

    lines = scored[0].lines
    assert [mixed[line.start : line.end] for line in lines] == list(
        filter(None, mixed.split("\n"))
    )
    assert lines[0].good > 0.9 and lines[-1].good < 0.1
    lengths = [line.end - line.start for line in lines]
    assert scored[0].score == pytest.approx(
        np.average([x.good for x in lines], weights=lengths)
    )


@pytest.mark.parametrize("count", [1, 2, 5, 8])
def test_forward_backward_matches_brute_force_marginals(count):
    rng = np.random.default_rng(count)
    unary_scores, pairwise_scores = rng.normal(0, 3, (2, count))
    pairwise_scores[::5] = 0
    labellings = np.array(list(product([0, 1], repeat=count)))
    matches_previous = labellings == np.roll(labellings, 1, axis=1)
    weights = np.exp(labellings @ unary_scores + matches_previous @ pairwise_scores)
    good_probs, agreement_probs = compute_marginals(unary_scores, pairwise_scores)
    assert good_probs == pytest.approx(weights @ labellings / weights.sum())
    assert agreement_probs[1:] == pytest.approx(
        (weights @ matches_previous / weights.sum())[1:]
    )


@pytest.mark.parametrize(
    "score, model",
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_edge_case_rows_are_scored_and_empty_text_scores_zero(
    spark, request, score, model
):
    model, rows = request.getfixturevalue(model), [
        *edge_case_rows(),
        (1, "a.\n" * 100_000),
    ]
    scored = score(make_df(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (9001, 9002, 9003)} == {0.0}
    assert [
        row.score for row in score(make_df(spark, [(1, None)]), model).collect()
    ] == [0.0]
    assert score(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize("examples", [[], [("", 1)], [("Only one label.", 0)] * 3])
def test_models_fit_empty_or_single_class_samples(spark, examples):
    documents = make_df(spark, [(1, "Some text.")])
    sample = make_sample(examples)
    assert score_toxicity(documents, ToxicityModel.fit(sample)).first().predicted == 0
    assert 0 <= score_quality(documents, QualityModel.fit(sample)).first().score <= 1


def test_sample_respects_size_limits_and_skips_null_labels(spark):
    documents = make_df(
        spark,
        [(doc_id, f"text {doc_id:05}") for doc_id in range(100)] + edge_case_rows(),
    )
    label_rows = [
        (doc_id, doc_id % 2 if doc_id < 90 else None) for doc_id in range(100)
    ]
    labels = make_df(
        spark, [*label_rows, *label_rows, (None, 1)], "doc_id long, toxic int"
    )
    sample = Sample.draw(documents, labels, "toxic")
    texts = sample.texts.to_pylist()
    assert sorted(texts) == [f"text {doc_id:05}" for doc_id in range(90)]
    assert sample.labels.tolist() == [int(text[-1]) % 2 for text in texts]
    assert (
        Sample.draw(documents, labels, "toxic", max_rows=30).texts.to_pylist()
        == texts[:30]
    )
    assert (
        Sample.draw(documents, labels, "toxic", max_bytes=205).texts.to_pylist()
        == texts[:20]
    )
    assert len(Sample.draw(documents, labels.limit(0), "toxic").texts) == 0
