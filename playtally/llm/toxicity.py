"""Toxicity classification by multiple-instance learning: train on documents, score sentences.

A standalone sentence is toxic with odds ``exp(bias + sum of its term weights)``, and a document is
toxic if any of its sentences is (a noisy-OR). Fitting this to document labels attributes each label
to the sentences that explain it, so the model can also locate the toxic spans.

A term is a word or a word prefix, which covers its inflections. There is no built-in word list.
The baseline odds ``exp(bias)`` are divided among a document's sentences, so length alone cannot
make a text toxic. Term contributions are not divided, so clean text cannot dilute a toxic sentence.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.llm import tasks
from playtally.llm.arrays import hash64, offsets_to_segment_ids
from playtally.llm.training import Sample, minimize_adam, sigmoid
from playtally.llm.words import Words

THRESHOLD = 0.5

_PREFIX_LENGTHS = [None, 3, 4, 5, 6, 7]
_BUCKETS = 2**22
_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
# Assumed fraction of incorrect labels. Stops one bad label from marking benign words as toxic.
_LABEL_NOISE = 0.01
# A term's association with toxic labels is a G statistic over its counts, capped per document.
# Terms are selected from the lower threshold, and treated as significant above the upper one.
_MAX_TERM_COUNT = 3
_LEAST_SURPRISE, _SURE_SURPRISE = 8.0, 30.0
# Regularisation pushes weak terms to 0 and significant ones up. Otherwise a few toxic terms would
# explain all the training documents and the rest would be missed. Shrinkage keeps weights finite.
_UPWARD_PULL, _SHRINKAGE = 0.1, 0.05

_SPANS_SCHEMA = "array<struct<start: long, end: long, score: double>>"
_PREDICTION_SCHEMA = f"struct<score: double, offending: {_SPANS_SCHEMA}>"


class _Sentences:
    """Sentence boundaries and hashed terms for a batch of texts."""

    def __init__(self, texts: list[str]):
        words = Words.normalised(texts)
        delimiters = np.flatnonzero(
            np.isin(words.characters, _SENTENCE_ENDS, kind="sort")
        )
        is_first_word = (
            np.diff(np.searchsorted(delimiters, words.starts), prepend=-1) > 0
        )
        word_bounds = np.append(np.flatnonzero(is_first_word), len(is_first_word))
        self.bounds = np.searchsorted(word_bounds, words.bounds)
        self.text = offsets_to_segment_ids(self.bounds)
        self.starts = words.starts[word_bounds[:-1]] - words.text_starts[self.text]
        self.ends = words.ends[word_bounds[1:] - 1] - words.text_starts[self.text]
        self.share = 1 / np.diff(self.bounds)[self.text]

        sentence_ids = np.cumsum(is_first_word) - 1
        lengths = words.lengths
        terms, term_sentence_ids = [], []
        for prefix_len, hashes in zip(
            _PREFIX_LENGTHS, words.prefix_hashes(_PREFIX_LENGTHS)
        ):
            word_indices = np.flatnonzero(lengths > (prefix_len or 0))
            terms.append(hash64(hashes[word_indices], prefix_len or 0))
            term_sentence_ids.append(sentence_ids[word_indices])
        self.terms = np.concatenate(terms).view(np.int64)
        self.buckets = self.terms & _BUCKETS - 1
        self.term_sentence = np.concatenate(term_sentence_ids)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for hashed ``terms``; ``bias`` is the log-odds for a text containing none of them."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float = -30.0

    @classmethod
    def fit(
        cls, sample: Sample, max_terms: int = 4000, steps: int = 200
    ) -> "ToxicityModel":
        """Fit the noisy-OR model on the ``max_terms`` terms most associated with toxic labels.

        The sample is deduplicated first, or every rare word in a heavily duplicated toxic text
        would look toxic. Unless both classes are present, no terms are selected and nothing is
        predicted toxic.
        """
        sample = sample.without_copies()
        buckets, g_stats = _select_toxic_buckets(sample, max_terms)
        if not len(buckets):
            return cls(buckets, np.zeros(0))
        terms, gradient_fn = _build_objective(sample, buckets, g_stats)
        initial_params = np.r_[-4.0, np.full(len(terms), 0.1)]
        lower_bounds = np.r_[-np.inf, np.zeros(len(terms))]
        bias, *weights = minimize_adam(
            gradient_fn, initial_params, steps, 0.2, lower_bounds
        )
        nonzero = np.flatnonzero(weights)
        return cls(terms[nonzero], np.array(weights)[nonzero], float(bias))

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` and ``offending`` sentence spans in code points.

        Texts below the threshold have no spans. Otherwise, the spans are the sentences scoring at
        least half the maximum sentence score. A null text or one with no words scores 0.
        """
        return tasks.make_text_udf(self._judge, _PREDICTION_SCHEMA)(text)

    def _judge(self, texts: list[str]) -> pa.Array:
        sentences = _Sentences(texts)
        matches = np.flatnonzero(_build_bucket_mask(self.terms)[sentences.buckets])
        matches = matches[np.isin(sentences.terms[matches], self.terms)]
        weights = self.weights[np.searchsorted(self.terms, sentences.terms[matches])]
        evidence = np.bincount(
            sentences.term_sentence[matches], weights, len(sentences.text)
        )
        logits = (
            self.bias
            + evidence
            + np.log(_retained_odds_fraction(evidence, sentences.share))
        )
        scores = 1 - np.exp(
            -np.bincount(sentences.text, np.logaddexp(0, logits), len(texts))
        )

        probs = sigmoid(logits)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, sentences.text, probs)
        flagged = (scores >= THRESHOLD)[sentences.text] & (
            probs >= max_probs[sentences.text] / 2
        )
        spans = pa.StructArray.from_arrays(
            [sentences.starts[flagged], sentences.ends[flagged], probs[flagged]],
            ["start", "end", "score"],
        )
        span_offsets = np.searchsorted(np.flatnonzero(flagged), sentences.bounds)
        offending = pa.ListArray.from_arrays(span_offsets, spans)
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` label and ``offending`` sentences for each row.

    The full text is the only feature and is never truncated. Rows are scored independently, even
    with null or duplicate ids. Null or empty text scores 0, and the threshold is inclusive. Other
    columns are ignored, and empty input produces empty output.
    """
    scored_df = documents.select("doc_id", model.judge("text").alias("judged"))
    predicted = (col("judged.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", "judged.score", predicted, "judged.offending")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    return documents.filter(model.judge("text")["score"] < THRESHOLD)


def _retained_odds_fraction(
    evidence: np.ndarray, baseline_share: np.ndarray
) -> np.ndarray:
    """Return the fraction of a sentence's odds left after scaling the baseline odds by its share."""
    return baseline_share * np.exp(-evidence) - np.expm1(-evidence)


def _build_bucket_mask(terms: np.ndarray) -> np.ndarray:
    """Build a mask of the terms' hash buckets, to exclude nearly all other terms in one lookup."""
    mask = np.zeros(_BUCKETS, bool)
    mask[terms & _BUCKETS - 1] = True
    return mask


def _select_toxic_buckets(
    sample: Sample, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term buckets overrepresented in toxic documents, with their G statistics."""
    term_counts = np.zeros((2, _BUCKETS), np.int32)
    toxic_doc_freq = np.zeros(_BUCKETS, np.int32)
    for texts, labels in sample.slices():
        sentences = _Sentences(texts)
        pairs = sentences.buckets * len(texts) + sentences.text[sentences.term_sentence]
        pairs, counts = np.unique(pairs, return_counts=True)
        bucket, text_ids = np.divmod(pairs, len(texts))
        label = labels.astype(np.int32)[text_ids]
        counts = counts.astype(np.int32)
        np.add.at(
            term_counts.ravel(),
            bucket + label * _BUCKETS,
            np.minimum(counts, _MAX_TERM_COUNT),
        )
        np.add.at(toxic_doc_freq, bucket, label)
    totals = term_counts.sum(axis=1, keepdims=True)
    buckets = np.flatnonzero(toxic_doc_freq >= 2)
    if not totals.all():
        return buckets[:0], np.zeros(0)
    observed = term_counts[:, buckets]
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_stats = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = observed / totals
    g_stats[toxic_rate < 2 * clean_rate] = 0
    top_indices = np.argsort(-g_stats, kind="stable")[:max_buckets]
    top_indices = np.sort(top_indices[g_stats[top_indices] >= _LEAST_SURPRISE])
    return buckets[top_indices], g_stats[top_indices]


def _build_objective(
    sample: Sample, buckets: np.ndarray, g_stats: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the buckets' terms and the regularised log-loss gradient w.r.t. bias and weights."""
    bucket_mask = _build_bucket_mask(buckets)
    text_ids, baseline_share, sentence_ids, term_ids = [], [], [], []
    text_offset = sentence_offset = 0
    for texts, _ in sample.slices():
        sentences = _Sentences(texts)
        matches = np.flatnonzero(bucket_mask[sentences.buckets])
        text_ids.append(text_offset + sentences.text)
        baseline_share.append(sentences.share)
        sentence_ids.append(sentence_offset + sentences.term_sentence[matches])
        term_ids.append(sentences.terms[matches])
        text_offset += len(texts)
        sentence_offset += len(sentences.text)
    text_ids, baseline_share, sentence_ids = map(
        np.concatenate, (text_ids, baseline_share, sentence_ids)
    )
    terms, term_ids = np.unique(np.concatenate(term_ids), return_inverse=True)
    uncertainty = (
        1 - g_stats[np.searchsorted(buckets, terms & _BUCKETS - 1)] / _SURE_SURPRISE
    )
    l1_penalty = np.maximum(uncertainty, -_UPWARD_PULL)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        evidence = np.bincount(sentence_ids, params[1:][term_ids], len(text_ids))
        odds_fraction = _retained_odds_fraction(evidence, baseline_share)
        odds = odds_fraction * np.exp(np.minimum(params[0] + evidence, 50))
        p_clean = np.exp(-np.bincount(text_ids, np.log1p(odds), len(sample.labels)))
        p_toxic = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * (1 - p_clean)
        text_grad = (
            (p_toxic - sample.labels)
            / (p_toxic * (1 - p_toxic))
            * (1 - 2 * _LABEL_NOISE)
            * p_clean
        )
        logit_grad = text_grad[text_ids] * odds / (1 + odds)
        weight_grad = np.bincount(
            term_ids, (logit_grad / odds_fraction)[sentence_ids], len(terms)
        )
        return np.r_[
            logit_grad.sum(), weight_grad + l1_penalty + _SHRINKAGE * params[1:]
        ]

    return terms, compute_gradient
