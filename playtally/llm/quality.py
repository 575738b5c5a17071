"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Its unary score comes from its own shape features and those of its
two neighbours, and a pairwise coupling rewards adjacent lines for having the same label.
Forward-backward computes each line's marginal probability of being good, and the document score is
the length-weighted mean of these marginals.

Only documents are labelled, so the CRF is trained through that mean. The features describe line
shape rather than vocabulary, so they transfer across languages.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.llm import tasks
from playtally.llm.arrays import lengths_to_offsets, hash64, offsets_to_segment_ids
from playtally.llm.training import Sample, minimize_adam, sigmoid
from playtally.llm.words import Words

THRESHOLD = 0.3

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(7)
_LABEL_NOISE = 0.02
_SHRINKAGE = 0.5
_EPSILON = 1e-4

_PREDICTION_SCHEMA = (
    "struct<score: double, lines: array<struct<start: long, end: long, good: double>>>"
)


class _Lines:
    """Non-blank lines of a batch of texts, with ``shape`` features and a length-based weight."""

    def __init__(self, texts: list[str]):
        words = Words.verbatim(texts)
        newlines = np.flatnonzero(words.characters == ord("\n"))
        is_line_start = np.diff(np.searchsorted(newlines, words.starts), prepend=-1) > 0
        word_offsets = np.append(np.flatnonzero(is_line_start), len(is_line_start))
        self.bounds = np.searchsorted(word_offsets, words.bounds)
        self.text = offsets_to_segment_ids(self.bounds)
        starts = words.starts[word_offsets[:-1]]
        ends = words.ends[word_offsets[1:] - 1]
        self.starts, self.ends = np.array([starts, ends]) - words.text_starts[self.text]
        self.share = (ends - starts) / np.bincount(self.text, ends - starts)[self.text]
        self.shape = _extract_line_features(words, word_offsets, self.text)


@dataclass(frozen=True)
class QualityModel:
    """A CRF with feature ``weights`` for the previous, current and next line, and a coupling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(cls, sample: Sample, steps: int = 120) -> "QualityModel":
        """Fit the CRF so that document scores predict the sample's labels.

        If the sample has no lines, the returned model assigns every line a probability of 0.5.
        """
        batches = [_Lines([]), *(_Lines(texts) for texts, _ in sample.slices())]
        raw_features = np.concatenate([lines.shape for lines in batches])
        line_weights = np.concatenate([lines.share for lines in batches])
        text_ids = offsets_to_segment_ids(
            lengths_to_offsets(
                np.concatenate([np.diff(lines.bounds) for lines in batches])
            )
        )
        num_features = raw_features.shape[1]
        if not len(text_ids):
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                np.zeros((num_features + 1, 3)),
                0.0,
            )
        centre = raw_features.mean(axis=0)
        scale = raw_features.std(axis=0) + 0.02
        features = np.c_[(raw_features - centre) / scale, np.ones(len(raw_features))]
        has_previous = np.diff(text_ids, prepend=-1) == 0

        def gradient(parameters: np.ndarray) -> np.ndarray:
            coupling = parameters[0] * has_previous
            weights = parameters[1:].reshape(-1, 3)
            unary_scores = _compute_unary_scores(features @ weights, has_previous)
            p_good, p_agree = compute_marginals(unary_scores, coupling)
            quality = np.bincount(text_ids, line_weights * p_good, len(sample.labels))
            p_positive = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * quality
            marginal_grad = (
                (p_positive - sample.labels) / (p_positive * (1 - p_positive))
            )[text_ids] * line_weights
            # The marginals have a symmetric Jacobian, so a second, perturbed pass backpropagates
            # the loss to the unary scores and the coupling (Domke, 2010).
            perturbed = compute_marginals(
                unary_scores + _EPSILON * marginal_grad, coupling
            )
            unary_grad = (perturbed[0] - p_good) / _EPSILON
            coupling_grad = (perturbed[1] - p_agree) / _EPSILON
            context_grad = np.c_[
                np.roll(unary_grad * has_previous, -1),
                unary_grad,
                np.roll(unary_grad, 1) * has_previous,
            ]
            loss_grad = np.r_[
                coupling_grad @ has_previous, (features.T @ context_grad).ravel()
            ]
            return loss_grad + _SHRINKAGE * parameters

        fitted_parameters = minimize_adam(
            gradient, np.r_[1.0, np.zeros(3 * (num_features + 1))], steps, 0.1
        )
        return cls(
            centre,
            scale,
            fitted_parameters[1:].reshape(-1, 3),
            float(fitted_parameters[0]),
        )

    def judge(self, text: Column | str) -> Column:
        """Return a text's ``score`` and ``lines``, each with its span and ``good`` probability.

        Blank lines are skipped. Null or blank text scores 0.
        """
        return tasks.make_text_udf(self._judge, _PREDICTION_SCHEMA)(text)

    def _judge(self, texts: list[str]) -> pa.Array:
        lines = _Lines(texts)
        features = np.c_[
            (lines.shape - self.centre) / self.scale, np.ones(len(lines.text))
        ]
        has_previous = np.diff(lines.text, prepend=-1) == 0
        p_good, _ = compute_marginals(
            _compute_unary_scores(features @ self.weights, has_previous),
            self.coupling * has_previous,
        )
        quality = np.bincount(lines.text, lines.share * p_good, len(texts)).astype(
            np.float64
        )
        spans = pa.StructArray.from_arrays(
            [lines.starts, lines.ends, p_good], ["start", "end", "good"]
        )
        # Round off floating-point noise, which depends on the other texts in the batch.
        columns = [quality.round(9), pa.ListArray.from_arrays(lines.bounds, spans)]
        return pa.StructArray.from_arrays(columns, ["score", "lines"])


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, the ``predicted`` label and the scored ``lines`` for each row.

    The model's only input is the full, untruncated text. Rows are scored independently, including
    those with null or duplicate ids. Null or empty text scores 0, and a score at or above the
    threshold is labelled good. Other columns are ignored, and empty input produces empty output.
    """
    scored = documents.select("doc_id", model.judge("text").alias("judged"))
    predicted = (col("judged.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "judged.score", predicted, "judged.lines")


def compute_marginals(
    unary_scores: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each line's P(good) and P(same label as the previous line).

    A labelling's score is the sum of the ``unary_scores`` of its good lines, plus the ``coupling``
    of each line that agrees with the previous one. A coupling of 0 starts a new chain, so many
    chains can be processed in one batch.
    """
    unary_probs = sigmoid(unary_scores)
    pairwise_potentials = np.exp(coupling)
    forward = _forward_messages(unary_probs, pairwise_potentials)
    backward = _forward_messages(
        unary_probs[::-1], np.roll(pairwise_potentials, -1)[::-1]
    )[::-1]
    p_left = sigmoid(np.roll(forward + unary_scores, 1))
    p_right = sigmoid(unary_scores + backward)
    p_same = p_left * p_right + (1 - p_left) * (1 - p_right)
    return sigmoid(forward + unary_scores + backward), pairwise_potentials * p_same / (
        pairwise_potentials * p_same + 1 - p_same
    )


def _forward_messages(
    unary_probs: np.ndarray, pairwise_potentials: np.ndarray
) -> np.ndarray:
    """Return each line's forward message: the log-odds of good contributed by all earlier lines."""
    transitions = np.array(
        [
            [pairwise_potentials * (1 - unary_probs), unary_probs],
            [1 - unary_probs, pairwise_potentials * unary_probs],
        ]
    )
    alpha_bad, alpha_good = np.roll(_prefix_products(transitions)[0], 1, axis=1)
    return np.log(
        (alpha_bad + pairwise_potentials * alpha_good)
        / (pairwise_potentials * alpha_bad + alpha_good)
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products of 2 x 2 matrices along the last axis with a vectorized scan."""
    num_matrices = matrices.shape[-1]
    products = matrices.copy()
    if num_matrices > 1:
        pair_products = _prefix_products(
            _normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 1::2] = pair_products
        products[..., 2::2] = _normalized_matmul(
            pair_products[..., : (num_matrices - 1) // 2], matrices[..., 2::2]
        )
    return products


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _compute_unary_scores(
    context_scores: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Sum each line's own score and the contributions from its previous and next lines."""
    as_previous, as_current, as_next = context_scores.T
    return (
        as_current
        + np.roll(as_previous, 1) * has_previous
        + np.roll(as_next * has_previous, -1)
    )


def _extract_line_features(
    words: Words, word_offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Compute length, character class and repetition features for each line."""
    num_lines = len(text_ids)
    line_ids = offsets_to_segment_ids(word_offsets)
    word_lengths = words.lengths
    char_classes = _build_char_class_table().take(words.letters, mode="clip")
    char_offsets = lengths_to_offsets(word_lengths)[word_offsets]
    num_words = np.diff(word_offsets)
    num_chars = np.diff(char_offsets)
    class_counts = np.bincount(
        offsets_to_segment_ids(char_offsets) * 7 + char_classes, minlength=7 * num_lines
    ).reshape(num_lines, 7)

    def word_fraction(flags: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, flags, num_lines) / num_words

    word_hashes = words.hashes()
    line_hashes = np.add.reduceat(hash64(word_hashes), word_offsets[:-1])
    line_word_keys = word_hashes + hash64(line_ids)
    return np.column_stack(
        [
            np.log(num_words),
            np.exp(-num_words / 10),
            np.exp(-np.bincount(text_ids, num_words)[text_ids] / 20),
            np.log(num_chars / num_words),
            class_counts[:, _UPPER:] / num_chars[:, None],
            np.minimum(class_counts[:, _SYMBOL] / num_words, 1),
            char_classes[char_offsets[:-1]] == _UPPER,
            char_classes[char_offsets[1:] - 1] == _STOP,
            word_fraction(word_lengths <= 3),
            word_fraction(
                np.r_[False, line_word_keys[1:] == line_word_keys[:-1]][: len(line_ids)]
            ),
            word_fraction(_flag_duplicates(line_word_keys)),
            _flag_duplicates(line_hashes + hash64(text_ids)),
        ]
    )


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    group_starts = np.flatnonzero(
        np.r_[True, sorted_values[1:] != sorted_values[:-1]][: len(values)]
    )
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, group_starts)] = False
    return is_duplicate


@cache
def _build_char_class_table() -> np.ndarray:
    """Map BMP code points to character classes. Higher ones use the last entry, a symbol."""

    def classify(character: str) -> int:
        if character in ".!?。！？":
            return _STOP
        if character in ",;:'\"-()，、’“”":
            return _PAUSE
        if character.isupper():
            return _UPPER
        class_by_category = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE}
        return class_by_category.get(unicodedata.category(character)[0], _SYMBOL)

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )
