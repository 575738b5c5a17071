"""Vectorised word tokenisation and hashing for batches of texts."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from playtally.llm.arrays import (
    lengths_to_offsets,
    hash64,
    concat_ranges,
    find_true_runs,
)

ASCII_SPACE = " \t\n\v\f\r"

_CODE_POINTS = 0x110000
# All cased letters, digits and combining marks used in ordinary text are below this code point.
_FIRST_TWO_PLANES = 0x20000
# Kana and CJK ideograph blocks, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = [
    (0x3041, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x323B0),
]


@dataclass(frozen=True)
class Words:
    """Word tokens for a batch of concatenated texts, each terminated by a newline.

    Positions are code point offsets into ``characters``. Text ``t`` starts at ``text_starts[t]``
    and contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    characters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray

    @classmethod
    def verbatim(cls, texts: list[str]) -> "Words":
        """Tokenise on ASCII whitespace without normalisation."""
        characters, text_starts = _concatenate(texts)
        in_word = (characters != 32) & ((characters < 9) | (characters > 13))
        return cls(
            characters, text_starts, *find_true_runs(in_word), characters[in_word]
        )

    @classmethod
    def normalised(cls, texts: list[str]) -> "Words":
        """Tokenise into lowercase alphanumeric runs, splitting unspaced scripts by character."""
        characters, text_starts = _concatenate(texts)
        folded = _build_case_fold_table().take(characters)
        in_word = folded > 0
        starts, ends = find_true_runs(in_word)
        if characters.max(initial=0) >= _UNSPACED_SCRIPT_RANGES[0][0]:
            unspaced = np.any(
                [
                    (folded >= low) & (folded < high)
                    for low, high in _UNSPACED_SCRIPT_RANGES
                ],
                axis=0,
            )
            splits = 1 + np.flatnonzero(
                in_word[:-1] & in_word[1:] & (unspaced[:-1] | unspaced[1:])
            )
            starts = np.sort(np.r_[starts, splits])
            ends = np.sort(np.r_[ends, splits])
        return cls(characters, text_starts, starts, ends, folded[in_word])

    @property
    def bounds(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits."""
        return self.prefix_hashes([None])[0]

    def prefix_hashes(self, prefix_lengths: list[int | None]) -> list[np.ndarray]:
        """Hash each word's prefix at each given length; ``None`` hashes the whole word."""
        lengths = self.lengths
        positions = concat_ranges(0, lengths)
        char_hashes = hash64(np.arange(lengths.max(initial=0)), seed=1)[
            positions
        ] | np.uint64(1)
        char_hashes *= _build_char_hash_table().take(self.letters)
        sums = np.zeros(len(char_hashes) + 1, np.uint64)
        np.cumsum(char_hashes, out=sums[1:])
        offsets = lengths_to_offsets(lengths)[:-1]
        return [
            sums[offsets + (lengths if n is None else np.minimum(lengths, n))]
            - sums[offsets]
            for n in prefix_lengths
        ]


def _concatenate(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


@cache
def _build_char_hash_table() -> np.ndarray:
    return hash64(np.arange(_CODE_POINTS))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping word characters to lowercase and all other code points to 0."""
    table = np.zeros(_CODE_POINTS, np.uint32)
    low, high = _UNSPACED_SCRIPT_RANGES[-1]
    table[low:high] = np.arange(low, high)
    table[:_FIRST_TWO_PLANES] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_FIRST_TWO_PLANES))
    ]
    return table
