"""Text encoding with a ``tokenizers`` vocabulary, caching the token ids of frequent words."""

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playtally.llm.arrays import lengths_to_offsets, concat_ranges
from playtally.llm.tasks import to_binary_column

ENCODE_BYTES = 2**21
WORD_CACHE_SIZE = 340_000

_END_OF_LATIN = 0x250
_PROBE_TEXT = "It's 3.5, or  so.\n\n Éá ΟΔΟΣ, don't... a,b\t c  d 'll e.g. x\r\n y \n"

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \n"))
_IS_STOP = np.isin(_BYTES, list(b".,"))
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_IS_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_IS_VISIBLE_LEAD_BYTE = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder for a vocabulary, so that tasks share its word cache."""
    return Encoder(definition)


class Encoder:
    """A caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers never merge across word boundaries. For those, texts are split into words and
    only cache misses are passed to the tokenizer, which is several times faster. If a probe text
    shows that the tokenizer lacks this property, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._model = self._tokenizer.model
        self._spelling = _spelling(self._tokenizer)
        self._plain_word = re.compile(
            f" ?[a{''.join(map(chr, self._spelling)).strip()}]+"
        )
        self._known: dict[bytes, bytes] = {}
        self._misses = 0
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self.cuts_words = True
        piecewise_ids = self.encode(pa.array([probe]), 0)[0][:-1].tolist()
        if piecewise_ids != self._tokenizer.encode(probe, add_special_tokens=False).ids:
            self.cuts_words, self._known = False, {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in text_bytes])
        is_boundary = (
            _flag_word_ends(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = to_binary_column(data, piece_offsets).dictionary_encode()
        encodings = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = (
            np.fromiter(map(len, encodings), np.int64, len(encodings))
            // self.id_type.itemsize
        )
        piece_indices = pieces.indices.to_numpy()
        lengths = token_counts[piece_indices]
        distinct_piece_tokens = np.frombuffer(b"".join(encodings), self.id_type)
        ids = distinct_piece_tokens[
            concat_ranges(lengths_to_offsets(token_counts)[piece_indices], lengths)
        ]

        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, pieces))
        miss_indices = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        for index in miss_indices:
            encodings[index] = self._ask(pieces[index])
        # Frequent words tend to appear early, so cache the first ones seen and reset only when
        # a high miss count suggests that the word distribution has drifted.
        self._misses += len(miss_indices)
        if self._misses > 32 * WORD_CACHE_SIZE:
            self._known, self._misses = {}, 0
        for index in miss_indices[: WORD_CACHE_SIZE - len(self._known)]:
            if len(pieces[index]) <= 40:
                self._known[pieces[index]] = encodings[index]
        return encodings

    def _ask(self, piece: bytes) -> bytes:
        """Encode one piece. Plain words are mapped to the model's alphabet and go directly to it."""
        text = piece.decode()
        if self.cuts_words and self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array(self.id_type.char, ids).tobytes()


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from characters to their normalized, pre-tokenized form.

    Covers the leading space and each Latin letter that does not cause a word to be split.
    """

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return [text]
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    translation_table = {ord(" "): "".join(pre_tokenize(" a"))[:-1]}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
        if len(words := pre_tokenize(f"a{letter}a")) == 1:
            translation_table[ord(letter)] = words[0][1:-1]
    return translation_table


def _flag_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word ends.

    A word ends at a space or newline after a visible character, or at a period or comma after an
    ASCII letter.
    """
    is_word_end = np.zeros(len(data) + 1, bool)
    delimiter_offsets = 2 + np.flatnonzero((_IS_SPACE | _IS_STOP).take(data[2:]))
    previous_bytes = data[delimiter_offsets - 1]
    follows_visible = (
        _IS_VISIBLE[previous_bytes] | _IS_VISIBLE_LEAD_BYTE[data[delimiter_offsets - 2]]
    )
    is_word_end[delimiter_offsets] = _IS_LETTER[previous_bytes] | (
        follows_visible & _IS_SPACE[data[delimiter_offsets]]
    )
    return is_word_end
