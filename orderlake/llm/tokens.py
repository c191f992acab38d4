"""Tokenize text with a ``tokenizers`` file, caching each distinct word's token ids per worker.

Words repeat so often that this is about five times faster than encoding whole texts. The ids are
identical, because texts are split only at boundaries that no token can span.
"""

import os
import unicodedata
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlake.llm.ragged import RaggedArray

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 1_500_000

_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256
# A rare single-token word, used as a delimiter when encoding many words in one call.
_SEPARATOR = " ^"
_CLOSING_PUNCTUATION = b'.,;:!?)"#$%&*'
_PROBE = (
    'It\'s a probe,  of 12 Words.\n\nÉtat: naïve;\tspaced \n out... (x) "y"? 語 end! '
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to ship to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )


class Encoder:
    """A tokenizer with a size-bounded cache.

    Falls back to encoding whole texts if a probe shows that token ids depend on neighbouring words.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._separator_ids = self._one_by_one([_SEPARATOR]).values[:, None]
        self._by_word = True
        self._forget()
        probe_ids = self.encode(pa.array([_PROBE])).values[:-1]
        self._by_word = np.array_equal(probe_ids, self._one_by_one([_PROBE]).values)
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids followed by the end id. No other special tokens are added."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        if self._by_word:
            is_boundary[_find_token_boundaries(text_bytes.values)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            RaggedArray(text_bytes.values, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )

        doc_offsets = np.searchsorted(boundaries, text_bytes.offsets)
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_ids = self._ids.take(np.insert(cache_indices, doc_offsets[1:], 0))
        return RaggedArray(
            token_ids.values,
            token_ids.offsets[doc_offsets + np.arange(len(doc_offsets))],
        )

    def _forget(self) -> None:
        """Reset the cache. Entry 0 is reserved for the end id and never matches a word."""
        self._words = pa.array([""])
        self._ids = RaggedArray.of_lengths(np.array([self._end_id], ID_TYPE), [1])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.values.nbytes > _CACHE_BYTES:
            self._forget()
        # Build the hash table over the slice's few words rather than the much larger cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.zeros(len(words), np.int64)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices == 0)
        is_space_prefixed = pc.match_substring_regex(
            words.take(misses), r"^ [^\pZ\pC]+$"
        )
        can_concat = is_space_prefixed.to_numpy(zero_copy_only=False) & self._by_word
        chunks = [self._ids]
        for mask, encode in (
            (can_concat, self._together),
            (~can_concat, self._one_by_one),
        ):
            new_words = words.take(misses[mask])
            cache_indices[misses[mask]] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            chunks += map(
                encode,
                batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
            )
        self._ids = RaggedArray.stack(chunks)
        return cache_indices

    def _together(self, words: tuple[str, ...]) -> RaggedArray:
        """Encode words as one delimited string, which cuts encoding time by a third.

        Falls back to encoding each word separately if any word contains the separator.
        """
        token_ids = self._one_by_one([_SEPARATOR.join(words) + _SEPARATOR]).values
        ends = np.flatnonzero((token_ids == self._separator_ids).any(axis=0))
        if len(ends) != len(words):
            return self._one_by_one(words)
        return RaggedArray.of_lengths(
            np.delete(token_ids, ends), np.diff(ends, prepend=-1) - 1
        )

    def _one_by_one(self, words: tuple[str, ...] | list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(words), add_special_tokens=False
        )
        token_ids = [encoding.ids for encoding in encodings]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*token_ids), ID_TYPE), [len(row) for row in token_ids]
        )


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a getter that lets all tasks on a worker share one encoder and its cache.

    The encoder is created lazily and stored in the worker's copy of a broadcast variable. Only
    built-in types are broadcast because, unlike a task, a broadcast does not ship this package's code.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Vocabulary(*worker_state["vocabulary"]))
        return worker_state["encoder"]

    return get_encoder


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where a space follows a visible character or punctuation follows a letter."""
    candidates = np.flatnonzero(_MAY_START.take(data[3:])) + 3
    last, second_last, third_last = (data[candidates - lag] for lag in (1, 2, 3))
    two_byte_code_point = (second_last & 0x1F).astype(np.uint16) << 6 | last & 0x3F
    code_point = np.where(
        last < 0x80, last, np.where(second_last >= 0xC0, two_byte_code_point, 0)
    )
    # All three-byte UTF-8 whitespace characters have a lead byte of E1, E2 or E3.
    is_visible = (
        _IS_VISIBLE.take(code_point) | (third_last == 0xE0) | (third_last >= 0xE4)
    )
    return candidates[
        _IS_LETTER.take(code_point) | (is_visible & (data[candidates] == ord(" ")))
    ]


_SHORT_CHARACTERS = [chr(code_point) for code_point in range(0x800)]
_IS_VISIBLE = np.array(
    [char.isprintable() and not char.isspace() for char in _SHORT_CHARACTERS]
)
# A letter only qualifies if it still ends in a letter after tokenizer normalization.
_IS_LETTER = np.array(
    [
        (char + unicodedata.normalize("NFKC", char.lower())).isalpha()
        for char in _SHORT_CHARACTERS
    ]
)
_MAY_START = np.isin(np.arange(256), list(b" " + _CLOSING_PUNCTUATION))
