"""Quality rules for filtering repetitive text.

A single suffix array is built per batch of documents. Each document uses its own symbol range, so
repeats never cross document boundaries. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import Columns, map_text, split_lines, split_words
from orderlake.llm.documents import doc_id
from orderlake.llm.ragged import RaggedArray
from orderlake.llm.suffix_array import find_maximal_repeats

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, covered_fraction double, longest_repeat bigint,
    repeated_spans array<struct<start bigint, words bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the filter. Lengths are in words."""

    min_words: int = 20
    min_repeat: int = 8
    max_repeat_words_percent: int = 30
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return repetition metrics and the ``base_failed`` and ``kept`` flags for each input row.

    Words are split on ASCII whitespace and compared exactly. ``repeated_spans`` is the union of all
    sequences of ``min_repeat`` or more words that occur at least twice, including first occurrences.
    It covers ``n_repeat_words`` of the ``n_words`` words, and ``covered_fraction`` of their
    ``word_chars`` characters. ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line.

    ``base_failed`` flags documents with too few words or too many repeated words. ``kept`` also
    requires ``covered_fraction`` and ``longest_repeat`` to be within their limits. Null or empty
    text scores 0 on every metric and fails. Text is never truncated, and ids are left unchanged.
    """
    metrics = map_text(
        lambda texts: _compute_metrics(texts, rules.min_repeat), _METRICS_SCHEMA
    )
    metrics_df = docs.select(doc_id(), metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words")
        > rules.max_repeat_words_percent * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words, vocabulary = split_words(texts)
    vocab_bytes = RaggedArray.of_bytes(vocabulary)
    symbols_per_word = vocab_bytes.holding(_IS_SYMBOL[vocab_bytes.values]).reduce(
        np.add
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    char_offsets = np.concatenate([[0], np.cumsum(word_lengths, dtype=np.int64)])
    chars_per_doc = np.diff(char_offsets[words.offsets])

    starts, ends = _find_repeats(words, len(vocabulary), min_repeat)
    repeats = RaggedArray(ends - starts, np.searchsorted(starts, words.offsets))
    starts, ends = _merge_spans(starts, ends, repeats.owners)
    spans = RaggedArray(ends - starts, np.searchsorted(starts, words.offsets))
    covered_chars = spans.holding(char_offsets[ends] - char_offsets[starts]).reduce(
        np.add
    )
    span_structs = pa.StructArray.from_arrays(
        [starts - words.offsets[spans.owners], spans.values], ["start", "words"]
    )
    return {
        "n_words": words.lengths,
        "word_chars": chars_per_doc,
        "n_symbols": words.holding(symbols_per_word[words.values]).reduce(np.add),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": spans.reduce(np.add),
        "covered_fraction": covered_chars / np.maximum(chars_per_doc, 1),
        "longest_repeat": repeats.reduce(np.maximum),
        "repeated_spans": pa.ListArray.from_arrays(spans.offsets, span_structs),
    }


def _find_repeats(
    words: RaggedArray, vocab_size: int, min_repeat: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeats within each document, as start and end offsets into the flattened words."""
    terminated = RaggedArray.of_lengths(
        np.insert(words.values, words.offsets[1:], vocab_size), words.lengths + 1
    )
    doc_indices = terminated.owners
    starts, ends = find_maximal_repeats(
        doc_indices * (vocab_size + 1) + terminated.values, min_repeat
    )
    return starts - doc_indices[starts], ends - doc_indices[starts]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document. Spans must be in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, distinct_lines = split_lines(texts)
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )
    keys = np.sort(
        (lines.owners * len(distinct_lines) + lines.values)[is_non_blank[lines.values]]
    )
    return np.bincount(
        keys[1:][np.diff(keys) == 0] // len(distinct_lines), minlength=len(texts)
    )
