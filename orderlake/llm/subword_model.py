"""A classifier over averaged, hashed subword embeddings (Joulin et al., 2017).

Subwords are byte n-grams (n = 2 to 5) of a lowercased word and its surrounding separators. ASCII
digits, punctuation and whitespace are all treated as separators.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.batches import split_words
from orderlake.llm.ragged import RaggedArray, slice_by_size

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR_BYTE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else _SEPARATOR_BYTE
        for byte in range(256)
    ],
    np.uint8,
)

_TRAINING_SLICE_BYTES = 1 << 17
_DIMENSIONS = 16
_BATCH_SIZE = 32
_STEPS_PER_LABEL = 150
_LEARNING_RATE = 0.5
# Training span lengths in subwords, from about one word to a long sentence.
_SPAN_LENGTHS = (16, 32, 64, 128, 256)
_CALIBRATION_SPANS = 1000
_CALIBRATION_SHARE = 10
_TEMPERATURES = np.geomspace(0.05, 20, 61)
# A text is out of distribution if its familiarity (the fraction of its subwords seen in training)
# is less than half the held-out familiarity at this quantile.
_FAMILIARITY_QUANTILE = 0.05


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier: embeddings, softmax weights and calibrated rejection thresholds."""

    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float
    min_familiarity: float

    @classmethod
    def train(
        cls, texts: pa.Array, labels: list[str], max_error: float, seed: int
    ) -> Self:
        """Train the model. Texts must be in random order and each contain at least one letter.

        A tenth of each label's texts is held out. Spans sampled from them calibrate the softmax
        temperature and the lowest score threshold that keeps the error rate within ``max_error``.
        """
        rng = np.random.default_rng(seed)
        classes, targets = np.unique(labels, return_inverse=True)
        is_holdout = np.zeros(len(targets), bool)
        for target in range(len(classes)):
            rows = np.flatnonzero(targets == target)
            is_holdout[rows[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]] = True
        chunks = slice_by_size(
            pc.binary_length(texts).to_numpy(), _TRAINING_SLICE_BYTES
        )
        subwords = RaggedArray.stack([_hash_subwords(texts[chunk]) for chunk in chunks])
        examples = _TrainingExamples(subwords, targets, rng)
        embeddings, weights = _train_sgd(
            examples, np.flatnonzero(~is_holdout), len(classes)
        )

        calibration_rows = np.flatnonzero(
            is_holdout if is_holdout.any() else ~is_holdout
        )
        samples = [
            examples.draw(calibration_rows, _CALIBRATION_SPANS, length)
            for length in _SPAN_LENGTHS
        ]
        logits = np.concatenate(
            [embeddings[ids].mean(axis=1) @ weights for ids, _ in samples]
        )
        y_true = np.concatenate([span_targets for _, span_targets in samples])
        temperature = min(
            _TEMPERATURES, key=lambda t: _cross_entropy(logits / t, y_true)
        )
        familiarity = embeddings.any(axis=1)[samples[-1][0]].mean(axis=1)
        # With fewer labels than dimensions, project the embeddings onto the span of the weights.
        basis, weights = np.linalg.qr(weights)
        return cls(
            labels=classes.tolist(),
            embeddings=np.ascontiguousarray((embeddings @ basis).T),
            weights=weights / temperature,
            min_score=_calibrate_threshold(
                _softmax(logits / temperature), y_true, max_error
            ),
            min_familiarity=float(np.quantile(familiarity, _FAMILIARITY_QUANTILE)) / 2,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label probabilities and the fraction of its subwords seen in training.

        Texts are scored in full. Subword embeddings are summed only once per distinct word.
        """
        words, vocabulary = split_words(texts)
        subwords = _hash_subwords(vocabulary)
        buckets = subwords.values.astype(np.intp)

        def sum_over_words(word_values: np.ndarray) -> np.ndarray:
            return words.holding(
                word_values.astype(np.float64).take(words.values)
            ).reduce(np.add)

        def sum_over_subwords(bucket_values: np.ndarray) -> np.ndarray:
            return sum_over_words(
                subwords.holding(bucket_values.take(buckets)).reduce(np.add)
            )

        counts = np.maximum(sum_over_words(subwords.lengths), 1)
        hidden = np.column_stack(
            [sum_over_subwords(dimension) / counts for dimension in self.embeddings]
        )
        return (
            _softmax(hidden @ self.weights),
            sum_over_subwords(self.embeddings[0] != 0) / counts,
        )


@dataclass(frozen=True)
class _TrainingExamples:
    subwords: RaggedArray
    targets: np.ndarray
    random: np.random.Generator

    def buckets_in(self, rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hash buckets that occur in the given rows."""
        row_buckets = list(self.subwords)
        seen = np.zeros(1 << _BUCKET_BITS, bool)
        for row in rows:
            seen[row_buckets[row]] = True
        return seen

    def draw(
        self, candidate_rows: np.ndarray, count: int, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample subword spans and their targets. Spans wrap around at the end of a text."""
        rows = self.random.choice(candidate_rows, count)
        start = self.subwords.offsets[rows, None]
        end = self.subwords.offsets[rows + 1, None]
        indices = start + (self.random.integers(end - start) + np.arange(length)) % (
            end - start
        )
        return self.subwords.values[indices], self.targets[rows]


def _train_sgd(
    examples: _TrainingExamples, rows: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    weights = examples.random.standard_normal((_DIMENSIONS, n_labels), np.float32)
    # Subwords not seen in training keep a zero embedding, so they favour no label.
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    embeddings[examples.buckets_in(rows)] = 1e-6
    steps = _STEPS_PER_LABEL * max(n_labels, 8)
    for step in range(steps):
        ids, targets = examples.draw(
            rows, _BATCH_SIZE, _SPAN_LENGTHS[step % len(_SPAN_LENGTHS)]
        )
        unique_ids, columns = np.unique(ids, return_inverse=True)
        flat_indices = (
            np.arange(_BATCH_SIZE)[:, None] * len(unique_ids)
            + columns.reshape(ids.shape)
        ).ravel()
        counts = np.bincount(
            flat_indices, minlength=_BATCH_SIZE * len(unique_ids)
        ).reshape(_BATCH_SIZE, -1)
        frequencies = counts.astype(np.float32) / ids.shape[1]

        hidden = frequencies @ embeddings[unique_ids]
        grad_logits = _softmax(hidden @ weights)
        grad_logits[np.arange(_BATCH_SIZE), targets] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        embeddings[unique_ids] -= (
            learning_rate * frequencies.T @ (grad_logits @ weights.T)
        )
        weights -= learning_rate / _BATCH_SIZE * hidden.T @ grad_logits
    return embeddings, weights


def _hash_subwords(texts: pa.Array) -> RaggedArray:
    """Return the hash bucket of every subword in each text, ordered by position."""
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    size = len(padded.values)
    data = np.append(
        _NORMALIZATION_TABLE.take(padded.values),
        np.full(_MAX_SUBWORD_LENGTH, _SEPARATOR_BYTE, np.uint8),
    )
    in_word = data != _SEPARATOR_BYTE

    buckets = np.empty((size, _MAX_SUBWORD_LENGTH - 1), np.uint32)
    valid = np.empty(buckets.shape, bool)
    hashes = data[:size] * _HASH_MULTIPLIER
    is_subword = in_word[:size] | in_word[1 : size + 1]
    for shift in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + data[shift : size + shift]
        ) * _HASH_MULTIPLIER
        buckets[:, shift - 1], valid[:, shift - 1] = (
            hashes >> (32 - _BUCKET_BITS),
            is_subword,
        )
        is_subword = is_subword & in_word[shift : size + shift]
    valid_indices = np.flatnonzero(valid)
    offsets = np.searchsorted(valid_indices, padded.offsets * buckets.shape[1])
    return RaggedArray(buckets.take(valid_indices), offsets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _cross_entropy(logits: np.ndarray, y_true: np.ndarray) -> float:
    return -np.log(_softmax(logits)[np.arange(len(y_true)), y_true] + 1e-12).mean()


def _calibrate_threshold(
    probabilities: np.ndarray, y_true: np.ndarray, max_error: float
) -> float:
    """Return the lowest threshold (at least 0.5) whose accepted predictions meet ``max_error``."""
    scores = probabilities.max(axis=1)
    descending_order = np.argsort(-scores)
    cumulative_errors = np.cumsum(
        probabilities.argmax(axis=1)[descending_order] != y_true[descending_order]
    )
    valid_cutoffs = np.flatnonzero(
        cumulative_errors <= max_error * np.arange(1, len(cumulative_errors) + 1)
    )
    n_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
    return max(0.5, float(np.append(scores[descending_order], 0)[n_accepted]))
