"""Variable-length rows stored in one flat array, for vectorized processing of document batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> Self:
        """Split flat values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build one row of UTF-8 bytes per text. Texts must be non-null."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return cls(
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
        )

    @classmethod
    def stack(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of all arrays, in order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        value_indices = self.ranges(starts, self.offsets[indices + 1] - starts)
        return value_indices.holding(self.values[value_indices.values])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each at most ``limit`` in size excluding its last item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_indices = np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*split_indices, len(sizes)])]
