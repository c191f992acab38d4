"""Helpers for running NumPy code on a partition in size-bounded slices, for any text length."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.documents import sanitized_text
from orderlake.llm.ragged import RaggedArray, slice_by_size
from orderlake.session import with_settings

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 2_900_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_text(func: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF, one slice of rows at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def as_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, _SLICE_BYTES):
                columns = func(texts[row_slice])
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()
        _release_memory()

    return F.arrow_udf(as_structs, schema)(sanitized_text())


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at a few megabytes rather than just 10,000 rows."""
    return with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def iter_text_slices(
    batches: Batches, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in slices containing about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], slice_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def iter_sorted_groups(batches: Batches, *key_cols: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition that is sorted by integer keys.

    With many small groups, this is several times faster than ``applyInArrow``.
    """
    buffer: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
        is_start = np.append(
            bool(buffer) and any(keys[0] != last_key),
            (keys[1:] != keys[:-1]).any(axis=1),
        )
        start = 0
        for end in np.flatnonzero(is_start).tolist():
            yield (
                pa.concat_batches([*buffer, batch[start:end]])
                if buffer
                else batch[start:end]
            )
            buffer, start = [], end
        buffer.append(batch[start:])
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's word indices and the distinct words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return _dictionary_encode(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_lines(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on line feeds and return each text's line indices and the distinct lines."""
    return _dictionary_encode(pc.split_pattern(texts, "\n"))


def _dictionary_encode(lists: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    encoded = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return (
        RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths),
        encoded.dictionary,
    )


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def _release_memory() -> None:
    """Release unused Arrow memory so an idle worker does not retain its last task's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
