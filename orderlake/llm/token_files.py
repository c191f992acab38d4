"""Store token ids in ``doc_id`` order, in entropy-coded blocks that can be decoded in parallel.

``segments/`` contains one Parquet file per shard, range-partitioned by ``doc_id``. Each row is a
segment: a few million tokens from whole documents, encoded as blocks that share one frequency table
(see :mod:`.rans`), plus the ids and lengths of those documents. ``manifest/`` is written last and
records the shard sizes, which determine each shard's start offset. Parquet is only the container
format; it lets Spark commit the files on any file system and retry the tasks of a lost executor.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import rans
from orderlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    limit_arrow_batch_size,
    iter_text_slices,
)
from orderlake.llm.documents import row_key, sanitized_text
from orderlake.llm.ragged import RaggedArray
from orderlake.llm.tokens import SLICE_BYTES, Encoder, Vocabulary, broadcast_encoder

_SEGMENT_SCHEMA = """shard int, start_in_shard bigint, n_tokens bigint, least_id bigint,
    greatest_id bigint, doc_ids array<bigint>, doc_tokens array<bigint>, frequencies binary,
    blocks array<binary>"""
_MANIFEST_SCHEMA = "shard int, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Rows hold megabytes of compressed data, so the writer must check row group size after each row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, segment_tokens: int = 1 << 21
) -> None:
    """Tokenize all documents and write them to ``path``, which must not already hold token files.

    Null or empty text is encoded as just the end id, and documents may be of any length. Rows with a
    null ``doc_id`` sort last; rows with duplicate ids are all kept, ordered by a hash of their text.
    Empty input produces files that read back as an empty DataFrame.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocabulary)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        start = 0
        for doc_ids, token_ids in _batch_by_token_count(
            batches, get_encoder(), segment_tokens
        ):
            frequency_table = rans.FrequencyTable.fit(token_ids.values)
            yield {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [start],
                "n_tokens": [len(token_ids.values)],
                "least_id": [pc.min(doc_ids)],
                "greatest_id": [pc.max(doc_ids)],
                "doc_ids": [doc_ids.to_pylist()],
                "doc_tokens": [token_ids.lengths],
                "frequencies": [frequency_table.to_bytes()],
                "blocks": [rans.encode(token_ids.values, frequency_table)],
            }
            start += len(token_ids.values)

    sharded_df = docs.select(row_key(), sanitized_text()).repartitionByRange("key")
    segments_df = map_batches(
        sharded_df.sortWithinPartitions("key"), encode_partition, _SEGMENT_SCHEMA
    )
    with limit_arrow_batch_size(spark):
        segments_df.write.options(**_FILE_OPTIONS).parquet(f"{path}/segments")
    _compute_shard_sizes(_read_segments(spark, path)).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    Token ids are little-endian 32-bit integers. ``between`` filters to an inclusive ``doc_id``
    range; only the blocks covering that range are decoded. Missing or corrupt data raises
    :class:`.rans.CorruptTokenFile`. Only per-shard token counts are collected to the driver.
    """
    segments_df = _read_segments(spark, path)
    shard_sizes = dict(
        sorted(
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
        )
    )
    if shard_sizes != dict(_compute_shard_sizes(segments_df).collect()):
        raise rans.CorruptTokenFile(
            f"the segments in {path} are not those of its manifest"
        )
    shard_offsets = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    if between:
        overlaps = (F.col("greatest_id") >= between[0]) & (
            F.col("least_id") <= between[1]
        )
        segments_df = segments_df.filter(overlaps)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield from _decode_documents(segment.as_py(), shard_offsets, between)

    return map_batches(segments_df, decode_partition, _DOCUMENT_SCHEMA)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _compute_shard_sizes(segments_df: DataFrame) -> DataFrame:
    return segments_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))


def _batch_by_token_count(
    batches: Batches, encoder: Encoder, min_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield tokenized batches of at least ``min_tokens`` tokens. The last batch may be smaller."""
    doc_ids, token_ids = [], []
    for batch in iter_text_slices(batches, min(SLICE_BYTES, 2 * min_tokens)):
        doc_ids.append(batch["key"].field("doc_id"))
        token_ids.append(encoder.encode(batch["text"]))
        if sum(len(chunk.values) for chunk in token_ids) >= min_tokens:
            yield pa.concat_arrays(doc_ids), RaggedArray.stack(token_ids)
            doc_ids, token_ids = [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), RaggedArray.stack(token_ids)


def _decode_documents(
    segment: dict, shard_offsets: Mapping[int, int], between: tuple[int, int] | None
) -> Iterator[Columns]:
    """Decode a segment's documents that match ``between``, if any. Matches are always contiguous."""
    selected = [
        position
        for position, doc_id in enumerate(segment["doc_ids"])
        if not between or (doc_id is not None and between[0] <= doc_id <= between[1])
    ]
    if not selected:
        return
    offsets = np.cumsum([0, *segment["doc_tokens"]])[selected[0] : selected[-1] + 2]
    first_block = offsets[0] // rans.BLOCK_IDS
    last_block = (offsets[-1] - 1) // rans.BLOCK_IDS
    frequency_table = rans.FrequencyTable.from_bytes(segment["frequencies"])
    decoded = rans.decode(
        segment["blocks"][first_block : last_block + 1], frequency_table
    )
    token_ids = RaggedArray(
        decoded[offsets[0] % rans.BLOCK_IDS :], offsets - offsets[0]
    )
    yield {
        "doc_id": segment["doc_ids"][selected[0] : selected[-1] + 1],
        "start": shard_offsets[segment["shard"]]
        + segment["start_in_shard"]
        + offsets[:-1],
        "n_tokens": token_ids.lengths,
        "ids": token_ids.to_binary(),
    }
