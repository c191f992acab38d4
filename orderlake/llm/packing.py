"""Pack documents into training sequences with little padding and no unnecessary splits.

Documents are first chunked into pieces only if they exceed the sequence length. The histogram of
piece lengths defines a cutting-stock problem, whose solution determines which lengths share a
sequence. Each piece is assigned to a sequence by its rank among pieces of the same length.

Some length distributions pack poorly, for example when every text fills just over half a sequence.
Pieces from the least-filled sequences are then concatenated and split at sequence boundaries.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import cutting_stock
from orderlake.llm.arrays import create_literal_df
from orderlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    limit_arrow_batch_size,
    iter_text_slices,
)
from orderlake.llm.documents import doc_id, sanitized_text
from orderlake.llm.ragged import RaggedArray
from orderlake.llm.ranking import with_exclusive_prefix_sum
from orderlake.llm.tokens import ID_TYPE, SLICE_BYTES, Vocabulary, broadcast_encoder
from orderlake.sources.scratch import ScratchDir

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = """size bigint, first_rank bigint, end_rank bigint, first_place bigint, each bigint,
    stride bigint"""
_POSITION_COLUMNS = ("sequence_id", "offset")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Chunk documents with :func:`chunk_documents`, then pack with :func:`assign_to_sequences`."""
    return assign_to_sequences(chunk_documents(docs, vocabulary, capacity), capacity)


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces at multiples of ``capacity``.

    Each piece has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a
    ``length``, and ``ids`` as little-endian 32-bit integers. Null or empty text yields only the EOS
    token. Every row is treated as a separate document, even if its id is null or duplicated.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            ids = get_encoder().encode(batch["text"])
            pieces = RaggedArray.ranges(
                np.zeros(len(ids), np.int64), -(-ids.lengths // capacity)
            )
            doc_indices = pieces.owners
            starts = pieces.values * capacity
            piece_tokens = RaggedArray(
                ids.values,
                np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": piece_tokens.lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "ids": piece_tokens.to_binary(),
            }

    return map_batches(
        docs.select(doc_id(), sanitized_text()), chunk_batches, _PIECE_SCHEMA
    )


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    size_classes: int = 512,
    seed: int = 0,
    max_padding: float = 0.02,
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Packing uses only ``length``; other columns are passed through. Lengths are rounded up to one of
    ``size_classes`` sizes to bound the linear program. Pieces of equal size are ranked by a hash of
    their columns and ``seed``, so the result is independent of input partitioning.

    Excluding that rounding and one sequence, padding is at most ``max_padding`` times the token
    count. If whole pieces cannot meet this limit, some are split in two, and each part gets its own
    ``start``, ``length`` and ``ids``.

    ``columns`` selects the output columns of each final piece (default: all). If it omits the token
    ids, they are stored and shuffled only when pieces must be split, which rereads the input.
    """
    unit_tokens = math.ceil(capacity / size_classes)
    bin_size = capacity // unit_tokens
    pieces = pieces.drop(*_POSITION_COLUMNS)
    is_invalid = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    size = F.when(
        is_invalid, F.raise_error(f"a piece must hold 1 to {capacity} tokens")
    ).otherwise(F.least(F.ceil(F.col("length") / unit_tokens), F.lit(bin_size)))
    indexed = _index_pieces(pieces, F.struct(*columns or ["*"]), size, seed)
    slots = _plan_slots(indexed, bin_size, max_padding)
    if all(slot["stride"] == bin_size for slot in slots):
        return _split_across_sequences(indexed, slots, bin_size, unit_tokens).select(
            "piece.*", *_POSITION_COLUMNS
        )

    if columns:
        indexed = _index_pieces(pieces, F.struct("*"), size, seed)
    parts = _split_across_sequences(indexed, slots, bin_size, unit_tokens).withColumn(
        "piece", _slice_piece()
    )
    packed = parts.select("piece.*", *_POSITION_COLUMNS)
    return packed.select(*columns, *_POSITION_COLUMNS) if columns else packed


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with its padded ``ids``, ``n_tokens`` and ``pieces``.

    A sequence whose length is a power of two is left unpadded, so it can be batched by length.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _index_pieces(
    pieces: DataFrame, piece: Column, size: Column, seed: int
) -> DataFrame:
    """Materialize each ``piece`` with ``length``, ``size``, hash ``draw`` and unique ``number``."""
    indexed = pieces.select(
        piece.alias("piece"),
        "length",
        size.alias("size"),
        F.xxhash64(F.lit(seed), piece).alias("draw"),
        F.monotonically_increasing_id().alias("number"),
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        return ScratchDir(pieces.sparkSession, "pieces").keep(indexed, bulky=True)


def _plan_slots(indexed: DataFrame, bin_size: int, max_padding: float) -> list[dict]:
    """Map rank ranges within each size class to positions in the concatenated sequences.

    A range starts at ``first_place`` and advances by ``stride`` every ``each`` pieces. The stride
    is one sequence for pieces in a cutting pattern, and the piece size for the remaining pieces.
    """
    histogram = sorted(indexed.groupBy("size").count().collect())
    if not histogram:
        return []
    sizes, demand = np.array(histogram, np.int64).T
    slots, n_assigned, position = [], np.zeros_like(demand), 0

    def add_slot(index: int, repeats: int, pieces_per_stride: int, stride: int) -> None:
        slot = {
            "size": sizes[index],
            "first_rank": n_assigned[index],
            "first_place": position,
        }
        n_assigned[index] += repeats * pieces_per_stride
        slot |= {
            "end_rank": n_assigned[index],
            "each": pieces_per_stride,
            "stride": stride,
        }
        slots.append({name: int(value) for name, value in slot.items()})

    plan = cutting_stock.solve(sizes, demand, bin_size)
    for pattern, count in cutting_stock.drop_underfilled_bins(
        plan, sizes, bin_size, max_padding
    ):
        for index in np.flatnonzero(pattern):
            add_slot(index, count, pattern[index], bin_size)
        position += count * bin_size
    remaining = demand - n_assigned
    for index in np.flatnonzero(remaining):
        add_slot(index, remaining[index], 1, sizes[index])
        position += remaining[index] * sizes[index]
    return slots


def _split_across_sequences(
    indexed: DataFrame, slots: list[dict], bin_size: int, unit_tokens: int
) -> DataFrame:
    """Return each ``piece`` once per sequence it spans, with ``length`` tokens from ``skip``."""
    # Safe to broadcast: a few patterns per size class, each under sqrt(2 * size_classes) sizes.
    slot_table = F.broadcast(
        create_literal_df(indexed.sparkSession, slots, _SLOT_SCHEMA)
    )
    rank = F.col("total_before")
    length = F.col("length")
    position = F.expr("first_place + (total_before - first_rank) div each * stride")
    free_units = bin_size - F.col("place") % bin_size
    split_at = F.when(F.col("size") > free_units, free_units * unit_tokens).otherwise(
        length
    )

    def build_part(sequence_delta: int, skip: Column, n_tokens: Column) -> Column:
        sequence_id = F.expr(f"place div {bin_size} + {sequence_delta}").alias(
            "sequence_id"
        )
        return F.struct(sequence_id, skip.alias("skip"), n_tokens.alias("length"))

    parts = F.array(
        build_part(0, F.lit(0), split_at), build_part(1, split_at, length - split_at)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("size", rank)
    assignments = (
        with_exclusive_prefix_sum(
            indexed.drop("piece"), ["size"], ["draw", "number"], F.lit(1)
        )
        .join(slot_table, "size")
        .filter((F.col("first_rank") <= rank) & (rank < F.col("end_rank")))
        .withColumn("place", position)
        .select("number", "size", rank, F.inline(parts))
        .filter(length > 0)
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
    )
    # This is the only shuffle of the piece payloads. The sort-merge hint prevents a broadcast.
    return indexed.select("number", "piece").hint("merge").join(assignments, "number")


def _slice_piece() -> Column:
    """Slice the ``piece`` struct to ``length`` tokens starting at ``skip``."""
    skip, length = F.col("skip"), F.col("length")
    byte_offset, n_bytes = (
        (count * ID_TYPE.itemsize).cast("int") for count in (skip, length)
    )
    return (
        F.col("piece")
        .withField("start", F.col("piece.start") + skip)
        .withField("length", length)
        .withField("ids", F.substring("piece.ids", byte_offset + 1, n_bytes))
    )
