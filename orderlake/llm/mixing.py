"""Mix sources to target weights, interleaved evenly across the training order. Runs in the JVM.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. Slot ``k`` of the training order selects a source by looking up the
``k``-th van der Corput point in the cumulative block counts, and a source's ``n``-th slot gets its
``n``-th block. Any contiguous range of slots therefore approximates the target mix, and the full
order matches it exactly.

Nothing is collected or broadcast. Only the sources table (one row each) goes to a single partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import WORD_PATTERN, row_key, sanitized_text
from orderlake.llm.ranking import with_exclusive_prefix_sum
from orderlake.operators.joins import null_safe_join
from orderlake.operators.skew import salted_join
from orderlake.sources.scratch import materialize

# Number of cells the unit interval is binned into, so points map to sources with an equi-join.
_CELLS = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """Mix settings: sample ``volume`` times the corpus size, up to ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: float = 2.0
    block_size: int = 2048
    seed: int = 0


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's ``key``, ``source`` and ``size``, so mixing never shuffles text.

    The size defaults to the word count; pass another expression, such as a token count, to override
    it. A null text or size counts as 0. Every row gets a unique ``row_id``, including duplicates.
    """
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)) if size is None else size
    )
    return materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            row_key(),
            F.col("source").cast("string"),
            F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
        )
    )


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
    return doc_sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, plan: MixPlan
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` from a ``weight`` per ``source``.

    Null is treated as a regular source, and a source without a positive weight gets a target of 0.
    Demand above a source's ``max_epochs`` cap is redistributed to the other sources by weight.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * plan.max_epochs

    # Water-filling: sources reach their cap in this order. Each row's candidate level assumes only
    # the preceding sources are capped. Wrong candidates are too low, so the maximum is correct.
    cap_level = F.try_divide(capacity, weight)
    asc_window = Window.orderBy(cap_level.asc_nulls_last(), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_demand = (
        F.sum("source_size").over(full_window) * plan.volume
        - F.sum(capacity).over(asc_window)
        + capacity
    )
    # Sum in reverse order, because Spark recomputes an unbounded-following frame for every row.
    desc_window = Window.orderBy(cap_level.desc_nulls_first(), F.desc("source"))
    remaining_weight = F.sum(weight).over(desc_window)
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left")
        .withColumn("level", F.try_divide(remaining_demand, remaining_weight))
        .select(
            "source", "source_size", F.least(capacity, level * weight).alias("target")
        )
    )


def schedule(doc_sizes: DataFrame, targets: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix schedule, with one row per document segment within a block.

    A segment covers ``length`` units from ``start`` of the document identified by ``row_id`` and
    ``key``, in the given ``epoch``. It is placed at ``offset`` in the block assigned to ``slot``.
    Slots define the training order but are not contiguous. Each source contributes its target
    rounded down, and empty documents are skipped. The result is independent of input partitioning.
    """
    quotas = _compute_quotas(targets, plan.block_size)
    start = F.col("total_before")
    end = F.least(F.col("total_before") + F.col("size"), "quota")
    block_start = F.col("block") * plan.block_size
    segment_start = F.greatest(start, block_start)
    blocks = F.sequence(
        _int_divide(start, plan.block_size), _int_divide(end - 1, plan.block_size)
    )
    return (
        _expand_epochs(doc_sizes, quotas, plan)
        .filter(start < end)
        .withColumn("block", F.explode(blocks))
        .join(_rank_slots(quotas), ["first_point", "block"])
        .select(
            "slot",
            (segment_start - block_start).alias("offset"),
            "row_id",
            "key",
            "source",
            "size",
            "epoch",
            (segment_start - start).alias("start"),
            (F.least(end, block_start + plan.block_size) - segment_start).alias(
                "length"
            ),
        )
    )


def compute_document_usage(
    doc_sizes: DataFrame, targets: DataFrame, mix: DataFrame
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, source size, source ``target`` and ``taken`` size."""
    usage = mix.groupBy("row_id").agg(F.sum("length").alias("taken"))
    joined = (
        _join_on_source(doc_sizes, targets)
        .join(usage, "row_id", "left")
        .fillna(0, ["taken"])
    )
    return joined.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def select_mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return each full document row once per epoch in which the mix samples at least half of it.

    Only the last document of a source can be partially sampled.
    """
    sampled = (
        mix.groupBy("row_id", "epoch", "key", "source", "size")
        .agg(F.sum("length").alias("taken"))
        .filter(2 * F.col("taken") >= F.col("size"))
        .select(F.struct("key", "source").alias("identity"))
    )
    # Match the join key type exactly so the join reuses the deduplication shuffle.
    join_key = F.struct(row_key(), "source").cast(sampled.schema["identity"].dataType)
    keyed_docs = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(sampled, "identity")
        .select("row.*")
    )


def _compute_quotas(targets: DataFrame, block_size: int) -> DataFrame:
    """Assign each source with a positive quota ``blocks`` points, starting at ``first_point``."""
    n_blocks = _int_divide(F.col("quota") + block_size - 1, block_size)
    window = Window.orderBy(F.asc_nulls_last("source"))
    return materialize(
        targets.select("source", "source_size", F.floor("target").alias("quota"))
        .filter(F.col("quota") > 0)
        .withColumns(
            {"blocks": n_blocks, "first_point": F.sum(n_blocks).over(window) - n_blocks}
        )
    )


def _expand_epochs(doc_sizes: DataFrame, quotas: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat and reshuffle documents per epoch, adding the per-source offset ``total_before``."""
    epoch_offset = F.col("epoch") * F.col("source_size")
    doc_epochs = (
        _join_on_source(doc_sizes.filter(F.col("size") > 0), quotas)
        .withColumn("epoch", F.explode(F.lit(list(range(math.ceil(plan.max_epochs))))))
        .filter(epoch_offset < F.col("quota"))
        .withColumn("draw", F.xxhash64(F.lit(plan.seed), "epoch", "key"))
    )
    with_offsets = with_exclusive_prefix_sum(
        doc_epochs, ["first_point", "epoch"], ["draw", "row_id"], F.col("size")
    )
    return with_offsets.withColumn("total_before", F.col("total_before") + epoch_offset)


def _rank_slots(quotas: DataFrame) -> DataFrame:
    """Map each ``slot`` to its source's ``first_point`` and its rank in that source (``block``).

    Scaled by ``2 ** n_bits``, the first ``2 ** n_bits`` van der Corput points are the bit-reversed
    slot numbers. They cover every integer in range once; points past the last block are skipped.
    """
    n_points = quotas.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(n_points - 1, 1).bit_length()
    cell_width = n_points // _CELLS + 1
    reversed_bits = (
        F.getbit("slot", F.lit(bit)).cast("bigint") for bit in range(n_bits)
    )
    slots = (
        quotas.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", reduce(lambda acc, bit: acc * 2 + bit, reversed_bits))
        .withColumn("cell", _int_divide(F.col("point"), cell_width))
    )
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    cells = F.sequence(
        _int_divide(first_point, cell_width), _int_divide(last_point, cell_width)
    )
    assigned = (
        slots.join(
            quotas.select("first_point", "blocks", F.explode(cells).alias("cell")),
            "cell",
        )
        .filter(F.col("point").between(first_point, last_point))
        .select("slot", "first_point")
    )
    ranked = with_exclusive_prefix_sum(
        assigned, ["first_point"], ["slot"], F.lit(1), order_bits=n_bits
    )
    return ranked.withColumnRenamed("total_before", "block")


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source. Wrapping the join key in a struct makes the join null-safe."""
    keyed_sources = sources.withColumn("_source", F.struct("source")).drop("source")
    return salted_join(
        df.withColumn("_source", F.struct("source")), keyed_sources, ["_source"]
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
