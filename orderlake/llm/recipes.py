"""Production settings shared by the predefined queries and the corpus pipeline."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, packing
from orderlake.llm.forest import Forest
from orderlake.llm.secret_examples import generate_training_findings
from orderlake.llm.secret_scan import train_secret_filter
from orderlake.llm.tokens import Vocabulary

SEQUENCE_TOKENS = 2048
MIX_PLAN = mixing.MixPlan(volume=1.5, max_epochs=2.0)
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


class TrainingMix(NamedTuple):
    """The document sizes, source targets and schedule produced by :mod:`.mixing`."""

    measured: DataFrame
    targets: DataFrame
    schedule: DataFrame


def build_training_mix(docs: DataFrame) -> TrainingMix:
    """Sample 1.5x the corpus with source weights cycling 3, 1, 2 and at most 2 epochs per source."""
    doc_sizes = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE)
    targets = mixing.compute_source_targets(doc_sizes, weights, MIX_PLAN)
    return TrainingMix(
        doc_sizes, targets, mixing.schedule(doc_sizes, targets, MIX_PLAN)
    )


def build_packed_pieces(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Pack documents into sequences. Each piece has a token CRC-32 and, optionally, its ``ids``."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    pieces = packing.chunk_documents(docs, vocabulary, SEQUENCE_TOKENS)
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    if not with_ids:
        return packing.assign_to_sequences(
            pieces, SEQUENCE_TOKENS, columns=metadata_cols
        )
    packed = packing.assign_to_sequences(pieces, SEQUENCE_TOKENS)
    return packed.select(*metadata_cols, "ids", "sequence_id", "offset")


def train_default_secret_filter(spark: SparkSession) -> Forest:
    """Train the false-positive filter on the library's built-in example findings."""
    return train_secret_filter(generate_training_findings(spark))
