"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All but the last preserve the
input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, recipes
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.language import drop_unidentified, train_language_model
from orderlake.llm.secret_scan import REDACTED, redact_secrets
from orderlake.sources.scratch import ScratchDir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` column and drop documents it cannot identify.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training; if every ``lang`` is null, nothing can be identified and all rows are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` on redacted rows. Keeps all rows, even null texts."""
    redacted_df = redact_secrets(docs, recipes.train_default_secret_filter(spark))
    redacted_length = F.when(F.col("text").contains(REDACTED), F.length("text"))
    return redacted_df.withColumn(
        "n_chars", redacted_length.otherwise(F.col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the training mix, returning each row zero, one or two times.

    A null source is treated as its own source. Rows with no words are never sampled.
    """
    return mixing.select_mixed_documents(
        docs, recipes.build_training_mix(docs).schedule
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into pieces, each with a ``sequence_id`` and ``offset``.

    A document repeated by the mix is packed twice, and a null text yields only the end token.
    """
    return recipes.build_packed_pieces(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, storing each result as Parquet."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
