"""Queries that run each operator with production settings over a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, recipes
from orderlake.llm.jaccard_join import cluster_near_duplicates
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.license_scan import scan_licenses
from orderlake.llm.neighbours import find_nearest_neighbours
from orderlake.llm.repetition import evaluate_repetition
from orderlake.llm.secret_scan import scan_secrets
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokens import Vocabulary
from orderlake.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table
from orderlake.sources.scratch import ScratchDir

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return recipes.build_packed_pieces(
        _read_table(spark, data_dir, "documents"), with_ids=False
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials in each document and report their positions."""
    return scan_secrets(
        _read_table(spark, data_dir, "documents"),
        recipes.train_default_secret_filter(spark),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is ``held_out`` of training to measure accuracy."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it is suitable for training."""
    metrics = evaluate_repetition(_read_table(spark, data_dir, "documents"))
    detail_columns = ["covered_fraction", "longest_repeat", "repeated_spans"]
    return metrics.select(*metrics.drop(*detail_columns).columns, *detail_columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its similar-document count."""
    return cluster_near_duplicates(_read_table(spark, data_dir, "documents")).drop(
        "key"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(_read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return mixing.compute_document_usage(
        *recipes.build_training_mix(_read_table(spark, data_dir, "documents"))
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to files, then read them back and list each decoded document."""
    path = ScratchDir(spark, "token-files").path("tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2)
    write_token_files(_read_table(spark, data_dir, "documents"), path, vocabulary)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th embedding as a query."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in ``URL_RULES`` that matches its URL."""
    return evaluate_urls(
        _read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
