"""Column expressions for reading documents and identifying rows after a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<unnamed boolean, doc_id bigint, text_hash bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build a non-null composite ``key`` that distinguishes different texts with the same id.

    Keys sort by ``doc_id``, nulls last.
    """
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(F.isnull("doc_id"), "doc_id", text_hash).cast(KEY_TYPE).alias("key")
