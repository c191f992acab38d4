"""Audit raw JSON lines for data that a fixed-schema load would silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.json_lines import is_blank, with_field_types
from orderlake.schemas import MESSAGE_COLUMNS


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Report malformed lines and non-numeric amounts. Omits the raw text, which may contain PII."""
    text = F.col("line_text")
    is_amount_mistyped = F.exists(
        "fields",
        lambda field: (field.field_name == "amount")
        & ~field.json_type.isin("number", "null"),
    )
    reason = F.when(F.col("fields").isNull(), "broken_line").when(
        is_amount_mistyped, "amount_mistyped"
    )
    # Filter by exploding an array of zero or one reasons; a where() would parse each line again.
    return with_field_types(lines.filter(~is_blank(text))).select(
        "batch",
        "file_name",
        "line_no",
        F.explode(F.array_compact(F.array(reason))).alias("reason"),
        F.length(text).cast("bigint").alias("line_length"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """List each top-level field and JSON type seen, its batch range and whether it is expected."""
    name = F.col("field_name")
    actual_type = F.col("json_type")
    expected_type = F.when(name == "amount", "number").otherwise("string")
    # Most lines share one of a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = with_field_types(lines).groupBy("batch", "fields").count()
    return (
        schema_counts.select("batch", "count", F.inline(F.array_distinct("fields")))
        .groupBy(name, actual_type)
        .agg(
            F.sum("count").alias("line_count"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
        .withColumn(
            "expected",
            name.isin(*MESSAGE_COLUMNS) & actual_type.isin(expected_type, "null"),
        )
    )
