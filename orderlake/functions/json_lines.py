"""Strict JSON Lines parsing for landing files, shared by ingestion, auditing and erasure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL_FIELD = "_seal"
# Matches a JSON string, or the rest of the line if the string is unterminated.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Maps a value's first character to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~(line.startswith("{") | line.rlike(r"\S"))


def with_parsed_json(df: DataFrame, fields: str) -> DataFrame:
    """Parse ``fields`` from ``line_text`` into ``parsed``; null unless the line is one JSON object.

    A field with the wrong type becomes null without affecting the other fields.
    """
    parsed_df = _parse_json_object(
        df, F.col("line_text"), f"struct<{fields}, {_SENTINEL_FIELD} string>"
    )
    return parsed_df.withColumn("parsed", F.col("parsed").dropFields(_SENTINEL_FIELD))


def with_field_types(df: DataFrame) -> DataFrame:
    """Add ``fields``: each top-level ``field_name`` and ``json_type``, or null for malformed JSON.

    Values are read as strings, so their content cannot affect parsing. Each JSON string is first
    prefixed with an escaped quote to distinguish it from an object or number with the same text.
    """
    tagged_json = F.regexp_replace("line_text", _STRING_PATTERN, r'"\\"$1')
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )

    def describe_field(entry: Column) -> Column:
        json_type = F.coalesce(
            type_map[F.left(entry["value"], F.lit(1))], F.lit("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            F.when(entry["value"].isNull(), "null")
            .otherwise(json_type)
            .alias("json_type"),
        )

    parsed_df = _parse_json_object(df, tagged_json, "map<string, string>")
    return parsed_df.withColumn(
        "fields", F.transform(F.map_entries("parsed"), describe_field)
    )


def _parse_json_object(df: DataFrame, text: Column, data_type: str) -> DataFrame:
    """Parse ``text`` into a ``parsed`` column; null unless the text is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second element must be a sentinel object.
    The sentinel holds the hash of the line, so the line itself cannot forge it.
    """
    line_hash = F.xxhash64("line_text").cast("string")
    envelope = F.from_json(
        F.concat(
            F.lit("["),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":"'),
            line_hash,
            F.lit('"}]'),
        ),
        f"array<{data_type}>",
        {"allowSingleQuotes": "false"},
    )
    # Use two projections: in a single expression, each use of the envelope would reparse the line.
    payload = F.when(
        F.get("parsed", 1)[_SENTINEL_FIELD] == line_hash, F.get("parsed", 0)
    )
    return df.withColumn("parsed", envelope).withColumn("parsed", payload)
