"""PII protection: leak detection, masking and column-level filtering by clearance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import VerificationFailed
from orderlake.functions.identity import contains_email, mask_emails
from orderlake.schemas import CLASSIFICATION, RESTRICTED_COLUMNS

# Data classifications visible to each clearance. Restricted and unclassified data is never visible.
CLEARANCES = {"internal": ("Internal",), "confidential": ("Internal", "Confidential")}


def scan_for_emails(df: DataFrame) -> DataFrame:
    """Count values containing an email address in each string column.

    Uses a single scan and never returns the values themselves.
    """
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("scanned"),
            F.count_if(contains_email(F.col(name))).alias("hits"),
        )
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    is_leak = (F.col("hits") > 0) & ~F.col("column_name").isin(*RESTRICTED_COLUMNS)
    per_column = df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    return per_column.withColumn("leak", is_leak)


def without_emails(df: DataFrame) -> DataFrame:
    """Mask email addresses in every string column."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: mask_emails(F.col(name)) for name in string_columns})


def select_permitted_columns(
    df: DataFrame, clearance: str, classification: Mapping[str, str] = CLASSIFICATION
) -> DataFrame:
    """Select only the columns permitted for the given clearance."""
    allowed = CLEARANCES[clearance]
    return df.select(
        *(name for name in df.columns if classification.get(name) in allowed)
    )


def verify_view(
    view: DataFrame, classification: Mapping[str, str] = CLASSIFICATION
) -> None:
    """Raise ``VerificationFailed`` if the view has a Restricted or unclassified column."""
    exposed = [
        name
        for name in view.columns
        if classification.get(name) in (None, "Restricted")
    ]
    if exposed:
        raise VerificationFailed(f"the view exposes {', '.join(exposed)}")


def publish_views(df: DataFrame, name: str) -> dict[str, DataFrame]:
    """Create, verify and return a temporary view ``<name>_<clearance>`` for each clearance.

    The views only limit which columns are exposed. Access control is left to the catalog.
    """
    views = {}
    for clearance in CLEARANCES:
        select_permitted_columns(df, clearance).createOrReplaceTempView(
            f"{name}_{clearance}"
        )
        views[clearance] = df.sparkSession.table(f"{name}_{clearance}")
        verify_view(views[clearance])
    return views
