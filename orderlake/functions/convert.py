"""Type conversions that return null for invalid values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import AMOUNT_TYPE

# ISO 8601 with optional padding. Group 1 is the wall-clock time, group 2 a numeric offset.
_ISO_8601 = (
    r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?=\s*$)))"
    r"(?: ?(?:Z|([+-]\d\d(?::?\d\d)?)))?\s*$"
)
_DEFAULT_TIMESTAMP_LAYOUT = "yyyy-mm-ddThh:mm:ss"
_DEFAULT_OFFSET_LAYOUT = "+00:00"

# A batch id is the UTC cutoff time of its folder: yyyyMMdd'T'HHmmss'Z'.
_BATCH_ID_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"


def safe_decimal(value: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Cast an amount to decimal, rounding half away from zero. Null on overflow, NaN or infinity."""
    return value.try_cast(decimal_type)


def safe_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, or null if invalid. The offset defaults to UTC.

    A plain cast would default to the session time zone, and to today's date if none is given.
    The app's default format takes a fast path that skips the slow regex and time zone lookup.
    """
    is_default_format = (
        (
            F.octet_length(text)
            == len(_DEFAULT_TIMESTAMP_LAYOUT + _DEFAULT_OFFSET_LAYOUT)
        )
        & text.endswith(_DEFAULT_OFFSET_LAYOUT)
        & (F.substring(text, _DEFAULT_TIMESTAMP_LAYOUT.rindex(":") + 1, 1) == ":")
    )
    utc_time = F.substring(text, 1, len(_DEFAULT_TIMESTAMP_LAYOUT)).try_cast(
        "timestamp_ntz"
    )
    since_epoch = utc_time - F.lit("1970-01-01").cast("timestamp_ntz")

    local_time = (
        F.regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz").cast("string")
    )
    zoned_time = F.concat(
        local_time, F.lit("UTC"), F.regexp_extract(text, _ISO_8601, 2)
    )
    return F.when(
        is_default_format, F.timestamp_seconds(since_epoch.cast("bigint"))
    ).otherwise(zoned_time.try_cast("timestamp"))


def batch_time(batch: Column) -> Column:
    """Parse a batch id as a timestamp, or null if the id is malformed."""
    iso = F.regexp_replace(batch, _BATCH_ID_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(batch.rlike(_BATCH_ID_PATTERN), iso).try_cast("timestamp")
