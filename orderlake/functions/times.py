"""Date, week and window helpers, based on epoch time to be independent of session settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def window_index(instant: Column | str, seconds: int) -> Column:
    """Return the number of complete windows of the given duration from the epoch to a timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def tumbling_window_start(instant: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of the given duration."""
    return F.timestamp_seconds(window_index(instant, seconds) * seconds)


def business_date(instant: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of a timestamp in the given reporting time zone."""
    local_ts = (
        instant if time_zone == "UTC" else F.from_utc_timestamp(instant, time_zone)
    )
    return F.date_from_unix_date(window_index(local_ts, DAY).cast("int"))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(window_index(instant, HOUR), F.lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)
