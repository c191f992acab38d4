"""Column expressions for typed order records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.times import business_date


def has_status(*statuses: str) -> Column:
    """Check whether the status exactly matches one of ``statuses``. A null status gives false."""
    return F.col("status").isNotNull() & F.col("status").isin(*statuses)


def order_date(time_zone: str = "UTC") -> Column:
    """Return the date an order was placed, which is the date its revenue is booked."""
    return business_date("order_ts", time_zone).alias("order_date")


def first_status_time(*statuses: str) -> Column:
    """Aggregate to the earliest ``updated_at`` at which an order had one of ``statuses``."""
    return F.min(F.when(has_status(*statuses), F.col("updated_at")))
