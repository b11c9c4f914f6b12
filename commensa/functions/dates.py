"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp`` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
