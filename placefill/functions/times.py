"""Time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(
        date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int")),
        "month",
    )


def month_label(date: Column | str) -> Column:
    """Format the date as 'YYYY-MM', or return 'unknown' for null."""
    return coalesce(date_format(date, "yyyy-MM"), lit("unknown"))
