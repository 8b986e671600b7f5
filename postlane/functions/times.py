"""UTC date and time bucket helpers that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(day: str | date) -> date:
    """Parse a YYYY-MM-DD string into a date. Dates are returned unchanged."""
    return day if isinstance(day, date) else datetime.strptime(day, "%Y-%m-%d").date()


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, without the precision loss of ``/``."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(instant: Column, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), to_micros(bucket_size))


def time_bucket_start(bucket: Column, bucket_size: timedelta) -> Column:
    return F.timestamp_micros(bucket * to_micros(bucket_size))


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))
