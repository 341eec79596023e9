"""Column expressions for timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value for "never" in the activity reports.
EPOCH = datetime(1970, 1, 1)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def wall_clock(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a string in ``TIME_FORMAT``.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    text = timestamp.cast("string")
    with_fraction = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_fraction, len(TIME_FORMAT), "0")


def truncate_to_date(time_col: str) -> Column:
    """Truncate a timestamp column to its calendar date."""
    return F.col(time_col).cast("date")


def truncate_to_week(time_col: str) -> Column:
    """Truncate a timestamp or date column to the start of its week (Monday)."""
    return F.trunc(truncate_to_date(time_col), "week")


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, using ``interval`` (in whole seconds) as the width."""
    seconds = (timestamp - wall_clock(datetime.min)).cast("long")
    return F.call_function("div", seconds, F.lit(int(interval.total_seconds())))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def latest_login(current: Column, last: Column) -> Column:
    """Return the later of the two login timestamps, since the platform sometimes swaps them."""
    return F.greatest(current, last)


def format_run_date(run_date: date) -> str:
    """Format the run date as ``yyyyMMdd`` for use in export names."""
    return f"{run_date:%Y%m%d}"
