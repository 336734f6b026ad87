"""Date and time arithmetic on timezone-naive timestamps.

Feed timestamps have no time zone. Spark's `timestampdiff`, `date_trunc` and `date_format`, and a
Python datetime passed to `lit`, all convert through the session time zone and shift timestamps
that fall in a daylight saving gap. These functions avoid that conversion.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# The time of day at which the daily load runs.
DAILY_RUN_TIME = timedelta(hours=2)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(column), "month")


def format_year(column: str) -> Column:
    """Format the year as a zero-padded four-digit string."""
    return F.lpad(F.year(column).cast("string"), 4, "0")


def format_month(column: str) -> Column:
    """Format the month as a zero-padded two-digit string."""
    return F.lpad(F.month(column).cast("string"), 2, "0")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(column: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch, for bucketing and range frames."""
    return micros_between(timestamp_ntz_literal(datetime(1970, 1, 1)), F.col(column))


def next_run_date(column: str) -> Column:
    """Return the date of the first daily run at or after a timestamp."""
    return F.date_add(
        (F.col(column) - F.lit(DAILY_RUN_TIME + timedelta(microseconds=1))).cast(
            "date"
        ),
        1,
    )


def run_time_on(column: str) -> Column:
    """Return the timestamp of the daily run on a given date."""
    return F.col(column).cast("timestamp_ntz") + F.lit(DAILY_RUN_TIME)
