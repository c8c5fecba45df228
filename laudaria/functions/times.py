"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def within_day(timestamp: Column, day: date) -> Column:
    """Return true for timestamps on the given UTC day, using a half-open range to allow predicate pushdown."""
    midnight = datetime.combine(day, time.min, UTC)
    return (timestamp >= F.lit(midnight)) & (
        timestamp < F.lit(midnight + timedelta(days=1))
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date; null for other formats and for invalid dates."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def run_timestamp(run_time: datetime | Column | None = None) -> Column:
    """Return the timestamp shared by all rows of a run: `run_time`, defaulting to the current time."""
    return F.lit(datetime.now(UTC) if run_time is None else run_time)
