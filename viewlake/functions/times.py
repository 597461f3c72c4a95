"""Timestamp and date helpers. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The only formats that the service uses. Spark's casts alone would also accept "2026" or a
# timestamp without an offset, and would interpret the latter in the session time zone.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"^{_DAY}\z"
_TIMESTAMP_PATTERN = rf"^{_DAY}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; return null for anything else."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date; return null for anything else."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length bucket containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
