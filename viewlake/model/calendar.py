"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import date_key, utc_date

DEFAULT_START = date(2024, 1, 1)
DEFAULT_END = date(2027, 12, 31)

_SUNDAY, _SATURDAY = 1, 7


def calendar_span(media_days: DataFrame, events: DataFrame) -> DataFrame:
    """Return one (first, last) row: the default date range, extended to cover every media-day and event."""
    dates = media_days.select("date").unionByName(
        events.select(utc_date("received_at").alias("date"))
    )
    start_date = F.least(F.min("date"), F.lit(DEFAULT_START))
    end_date = F.greatest(F.max("date"), F.lit(DEFAULT_END))
    return dates.agg(start_date.alias("first"), end_date.alias("last"))


def build_calendar(date_range: DataFrame) -> DataFrame:
    """Build the calendar dimension with one row per day from ``first`` to ``last``, inclusive.

    Weeks use ISO numbering, while month, quarter and year follow the calendar year.
    """
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("date")
    ).select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofweek("date").isin(_SATURDAY, _SUNDAY).alias("is_weekend"),
    )
