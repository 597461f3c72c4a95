"""Reporting period bounds, date filtering and partition pruning."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.layers import Layers
from viewlake.model.gold import FACT_MEDIA_DAILY

DEFAULT_DAYS_BACK = 180


def prune_to_period(
    layers: Layers, start: date | None = None, end: date | None = None
) -> Layers:
    """Return the layers with the stored media-day fact pruned to the monthly partitions this period needs.

    Pruning uses only partition folder names: the default end date falls in the latest month, and the default
    start date is clamped to the earliest stored date, so it also needs the earliest month.
    """
    partitions = (
        sorted(layers.gold_store.partitions(FACT_MEDIA_DAILY) - {None})
        if layers.gold_store
        else []
    )
    if not partitions:
        return layers
    upper_bound = end or partitions[-1]
    lower_bound = (start or upper_bound - timedelta(days=DEFAULT_DAYS_BACK)).replace(
        day=1
    )
    return replace(
        layers,
        months=[month for month in partitions if lower_bound <= month <= upper_bound]
        + ([] if start else partitions[:1]),
    )


def _resolve_end_date(media_days: DataFrame, end: date | None) -> Column:
    return F.lit(end) if end else media_days.agg(F.max("date")).scalar()


def period_bounds(
    media_days: DataFrame, start: date | None = None, end: date | None = None
) -> tuple[Column, Column]:
    """Return a report's start and end dates. Defaults to the latest date and up to 180 days of data before it."""
    end_date = _resolve_end_date(media_days, end)
    default_start = F.greatest(
        F.date_sub(end_date, DEFAULT_DAYS_BACK), media_days.agg(F.min("date")).scalar()
    )
    return F.lit(start) if start else default_start, end_date


def filter_to_period(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    media_days: DataFrame | None = None,
) -> DataFrame:
    """Filter to rows whose ``date`` is within ``period_bounds``, inclusive.

    The latest date is read from ``media_days`` if given, which may be cheaper than scanning ``df``.
    """
    end_date = _resolve_end_date(df if media_days is None else media_days, end)
    return df.filter(
        F.col("date").between(
            F.lit(start) if start else F.date_sub(end_date, DEFAULT_DAYS_BACK), end_date
        )
    )
