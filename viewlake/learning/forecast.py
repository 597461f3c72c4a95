"""Forecasting daily player loads."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.sources.scratch import materialize

_WEEKDAYS = range(7)


def _weekday_factors(history: DataFrame) -> Column:
    """Return weekday seasonality factors, Monday first, relative to each media's mean and pooled over all media."""
    mean_loads = F.avg("loads").over(Window.partitionBy("media_id"))
    # Add-one smoothing shrinks the factor towards 1 for weekdays with very few loads.
    factor = (F.sum("loads") + 1) / (F.sum("usual") + 1)
    factors = dict(
        history.withColumn("usual", mean_loads)
        .groupBy(F.weekday("date"))
        .agg(factor)
        .collect()
    )
    return F.lit([factors.get(weekday, 1.0) for weekday in _WEEKDAYS])


def forecast_loads(
    media_days: DataFrame, start: date, horizon_days: int = 7, history_days: int = 28
) -> DataFrame:
    """Return forecast, baseline and actual daily loads from ``start`` for each recently active media.

    A forecast is the media's level times a weekday factor. Most media have too little traffic to estimate
    their own weekly seasonality, so the factors are shared. A missing day is unknown rather than zero, and
    the level is adjusted for the weekdays observed. The baseline is the simple mean of the same history.
    """
    history_start = start - timedelta(days=history_days)
    end = start + timedelta(days=horizon_days - 1)
    in_range = media_days.filter(
        F.col("date").between(history_start, end) & F.col("load_count").isNotNull()
    )
    observed = materialize(in_range.select("media_id", "date", "load_count"), "loads")
    history = observed.filter(F.col("date") < start).withColumn(
        "loads", F.greatest("load_count", F.lit(0))
    )

    factor = F.get(_weekday_factors(history), F.weekday("date"))
    levels = history.groupBy("media_id").agg(
        F.avg("load_count").alias("baseline_loads"),
        (F.sum("loads") / F.sum(factor)).alias("level"),
    )
    return (
        levels.withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(observed.filter(F.col("date") >= start), ["media_id", "date"], "left")
        .select(
            "media_id",
            "date",
            "baseline_loads",
            F.col("load_count").alias("actual_loads"),
            (F.col("level") * factor).alias("forecast_loads"),
        )
    )
