"""Media performance reports, mostly based on the counters reported by the service.

Each media has one row per day or snapshot, so the number of days bounds the rows per window partition and join key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.functions.times import utc_date, utc_hour
from viewlake.model.gold import watch_seconds
from viewlake.reports.periods import filter_to_period, period_bounds
from viewlake.session import union_all

# Maps each daily counter to the alias of its sum in reports.
_COUNTER_ALIASES = {
    "load_count": "loads",
    "play_count": "plays",
    "hours_watched": "hours_watched",
}


def _sum_counters() -> list[Column]:
    return [total(counter).alias(name) for counter, name in _COUNTER_ALIASES.items()]


def _metric_columns() -> list[Column | str]:
    """Return the summed counters and the play rate, which is a ratio of sums rather than a mean of rates."""
    return [
        "loads",
        "plays",
        F.try_divide("plays", "loads").alias("play_rate"),
        "hours_watched",
    ]


def monthly_totals(media_days: DataFrame) -> DataFrame:
    """Aggregate days, loads, plays, play rate and hours per media and month. An all-null counter sums to null."""
    monthly_df = media_days.groupBy(
        "media_id", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        *[F.sum(counter).alias(name) for counter, name in _COUNTER_ALIASES.items()],
    )
    return monthly_df.select("media_id", "month_start", "days", *_metric_columns())


def monthly_by_title(media_days: DataFrame, media: DataFrame) -> DataFrame:
    """Aggregate monthly performance per title. Media that share a title are combined."""
    return (
        monthly_totals(media_days)
        .join(media, "media_id")
        .groupBy(
            "title",
            "channel",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
        )
        .agg(*[F.sum(name).alias(name) for name in _COUNTER_ALIASES.values()])
        .select("title", "channel", "year", "month", *_metric_columns())
        .orderBy("title", "year", "month")
    )


def monthly_rollup(media_days: DataFrame, media: DataFrame) -> DataFrame:
    """Roll up monthly performance per project within a channel, per channel, and for the whole account."""
    grain = ["month_start", "channel", "project_id"]
    level = F.when(F.grouping("channel") == 1, "total").when(
        F.grouping("project_id") == 1, "channel"
    )
    return (
        monthly_totals(media_days)
        .join(media, "media_id")
        .groupingSets([grain, grain[:2], grain[:1]], *grain)
        .agg(
            level.otherwise("project").alias("level"),
            F.count("*").alias("media_count"),
            *[total(name).alias(name) for name in _COUNTER_ALIASES.values()],
        )
        .select(
            "month_start",
            "level",
            "channel",
            "project_id",
            "media_count",
            *_metric_columns(),
        )
    )


def overview(
    media_days: DataFrame,
    cumulative: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row of summary totals. If the period has no loads, the play rate is the play count, not null."""
    start_date, end_date = period_bounds(media_days, start, end)
    return (
        filter_to_period(media_days, start, end)
        .agg(*_sum_counters())
        .select(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            cumulative.agg(F.max("snapshot_date")).scalar().alias("as_of_date"),
            "loads",
            "plays",
            (F.col("plays") / F.greatest("loads", F.lit(1))).alias("play_rate"),
            "hours_watched",
        )
    )


def rolling_trend(media_days: DataFrame, window_size: int = 7) -> DataFrame:
    """Compute moving averages of plays and loads per media. The window is row-based, so missing days are not zeros."""
    trailing_window = (
        Window.partitionBy("media_id").orderBy("date").rowsBetween(1 - window_size, 0)
    )
    return media_days.select(
        "media_id",
        "date",
        F.avg("play_count").over(trailing_window).alias("plays_mean"),
        F.avg("load_count").over(trailing_window).alias("loads_mean"),
    )


def daily_history(
    fact_media_daily: DataFrame, visitor_days: DataFrame, media_id: str | None
) -> DataFrame:
    """Return one media's reported counters and event-derived metrics for every day that has either."""
    media_filter = F.col("media_id") == media_id
    counters = ["load_count", "play_count", "play_rate", "hours_watched"]
    reported_df = fact_media_daily.filter(media_filter).select(
        "media_id", "date", *counters
    )
    event_metrics_df = visitor_days.filter(media_filter).withColumnRenamed(
        "play_count", "event_plays"
    )
    return (
        union_all([reported_df, event_metrics_df])
        .groupBy("media_id", "date")
        .agg(
            *[F.max(name).alias(name) for name in counters],
            F.count("event_plays").alias("visitors"),
            total("event_plays").alias("event_plays"),
            F.sum("total_watch_time_seconds").alias("watch_seconds"),
        )
    )


def load_anomalies(
    media_days: DataFrame, lookback_weeks: int = 6, threshold: float = 4.0
) -> DataFrame:
    """Detect media-days whose loads are anomalous for that weekday, e.g. due to a campaign or a broken embed.

    ``expected_loads`` is the same-weekday median over the previous ``lookback_weeks`` and needs at least
    three observations. ``score`` is the deviation in standard deviations, after an Anscombe transform that
    makes it comparable between low- and high-traffic media. Loads must also be at least twice or at most
    half the expected value. The latest date in the table is still incomplete and is excluded.
    """
    weekday_window = Window.partitionBy("media_id", F.weekday("date")).orderBy(
        F.unix_date("date")
    )
    prior_loads = F.sort_array(
        F.collect_list("load_count").over(
            weekday_window.rangeBetween(-7 * lookback_weeks, -1)
        )
    )
    middle_values = [
        F.get("earlier", F.shiftright(F.size("earlier") - offset, 1))
        for offset in (0, 1)
    ]
    loads = F.col("load_count")
    expected = F.col("expected_loads")
    return (
        media_days.filter(
            (loads >= 0) & (F.col("date") < media_days.agg(F.max("date")).scalar())
        )
        .withColumn("earlier", prior_loads)
        .filter(F.size("earlier") >= 3)
        .select(
            "media_id",
            "date",
            loads,
            ((middle_values[0] + middle_values[1]) / 2).alias("expected_loads"),
        )
        .withColumn("score", 2 * (F.sqrt(loads + 0.375) - F.sqrt(expected + 0.375)))
        .filter(
            (F.abs("score") >= threshold)
            & ((loads >= 2 * expected) | (loads <= expected / 2))
        )
    )


def launches(
    media_days: DataFrame, media: DataFrame, window_days: Sequence[int] = (7, 28, 90)
) -> DataFrame:
    """Sum each media's plays in its first days, so that old and new videos can be compared at the same age.

    Each window starts on the UTC creation date, and its total is null until all its days are complete.
    """

    def sum_launch_plays(days: int) -> Column:
        plays_in_window = F.when(
            F.datediff("date", "launched_on").between(0, days - 1), F.col("play_count")
        )
        return F.when(F.col("age") >= days, total(plays_in_window)).alias(
            f"plays_{days}d"
        )

    return (
        media.filter(F.col("created_at").isNotNull())
        .withColumn("launched_on", utc_date("created_at"))
        .withColumn(
            "age", F.datediff(media_days.agg(F.max("date")).scalar(), "launched_on")
        )
        .join(media_days, "media_id", "left")
        .groupBy("media_id", "title", "launched_on", "age")
        .agg(*map(sum_launch_plays, window_days))
        .drop("age")
    )


def compare_media(fact_media_daily: DataFrame, media: DataFrame) -> DataFrame:
    """Compare totals across media. ``visitor_days`` sums daily uniques, so a returning visitor is counted again."""
    totals = fact_media_daily.groupBy("media_id").agg(
        *_sum_counters(), total("unique_visitors").alias("visitor_days")
    )
    minutes = (F.col("duration_seconds") / 60).alias("duration_minutes")
    return totals.join(media, "media_id", "left").select(
        "media_id", "title", minutes, *_metric_columns(), "visitor_days"
    )


def lifetime_plays(cumulative: DataFrame, media: DataFrame) -> DataFrame:
    """Return each media's reported lifetime plays per snapshot, with the change since the previous snapshot."""
    snapshot_window = Window.partitionBy("media_id").orderBy("snapshot_date")
    return (
        cumulative.join(media, "media_id", "left")
        .select(
            "media_id",
            "snapshot_date",
            "title",
            "play_count",
            F.lag("snapshot_date").over(snapshot_window).alias("previous_date"),
            (F.col("play_count") - F.lag("play_count").over(snapshot_window)).alias(
                "plays_gained"
            ),
        )
        .orderBy("media_id", "snapshot_date")
    )


def hourly_watch_time(plays: DataFrame) -> DataFrame:
    """Aggregate plays and estimated watch time per channel and UTC hour, a finer grain than the service reports."""
    return (
        plays.filter(F.col("received_at").isNotNull())
        .groupBy("channel", utc_hour("received_at").alias("hour_start"))
        .agg(F.count("*").alias("plays"), F.sum(watch_seconds()).alias("watch_seconds"))
    )
