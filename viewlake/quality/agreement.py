"""Consistency checks between feeds that describe the same viewing activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.functions.times import SECONDS_PER_HOUR, utc_date
from viewlake.model.gold import watch_seconds
from viewlake.reports.curves import sample_curves
from viewlake.session import union_all


def daily_vs_cumulative(
    media: DataFrame, media_days: DataFrame, lifetime: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compare summed daily counters and event plays with the reported lifetime totals, per tracked media.

    ``lifetime`` is a single snapshot, and ``plays`` has a ``play_count`` per row, as visitor-days do. The
    daily feed omits sparse early days, so a small negative ``play_gap`` is expected.
    """
    daily = media_days.groupBy("media_id").agg(
        F.sum("load_count").alias("daily_loads"),
        F.sum("play_count").alias("daily_plays"),
    )
    reported = lifetime.select(
        "media_id",
        F.col("load_count").alias("cumulative_loads"),
        F.col("play_count").alias("cumulative_plays"),
    )
    observed = plays.groupBy("media_id").agg(F.sum("play_count").alias("event_plays"))
    joined = (
        media.join(daily, "media_id", "left")
        .join(reported, "media_id", "left")
        .join(observed, "media_id", "left")
    )
    return joined.fillna(0, ["daily_loads", "daily_plays", "event_plays"]).select(
        "media_id",
        "title",
        "daily_loads",
        "cumulative_loads",
        "daily_plays",
        "cumulative_plays",
        "event_plays",
        F.try_divide(
            F.col("daily_plays") - F.col("cumulative_plays"), "cumulative_plays"
        ).alias("play_gap"),
    )


def lifetime_growth_gap(media_days: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Compare the change in lifetime plays with the daily counters, per media and pair of consecutive snapshots.

    This shows when the two feeds diverged. Runs start early, so a snapshot is assumed to cover the days
    before its date. A window per media assigns each day to its snapshot, avoiding a range join.
    """
    recent = media_days.filter(
        F.col("date") >= cumulative.agg(F.min("snapshot_date")).scalar()
    )
    timeline = union_all(
        [
            recent.select("media_id", "date", "play_count"),
            cumulative.select(
                "media_id", "snapshot_date", F.col("play_count").alias("lifetime")
            ),
        ]
    )
    effective_date = F.coalesce("date", F.date_sub("snapshot_date", 1))
    media_window = Window.partitionBy("media_id").orderBy("snapshot_date")
    plays_gained = F.col("lifetime") - F.lag("lifetime").over(media_window)
    return (
        timeline.withColumn(
            "snapshot_date",
            F.min("snapshot_date").over(media_window.orderBy(effective_date.desc())),
        )
        .groupBy("media_id", "snapshot_date")
        .agg(
            F.max("lifetime").alias("lifetime"),
            total("play_count").alias("daily_plays"),
        )
        .select(
            "media_id",
            "snapshot_date",
            F.lag("snapshot_date").over(media_window).alias("previous_date"),
            plays_gained.alias("plays_gained"),
            "daily_plays",
            (plays_gained - F.col("daily_plays")).alias("unexplained_plays"),
        )
        .filter(F.col("previous_date").isNotNull())
    )


def curve_estimate_gap(
    curves: DataFrame, plays: DataFrame, percents: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Compare viewer retention on the reported curve with an estimate from events, per media and video position.

    A large gap means that events are missing, or that viewers seek so often that the percentage viewed
    is a poor proxy for the position reached.
    """
    watch_depth = F.col("percent_viewed")
    retention_rates = [
        F.avg((watch_depth >= percent / 100).cast("int")) for percent in percents
    ]
    event_retention = (
        plays.filter(watch_depth.isNotNull())
        .groupBy("media_id")
        .agg(F.count("*").alias("plays"), F.array(*retention_rates).alias("reached"))
    )
    initial_reading = F.col("readings")[0]
    points = [
        F.struct(
            F.lit(percent).alias("position_pct"),
            "plays",
            (F.col("readings")[index + 1] / initial_reading).alias("reported_share"),
            F.col("reached")[index].alias("event_share"),
        )
        for index, percent in enumerate(percents)
    ]
    return (
        sample_curves(curves, (0, *percents))
        .filter(initial_reading > 0)
        .join(event_retention, "media_id")
        .select("media_id", F.inline(F.array(*points)))
        .withColumn("gap", F.col("event_share") - F.col("reported_share"))
    )


def watch_time_estimate_gap(media_days: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare watch hours estimated from events with reported hours, per media, over the days that have both."""
    estimates = plays.groupBy("media_id", utc_date("received_at").alias("date")).agg(
        F.sum(watch_seconds() / SECONDS_PER_HOUR).alias("estimate")
    )
    comparable = media_days.join(estimates, ["media_id", "date"]).filter(
        F.col("hours_watched").isNotNull() & F.col("estimate").isNotNull()
    )
    totals = comparable.groupBy("media_id").agg(
        F.count("*").alias("days"),
        F.sum("hours_watched").alias("reported_hours"),
        F.sum("estimate").alias("estimated_hours"),
    )
    return totals.withColumn("ratio", F.try_divide("estimated_hours", "reported_hours"))


def profile_coverage(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize the overlap of viewers and profiles, counting profiles older than the last play as stale."""
    viewers = plays.groupBy("visitor_key").agg(
        F.count("*").alias("plays"), F.max("received_at").alias("last_play_at")
    )
    profile_activity = profiles.select(
        "visitor_key", "last_active_at", F.lit(True).alias("has_profile")
    )
    status = (
        F.when(F.col("has_profile").isNull(), "no_profile")
        .when(F.col("plays").isNull(), "no_plays")
        .when(
            F.col("last_active_at").isNull()
            | (F.col("last_active_at") < F.col("last_play_at")),
            "stale",
        )
        .otherwise("current")
    )
    return (
        viewers.join(profile_activity, "visitor_key", "full")
        .groupBy(status.alias("status"))
        .agg(F.count("*").alias("visitors"), total("plays").alias("plays"))
    )


def missing_days(media_days: DataFrame, plays: DataFrame) -> DataFrame:
    """Find the gaps within each media's daily series and count the plays in each gap.

    Reported dates and play dates are unioned into one timeline per media, so assigning plays to gaps
    needs a sort of at most one row per date rather than a range join.
    """
    reported = media_days.select("media_id", "date", F.col("date").alias("reported"))
    played = plays.filter(F.col("received_at").isNotNull()).select(
        "media_id", utc_date("received_at").alias("date")
    )
    timeline = (
        union_all([reported, played])
        .groupBy("media_id", "date")
        .agg(F.max("reported").alias("reported"), F.count("*").alias("rows"))
    )
    preceding_window = (
        Window.partitionBy("media_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each interval runs from the day after one reported date through the next reported date, inclusive.
    intervals = (
        timeline.withColumn(
            "gap_start", F.date_add(F.max("reported").over(preceding_window), 1)
        )
        .groupBy("media_id", "gap_start")
        .agg(
            F.date_sub(F.max("reported"), 1).alias("gap_end"),
            total(F.when(F.col("reported").isNull(), F.col("rows"))).alias(
                "event_plays"
            ),
        )
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).alias("days")
    return intervals.select(
        "media_id", "gap_start", "gap_end", gap_days, "event_plays"
    ).filter(F.col("days") > 0)
