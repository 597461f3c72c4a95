"""Incrementally maintained streaming summaries that reuse the batch transformations.

``media`` is the static table of tracked media. Groups are recomputed only when their events change,
so rerun a job from empty state to apply metadata changes to historical aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import utc_date, utc_hour
from viewlake.model import gold
from viewlake.operators.joins import broadcast_if_small
from viewlake.reports.performance import hourly_watch_time, monthly_totals
from viewlake.sources.scratch import materialize
from viewlake.sources.tables import Table
from viewlake.streaming.jobs import Summary


def static_media(media: DataFrame) -> DataFrame:
    """Materialize the tracked media once to avoid recomputing it per batch, and broadcast it if small."""
    return broadcast_if_small(materialize(media, "media"))


def monthly_media_summary() -> Summary:
    """Build a summary of monthly totals per media, where a restated day replaces its previous values."""
    return Summary(
        Table(
            "monthly_totals",
            ("media_id", "month_start"),
            partition_by="month_start",
            patched=True,
        ),
        columns=("media_id", "date", "load_count", "play_count", "hours_watched"),
        scope={"media_id": F.col("media_id"), "month_start": F.trunc("date", "month")},
        compute=monthly_totals,
    )


def media_day_audience(media: DataFrame) -> Summary:
    """Build a summary of exact play and unique visitor counts per media and day."""
    return Summary(
        Table(
            "media_day_audience",
            ("media_id", "date"),
            partition_by="date",
            monthly=True,
            patched=True,
        ),
        columns=("media_id", "visitor_key", "received_at"),
        scope={"media_id": F.col("media_id"), "date": utc_date("received_at")},
        compute=lambda events: gold.media_day_audience(
            gold.tracked_plays(events, media.select("media_id"))
        ),
    )


def channel_hours(media: DataFrame) -> Summary:
    """Build a summary of play counts and estimated watch time per channel and hour, with the UTC ``date``."""

    def compute(events: DataFrame) -> DataFrame:
        plays = gold.tracked_plays(
            events, media.select("media_id", "channel", "duration_seconds")
        )
        return hourly_watch_time(plays).withColumn("date", utc_date("hour_start"))

    return Summary(
        Table(
            "hourly_watch_time",
            ("date", "hour_start"),
            partition_by="date",
            monthly=True,
            patched=True,
        ),
        columns=("media_id", "visitor_key", "received_at", "percent_viewed"),
        scope={"date": utc_date("received_at"), "hour_start": utc_hour("received_at")},
        compute=compute,
    )


def visitor_activity(media: DataFrame) -> Summary:
    """Build a summary of each visitor's play and media counts, first and last play, and latest media and country."""

    def compute(events: DataFrame) -> DataFrame:
        activity = gold.visitor_activity(
            gold.tracked_plays(events, media.select("media_id")),
            ["media_id", "country"],
        )
        return activity.withColumnRenamed("media_id", "last_media_id")

    return Summary(
        Table("visitor_activity", ("visitor_id",), patched=True),
        columns=("event_key", "media_id", "visitor_key", "received_at", "country"),
        scope={"visitor_id": F.col("visitor_key")},
        compute=compute,
    )
