"""Queries that replay an archive through each streaming job, starting from empty state in scratch storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.model.silver import SilverTable
from viewlake.sources.archive import Archive
from viewlake.sources.scratch import create_scratch_folder
from viewlake.streaming import summaries
from viewlake.streaming.jobs import DefectCountJob, MergeJob, Summary
from viewlake.streaming.replay import replay

_PLAY_FIELDS = ("event_key", "media_id", "visitor_key", "received_at", "percent_viewed")


def _tracked_media(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return summaries.static_media(Layers(Archive(spark, folder)).media(*columns))


def _replay_merge_job(
    spark: SparkSession,
    folder: str,
    table: SilverTable,
    summary: Summary | None = None,
    fields: Sequence[str] = (),
) -> DataFrame:
    return replay(
        Archive(spark, folder),
        MergeJob(spark, create_scratch_folder(spark, "stream"), table, summary),
        fields,
    )


def stream_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed events into the silver events table. All columns are stored; a subset is returned."""
    events = _replay_merge_job(spark, folder, silver.EVENTS)
    return events.select(*_PLAY_FIELDS, "country", "conversion_type", "ingest_date")


def stream_restated_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly totals per media as daily counters arrive and are restated."""
    return _replay_merge_job(
        spark, folder, silver.DAILY_STATS, summaries.monthly_media_summary()
    )


def stream_media_day_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain exact daily play and unique visitor counts per media as events arrive and are corrected."""
    summary = summaries.media_day_audience(_tracked_media(spark, folder))
    return _replay_merge_job(spark, folder, silver.EVENTS, summary, _PLAY_FIELDS)


def stream_visitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each visitor's activity and latest location as events arrive."""
    summary = summaries.visitor_activity(_tracked_media(spark, folder))
    return _replay_merge_job(
        spark, folder, silver.EVENTS, summary, (*_PLAY_FIELDS, "ip", "country")
    )


def stream_hourly_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly play counts and estimated watch time per channel as events arrive."""
    summary = summaries.channel_hours(
        _tracked_media(spark, folder, "channel", "duration_seconds")
    )
    return _replay_merge_job(spark, folder, silver.EVENTS, summary, _PLAY_FIELDS).drop(
        "date"
    )


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count defective event records per run and media as they are ingested."""
    job = DefectCountJob(spark, create_scratch_folder(spark, "stream"))
    return replay(Archive(spark, folder), job, (*_PLAY_FIELDS, "path_media_id"))
