"""Individual ingestion steps, run against an archive's recorded responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.times import parse_instant
from viewlake.ingest import calls, watermarks
from viewlake.ingest.recorded import RecordedService
from viewlake.ingest.service import OK, VISITOR_LIST, build_requests
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.session import run_concurrently
from viewlake.sources import feeds
from viewlake.sources.archive import DEFAULT_RECORDING_DATE, Archive
from viewlake.sources.pages import inspect_pages


def _load_recorded_service(spark: SparkSession, folder: str) -> RecordedService:
    return RecordedService(Archive(spark, folder).responses())


def _load_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return watermarks.parse_cursors(Archive(spark, folder).watermarks())


def fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every recorded request, retrying transient failures with backoff, and return the outcomes."""
    service = _load_recorded_service(spark, folder)
    results = service.fetch(service.recorded_requests()).withColumn(
        "ok", calls.succeeded()
    )
    body = F.when(F.col("ok"), F.col("body")).alias("body")
    return results.select(
        "feed", "resource", "page", "attempts", "status", "ok", "wait_seconds", body
    )


def fetch_paged_feed(spark: SparkSession, folder: str, max_pages: int = 0) -> DataFrame:
    """Paginate each list from page 1 and return its request, page and record counts and stop reason."""
    service = _load_recorded_service(spark, folder)
    paged_feeds = [feeds.EVENTS.name, VISITOR_LIST]
    return calls.summarize_pagination(
        calls.with_body_shape(
            service.walk(service.first_pages(paged_feeds), paged_feeds, max_pages)
        )
    )


def _fetch_event_pages(service: RecordedService) -> DataFrame:
    return calls.with_body_summary(
        service.walk(service.first_pages([feeds.EVENTS.name]), [feeds.EVENTS.name])
    )


def visitor_refresh_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of all visitors in the run's events, whose profiles must be refreshed."""
    return calls.extract_visitor_keys(
        _fetch_event_pages(_load_recorded_service(spark, folder))
    )


def scan_raw_feed(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RECORDING_DATE
) -> DataFrame:
    """Land the recorded event pages and read them back with source metadata, flagging corrupt pages."""
    responses = (
        Archive(spark, folder)
        .responses()
        .filter((F.col("feed") == feeds.EVENTS.name) & (F.col("status") == OK))
    )
    pages = responses.filter(F.col("body").rlike(r"\S")).withColumnRenamed(
        "resource", "media_id"
    )
    bronze = Lake.temporary(spark).bronze()
    bronze.land(
        feeds.EVENTS, pages.withColumn("ingest_date", F.lit(run_date)), [run_date]
    )
    bronze.publish()
    return inspect_pages(bronze.pages(feeds.EVENTS), feeds.EVENTS).select(
        "ingest_date",
        "path_media_id",
        "corrupt",
        "event_key",
        "media_id",
        "visitor_key",
        parse_instant(F.col("received_at")).alias("received_at"),
        "percent_viewed",
        "city",
        "user_agent_details.browser",
        F.col("user_agent_details.mobile").alias("is_mobile"),
    )


def advance_watermarks(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RECORDING_DATE
) -> DataFrame:
    """Advance each saved cursor to the latest value in the recorded responses and flag those that changed."""
    service = _load_recorded_service(spark, folder)
    cursors = Lake.temporary(spark).cursors()
    cursors.restore(_load_cursors(spark, folder))
    daily_feeds = [feeds.DAILY_STATS.name]
    paged_feeds = [feeds.EVENTS.name, VISITOR_LIST]
    results = service.fetch(service.first_pages(daily_feeds), daily_feeds).union(
        service.walk(service.first_pages(paged_feeds), paged_feeds)
    )
    cursors.prepare(watermarks.extract_watermarks(calls.with_body_summary(results)))
    cursors.commit(run_date, run_id="recorded")
    return watermarks.advance_cursors(cursors.before(run_date), cursors.read())
