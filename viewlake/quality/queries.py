"""Entry points that run the data-quality checks on a folder containing a lake or an archive of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.ingest.service import OK
from viewlake.ingest.watermarks import parse_cursors
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.plans.gold_stage import check_referential_integrity
from viewlake.quality import agreement, reconcile
from viewlake.quality import feeds as feed_checks
from viewlake.session import union_all
from viewlake.sources import feeds
from viewlake.sources.archive import Archive
from viewlake.sources.scratch import create_scratch_folder
from viewlake.sources.tables import Table, TableStore

RECONCILIATION_LOG = Table(
    "bronze_vs_silver", partition_by="run_date", file_format="json"
)


def scan_optional_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed presence per run date, distinguishing an empty optional feed from a missing required one."""
    layers = Layers.open(spark, folder)
    return feed_checks.feed_presence({feed: layers.raw(feed) for feed in feeds.FEEDS})


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's fields and JSON types to detect new, missing or retyped fields.

    Reads a lake's bronze pages, or an archive's recorded API responses.
    """
    lake = Lake(spark, folder)
    if not lake.exists():
        return feed_checks.profile_schema_drift(
            Archive(spark, folder).responses().filter(F.col("status") == OK)
        )
    bronze = lake.bronze()
    pages = [
        bronze.pages(feed).withColumn("feed", F.lit(feed.name)) for feed in feeds.FEEDS
    ]
    return feed_checks.profile_schema_drift(union_all(pages))


def duplicate_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find event keys that are duplicated within a run, as exact duplicates or as conflicting rows."""
    return feed_checks.find_duplicate_keys(
        Layers.open(spark, folder).raw(feeds.EVENTS), "event_key"
    )


def daily_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far back and by how much the service restates daily counters."""
    return feed_checks.summarize_restatements(
        Layers.open(spark, folder).raw(feeds.DAILY_STATS)
    )


def event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fields the service has changed in re-ingested events."""
    return feed_checks.summarize_corrections(
        Layers.open(spark, folder).raw(feeds.EVENTS)
    )


def event_field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each event field's fill rate per run, to detect fields that the service stops populating."""
    event_versions = silver.EVENTS.copies(Layers.open(spark, folder).raw(feeds.EVENTS))
    return feed_checks.field_completeness(event_versions, "event_key")


def cursor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compare saved cursors with the ingested data to find those that would make a run skip days."""
    layers = Layers.open(spark, folder)
    lake = Lake(spark, folder)
    cursors = (
        lake.cursors().read()
        if lake.exists()
        else parse_cursors(Archive(spark, folder).watermarks())
    )
    return feed_checks.cursor_health(
        cursors, layers.raw(feeds.DAILY_STATS), layers.raw(feeds.EVENTS)
    )


def late_event_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of days between event time and first ingestion."""
    return feed_checks.arrival_delays(Layers.open(spark, folder).raw(feeds.EVENTS))


def reconcile_bronze_silver(
    spark: SparkSession, folder: str, log_folder: str | None = None
) -> DataFrame:
    """Compare each run's bronze counts with the resulting silver row counts, and write a JSON log per run date."""
    layers = Layers.open(spark, folder)
    raw_by_table = {
        table: layers.raw(table.feed)
        for table in (silver.EVENTS, silver.VISITORS, silver.DAILY_STATS)
    }
    log_store = TableStore(spark, log_folder or create_scratch_folder(spark, "log"))
    log_store.write(RECONCILIATION_LOG, reconcile.bronze_vs_silver(raw_by_table))
    log_store.publish()
    return log_store.read(RECONCILIATION_LOG)


def watch_time_estimate_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare watch time estimated from events with the hours that the service reports."""
    layers = Layers.open(spark, folder)
    plays = layers.plays("received_at", "percent_viewed", "duration_seconds")
    return agreement.watch_time_estimate_gap(layers.media_days(), plays)


def visitor_profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the overlap between the account's profiles and viewers of tracked media, and count stale profiles."""
    layers = Layers.open(spark, folder)
    profiles = layers.silver(silver.VISITORS, "visitor_key", "last_active_at")
    return agreement.profile_coverage(layers.plays("received_at"), profiles)


def missing_stat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Report the gaps in each media's daily series and the plays that fall within them."""
    layers = Layers.open(spark, folder)
    return agreement.missing_days(layers.media_days(), layers.plays("received_at"))
