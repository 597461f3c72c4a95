"""Build individual model tables and their intermediate DataFrames from an archive or a lake.

Silver tables are merged into, and gold tables overwrite, the table stored in the ``into`` folder, which
defaults to a new scratch folder. In both cases the result is read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import Layers
from viewlake.model import history, silver
from viewlake.model.silver import SilverTable
from viewlake.sources.merge import merge_into
from viewlake.sources.scratch import create_scratch_folder
from viewlake.sources.tables import Table, TableStore


def _read_typed_records(
    spark: SparkSession, folder: str, table: SilverTable
) -> DataFrame:
    return table.copies(Layers.open(spark, folder).raw(table.feed))


def _store(spark: SparkSession, into: str | None) -> TableStore:
    return TableStore(spark, into or create_scratch_folder(spark, "tables"))


def _merge_silver_table(
    spark: SparkSession, folder: str, table: SilverTable, into: str | None
) -> DataFrame:
    """Merge all records of a feed into its silver table and return the stored result."""
    store = _store(spark, into)
    merge_into(
        store,
        table,
        table.latest(Layers.open(spark, folder).raw(table.feed)),
        reduced=True,
    )
    store.publish()
    return store.read(table)


def _overwrite_gold_table(table: Table, rows: DataFrame, into: str | None) -> DataFrame:
    """Overwrite a gold table and return the stored result."""
    store = _store(rows.sparkSession, into)
    store.write(table, rows)
    store.publish()
    return store.read(table)


def _build_gold_table(
    spark: SparkSession, folder: str, table: Table, into: str | None
) -> DataFrame:
    return _overwrite_gold_table(table, Layers.open(spark, folder).gold(table), into)


def typed_media(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested metadata snapshots, typed and flattened, without writing them."""
    return _read_typed_records(spark, folder, silver.MEDIA)


def explode_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all ingested engagement curves into one row per position, without writing them."""
    return _read_typed_records(spark, folder, silver.CURVES)


def typed_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested daily media stats with a valid date, including restatements."""
    return _read_typed_records(spark, folder, silver.DAILY_STATS)


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested events with a non-null key, typed and flattened, including duplicates."""
    return _read_typed_records(spark, folder, silver.EVENTS)


def typed_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested visitor profiles with a non-null key, typed and flattened, including duplicates."""
    return _read_typed_records(spark, folder, silver.VISITORS)


def typed_stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's lifetime totals per media in the silver schema."""
    return _read_typed_records(spark, folder, silver.STATS_SNAPSHOTS)


def silver_media(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Build the silver table of typed, flattened metadata snapshots, with the channel derived from the title."""
    return _merge_silver_table(spark, folder, silver.MEDIA, into)


def silver_daily_stats(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Build the silver table with the latest stats for each media and date."""
    return _merge_silver_table(spark, folder, silver.DAILY_STATS, into)


def silver_events(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Build the silver table with the most recently ingested record for each viewing event."""
    return _merge_silver_table(spark, folder, silver.EVENTS, into)


def silver_visitors(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Build the silver table with the latest profile for each visitor."""
    return _merge_silver_table(spark, folder, silver.VISITORS, into)


def visitor_day_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plays, watch depth and estimated watch time per media, visitor and day, using only events."""
    return Layers.open(spark, folder).visitor_days()


def media_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each media's metadata, with validity dates."""
    return history.build_media_versions(Layers.open(spark, folder).silver(silver.MEDIA))


def watch_time_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute watch time using both each video's duration as of play time and its latest duration."""
    layers = Layers.open(spark, folder)
    return history.watch_time_as_of(
        layers.plays("received_at", "percent_viewed"), layers.silver(silver.MEDIA)
    )
