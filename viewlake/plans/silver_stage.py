"""The silver stage: parse landed pages into typed records and merge them into the silver tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.functions.times import utc_midnight
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.model.calendar import build_calendar, calendar_span
from viewlake.model.silver import SilverTable
from viewlake.operators.latest import all_not_null, latest_per_key
from viewlake.quality.inventory import row_counts
from viewlake.session import run_concurrently
from viewlake.sources.archive import Archive
from viewlake.sources.merge import merge_into
from viewlake.sources.pages import LandingZone
from viewlake.sources.scratch import materialize
from viewlake.sources.tables import TableStore

STAGE = "silver"

_EMPTY_BRONZE_COUNTS = {"bronze_records": 0, "bronze_distinct_keys": 0}


class MissingFeedError(FileNotFoundError):
    """A required feed has no landed pages."""


def _deduplicate_and_count(
    table: SilverTable, raw_df: DataFrame, observation: Observation
) -> DataFrame:
    """Deduplicate by key, counting the raw records in the same pass so that pages are parsed only once.

    Records with a null key are also counted, as a single distinct key.
    """
    typed_df = table.conform(raw_df)
    keys = table.record_keys(typed_df)
    deduplicated_df = latest_per_key(
        typed_df, keys, table.recency, count_as="copies"
    ).observe(
        observation,
        total("copies").alias("bronze_records"),
        F.count("*").alias("bronze_distinct_keys"),
    )
    return table.unfold(deduplicated_df.filter(all_not_null(keys)).drop("copies"))


def _load_table(
    store: TableStore, bronze: LandingZone, table: SilverTable, ingest_date: date | None
) -> dict:
    """Merge one date's pages into a table, or rebuild it from all pages. Return the raw counts."""
    overwrite = ingest_date is None or table not in store
    raw_df = bronze.records(table.feed, ingest_date)
    if not bronze.has_pages(table.feed, ingest_date):
        if overwrite:
            store.write(table, table.copies(raw_df))
        return _EMPTY_BRONZE_COUNTS

    observation = Observation()
    deduplicated_df = _deduplicate_and_count(table, raw_df, observation)
    if overwrite:
        store.write(table, deduplicated_df)
    elif table.is_snapshot and not store.has_data(table, [ingest_date]):
        store.write(
            table,
            deduplicated_df.withColumn("ingest_date", F.lit(ingest_date)),
            replacing=[ingest_date],
        )
    elif table.patched and all(day < ingest_date for day in store.partitions(table)):
        # The latest run takes precedence for every key, so there is no need to read existing rows.
        store.patch(table, deduplicated_df)
    else:
        merge_into(store, table, materialize(deduplicated_df, table.name))
    return observation.get


def _require_feeds(
    store: TableStore, bronze: LandingZone, ingest_date: date | None
) -> None:
    """Raise if a run is missing a required feed, or if a rebuild would empty its table because it has no pages."""
    required = [
        table
        for table in silver.FEED_TABLES
        if table.feed.required and (ingest_date or store.has_data(table))
    ]
    missing = [
        table.feed.name
        for table in required
        if not bronze.has_pages(table.feed, ingest_date)
    ]
    if missing:
        raise MissingFeedError(
            f"nothing landed for {', '.join(missing)} on {ingest_date or 'any date'}"
        )


def write_calendar(store: TableStore) -> None:
    """Update the calendar to match the date range of the stored data.

    Only rows at or beyond the current bounds can extend it, and file statistics let the scan skip the
    rest. A full scan is needed only if no rows reach one of the bounds anymore.
    """
    media_days = store.read(silver.DAILY_STATS)
    events = store.read(silver.EVENTS)
    if silver.CALENDAR in store:
        start, end = (
            store.read(silver.CALENDAR).agg(F.min("date"), F.max("date")).first()
        )
        day = F.col("date")
        event_time = F.col("received_at")
        reaches_bounds = (event_time < utc_midnight(F.date_add(F.lit(start), 1))) | (
            event_time >= utc_midnight(F.lit(end))
        )
        span_df = calendar_span(
            media_days.filter((day <= start) | (day >= end)),
            events.filter(reaches_bounds),
        )
        span = span_df.first()
        if span == (start, end):
            return
        if span["first"] <= start and end <= span["last"]:
            store.write(silver.CALENDAR, build_calendar(span_df))
            return
    store.write(silver.CALENDAR, build_calendar(calendar_span(media_days, events)))


def run_silver(
    lake: Lake, run_date: date, full_rebuild: bool = False
) -> dict[str, int]:
    """Merge the run date's pages into silver and return the tables' row counts.

    With ``full_rebuild``, every table is rebuilt from all landed pages instead. Events and visitors
    are optional, since a day without activity has none; all other feeds are required. The tables
    are published atomically, and rerunning a date is idempotent.
    """
    store, bronze = lake.silver(), lake.bronze()
    ingest_date = None if full_rebuild else run_date
    with lake.log(STAGE, run_date).recording(
        run_id=lake.cursors().run_id(run_date), full_rebuild=full_rebuild
    ) as log:
        _require_feeds(store, bronze, ingest_date)
        load = partial(_load_table, store, bronze, ingest_date=ingest_date)
        tasks = {table.feed.name: partial(load, table) for table in silver.FEED_TABLES}
        log.note(raw_counts=run_concurrently(lake.spark, tasks))
        write_calendar(store)
        counts = row_counts(store, silver.TABLES)
        log.note(row_counts=counts)
        store.publish(run_date=str(run_date))
    return counts


def compact_silver(lake: Lake, only_if_costly: bool = False) -> None:
    """Compact the patches from earlier merges in all silver tables, or only in those that are costly to read.

    Readers see the same rows throughout.
    """
    store = lake.silver()
    if tables := [
        table
        for table in silver.FEED_TABLES
        if not only_if_costly or store.is_costly_to_read(table)
    ]:
        run_concurrently(
            lake.spark, {table: partial(store.compact, table) for table in tables}
        )
        store.publish()


def _import_exploded(store: TableStore, table: SilverTable, raw_df: DataFrame) -> None:
    """Merge snapshots that explode into many rows. New dates need no sort or shuffle after the explode."""
    typed_df = table.conform(raw_df)
    keys = table.record_keys(typed_df)
    records = typed_df.filter(all_not_null(keys))
    partition_sizes = table.partition_sizes(records)
    if store.has_data(table, partition_sizes):
        merge_into(store, table, table.unfold(records))
        return
    if table in store:
        records = latest_per_key(records, keys, table.recency)
    partitioned_df = materialize(records, table.name, partition_by=table.partition_by)
    store.write_by_day(
        table, table.unfold(partitioned_df), partition_sizes, replacing=[]
    )


def import_silver(
    lake: Lake,
    archive: Archive,
    table_columns: Mapping[SilverTable, Sequence[str]] | None = None,
) -> None:
    """Merge an archive's records directly into silver, without landing them as pages first.

    For a lake that serves a single job, ``table_columns`` maps each table to load to the columns the
    job reads. An empty sequence keeps all columns.
    """
    store = lake.silver()

    def import_table(table: SilverTable, columns: Sequence[str]) -> None:
        if table.is_unfolded and not columns:
            _import_exploded(store, table, archive.records(table.feed))
            return
        selected_columns = (
            list(dict.fromkeys([*table.keys, *columns, *table.recency]))
            if columns
            else []
        )
        record_versions = table.copies(archive.records(table.feed))
        merge_into(
            store,
            table,
            Layers(archive).silver(table, *selected_columns),
            reduced=True,
            copies=record_versions,
        )

    tables = table_columns or dict.fromkeys(silver.FEED_TABLES, ())
    run_concurrently(
        lake.spark,
        {
            table: partial(import_table, table, columns)
            for table, columns in tables.items()
        },
    )
    if all(table in store for table in silver.FEED_TABLES):
        write_calendar(store)
    store.publish()
