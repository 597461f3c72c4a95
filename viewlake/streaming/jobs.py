"""Streaming jobs that write their results to tables.

The source service can correct and restate records at any time, so all late data is accepted and no
watermark is set. A streaming aggregation cannot retract a superseded record's contribution, and
streaming deduplication keeps the first record rather than the latest. Each micro-batch is therefore
upserted into a keyed table, and only the affected summary groups are recomputed. Both are stored as
patches, so a batch writes about as many rows as it contains. A batch that is large relative to the
table affects most of the summary anyway, so it triggers a full rewrite of both.

The table and summary are published atomically and merges are idempotent, so Spark can safely
reprocess a batch after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from viewlake.model.silver import SilverTable
from viewlake.quality.feeds import count_event_defects
from viewlake.session import run_concurrently, create_local_df
from viewlake.sources import feeds
from viewlake.sources.feeds import Feed
from viewlake.sources.merge import Merge, merge_into
from viewlake.sources.pieces import FullRefresh, RefreshScope, PartialRefresh
from viewlake.sources.scratch import materialize, scoped_scratch_folder
from viewlake.sources.tables import Table, TableStore


class StreamJob(Protocol):
    """A resumable streaming job that stores its tables and checkpoint in one folder."""

    feed: Feed

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream of the feed's raw records; the caller sets a trigger and starts it."""

    def result(self) -> DataFrame:
        """Return the job's latest published output."""


def _create_publishing_sink(
    stream: DataFrame, folder: str, write_batch: Callable[[TableStore, DataFrame], None]
) -> DataStreamWriter:
    """Create a sink that calls ``write_batch`` on each micro-batch and then publishes the folder's tables."""
    store = TableStore(stream.sparkSession, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store.reopened()
        write_batch(store, batch_df)
        store.publish(batch_id=batch_id)

    return stream.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )


@dataclass(frozen=True)
class Summary:
    """An aggregate of a keyed source table that can be refreshed incrementally.

    Attributes:
        table: The output table. It is keyed by the ``scope`` columns and may be partitioned only by one of them.
        columns: The source columns that the aggregate depends on.
        scope: The summary columns that identify a group to refresh, mapped to their expressions over a source row.
        compute: Aggregates all source rows of the selected groups into their summary rows.
    """

    table: Table
    columns: Sequence[str]
    scope: dict[str, Column]
    compute: Callable[[DataFrame], DataFrame]

    def refresh(
        self,
        store: TableStore,
        source: Table,
        refresh_scope: RefreshScope = FullRefresh(),
    ) -> None:
        refresh_scope.replace(
            store,
            self.table,
            self.compute(
                refresh_scope.select(store.read(source)).select(*self.columns)
            ),
        )

    def follow(self, store: TableStore, source: Table, merge: Merge) -> None:
        """Apply a merge to the source table and refresh the groups that gain or lose rows.

        A large batch triggers a full refresh to avoid collecting batch keys or group keys on the driver.
        """
        if merge.is_large():
            merge.rewrite()
            self.refresh(store, source)
            return
        changed_keys = (
            merge.changes(self.columns)
            .withColumns(self.scope)
            .select(*self.scope)
            .distinct()
        )
        with scoped_scratch_folder(store.spark, "batch") as folder:
            tasks = {
                "merge": merge.write,
                "pieces": partial(materialize, changed_keys, "pieces", folder),
            }
            self.refresh(
                store,
                source,
                PartialRefresh(
                    run_concurrently(store.spark, tasks)["pieces"],
                    self.table.partition_by,
                ),
            )


@dataclass(frozen=True)
class MergeJob:
    """Maintains the latest record for each key and, optionally, a summary of those records.

    With a summary, the keyed table stores only the columns needed to maintain it, plus its scope columns.
    """

    spark: SparkSession
    folder: str
    table: SilverTable
    summary: Summary | None = None

    @property
    def feed(self) -> Feed:
        return self.table.feed

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return _create_publishing_sink(self._copies(records), self.folder, self._apply)

    def result(self) -> DataFrame:
        store = TableStore(self.spark, self.folder)
        if store.version:
            return store.read(self.summary.table if self.summary else self.table)
        empty_df = self._copies(create_local_df(self.spark, [], self.feed.raw_schema))
        return self.summary.compute(empty_df) if self.summary else empty_df

    def _copies(self, records: DataFrame) -> DataFrame:
        parsed_df = self.table.copies(records)
        if self.summary is None:
            return parsed_df
        return parsed_df.select(
            *self.table.deciding_columns(parsed_df, self.summary.columns)
        ).withColumns(self.summary.scope)

    def _apply(self, store: TableStore, batch_df: DataFrame) -> None:
        if self.table not in store:
            merge_into(store, self.table, batch_df)
            if self.summary:
                self.summary.refresh(store, self.table)
            return

        # Break ties on column values only, so the result does not depend on batch boundaries.
        merge = Merge(store, self.table, batch_df, prefer_incoming=False)
        if self.summary:
            self.summary.follow(store, self.table, merge)
        else:
            merge.write()


@dataclass(frozen=True)
class DefectCountJob:
    """Counts defective event records per run and media.

    Every ingested record counts, including duplicates, and nothing is retracted, so this is a standard
    streaming aggregation with one state row per run and media.
    """

    spark: SparkSession
    folder: str

    feed = feeds.EVENTS
    table = Table(
        "event_defects", ("ingest_date", "path_media_id"), partition_by="ingest_date"
    )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return _create_publishing_sink(
            count_event_defects(records), self.folder, self._apply
        ).outputMode("update")

    def result(self) -> DataFrame:
        store = TableStore(self.spark, self.folder)
        if store.version:
            return store.read(self.table)
        return count_event_defects(
            create_local_df(self.spark, [], self.feed.raw_schema)
        )

    def _apply(self, store: TableStore, updated_counts: DataFrame) -> None:
        """Upsert the running totals updated by one micro-batch."""
        with scoped_scratch_folder(self.spark, "batch") as folder:
            merge_into(
                store,
                self.table,
                materialize(updated_counts, "counts", folder),
                reduced=True,
            )
