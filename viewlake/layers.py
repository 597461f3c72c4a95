"""Unified access to the bronze, silver and gold layers, whether stored or derived on demand."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.labels import has_text
from viewlake.lake import Lake
from viewlake.model import silver
from viewlake.model.calendar import build_calendar, calendar_span
from viewlake.operators.joins import broadcast_if_small
from viewlake.sources.archive import Archive
from viewlake.sources.feeds import Feed, RecordSource
from viewlake.sources.tables import Table, TableStore

# Play columns that come from the media dimension rather than from the event.
_MEDIA_COLUMNS = ("channel", "duration_seconds", "project_id")


@dataclass(frozen=True)
class Layers:
    """Reads each layer from its store or, if it has none, derives it from the upstream layer.

    A table missing from a store is an error, so a lake's readers never get a model that skipped validation.
    If ``months`` is set, only those partitions of the stored ``fact_media_daily`` are read.
    """

    bronze: RecordSource
    silver_store: TableStore | None = None
    gold_store: TableStore | None = None
    months: Sequence[date] | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Layers":
        """Open a lake's published layers, or derive the layers from an archive of raw tables."""
        lake = Lake(spark, folder)
        return cls.of(lake) if lake.exists() else cls(Archive(spark, folder))

    @classmethod
    def of(cls, lake: Lake) -> "Layers":
        return cls(lake.bronze(), lake.silver(), lake.gold())

    def raw(self, feed: Feed) -> DataFrame:
        return self.bronze.records(feed)

    def silver(self, table: Table, *columns: str) -> DataFrame:
        """Return a silver table. Pass the required columns to enable column pruning when it is derived."""
        if self.silver_store is not None:
            df = self.silver_store.read(table)
        elif table is silver.CALENDAR:
            date_sources = self.silver(silver.DAILY_STATS, "date"), self.silver(
                silver.EVENTS, "received_at"
            )
            df = build_calendar(calendar_span(*date_sources))
        elif table.is_snapshot:
            # A run lands one snapshot per media, so no deduplication is needed.
            df = table.copies(self.raw(table.feed))
        else:
            df = table.latest(self.raw(table.feed), columns)
        return df.select(*columns) if columns else df

    def gold(self, table: Table) -> DataFrame:
        """Return a gold table."""
        if self.gold_store is None:
            return self._derive_gold(table)
        return self.gold_store.read(
            table, self.months if table is gold.FACT_MEDIA_DAILY else None
        )

    def latest_snapshot(self, fact: Table) -> DataFrame:
        """Return a snapshot fact's rows for its latest date. Media with only older snapshots are omitted.

        Finding that date scans no snapshot: a store lists its partitions, and raw records need not be exploded.
        """
        if self.gold_store is not None:
            return self.gold_store.read(
                fact, sorted(self.gold_store.partitions(fact))[-1:]
            )
        latest_date = self.raw(gold.SNAPSHOT_SOURCES[fact].feed).agg(
            F.max("ingest_date")
        )
        return self.gold(fact).filter(F.col("snapshot_date") == latest_date.scalar())

    def media(self, *columns: str) -> DataFrame:
        """Return the tracked media with the requested columns of their latest metadata."""
        return self.gold(gold.DIM_MEDIA).select("media_id", *columns)

    def plays(self, *columns: str) -> DataFrame:
        """Return plays with their media ID, visitor key and the requested event or media columns."""
        media_columns = [name for name in columns if name in _MEDIA_COLUMNS]
        event_columns = [name for name in columns if name not in _MEDIA_COLUMNS]
        return self.plays_among(
            self.silver(silver.EVENTS, "media_id", "visitor_key", *event_columns),
            *media_columns,
        )

    def plays_among(self, events: DataFrame, *media_columns: str) -> DataFrame:
        """Return the plays in a subset of silver events.

        Derived events need no broadcast hint: they follow a shuffle, so Spark has runtime size statistics for the media.
        """
        media = self.media(*media_columns)
        return gold.tracked_plays(
            events, media if self.silver_store is None else broadcast_if_small(media)
        )

    def traceable_plays(self, *columns: str) -> DataFrame:
        """Return plays with a non-blank visitor key and a timestamp, so they can be ordered per visitor."""
        return self.plays("received_at", *columns).filter(
            has_text("visitor_key") & F.col("received_at").isNotNull()
        )

    # The next three methods return gold columns that can be derived without their table's other inputs.

    def media_days(self) -> DataFrame:
        """Return the service-reported metrics of ``fact_media_daily``."""
        if self.gold_store is not None:
            return self.gold(gold.FACT_MEDIA_DAILY)
        return self.silver(silver.DAILY_STATS)

    def visitor_days(self) -> DataFrame:
        """Return the event-based columns of ``fact_media_engagement``."""
        if self.gold_store is not None:
            return self.gold(gold.FACT_MEDIA_ENGAGEMENT).drop("date_key", "play_rate")
        return gold.visitor_days(
            self.plays("received_at", "percent_viewed", "duration_seconds")
        )

    def viewers(self, *attributes: str) -> DataFrame:
        """Return the play count and the requested location or device columns of ``dim_visitor``."""
        if self.gold_store is not None:
            return self.gold(gold.DIM_VISITOR).select(
                "visitor_id", *attributes, "tracked_event_count"
            )
        return gold.visitor_whereabouts(
            self.plays("event_key", "received_at", *attributes), attributes
        )

    def create_views(self) -> list[str]:
        """Create or replace a temp view named after each gold table, and return the view names."""
        for table in gold.TABLES:
            self.gold(table).createOrReplaceTempView(table.name)
        return [table.name for table in gold.TABLES]

    def _derive_gold(self, table: Table) -> DataFrame:
        match table:
            case gold.DIM_MEDIA:
                return gold.dim_media(self.silver(silver.MEDIA))
            case gold.DIM_DATE:
                return self.silver(silver.CALENDAR)
            case gold.DIM_VISITOR:
                plays = self.plays("event_key", "received_at", *gold.WHEREABOUTS)
                return gold.dim_visitor(
                    plays, self.silver(silver.VISITORS, *gold.PROFILE_COLUMNS)
                )
            case gold.FACT_MEDIA_DAILY:
                return gold.fact_media_daily(
                    self.media_days(),
                    gold.media_day_audience(self.plays("received_at")),
                )
            case gold.FACT_MEDIA_ENGAGEMENT:
                return gold.fact_media_engagement(
                    self.visitor_days(), self.media_days()
                )
            case _:
                return gold.snapshot_fact(self.silver(gold.SNAPSHOT_SOURCES[table]))
