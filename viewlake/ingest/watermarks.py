"""Incremental ingestion cursors: the high watermark of fetched data per feed and media."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from viewlake.functions.times import parse_date, parse_instant, utc_midnight
from viewlake.ingest.calls import hit_page_limit, expects_array, succeeded
from viewlake.ingest.service import VISITOR_LIST
from viewlake.schemas import TIMESTAMP, TEXT, struct
from viewlake.session import create_local_df, union_all
from viewlake.sources import feeds
from viewlake.sources.tables import Table, TableStore

_TABLE = Table("watermarks", ("feed", "media_id"))
_SCHEMA = struct(feed=TEXT, media_id=TEXT, watermark=TIMESTAMP)


def parse_cursors(raw_cursors: DataFrame) -> DataFrame:
    """Parse string watermarks as timestamps. Dates become midnight UTC and invalid values become null."""
    text = F.col("watermark")
    timestamp = F.coalesce(parse_instant(text), utc_midnight(parse_date(text)))
    return raw_cursors.select("feed", "media_id", timestamp.alias("watermark"))


def read_cursor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read cursors from a JSON file: ``{"by_date": {media: day}, "events": {media: time}, "visitors": time}``."""
    per_media = MapType(TEXT, TEXT)
    schema = struct(by_date=per_media, events=per_media, visitors=TEXT)
    raw_cursors = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    feed_cursors = [
        raw_cursors.select(F.lit(feeds.DAILY_STATS.name), F.explode("by_date")),
        raw_cursors.select(F.lit(feeds.EVENTS.name), F.explode("events")),
        raw_cursors.select(F.lit(feeds.VISITORS.name), F.lit(None), "visitors"),
    ]
    return parse_cursors(union_all([df.toDF(*_SCHEMA.names) for df in feed_cursors]))


def extract_watermarks(calls: DataFrame, max_pages: int = 0) -> DataFrame:
    """Return the latest valid cursor value per feed and requested media from ``with_body_summary`` output.

    Lists truncated by ``max_pages`` get no watermark: they are sorted newest first, so advancing the cursor
    would skip the unfetched pages. Only the account-wide list sets the visitors watermark, because
    individual lookups do not cover the other visitors.
    """
    feed = F.col("feed")
    aggregations = F.max("newest").alias("watermark"), F.bool_or(
        hit_page_limit(max_pages)
    ).alias("is_capped")
    watermarks = (
        calls.filter(succeeded() & expects_array())
        .groupBy("feed", "resource")
        .agg(*aggregations)
    )
    return watermarks.filter(
        F.col("watermark").isNotNull() & ~F.col("is_capped")
    ).select(
        F.when(feed == VISITOR_LIST, feeds.VISITORS.name).otherwise(feed).alias("feed"),
        F.when(feed != VISITOR_LIST, F.col("resource")).alias("media_id"),
        "watermark",
    )


def advance_cursors(cursors: DataFrame, new_watermarks: DataFrame) -> DataFrame:
    """Return each cursor's ``previous`` value and its updated ``watermark``, which never moves backwards."""
    return (
        union_all([cursors.withColumn("previous", F.col("watermark")), new_watermarks])
        .groupBy(*_TABLE.keys)
        .agg(F.max("previous").alias("previous"), F.max("watermark").alias("watermark"))
        .withColumn("advanced", ~F.col("watermark").eqNullSafe(F.col("previous")))
    )


class CursorStore:
    """Stores a lake's cursors and the runs that committed them. Without cursors, ingestion does a full load.

    A rerun overwrites its date's pages, so it must request the same date range rather than a narrower one.
    Each run date therefore records the cursor version it was first planned from.
    """

    def __init__(self, store: TableStore):
        self._store = store

    @property
    def _runs(self) -> dict[str, dict]:
        return self._store.notes.get("runs", {})

    def run_dates(self) -> list[date]:
        """Return the dates that have a committed run, oldest first."""
        return sorted(map(date.fromisoformat, self._runs))

    def run_id(self, run_date: date) -> str | None:
        """Return the ID of the date's latest committed run, if any."""
        return self._runs.get(str(run_date), {}).get("run_id")

    def read(self) -> DataFrame:
        """Return the most recently saved (feed, media_id, watermark) rows."""
        return (
            self._store.read(_TABLE)
            if _TABLE in self._store
            else create_local_df(self._store.spark, [], _SCHEMA)
        )

    def before(self, run_date: date) -> DataFrame:
        """Return the cursors used to plan a run for this date."""
        return CursorStore(self._store.as_of(self._planned_from(run_date))).read()

    def prepare(self, new_watermarks: DataFrame) -> None:
        """Stage the advanced cursors, to take effect on ``commit``."""
        self._store.write(
            _TABLE, advance_cursors(self.read(), new_watermarks).select(*_SCHEMA.names)
        )

    def commit(self, run_date: date, run_id: str) -> None:
        """Publish the staged cursors and record the run that produced them."""
        run = {"run_id": run_id, "planned_from": self._planned_from(run_date)}
        self._store.publish(runs=self._runs | {str(run_date): run})

    def restore(self, watermarks: DataFrame) -> None:
        """Overwrite all cursors with the given (feed, media_id, watermark) rows."""
        self._store.write(_TABLE, watermarks.select(*_SCHEMA.names))
        self._store.publish()

    def _planned_from(self, run_date: date) -> int:
        return self._runs.get(str(run_date), {}).get(
            "planned_from", self._store.version
        )
