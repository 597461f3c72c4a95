"""Reader for archives: folders of Parquet tables holding the raw records ingested by past runs.

Besides one table per feed, an archive holds the watermarks saved before the next run and the API
responses recorded during that run.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.schemas import COUNT, INTEGER, NUMBER, TEXT, struct
from viewlake.session import create_local_df
from viewlake.sources import files
from viewlake.sources.feeds import Feed

# Recorded responses do not include a run date; replay jobs default to this one.
DEFAULT_RECORDING_DATE = date(2026, 6, 4)

RESPONSES_SCHEMA = struct(
    feed=TEXT,
    resource=TEXT,
    page=COUNT,
    attempt=COUNT,
    status=INTEGER,
    seconds=NUMBER,
    body=TEXT,
)
WATERMARKS_SCHEMA = struct(feed=TEXT, media_id=TEXT, watermark=TEXT)


@dataclass(frozen=True, eq=False)
class Archive:
    """Reads an archive's tables with explicit schemas to avoid schema inference jobs."""

    spark: SparkSession
    folder: str
    runs: Column | None = None

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's raw records, including duplicates, filtered by the ``runs`` predicate if set."""
        records = self._read(feed.archive_table, feed.raw_schema)
        return records if self.runs is None else records.filter(self.runs)

    def only_run(self, ingest_date: date | None) -> "Archive":
        return replace(self, runs=F.col("ingest_date").eqNullSafe(ingest_date))

    def without_run(self, ingest_date: date | None) -> "Archive":
        return replace(self, runs=~F.col("ingest_date").eqNullSafe(ingest_date))

    def responses(self) -> DataFrame:
        """Return the recorded API response for each attempt of each request."""
        return self._read("api_responses", RESPONSES_SCHEMA)

    def watermarks(self) -> DataFrame:
        """Return the saved watermarks as strings, or an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, f"{self.folder}/feed_watermarks.parquet"):
            return create_local_df(self.spark, [], WATERMARKS_SCHEMA)
        return self._read("feed_watermarks", WATERMARKS_SCHEMA)

    def last_ingest_date(self, feed: Feed) -> date | None:
        """Return the latest ingest date with records for the feed."""
        return self.records(feed).agg(F.max("ingest_date")).first()[0]

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def row_hash() -> Column:
    """Hash an archived row's file name and row index. The hash is stable on retry but differs for exact duplicates."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")
