"""The bronze layer: API responses, stored unchanged as JSON pages.

A page is keyed by feed, ingest date, media ID and page number. Feed and date are folders; media ID and
page number are fields of the page's row in a JSON Lines file. A file or folder per media would create
millions of small files a day, and would send all data for the highest-volume media to one task.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlake.functions import json_text
from viewlake.schemas import DATE, INTEGER, TEXT, struct
from viewlake.session import create_local_df, union_all
from viewlake.sources.feeds import PAGE_SIZE, Feed
from viewlake.sources.tables import MissingTableError, Table, TableStore

PAGE_SCHEMA = struct(ingest_date=DATE, media_id=TEXT, page=INTEGER, body=TEXT)

# Maximum input size per streaming micro-batch, so the first batch does not load the entire history.
BATCH_BYTES = 4 * 2**30

# A (date, media) key with more pages than this is salted into segments of about this size, for parallel tasks.
SEGMENT_PAGES = 200

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _page_table(feed: Feed) -> Table:
    return Table(
        feed.name,
        partition_by="ingest_date",
        file_format="json",
        write_options=_FAST_GZIP,
    )


class LandingZone:
    """Stores landed pages by feed and ingest date. New pages become visible together on ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def land(
        self, feed: Feed, pages: DataFrame, overwrite_dates: Iterable[date] = ()
    ) -> None:
        """Write pages, overwriting the partitions for their ingest dates and for ``overwrite_dates``."""
        typed_df = pages.select(
            *[F.col(field.name).cast(field.dataType) for field in PAGE_SCHEMA]
        )
        self._store.write(_page_table(feed), typed_df, overwrite_dates)

    def publish(self) -> None:
        self._store.publish()

    def ingest_dates(self, feed: Feed) -> list[date]:
        """Return the sorted ingest dates that have pages for the feed."""
        return sorted(self._store.partitions(_page_table(feed)))

    def has_pages(self, feed: Feed, ingest_date: date | None = None) -> bool:
        """Return whether the feed has pages for ``ingest_date``, or for any date if omitted."""
        return self._store.has_data(
            _page_table(feed), None if ingest_date is None else [ingest_date]
        )

    def pages(self, feed: Feed, ingest_date: date | None = None) -> DataFrame:
        """Read the feed's pages for one date or all dates. The result is empty if the feed was never ingested."""
        table = _page_table(feed)
        if table not in self._store:
            return create_local_df(self._store.spark, [], PAGE_SCHEMA)
        return self._store.read(table, None if ingest_date is None else [ingest_date])

    def records(self, feed: Feed, ingest_date: date | None = None) -> DataFrame:
        """Read the feed's records for one date or all dates, in its raw schema."""
        return page_records(self.pages(feed, ingest_date), feed)

    def record_stream(self, feed: Feed, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream records from the feed's folder. At least one page must exist for partition discovery.

        The stream reads every page written, so it emits a rerun's pages in addition to those they replace.
        """
        if not self.has_pages(feed):
            raise MissingTableError(
                f"{self._store.root} has no pages of {feed.name} to follow yet"
            )
        reader = self._store.spark.readStream.schema(PAGE_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return page_records(reader.json(f"{self._store.root}/{feed.name}"), feed)

    def listing(self, feeds: Iterable[Feed]) -> DataFrame:
        """Return one row per stored page, with its key columns and record count."""

        def list_feed_pages(feed: Feed) -> DataFrame:
            body = F.col("body")
            size = (
                json_text.array_length(body)
                if feed.is_list
                else json_text.is_object(body)
            )
            record_count = F.coalesce(size.cast("long"), F.lit(0)).alias("records")
            return self.pages(feed).select(
                F.lit(feed.name).alias("feed"),
                "ingest_date",
                "media_id",
                "page",
                record_count,
            )

        return union_all([list_feed_pages(feed) for feed in feeds])


def _origin_columns(feed: Feed) -> list[Column]:
    """Return a page's ingestion metadata columns, aliased to match the feed's raw schema."""
    media_cols = (
        [F.col("media_id").alias(feed.media_column)] if feed.media_column else []
    )
    return [*media_cols, F.col("ingest_date")]


def page_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse pages with the feed's declared schema. A malformed or wrongly shaped page yields no records."""
    body = F.col("body")
    if feed.is_list:
        records = json_text.parse_array_records(body, feed.record)
        fields = json_text.cast_fields(F.col("record"), feed.record)
    else:
        records = F.array_compact(
            F.array(json_text.parse_object_record(body, feed.record))
        )
        fields = ["record.*"]
    return pages.withColumn("record", F.explode(records)).select(
        *fields, *_origin_columns(feed)
    )


def inspect_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse pages like ``page_records``, but flag malformed pages instead of dropping them.

    Arrays of objects and single objects both yield records, regardless of the feed's expected shape. Any
    other page yields one row of nulls flagged as ``corrupt``.
    """
    body = F.col("body")
    array_body = F.when(
        json_text.is_object(body), F.concat(F.lit("["), body, F.lit("]"))
    ).otherwise(body)
    is_valid = F.coalesce(
        F.forall("records", lambda record: record.isNotNull()), F.lit(False)
    )
    record = F.col("record")
    return (
        pages.withColumn(
            "records", json_text.parse_array_records(array_body, feed.record)
        )
        .withColumn(
            "record",
            F.explode(
                F.when(is_valid, F.col("records")).otherwise(F.array(F.lit(None)))
            ),
        )
        .select(
            record.isNull().alias("corrupt"),
            *json_text.cast_fields(record, feed.record),
            *_origin_columns(feed),
        )
    )


def _segment_layout(segmented_df: DataFrame, page_size: int) -> DataFrame:
    """Compute, per key and segment, the salt cutoff from which records fill whole pages, and their first page number.

    Leftover records below the cutoff (``cut``) are pooled across segments in pages starting at ``shared_page``.
    A whole segment is pooled if tied salt values prevent splitting it at a page boundary.
    """
    segments_df = segmented_df.groupBy("address", "segment").agg(
        F.sort_array(F.collect_list("spread")).alias("spreads")
    )
    remainder = F.size("spreads") % page_size
    cutoff = F.nullif(F.get("spreads", remainder), F.get("spreads", remainder - 1))
    page_count = F.when(
        cutoff.isNotNull(), F.floor(F.size("spreads") / page_size)
    ).otherwise(0)
    key_window = Window.partitionBy("address")
    return segments_df.select(
        "address", "segment", cutoff.alias("cut"), page_count.alias("pages")
    ).select(
        "address",
        "segment",
        "cut",
        (F.sum("pages").over(key_window.orderBy("segment")) - F.col("pages") + 1).alias(
            "own_page"
        ),
        (F.sum("pages").over(key_window) + 1).alias("shared_page"),
    )


def pack_pages(
    json_df: DataFrame, salt: Column, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate JSON records (ingest_date, media_id, text) into numbered arrays of ``page_size`` records.

    Only the last page per date and media can be partial. ``salt`` is a deterministic number that varies
    between rows, such as a key hash; it distributes a skewed media across tasks. Splits are computed from
    the salt values alone and align with page boundaries, so the JSON payloads are shuffled only once.
    """
    key_cols = ["ingest_date", "media_id"]
    records = json_df.select(*key_cols, "text", salt.alias("spread")).withColumn(
        "address", F.struct(*key_cols)
    )
    segment_count = F.ceil(F.count("*") / (SEGMENT_PAGES * page_size)).alias("segments")
    skewed_keys_df = (
        records.groupBy(*key_cols).agg(segment_count).filter(F.col("segments") > 1)
    )
    with_counts_df = records.join(
        F.broadcast(
            skewed_keys_df.select(F.struct(*key_cols).alias("address"), "segments")
        ),
        "address",
        "left",
    )
    segmented_df = with_counts_df.withColumn("segment", F.pmod("spread", "segments"))
    layout_df = _segment_layout(
        segmented_df.filter(F.col("segments").isNotNull()), page_size
    )

    first_page = F.when(F.col("spread") >= F.col("cut"), F.col("own_page")).otherwise(
        F.col("shared_page")
    )
    with_layout_df = segmented_df.join(
        F.broadcast(layout_df), ["address", "segment"], "left"
    )
    blocks_df = with_layout_df.select(
        *key_cols, F.coalesce(first_page, F.lit(1)).alias("first_page"), "text"
    )
    block_cols = ["media_id", "ingest_date", "first_page"]
    row_index = F.row_number().over(Window.partitionBy(*block_cols).orderBy("text")) - 1
    paged_df = blocks_df.withColumn(
        "page", F.col("first_page") + F.floor(row_index / page_size)
    )
    body = F.concat(F.lit("["), F.array_join(F.collect_list("text"), ","), F.lit("]"))
    return (
        paged_df.groupBy(*block_cols, "page")
        .agg(body.alias("body"))
        .select(*PAGE_SCHEMA.names)
    )


def records_to_pages(records: DataFrame, feed: Feed, salt: Column) -> DataFrame:
    """Serialize raw records into pages, preserving every field. This is the inverse of ``page_records``."""
    json_df = records.select(
        "ingest_date",
        (
            F.col(feed.media_column)
            if feed.media_column
            else F.lit(None).cast("string")
        ).alias("media_id"),
        F.to_json(F.struct(*feed.record.names), {"ignoreNullFields": "false"}).alias(
            "text"
        ),
        salt.alias("spread"),
    )
    if feed.is_list:
        return pack_pages(json_df, F.col("spread"))
    return json_df.select(
        "ingest_date", "media_id", F.lit(1).alias("page"), F.col("text").alias("body")
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed stored as one file per page: ``ingest_date=D/[media_id=M/]page_N.json``.

    Use this to import pages collected by a single-machine script into a landing zone.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="page_*.json"
    )
    path_pattern = r"/ingest_date=([^/]+)/(?:media_id=([^/]+)/)?page_(\d+)\.json$"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return files_df.select(
        F.regexp_extract(path, path_pattern, 1).try_cast("date").alias("ingest_date"),
        F.nullif(F.regexp_extract(path, path_pattern, 2), F.lit("")).alias("media_id"),
        F.regexp_extract(path, path_pattern, 3).try_cast("int").alias("page"),
        F.col("value").alias("body"),
    ).filter(F.col("ingest_date").isNotNull())
