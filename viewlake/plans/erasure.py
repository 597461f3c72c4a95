"""Erase visitors from every layer of a lake, so that a rebuild cannot restore their data."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions import json_text
from viewlake.functions.numbers import total
from viewlake.lake import Lake
from viewlake.model import gold, silver
from viewlake.operators.joins import MAX_BROADCAST_BYTES, lookup_join, estimate_size
from viewlake.operators.sieve import KeyFilter
from viewlake.plans.gold_stage import run_gold
from viewlake.plans.silver_stage import write_calendar
from viewlake.quality.inventory import row_counts
from viewlake.schemas import TEXT, struct
from viewlake.session import run_concurrently, union_all
from viewlake.sources import feeds
from viewlake.sources.feeds import Feed
from viewlake.sources.pages import LandingZone
from viewlake.sources.scratch import materialize
from viewlake.sources.tables import Table, TableStore

STAGE = "erasure"

_FEEDS = (feeds.EVENTS, feeds.VISITORS)
_KEY_FIELDS = struct(visitor_key=TEXT, event_key=TEXT)
_KEY_FIELD_PATTERN = r'"(?:visitor|event)_key"\s*:\s*"[^"]*"'


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the materialized keys, prefiltering so that few unmatched rows are shuffled."""
    return lookup_join(
        KeyFilter(keys, keys.count()).passing(df), keys, keys.columns, "left_semi"
    )


def _count_rows(lake: Lake) -> dict[str, dict[str, int]]:
    bronze = lake.bronze()
    tasks = {
        "bronze": lambda: {
            feed.name: bronze.listing([feed]).agg(total("records")).first()[0]
            for feed in _FEEDS
        },
        "silver": partial(row_counts, lake.silver(), silver.TABLES),
        "gold": partial(row_counts, lake.gold(), gold.TABLES),
    }
    return run_concurrently(lake.spark, tasks)


def _erase_rows(store: TableStore, table: Table, keys: DataFrame) -> None:
    """Delete the keys by compacting every partition that contains them, even in superseded rows."""
    store.compact(table, without=keys)


def _page_address() -> Column:
    return F.struct(
        "ingest_date", "media_id", "page", F.xxhash64("body").alias("content")
    ).alias("address")


def _index_landed_keys(bronze: LandingZone, feed: Feed) -> DataFrame:
    """Index each landed record's keys by page address and position, using a regex for malformed pages."""
    matches = F.regexp_extract_all("body", F.lit(_KEY_FIELD_PATTERN), 0)
    fallback_keys = F.transform(
        matches, lambda field: F.from_json(F.format_string("{%s}", field), _KEY_FIELDS)
    )
    keys = F.coalesce(
        json_text.parse_array_records(F.col("body"), _KEY_FIELDS), fallback_keys
    ).alias("keys")
    # The address hashes the whole body, so compute it before exploding the page.
    pages = bronze.pages(feed).select(_page_address(), keys)
    records = pages.select(
        "address", F.posexplode_outer("keys").alias("position", "key")
    )
    return materialize(
        records.select("address", "position", "key.*"),
        "landed-keys",
        compression="zstd",
    )


def _erase_records(
    bronze: LandingZone, feed: Feed, index: DataFrame, key_tables: Sequence[DataFrame]
) -> None:
    """Remove records matching any of the keys from their pages. Malformed pages with a match are blanked.

    Edits are broadcast in batches of dates to avoid shuffling page bodies. Affected pages are shuffled
    only when a single date has too many edits to broadcast.
    """
    matched_records = union_all([_filter_by_keys(index, keys) for keys in key_tables])
    edits = materialize(
        matched_records.groupBy("address").agg(
            F.collect_set("position").alias("erased")
        ),
        "edits",
    )
    edits_per_date = dict(edits.groupBy("address.ingest_date").count().collect())
    edit_count, size_bytes = estimate_size(edits)
    max_broadcast_rows = edit_count * MAX_BROADCAST_BYTES // max(size_bytes, 1)

    retained = F.filter(
        json_text.extract_object_texts(F.col("body")),
        lambda _, pos: ~F.array_contains("erased", pos),
    )
    redacted_body = F.coalesce(
        F.concat(F.lit("["), F.array_join(retained, ",", "null"), F.lit("]")), F.lit("")
    )
    body = F.when(F.col("erased").isNull(), F.col("body")).otherwise(redacted_body)
    for date_batch in _batch_dates_by_size(edits_per_date, max_broadcast_rows):
        pages = (
            bronze.pages(feed)
            .filter(F.col("ingest_date").isin(*date_batch))
            .select("*", _page_address())
        )
        batch_edits = edits.filter(F.col("address.ingest_date").isin(*date_batch))
        if sum(date_batch.values()) <= max_broadcast_rows:
            joined = pages.join(F.broadcast(batch_edits), "address", "left")
        else:
            prefilter = KeyFilter(
                batch_edits.select("address"), sum(date_batch.values())
            )
            joined = union_all(
                [
                    prefilter.held_back(pages),
                    prefilter.passing(pages).join(batch_edits, "address", "left"),
                ]
            )
        bronze.land(feed, joined.withColumn("body", body))


def _batch_dates_by_size(
    sizes: Mapping[date, int], max_size: int
) -> list[dict[date, int]]:
    """Group dates into batches totaling at most ``max_size``. An oversized date gets its own batch."""
    batches = []
    for day, size in sorted(sizes.items(), key=itemgetter(1)):
        if not batches or sum(batches[-1].values()) + size > max_size:
            batches.append({})
        batches[-1][day] = size
    return batches


def erase_visitors(lake: Lake, visitors: DataFrame, run_date: date) -> list[str]:
    """Erase visitors from a lake that has all three layers. ``visitors`` is a single column of visitor keys.

    Removes their profiles and events, including copies of those events attributed to other visitors.
    Reported counters are unchanged. Gold is then rebuilt with the usual checks. The stage log records
    each layer's row counts before and after, but no keys. Rerun an interrupted erasure to complete it.

    No files are deleted: this returns the retired folders that may still contain erased records, for
    an operator to purge. Streams, exports and keys in the call logs are not covered.
    """
    bronze, store = lake.bronze(), lake.silver()
    with lake.log(STAGE, run_date).recording() as log:
        log.note(rows_before=_count_rows(lake))
        visitor_keys = materialize(
            visitors.toDF("visitor_key").dropna().distinct(), "visitors"
        )
        index = run_concurrently(
            lake.spark,
            {feed: partial(_index_landed_keys, bronze, feed) for feed in _FEEDS},
        )
        bronze_events = index[feeds.EVENTS]
        silver_events = store.copies(silver.EVENTS)
        all_keys = bronze_events.select(*_KEY_FIELDS.names).union(
            silver_events.select(*_KEY_FIELDS.names)
        )
        event_keys = materialize(
            _filter_by_keys(all_keys, visitor_keys)
            .select("event_key")
            .dropna()
            .distinct(),
            "events",
        )
        tasks = {
            "events": partial(_erase_rows, store, silver.EVENTS, event_keys),
            "profiles": partial(_erase_rows, store, silver.VISITORS, visitor_keys),
            "event pages": partial(
                _erase_records,
                bronze,
                feeds.EVENTS,
                bronze_events,
                [visitor_keys, event_keys],
            ),
            "profile pages": partial(
                _erase_records,
                bronze,
                feeds.VISITORS,
                index[feeds.VISITORS],
                [visitor_keys],
            ),
        }
        run_concurrently(lake.spark, tasks)
        write_calendar(store)
        # Publish silver first: after an interruption, only the bronze pages still link these visitors to their events.
        store.publish()
        bronze.publish()
        run_gold(lake, run_date)
        log.note(
            rows_after=_count_rows(lake),
            retired_folders=lake.unused_folders(keep_versions=1),
        )
    return log.summary["retired_folders"]
