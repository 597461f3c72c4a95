"""Data-quality checks on raw feeds: presence, schema drift, duplicates, restatements and late arrivals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from viewlake.functions import json_text
from viewlake.functions.labels import has_text
from viewlake.functions.numbers import total
from viewlake.functions.times import parse_date, parse_instant, utc_date, utc_midnight
from viewlake.model import silver
from viewlake.operators.joins import lookup_join
from viewlake.operators.latest import latest_per_key
from viewlake.operators.sieve import KeyFilter
from viewlake.schemas import TEXT
from viewlake.session import union_all
from viewlake.sources.feeds import DAILY_STATS, EVENTS, Feed
from viewlake.sources.scratch import materialize


def feed_presence(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the action the silver stage would take for each feed and day, from the first run to the last.

    A feed with records is merged. An empty optional feed is skipped and an empty required feed fails
    the day, so a missed run shows up as a day that is not ``runnable``.
    """
    landed = union_all(
        [
            df.select("ingest_date", F.lit(feed.name).alias("feed"))
            for feed, df in raw_by_feed.items()
        ]
    )
    counts = landed.groupBy(F.col("ingest_date").alias("run_date"), "feed").agg(
        F.count("*").alias("records")
    )
    date_range = counts.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    spine = date_range.select(F.explode("days").alias("run_date")).withColumn(
        "feed", F.explode(F.lit([f.name for f in raw_by_feed]))
    )
    action = (
        F.when(F.col("records") > 0, "merge")
        .when(
            F.col("feed").isin([feed.name for feed in raw_by_feed if feed.required]),
            "fail",
        )
        .otherwise("skip")
    )
    daily_counts = (
        union_all([spine, counts])
        .groupBy("run_date", "feed")
        .agg(total("records").alias("records"))
    )
    runnable = F.bool_and(F.col("action") != "fail").over(
        Window.partitionBy("run_date")
    )
    return daily_counts.withColumn("action", action).withColumn("runnable", runnable)


def profile_schema_drift(payloads: DataFrame) -> DataFrame:
    """Count records by feed, field and JSON type, along with their share of the feed.

    ``payloads`` has columns (feed, body). A share below 1 means the field is sometimes missing or changes type.
    """
    layouts = (
        payloads.select(
            "feed",
            F.explode(json_text.extract_record_layouts(F.col("body"))).alias("layout"),
        )
        .groupBy("feed", "layout")
        .agg(F.count("*").alias("records"))
    )
    fields = layouts.select(
        "*",
        F.posexplode_outer(json_text.layout_fields(F.col("layout"))).alias(
            "place", "pair"
        ),
    )
    # Each layout has exactly one row whose place is 0 or null, so summing those gives the feed's record count.
    is_first_field = F.coalesce("place", F.lit(0)) == 0
    counts = fields.groupBy("feed", "pair.field", "pair.kind").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(is_first_field, F.col("records"))).alias("opened"),
    )
    share = F.col("records") / F.sum("opened").over(Window.partitionBy("feed"))
    return counts.select(
        "feed", "field", "kind", "records", share.alias("share")
    ).filter(F.col("field").isNotNull())


def count_event_defects(raw_events: DataFrame) -> DataFrame:
    """Count event records with each type of defect, per run and requested media. Supports streaming input."""
    is_valid_depth = F.coalesce(F.col("percent_viewed").between(0, 1), F.lit(False))
    return raw_events.groupBy("ingest_date", "path_media_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("event_key").isNull()).alias("null_keys"),
        F.count_if(~has_text("visitor_key")).alias("anonymous"),
        F.count_if(parse_instant(F.col("received_at")).isNull()).alias("bad_times"),
        F.count_if(~is_valid_depth).alias("bad_depths"),
        F.count_if(~F.col("media_id").eqNullSafe(F.col("path_media_id"))).alias(
            "other_media"
        ),
    )


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Find keys that are duplicated within a run, and flag those whose rows conflict.

    Detection reads only two columns. Full rows are prefiltered on the duplicate keys before being shuffled.
    """
    key_columns = ["ingest_date", key]
    counts = (
        raw_df.filter(F.col(key).isNotNull())
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
    )
    is_superseded = F.col("ingest_date") < F.max("ingest_date").over(
        Window.partitionBy(key)
    )
    duplicate_keys = materialize(
        counts.withColumn("superseded", is_superseded).filter(F.col("copies") > 1),
        "repeated",
    )
    candidates = KeyFilter(
        duplicate_keys.select(*key_columns), duplicate_keys.count()
    ).passing(raw_df)
    return (
        lookup_join(candidates, duplicate_keys, key_columns)
        .distinct()
        .groupBy(*duplicate_keys.columns)
        .agg(F.count("*").alias("variants"))
        .select(
            *key_columns,
            "copies",
            "variants",
            (F.col("variants") > 1).alias("conflicting"),
            "superseded"
        )
    )


def summarize_restatements(raw_daily_stats: DataFrame) -> DataFrame:
    """Summarize how often and by how much daily counters change, by the day's age when it was re-ingested.

    If days are still being restated at the edge of the lookback window, the window is too short.
    """
    versions = latest_per_key(
        silver.DAILY_STATS.copies(raw_daily_stats), ["media_id", "date", "ingest_date"]
    )
    counters = F.struct("load_count", "play_count", "hours_watched")
    previous_counters = F.lag(counters).over(
        Window.partitionBy("media_id", "date").orderBy("ingest_date")
    )
    return (
        versions.withColumn("earlier", previous_counters)
        .filter(F.col("earlier").isNotNull())
        .groupBy(F.datediff("ingest_date", "date").alias("age_days"))
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(~counters.eqNullSafe(F.col("earlier"))).alias("restated"),
            total(F.col("load_count") - F.col("earlier.load_count")).alias(
                "load_change"
            ),
            total(F.col("play_count") - F.col("earlier.play_count")).alias(
                "play_change"
            ),
        )
    )


def summarize_corrections(raw_events: DataFrame) -> DataFrame:
    """For each field, count the events in which a later run changed, populated or nulled its value.

    Each event's version from its first run is compared with the one from its last. Those runs are found
    from two columns, and full rows are prefiltered on the resulting keys before being shuffled.
    """
    versions = silver.EVENTS.copies(raw_events)
    key_columns = ["event_key", "ingest_date"]
    runs = versions.groupBy("event_key").agg(
        F.min("ingest_date").alias("first"), F.max("ingest_date").alias("last")
    )
    keys = runs.filter("first < last").select(
        "event_key", F.explode(F.array("first", "last")).alias("ingest_date")
    )
    keys = materialize(keys, "repulled")

    fields = [name for name in versions.columns if name not in key_columns]
    reverse_date_order = (-F.unix_date("ingest_date")).alias("earliness")
    reingested = (
        KeyFilter(keys, keys.count())
        .passing(versions)
        .groupBy("event_key")
        .agg(
            F.max(F.struct(reverse_date_order, "ingest_date", *fields)).alias("first"),
            F.max(F.struct("ingest_date", *fields)).alias("last"),
        )
        .filter(F.col("first.ingest_date") < F.col("last.ingest_date"))
    )

    def count_changes(name: str) -> Column:
        first = F.col("first")[name]
        last = F.col("last")[name]
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("compared"),
            F.count_if(first != last).alias("changed"),
            F.count_if(first.isNull() & last.isNotNull()).alias("filled"),
            F.count_if(first.isNotNull() & last.isNull()).alias("blanked"),
        )

    per_field = reingested.agg(
        F.array(*map(count_changes, fields)).alias("fields")
    ).select(F.inline("fields"))
    return per_field.filter(F.col("compared") > 0)


def field_completeness(df: DataFrame, key: str) -> DataFrame:
    """Return each field's fill rate among typed records per run, and its change since the previous run.

    A field that the service renames, retypes or stops sending does not fail any job, but shows up here as a drop.
    """

    def count_populated(field: StructField) -> Column:
        has_value = (
            has_text(field.name)
            if field.dataType == TEXT
            else F.col(field.name).isNotNull()
        )
        return F.count_if(has_value).alias(field.name)

    fields = [field for field in df.schema if field.name not in (key, "ingest_date")]
    share = F.col("filled") / F.col("records")
    return (
        df.groupBy("ingest_date")
        .agg(F.count("*").alias("records"), *map(count_populated, fields))
        .unpivot(["ingest_date", "records"], None, "field", "filled")
        .select("ingest_date", "field", "records", "filled", share.alias("share"))
        .withColumn(
            "share_change",
            share
            - F.lag(share).over(Window.partitionBy("field").orderBy("ingest_date")),
        )
    )


def cursor_health(
    cursors: DataFrame, raw_daily_stats: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Compare each per-media cursor with the latest timestamp actually ingested for that media.

    A cursor that is ``ahead`` of the data makes later runs skip days and needs fixing. One that is
    ``behind`` or ``missing`` only causes over-fetching, and ``no_data`` means there is nothing to compare with.
    """
    daily_stats = raw_daily_stats.select(
        F.lit(DAILY_STATS.name).alias("feed"),
        "media_id",
        utc_midnight(parse_date(F.col("date"))).alias("landed"),
    )
    events = raw_events.select(
        F.lit(EVENTS.name), "path_media_id", parse_instant(F.col("received_at"))
    )
    watermark = F.col("watermark")
    latest_landed = F.col("newest_landed")
    status = (
        F.when(watermark.isNull(), "missing")
        .when(latest_landed.isNull(), "no_data")
        .when(watermark > latest_landed, "ahead")
        .when(watermark < latest_landed, "behind")
        .otherwise("current")
    )
    return (
        union_all(
            [
                cursors.filter(F.col("feed").isin(DAILY_STATS.name, EVENTS.name)),
                daily_stats.union(events),
            ]
        )
        .groupBy("feed", "media_id")
        .agg(
            F.max("watermark").alias("watermark"),
            F.max("landed").alias("newest_landed"),
        )
        .withColumns(
            {
                "days_ahead": F.datediff(utc_date(watermark), utc_date(latest_landed)),
                "status": status,
            }
        )
    )


def arrival_delays(raw_events: DataFrame) -> DataFrame:
    """Return the distribution of event arrival delays in days, excluding the unrepresentative initial backfill."""
    events = silver.EVENTS.copies(raw_events).filter(F.col("received_at").isNotNull())
    arrivals = events.groupBy("event_key").agg(
        F.min(F.struct("ingest_date", "received_at")).alias("first")
    )
    delays = (
        arrivals.filter(
            F.col("first.ingest_date") > raw_events.agg(F.min("ingest_date")).scalar()
        )
        .groupBy(
            F.datediff("first.ingest_date", utc_date("first.received_at")).alias(
                "delay_days"
            )
        )
        .agg(F.count("*").alias("events"))
    )
    # Only one row per delay remains, so an unpartitioned window is safe.
    window = Window.orderBy("delay_days")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delays.withColumn(
        "cumulative_share",
        F.sum("events").over(window) / F.sum("events").over(full_window),
    )
