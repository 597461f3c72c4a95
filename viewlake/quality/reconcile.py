"""Reconciliation checks between the bronze, silver and gold layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.model.silver import SilverTable
from viewlake.operators.latest import all_not_null
from viewlake.schemas import COUNT, FLAG, TEXT, struct
from viewlake.session import union_all

# Names of the four silver-to-gold reconciliation checks, as they appear in the run log.
PLAYS_CHECK = "events_silver_vs_gold_play_count"
DAILY_PLAYS_CHECK = "daily_play_count_silver_vs_gold"
VISITORS = "tracked_visitors_silver_vs_dim_visitor"
MEDIA_DAYS_CHECK = "media_days_silver_vs_gold"

CHECK_SCHEMA = struct(check_name=TEXT, silver=COUNT, gold=COUNT, matches=FLAG)


def _compute_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    metrics = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return metrics.unpivot([], list(aggregates), "check_name", "figure")


def daily_metrics(media_days: DataFrame) -> DataFrame:
    """Return (check_name, figure) rows for the two daily counter checks, from either silver or gold."""
    return _compute_metrics(
        media_days,
        {DAILY_PLAYS_CHECK: total("play_count"), MEDIA_DAYS_CHECK: F.count("*")},
    )


def silver_metrics(plays: DataFrame, media_days: DataFrame) -> DataFrame:
    """Return the silver control totals that gold must match, as (check_name, figure) rows."""
    play_metrics = _compute_metrics(
        plays, {PLAYS_CHECK: F.count("*"), VISITORS: F.count_distinct("visitor_key")}
    )
    return union_all([play_metrics, daily_metrics(media_days)])


def gold_metrics(
    fact_media_engagement: DataFrame,
    fact_media_daily: DataFrame,
    dim_visitor: DataFrame,
) -> DataFrame:
    """Return the actual gold totals as (check_name, figure) rows."""
    return union_all(
        [
            _compute_metrics(fact_media_engagement, {PLAYS_CHECK: total("play_count")}),
            _compute_metrics(dim_visitor, {VISITORS: F.count("*")}),
            daily_metrics(fact_media_daily),
        ]
    )


def compare_metrics(silver: Mapping[str, int], gold: Mapping[str, int]) -> list[dict]:
    """Return each check's silver and gold values and whether they match, as rows of ``CHECK_SCHEMA``."""
    return [
        {
            "check_name": name,
            "silver": expected,
            "gold": gold[name],
            "matches": expected == gold[name],
        }
        for name, expected in silver.items()
    ]


def referential_checks(
    facts: Mapping[str, DataFrame],
    dim_media: DataFrame,
    visitor_facts: DataFrame,
    dim_visitor: DataFrame,
) -> DataFrame:
    """Count each fact table's rows with no match in ``dim_media``, and compare fact and dimension visitor counts."""

    def count_violations(name: str) -> Column:
        orphan_count = F.when(F.col("fact") == name, F.col("count"))
        aggregates = total(orphan_count).alias("violations"), F.count(
            orphan_count
        ).alias("missing_media")
        return F.struct(F.lit(name).alias("check_name"), *aggregates)

    fact_keys = union_all(
        [
            fact.select(F.lit(name).alias("fact"), "media_id")
            for name, fact in facts.items()
        ]
    )
    orphan_keys = (
        fact_keys.groupBy("fact", "media_id")
        .count()
        .join(dim_media, "media_id", "left_anti")
    )
    media_checks = orphan_keys.agg(
        F.array(*map(count_violations, facts)).alias("checks")
    ).select(F.inline("checks"))
    fact_visitor_count = visitor_facts.agg(
        F.count_distinct("visitor_id").alias("visitors")
    )
    visitor_check = fact_visitor_count.union(dim_visitor.agg(-F.count("*"))).agg(
        F.lit("dim_visitor").alias("check_name"),
        F.abs(F.sum("visitors")).alias("violations"),
    )
    return union_all([media_checks, visitor_check]).withColumn(
        "passed", F.col("violations") == 0
    )


def _metrics_per_run(table: SilverTable, raw_df: DataFrame) -> DataFrame:
    """Count a feed's records, distinct keys and first-seen keys per run."""
    per_key = (
        table.conform(raw_df)
        .groupBy(*table.keys, F.col("ingest_date").alias("run_date"))
        .count()
    )
    is_first_run = F.col("run_date") == F.min("run_date").over(
        Window.partitionBy(*table.keys)
    )
    return (
        per_key.withColumn("is_new", is_first_run & all_not_null(table.keys))
        .groupBy("run_date", F.lit(table.feed.name).alias("feed"))
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("keys"),
            F.count_if("is_new").alias("new_keys"),
        )
    )


def bronze_vs_silver(raw_by_table: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Return the bronze record count and the resulting silver row count per run and feed.

    Merges never delete, so a table's row count after a run is the running total of first-seen keys.
    That gives the whole history in one pass. Distinct key counts are reported only for single-column keys.
    """
    metrics = union_all(
        [_metrics_per_run(table, raw_df) for table, raw_df in raw_by_table.items()]
    )
    by_feed = F.map_from_entries(
        F.collect_list(F.struct("feed", F.struct("records", "keys", "new_keys")))
    )
    runs = metrics.groupBy("run_date").agg(by_feed.alias("by_feed"))
    spine = runs.withColumn(
        "feed", F.explode(F.lit([table.feed.name for table in raw_by_table]))
    )

    def get_metric(name: str) -> Column:
        return F.coalesce(F.try_element_at("by_feed", "feed")[name], F.lit(0))

    has_single_key = F.col("feed").isin(
        [table.feed.name for table in raw_by_table if len(table.keys) == 1]
    )
    return spine.select(
        "run_date",
        "feed",
        get_metric("records").alias("bronze_records"),
        F.when(has_single_key, get_metric("keys")).alias("bronze_distinct_keys"),
        F.sum(get_metric("new_keys"))
        .over(Window.partitionBy("feed").orderBy("run_date"))
        .alias("silver_rows"),
    )
