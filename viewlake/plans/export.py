"""Export results as plain Parquet folders for external tools.

Each export reads a single gold version and writes to a new folder, so its tables are mutually consistent.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from viewlake.layers import Layers
from viewlake.model import gold
from viewlake.quality import agreement
from viewlake.reports import audience, curves, performance, periods
from viewlake.session import run_concurrently


def gold_tables(layers: Layers) -> dict[str, DataFrame]:
    """Return the star schema tables, for export to a warehouse or file-based SQL engine."""
    return {table.name: layers.gold(table) for table in gold.TABLES}


def dashboard_tables(
    layers: Layers, start: date | None = None, end: date | None = None
) -> dict[str, DataFrame]:
    """Return the tables for the five dashboard pages, keyed by ``page/table``. None has visitor-level rows."""
    media = layers.media("title", "duration_seconds")
    viewers = layers.viewers("country", "platform", "is_mobile")
    daily = layers.gold(gold.FACT_MEDIA_DAILY)
    cumulative = layers.gold(gold.FACT_MEDIA_CUMULATIVE)
    pruned_daily = periods.prune_to_period(layers, start, end).gold(
        gold.FACT_MEDIA_DAILY
    )
    period_daily = periods.filter_to_period(pruned_daily, start, end)
    visitor_days = layers.visitor_days()
    lifetime, latest_curves = map(
        layers.latest_snapshot, (gold.FACT_MEDIA_CUMULATIVE, gold.FACT_ENGAGEMENT_CURVE)
    )
    return {
        "overview/totals": performance.overview(pruned_daily, cumulative, start, end),
        "overview/trend": performance.rolling_trend(period_daily),
        "comparison/media": performance.compare_media(period_daily, media),
        "comparison/lifetime_plays": performance.lifetime_plays(cumulative, media),
        "audience/totals": audience.audience_summary(viewers),
        "audience/countries": audience.top_labels(viewers, "country", 10),
        "audience/platforms": audience.top_labels(viewers, "platform", 8),
        "audience/watch_depth": audience.watch_depth_histogram(visitor_days, media),
        "engagement/curves": curves.normalize_curves(latest_curves),
        "engagement/overall": curves.overall_engagement(latest_curves, media),
        "quality/daily_vs_lifetime": agreement.daily_vs_cumulative(
            media, daily, lifetime, visitor_days
        ),
    }


def export(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write each table to a new subfolder named after it, and return DataFrames that read the written files."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        {
            name: partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in tables.items()
        },
    )
    return {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in tables.items()
    }
