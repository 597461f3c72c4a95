"""Summary statistics for stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.session import union_all
from viewlake.sources.tables import Table, TableStore

# Maps each optional metric to its source column and aggregate function.
_METRICS = {
    "media_count": ("media_id", F.count_distinct),
    "play_count": ("play_count", F.sum),
    "first_ingest_date": ("ingest_date", F.min),
    "last_ingest_date": ("ingest_date", F.max),
}


def describe_tables(
    store: TableStore, tables: Sequence[Table], *metrics: str
) -> DataFrame:
    """Return each table's row count and the requested metrics. A metric is null if its column is missing."""

    def describe(table: Table) -> DataFrame:
        df = store.read(table)
        metric_specs = [(name, *_METRICS[name]) for name in metrics]
        aggregates = [
            agg_func(column).alias(name)
            for name, column, agg_func in metric_specs
            if column in df.columns
        ]
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *aggregates
        )

    return union_all([describe(table) for table in tables]).select(
        "table_name", "row_count", *metrics
    )


def row_counts(store: TableStore, tables: Sequence[Table]) -> dict[str, int]:
    """Return row counts keyed by table name."""
    return dict(describe_tables(store, tables).collect())


def merge_effects(
    before: TableStore, after: TableStore, tables: Sequence[Table], run_date: date
) -> DataFrame:
    """Count the rows that one run's merge inserted and replaced in each table.

    Merges never delete, so the growth in row count equals the inserts, and the run's other rows are updates.
    """

    def summarize_merge(table: Table) -> DataFrame:
        versions = [
            before.read(table).select(F.lit(True).alias("is_old")),
            after.read(table).select("ingest_date"),
        ]
        return union_all(versions).agg(
            F.lit(table.name).alias("table_name"),
            F.count("is_old").alias("rows_before"),
            F.count("ingest_date").alias("rows_after"),
            F.count_if(F.col("ingest_date") == run_date).alias("from_run"),
        )

    inserted = F.col("rows_after") - F.col("rows_before")
    return union_all([summarize_merge(table) for table in tables]).select(
        "table_name",
        "rows_before",
        inserted.alias("inserted"),
        (F.col("from_run") - inserted).alias("replaced"),
        "rows_after",
    )


def compaction_effects(
    before: TableStore, after: TableStore, tables: Sequence[Table]
) -> DataFrame:
    """Count logical rows before compaction, and physical rows and plays after it, per table and run."""
    versions = [
        df.withColumn("table_name", F.lit(table.name))
        for table in tables
        for df in (
            before.read(table).select("ingest_date", F.lit(True).alias("is_old")),
            after.copies(table),
        )
    ]
    return (
        union_all(versions)
        .groupBy("table_name", "ingest_date")
        .agg(
            F.count("is_old").alias("rows_before"),
            F.count_if(F.col("is_old").isNull()).alias("rows_after"),
            F.sum("play_count").alias("play_count"),
        )
    )
