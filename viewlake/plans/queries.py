"""Queries that run the batch jobs against an archive in a temporary lake and report what was written."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.ingest.recorded import RecordedService
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.plans import export, gold_stage
from viewlake.plans.repair import rewind_cursors
from viewlake.plans.silver_stage import compact_silver, import_silver, run_silver
from viewlake.quality.inventory import (
    compaction_effects,
    describe_tables,
    merge_effects,
)
from viewlake.quality.reconcile import CHECK_SCHEMA
from viewlake.session import run_concurrently, create_local_df, union_all
from viewlake.sources import feeds
from viewlake.sources.archive import DEFAULT_RECORDING_DATE, Archive
from viewlake.sources.run_log import SUCCEEDED
from viewlake.sources.scratch import materialize, create_scratch_folder


def load_recorded_run(archive: Archive) -> tuple[RecordedService, DataFrame]:
    """Return a service that replays the archived responses, and the media that were fetched."""
    service = RecordedService(archive.responses())
    return service, service.resources(feeds.MEDIA.name)


def silver_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the restated feeds run by run, compact, and report each run's rows visible before and stored after."""
    archive = Archive(spark, folder)
    lake = Lake.temporary(spark)
    tables = [table for table in silver.FEED_TABLES if table.patched]
    run_dates = union_all(
        [archive.records(table.feed).select("ingest_date") for table in tables]
    ).distinct()
    for (run_date,) in sorted(run_dates.collect()) or [(None,)]:
        import_silver(lake, archive.only_run(run_date), dict.fromkeys(tables, ()))
    uncompacted_store = lake.silver()
    compact_silver(lake)
    return compaction_effects(uncompacted_store, lake.silver(), tables)


def _measure_views(spark: SparkSession, stage: str, views: Sequence[str]) -> DataFrame:
    """Query and materialize each view's current row count, play count and latest date."""

    def build_query(view: str) -> str:
        columns = spark.table(view).columns
        plays_expr = "sum(play_count)" if "play_count" in columns else "NULL"
        date_expr = next(
            (
                f"max({name})"
                for name in ("date", "snapshot_date", "as_of_date")
                if name in columns
            ),
            "NULL",
        )
        return f"SELECT '{stage}', '{view.partition('.')[2]}', count(*), {plays_expr}, {date_expr} FROM {view}"

    metrics = spark.sql(" UNION ALL ".join(map(build_query, views)))
    return materialize(
        metrics.toDF("stage", "view_name", "row_count", "play_count", "latest_date"),
        stage,
    )
