"""The gold stage: build the star schema and reconcile it against silver before publishing."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from viewlake.lake import BUILT_FROM, Lake
from viewlake.layers import Layers
from viewlake.model import gold, silver
from viewlake.quality import reconcile
from viewlake.quality.inventory import row_counts
from viewlake.schemas import COUNT, DATE, FLAG, TEXT, struct
from viewlake.session import run_concurrently, create_local_df
from viewlake.sources.catalog import register_views
from viewlake.sources.pieces import FullRefresh, RefreshScope
from viewlake.sources.run_log import SUCCEEDED, RunLog
from viewlake.sources.tables import Table, TableStore

STAGE = "gold"

# Gold metadata key listing the catalog databases whose views are refreshed on publish.
_VIEW_DATABASES_KEY = "view_databases"
_LOG_SCHEMA = struct(
    run_date=DATE,
    section=TEXT,
    name=TEXT,
    expected=COUNT,
    actual=COUNT,
    passed=FLAG,
    published=FLAG,
)


class ReconciliationError(RuntimeError):
    """A gold build failed reconciliation against silver and was not published."""


def silver_version_of(store: TableStore, table: Table) -> int:
    """Return the silver version that a published gold table was built from, or 0 if there is none."""
    return store.notes.get(BUILT_FROM, {}).get(table.name, 0)


def publish_gold_tables(
    store: TableStore, tables: tuple[Table, ...], silver_version: int
) -> None:
    """Publish the store, recording the source silver version of these tables, and refresh their views."""
    versions = {table.name: silver_version for table in tables}
    store.publish(**{BUILT_FROM: store.notes.get(BUILT_FROM, {}) | versions})
    for database in store.notes.get(_VIEW_DATABASES_KEY, []):
        register_views(store, tables, database)


def register_gold(lake: Lake, database: str) -> list[str]:
    """Register the gold tables in a database as permanent views that are refreshed on every later publish."""
    store = lake.gold()
    views = register_views(store, gold.TABLES, database)
    databases = store.notes.get(_VIEW_DATABASES_KEY, [])
    if database not in databases:
        store.publish(**{_VIEW_DATABASES_KEY: [*databases, database]})
    return views


def _compute_silver_metrics(layers: Layers) -> dict[str, int]:
    """Compute the expected metrics without reading gold, so a faulty build is not validated against itself."""
    source = replace(layers, gold_store=None)
    return dict(reconcile.silver_metrics(source.plays(), source.media_days()).collect())


def compute_gold_metrics(store: TableStore) -> DataFrame:
    """Compute the gold side of each reconciliation check from the store's files."""
    tables = gold.FACT_MEDIA_ENGAGEMENT, gold.FACT_MEDIA_DAILY, gold.DIM_VISITOR
    return reconcile.gold_metrics(*map(store.read, tables))


def check_referential_integrity(store: TableStore) -> DataFrame:
    """Check the referential integrity of the fact tables in the store, reading from its files."""
    facts = {table.name: store.read(table) for table in gold.FACTS if table in store}
    tables = gold.DIM_MEDIA, gold.FACT_MEDIA_ENGAGEMENT, gold.DIM_VISITOR
    return reconcile.referential_checks(facts, *map(store.read, tables))


def plays_with_duration(layers: Layers) -> DataFrame:
    """Return all plays with their media duration and gold keys."""
    events = gold.with_gold_keys(gold.serving_columns(layers.silver(silver.EVENTS)))
    return layers.plays_among(events, "duration_seconds")


def _write_daily_facts(layers: Layers, plays: DataFrame, extent: RefreshScope) -> None:
    """Write both daily facts, deriving media-day audiences from the new visitor-days to avoid rescanning events."""
    store = layers.gold_store
    media_days = extent.select(layers.silver(silver.DAILY_STATS))
    visitor_days = gold.visitor_days(extent.select(plays))
    extent.replace(
        store,
        gold.FACT_MEDIA_ENGAGEMENT,
        gold.fact_media_engagement(visitor_days, media_days),
    )
    audience = gold.audience_of_visitor_days(extent.select(layers.visitor_days()))
    extent.replace(
        store, gold.FACT_MEDIA_DAILY, gold.fact_media_daily(media_days, audience)
    )


def _write_visitors(layers: Layers, plays: DataFrame, extent: RefreshScope) -> None:
    profiles = extent.select(gold.with_gold_keys(layers.silver(silver.VISITORS)))
    extent.replace(
        layers.gold_store,
        gold.DIM_VISITOR,
        gold.dim_visitor(extent.select(plays), profiles),
    )


def _copy_snapshots(layers: Layers, fact: Table, only_changed: bool) -> None:
    source = layers.silver_store
    store = layers.gold_store
    table = gold.SNAPSHOT_SOURCES[fact]
    dates = (
        source.rewritten_since(source.as_of(silver_version_of(store, fact)), table)
        if only_changed
        else None
    )
    fact_df = gold.snapshot_fact(source.read(table, dates))
    if table.is_unfolded:
        store.write_by_day(
            fact,
            fact_df,
            source.partitions(table) if dates is None else dates,
            replacing=dates,
        )
    else:
        store.write(fact, fact_df, replacing=dates)


def write_play_tables(
    layers: Layers,
    media_days: RefreshScope = FullRefresh(),
    visitors: RefreshScope = FullRefresh(),
) -> None:
    """Write the media dimension, then the three tables derived from plays. Defaults to a full refresh."""
    store = layers.gold_store
    store.write(gold.DIM_MEDIA, gold.dim_media(layers.silver(silver.MEDIA)))
    plays = plays_with_duration(layers)
    tasks = {
        "facts": partial(_write_daily_facts, layers, plays, media_days),
        "visitors": partial(_write_visitors, layers, plays, visitors),
    }
    run_concurrently(store.spark, tasks)


def write_model(
    layers: Layers,
    media_days: RefreshScope = FullRefresh(),
    visitors: RefreshScope = FullRefresh(),
    new_snapshots: bool = False,
) -> None:
    """Rebuild all seven gold tables from the silver store, without publishing them.

    For an incremental update, ``media_days`` and ``visitors`` limit the refresh scope, and
    ``new_snapshots`` copies only the snapshot dates rewritten in silver since the last build.
    """
    store = layers.gold_store
    tasks = {
        "plays": partial(write_play_tables, layers, media_days, visitors),
        "calendar": partial(store.write, gold.DIM_DATE, layers.silver(silver.CALENDAR)),
        **{
            fact.name: partial(_copy_snapshots, layers, fact, new_snapshots)
            for fact in gold.SNAPSHOT_SOURCES
        },
    }
    run_concurrently(store.spark, tasks)


def build_and_check(
    layers: Layers, build: Callable[[Layers], None], log: RunLog
) -> None:
    """Run a build, log its row counts and checks, then raise if it does not reconcile with silver.

    Referential violations are logged but non-blocking, because the service also reports on untracked media.
    """
    store = layers.gold_store
    build_results = run_concurrently(
        store.spark,
        {
            "build": partial(build, layers),
            "silver": partial(_compute_silver_metrics, layers),
        },
    )
    audit_tasks = {
        "row_counts": partial(
            row_counts, store, [table for table in gold.TABLES if table in store]
        ),
        "gold": lambda: dict(compute_gold_metrics(store).collect()),
        "violations": lambda: dict(
            check_referential_integrity(store)
            .select("check_name", "violations")
            .collect()
        ),
    }
    audit_results = run_concurrently(store.spark, audit_tasks)

    checks = reconcile.compare_metrics(build_results["silver"], audit_results["gold"])
    log.note(
        checks=checks,
        row_counts=audit_results["row_counts"],
        referential_violations=audit_results["violations"],
    )
    failed = sorted(check["check_name"] for check in checks if not check["matches"])
    if failed:
        raise ReconciliationError(f"gold disagrees with silver: {', '.join(failed)}")


def run_gold(
    lake: Lake, run_date: date, build: Callable[[Layers], None] = write_model
) -> dict[str, int]:
    """Build the model from silver, publish it if reconciliation passes, and return its row counts.

    Counts and checks are logged either way. A mismatch raises ``ReconciliationError``, and readers
    continue to see the previous version.
    """
    layers = Layers.of(lake)
    with lake.log(STAGE, run_date).recording(
        run_id=lake.cursors().run_id(run_date)
    ) as log:
        build_and_check(layers, build, log)
        publish_gold_tables(layers.gold_store, gold.TABLES, layers.silver_store.version)
    return log.summary["row_counts"]


def read_build_log(lake: Lake, run_date: date) -> DataFrame:
    """Return a run date's build log as one row per count or check, flagging whether the build was published."""
    log = lake.log(STAGE, run_date).summary
    metrics = [
        *(
            ("count", name, None, row_count, None)
            for name, row_count in log["row_counts"].items()
        ),
        *(
            ("reconciliation", *(check[name] for name in reconcile.CHECK_SCHEMA.names))
            for check in log["checks"]
        ),
        *(
            ("referential", name, 0, count, count == 0)
            for name, count in log["referential_violations"].items()
        ),
    ]
    rows = [
        dict(zip(_LOG_SCHEMA.names, (run_date, *metric, log["status"] == SUCCEEDED)))
        for metric in metrics
    ]
    return create_local_df(lake.spark, rows, _LOG_SCHEMA)
