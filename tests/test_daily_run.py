"""Tests for the pipeline stages and daily run on an account with two media items. All records are synthetic."""

import re
import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_responses, create_df, recording, collect_sorted_rows
from tests.settings import get_physical_plan
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.model import silver
from viewlake.operators.sieve import SIZE_SETTING
from viewlake.plans.silver_stage import import_silver
from viewlake.sources import feeds
from viewlake.sources.archive import Archive
from viewlake.sources.tables import Table, TableStore

NOON = "2026-03-09T12:00:00Z"
LATER = "2026-03-11T09:00:00Z"
TITLES = {"007": "Tour", "m2": "Teaser for YouTube"}


def event(key: str, visitor: str, received_at: str, percent_viewed: float) -> dict:
    pii_fields = {
        "email": "someone@example.com",
        "org": "Example",
        "lat": 1.5,
        "ip": "192.0.2.1",
    }
    keys = {"event_key": key, "media_id": "007", "visitor_key": visitor}
    return (
        keys
        | {"received_at": received_at, "percent_viewed": percent_viewed}
        | pii_fields
    )


def day(stat_date: str, loads: int, plays: int) -> dict:
    return {
        "date": stat_date,
        "load_count": loads,
        "play_count": plays,
        "hours_watched": plays / 4,
    }


def make_service(spark, daily_stats: list[dict], *extra_responses: list[dict]):
    snapshots = [
        make_responses(feed, media_id, content)
        for media_id, title in TITLES.items()
        for feed, content in {
            "media": {
                "hashed_id": media_id,
                "name": title,
                "duration": "200",
                "created": "2023-12-01T00:00:00Z",
            },
            "media_stats": {"load_count": 40, "play_count": 4},
            "media_engagement": {
                "engagement": 0.4,
                "engagement_data": [4, 3, 1],
                "rewatch_data": [1],
            },
            "media_stats_daily": daily_stats if media_id == "007" else [],
        }.items()
    ]
    return recording(spark, *snapshots, *extra_responses)


def make_backfill_service(spark):
    events = [
        event("e1", "v1", NOON, 0.5),
        event("e2", "v2", "2026-03-09T01:00:00+05:30", 0.25),
    ]
    return make_service(
        spark,
        [day("2023-12-30", 0, 0), day("2026-03-08", 10, 1), day("2026-03-09", 12, 0)],
        make_responses("events", "007", events),
        make_responses(
            "visitor_list",
            "account",
            [{"visitor_key": key, "last_active_at": NOON} for key in "ab"],
        ),
    )


def make_overlap_service(spark, event_statuses=(429, 200)):
    events = [event("e1", "v1", NOON, 0.75), event("e3", "v3", LATER, 1.0)]
    return make_service(
        spark,
        [day("2026-03-09", 16, 1), day("2026-03-11", 6, 2)],
        make_responses("events", "007", events, event_statuses),
        make_responses(
            "visitor_lookup",
            "v1",
            {"visitor_key": "v1", "play_count": "7", "last_active_at": LATER},
        ),
        make_responses("visitor_lookup", "v3", {"error": "unknown"}, [404]),
    )


def media(spark):
    return create_df(spark, "media_id string", zip(TITLES))


def read_cursors(lake: Lake) -> dict:
    return {
        (feed, media_id): watermark
        for feed, media_id, watermark in collect_sorted_rows(lake.cursors().read())
    }


def assert_same_tables(store: TableStore, other_store: TableStore, tables) -> None:
    for table in tables:
        assert_same_rows(store.read(table), other_store.read(table))


def copy_lake(lake: Lake, target_dir) -> Lake:
    return Lake(lake.spark, str(shutil.copytree(lake.root, target_dir / "lake")))


@pytest.fixture
def written_plans(monkeypatch) -> list[tuple[Table, str]]:
    """Record each table written during the test, along with the physical plan of its DataFrame."""
    plans, original_save = [], Table.save

    def save_and_record_plan(table, df, *args):
        plans.append((table, get_physical_plan(df)))
        return original_save(table, df, *args)

    monkeypatch.setattr(Table, "save", save_and_record_plan)
    return plans


def test_incremental_curve_import_avoids_shuffle_and_is_idempotent(
    spark, lake, awkward_archive, written_plans
):
    archive = Archive(spark, awkward_archive)
    curve_tables = {silver.CURVES: ()}
    last_run = archive.last_ingest_date(feeds.ENGAGEMENT)
    expected_df = Layers(archive).silver(silver.CURVES)
    for batch in (archive.without_run(last_run), archive.only_run(last_run)):
        import_silver(lake, batch, curve_tables)
    assert written_plans and not any("Exchange" in plan for _, plan in written_plans)
    assert_same_rows(lake.silver().read(silver.CURVES), expected_df)
    import_silver(lake, archive.only_run(last_run), curve_tables)
    assert_same_rows(lake.silver().read(silver.CURVES), expected_df)
