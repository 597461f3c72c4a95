"""Test the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from tests.settings import NO_BROADCAST, configured, get_physical_plan
from viewlake.ingest import queries as ingest
from viewlake.model import queries as model
from viewlake.quality import queries as quality
from viewlake.reports import queries as reports

LAZY_QUERIES = [
    reports.monthly_media_performance,
    reports.watch_depth_histogram,
    reports.viewing_visits,
    reports.rolling_active_visitors,
    reports.next_media,
    quality.missing_stat_days,
    quality.feed_schema_drift,
    model.watch_time_as_of,
    ingest.fetch_paged_feed,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udfs_nested_loop_joins_or_forced_broadcasts(
    query, spark, small_archive
):
    with configured(spark, NO_BROADCAST):
        assert not re.search(
            "Python|Cartesian|Broadcast", get_physical_plan(query(spark, small_archive))
        )


@pytest.mark.parametrize(
    "query", [quality.duplicate_event_keys, quality.event_corrections]
)
def test_wide_event_rows_are_filtered_by_key_before_shuffle(
    query, spark, small_archive
):
    with configured(spark, NO_BROADCAST):
        plan = get_physical_plan(query(spark, small_archive))
    assert (
        not re.search("Python|Cartesian|NestedLoop", plan)
        and plan.count("BroadcastExchange") == 1
    )
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[[^\]]*embed_url", plan).start()
    ]
    assert re.search(
        "BroadcastHashJoin .*_word.*LeftSemi",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )
