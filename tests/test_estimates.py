"""Compare the sketch-based and iterative reports against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.made_up import collect_sorted_rows
from viewlake.reports import estimates, queries
from viewlake.sql_definitions import get_definition_sql


@pytest.fixture(params=["awkward_archive", "medium_archive", "empty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(name: str, archive_dir: str) -> list[dict]:
    return run_sql(get_definition_sql(name), archive_dir).to_pylist()


def test_approx_reach_is_within_five_percent_at_every_grouping_level(spark, archive):
    visitors = defaultdict(list)
    for play in run_exact_query("traceable_plays", archive):
        for media_id in (play["media_id"], None):
            for month in (play["date"].replace(day=1), None):
                visitors[media_id, month].append(play["visitor_key"])
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_media_reach(spark, archive))
    }
    assert estimated == {
        group: (len(keys), pytest.approx(len(set(keys)), rel=0.05))
        for group, keys in visitors.items()
    }


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, archive
):
    depths = defaultdict(list)
    for play in run_exact_query("plays", archive):
        if play["percent_viewed"] is not None:
            depths[play["media_id"]].append(play["percent_viewed"])
    estimated = collect_sorted_rows(
        queries.approx_watch_depth_quantiles(spark, archive)
    )
    assert {row[0]: row[1] for row in estimated} == {
        media_id: len(values) for media_id, values in depths.items()
    }
    for media_id, play_count, *quantiles in estimated:
        values = sorted(depths[media_id])
        for fraction, quantile in zip((0.25, 0.5, 0.75, 0.9), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= math.ceil(
                (fraction + 0.01) * play_count
            )
            assert bisect_right(values, quantile) >= math.floor(
                (fraction - 0.01) * play_count
            )


def assert_frequent_item_estimates(
    estimated: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {url for url, plays in exact_counts.items() if plays >= 0.002 * total} <= {
        url for url, _, _ in estimated
    }
    for url, plays, total_plays in estimated:
        assert (
            exact_counts[url] >= 0.001 * total
            and abs(plays - exact_counts[url]) <= 0.001 * total
            and total_plays == total
        )


def test_finds_frequent_pages(spark, archive):
    exact_counts = Counter(
        play["embed_url"]
        for play in run_exact_query("plays", archive)
        if play["embed_url"]
    )
    assert_frequent_item_estimates(
        collect_sorted_rows(queries.approx_top_embed_pages(spark, archive)),
        exact_counts,
    )


def test_finds_frequent_pages_when_url_cardinality_exceeds_sketch_capacity(spark):
    page = F.when(F.col("id") % 3 == 0, F.floor(F.sqrt(F.col("id") / 9))).otherwise(
        -F.col("id")
    )
    plays = spark.range(0, 600_000, numPartitions=70).select(
        page.cast("string").alias("embed_url")
    )
    exact_counts = Counter(plays.toArrow().column(0).to_pylist())
    estimated = collect_sorted_rows(estimates.frequent_pages(plays))
    assert estimated
    assert_frequent_item_estimates(estimated, exact_counts)
