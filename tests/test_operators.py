"""Compare the generic operators against brute-force results on small datasets with ties, nulls and skewed keys."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import rows_on_disk
from tests.made_up import create_df, collect_sorted_rows
from tests.settings import NO_BROADCAST, configured, get_physical_plan
from viewlake.operators.communities import detect_communities
from viewlake.operators.components import connected_components
from viewlake.operators.joins import broadcast_if_small, lookup_join
from viewlake.operators.latest import changed_rows, latest_per_key, upsert
from viewlake.operators.overlap import top_overlaps
from viewlake.operators.page_rank import page_rank
from viewlake.operators.sequences import (
    consecutive_pairs,
    number_rows,
    peak_overlap,
    top_per_group,
    with_even_segments,
)
from viewlake.operators.sieve import SIZE_SETTING, KeyFilter

DUPLICATES_SCHEMA = "key string, a int, b string, run int"


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_value(spark):
    rows = [
        ("k", 9, "z", 1),
        ("k", None, "y", 2),
        ("k", 1, None, 2),
        ("k", 1, None, 2),
        (None, 5, "n", 1),
    ]
    latest = latest_per_key(
        create_df(spark, DUPLICATES_SCHEMA, rows), ["key"], ["run"], count_as="copies"
    )
    assert collect_sorted_rows(latest) == [(None, 5, "n", 1, 1), ("k", 1, None, 2, 4)]


def test_wide_rows_are_deduplicated_before_shuffle_and_match_aggregation(spark):
    rng = random.Random(3)
    columns_ddl = ", ".join(f"c{i} double" for i in range(12))
    rows = [
        (rng.choice([None, *range(40)]), *rng.choices([None, -1.0, 2.0], k=12))
        for _ in range(2000)
    ]
    df = create_df(spark, f"key int, {columns_ddl}", rows * 2).repartition(4)
    latest = latest_per_key(df, ["key"], ["c11"])
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(latest),
    )
    assert collect_sorted_rows(latest) == collect_sorted_rows(
        latest_per_key(df, ["key"], ["c11"], count_as="copies").drop("copies")
    )


def test_upsert_prefers_incoming_row_only_on_recency_ties(spark):
    existing = create_df(
        spark,
        DUPLICATES_SCHEMA,
        [("same", 9, "old", 2), ("newer", 9, "old", 3), ("kept", 9, "old", 1)],
    )
    incoming = create_df(
        spark, DUPLICATES_SCHEMA, [("same", 1, "new", 2), ("newer", 1, "new", 2)]
    )
    merged = {
        key: b
        for key, _, b, _ in collect_sorted_rows(
            upsert(existing, incoming, ["key"], ["run"])
        )
    }
    assert merged == {"same": "new", "newer": "old", "kept": "old"}
    assert collect_sorted_rows(
        upsert(existing, incoming, ["key"], ["run"], prefer_incoming=False)
    ) == collect_sorted_rows(existing)


def test_changed_rows_handles_duplicates_and_nulls(spark):
    before, after = (
        [(value,) for value in values] for values in ([1, 2, 2, None], [1, 2, 3, None])
    )
    assert collect_sorted_rows(
        changed_rows(
            create_df(spark, "v int", before), create_df(spark, "v int", after)
        )
    ) == [(2,), (3,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    facts = spark.range(0, 300_000, numPartitions=16).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    lookup = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("newest"))
    )
    skew_conf = NO_BROADCAST | {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, skew_conf):
        joins = [lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)]
        actual, baseline = (
            joined.groupBy("key").agg(F.bit_xor(F.xxhash64(*joined.columns)))
            for joined in joins
        )
        assert sorted(actual.collect()) == sorted(baseline.collect())
        assert "skew=true" in get_physical_plan(actual)
        assert "skew=true" not in get_physical_plan(baseline)


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"),
    [(10, 1, True), (1000, 1, False), (10, 2000, False)],
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, monkeypatch, rows, width, is_broadcast
):
    monkeypatch.setattr("viewlake.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    lookup = spark.range(rows).select(
        F.col("id").cast("int"), F.repeat(F.lit("x"), width).alias("text")
    )
    with configured(spark, NO_BROADCAST):
        joined = lookup_join(spark.range(5000), broadcast_if_small(lookup), "id")
        assert joined.count() == rows
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


@pytest.mark.parametrize(
    ("keys_per_word", "chance_rate"), [(1, 0), (4.8, 0.01), (24, 0.32)]
)
def test_key_filter_is_broadcast_with_no_false_negatives_and_bounded_false_positives(
    spark, keys_per_word, chance_rate
):
    key_count = int(1000 * keys_per_word)
    df = spark.range(200_000).withColumn(
        "key", F.nullif(F.col("id").cast("string"), F.lit("0"))
    )
    with configured(spark, NO_BROADCAST | {SIZE_SETTING: "1000"}):
        key_filter = KeyFilter(
            df.filter(F.col("id") < key_count).select("key"), key_count
        )
        matched = key_filter.passing(df)
        unmatched = key_filter.held_back(df)
        assert matched.filter(F.col("id") < key_count).count() == key_count
        assert matched.count() - key_count <= chance_rate * (200_000 - key_count)
        assert matched.count() + unmatched.count() == 200_000
        assert "BroadcastHashJoin" in get_physical_plan(
            matched
        ) and "BroadcastHashJoin" in get_physical_plan(unmatched)


def test_skewed_timestamp_is_split_into_ordered_segments(spark):
    df = spark.range(8000).withColumn("moment", F.least("id", F.lit(1000)))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments = [
            segment
            for _, _, segment in collect_sorted_rows(
                with_even_segments(df, ["moment", "id"])
            )
        ]
    assert len(segments) == 8000 and segments == sorted(segments)
    assert max(Counter(segments).values()) < 2000


def test_row_numbers_are_contiguous_across_segments(spark):
    rows = [
        (group, value)
        for group, size in (("hot", 500), (None, 7), ("one", 1))
        for value in range(size)
    ]
    df = create_df(spark, "g string, v int", rows).repartition(5)
    numbered = number_rows(df, ["g"], F.floor(F.col("v") / 30), ["v"], "number")
    assert Counter(collect_sorted_rows(numbered)) == Counter(
        (group, value, value) for group, value in rows
    )


@pytest.mark.parametrize("segment_length", [1, 7, 1000])
def test_consecutive_rows_are_paired_across_segment_boundaries(spark, segment_length):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), time, rng.choice([*"xyz", None]))
        for time in rng.sample(range(300), 120)
    ]
    expected = [
        (group, a, b)
        for (group, _, a), (next_group, _, b) in pairwise(sorted(rows))
        if group == next_group
    ]
    df = create_df(spark, "g string, t int, v string", rows)
    pairs = consecutive_pairs(df, "g", F.floor(F.col("t") / segment_length), ["t"], "v")
    assert Counter(collect_sorted_rows(pairs)) == Counter(expected)


@pytest.mark.parametrize("segment_length", [1, 7, 1000])
def test_peak_overlap_counts_intervals_crossing_segment_boundaries(
    spark, segment_length
):
    rng = random.Random(5)
    starts = [
        (rng.choice(["hot", "hot", None]), rng.randrange(-50, 50)) for _ in range(150)
    ]
    intervals = [
        (group, start, start + rng.choice([1, 2, 30])) for group, start in starts
    ]
    intervals += [
        ("touching", 0, 5),
        ("touching", 5, 9),
        ("endless", -3, None),
        ("endless", 60, 61),
    ]
    concurrency = Counter(
        (group, time)
        for group, start, end in intervals
        for time in range(start, 99 if end is None else end)
    )
    expected = {}
    for (group, time), count in sorted(
        concurrency.items(), key=lambda entry: (-entry[1], entry[0][1])
    ):
        expected.setdefault(group, (group, count, time))
    peaks = peak_overlap(
        create_df(spark, "g string, start long, end long", intervals),
        "g",
        segment_length,
    )
    assert Counter(collect_sorted_rows(peaks)) == Counter(expected.values())


def test_top_per_group_applies_limit_before_shuffle(spark):
    top = top_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], [F.desc("id")], 2
    )
    assert collect_sorted_rows(top) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top)


@pytest.mark.parametrize(
    "more_widths", [[], [50, 20, 18, *[7] * 9, *[3] * 150]], ids=["sparse", "dense"]
)
@pytest.mark.parametrize("narrow_width", [1, 3, 100])
def test_top_overlaps_match_brute_force_for_any_degree_threshold(
    spark, narrow_width, more_widths
):
    rng = random.Random(narrow_width)
    items = [f"item-{i:02}" for i in range(60)]
    degrees = [60, 60, 35, 14, 9, 6, 5, 4, *[3] * 8, *[2] * 15, 1, *more_widths]
    memberships = [
        (item, f"member-{n}")
        for n, degree in enumerate(degrees)
        for item in rng.sample(items, degree)
    ]
    members = defaultdict(set)
    for item, member in memberships:
        members[item].add(member)
    expected = []
    for item in items:
        top_matches = sorted(
            (-len(members[item] & members[other]), other)
            for other in items
            if other != item
        )[:3]
        expected += [
            (
                item,
                other,
                rank,
                -neg_overlap,
                -neg_overlap / len(members[item] | members[other]),
            )
            for rank, (neg_overlap, other) in enumerate(top_matches, 1)
        ]
    df = create_df(
        spark, "item string, member string", memberships * 2 + [("loner", "only-here")]
    )
    assert collect_sorted_rows(top_overlaps(df, 3, narrow_width)) == sorted(expected)


def test_top_overlaps_avoids_materializing_all_pairs_for_high_degree_members_with_unrelated_items(
    spark,
):
    rng = random.Random(8)
    memberships = [
        (str(item), member)
        for member in range(40)
        for item in rng.sample(range(400), 100)
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    assert (
        top_overlaps(
            create_df(spark, "item string, member int", memberships), 3
        ).count()
        == 400 * 3
    )
    assert (
        sum(map(rows_on_disk, set(checkpoint_dir.iterdir()) - existing_dirs))
        < 400**2 / 8
    )


def collect_groups(node_labels) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in collect_sorted_rows(node_labels):
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("edges_at_once", [12, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(spark, edges_at_once):
    chain = [f"c{i}" for i in range(60)]
    star = [f"s{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *((star[100], leaf) for leaf in star),
        ("a", "b"),
        ("b", "a"),
        ("loop", "loop"),
    ]
    components = connected_components(
        create_df(spark, "source string, target string", edges), edges_at_once
    )
    assert collect_groups(components) == {
        frozenset(chain),
        frozenset(star),
        frozenset("ab"),
    }


def test_hub_node_does_not_merge_distinct_communities(spark):
    edges = [
        (*pair, 10) for clique in ("abcd", "wxyz") for pair in permutations(clique, 2)
    ]
    edges += [("a", "b", 60), *(("a", other, 4) for other in "wxyz")]
    communities = detect_communities(
        create_df(spark, "source string, target string, weight long", edges)
    )
    assert frozenset("wxyz") in collect_groups(communities)


def test_community_detection_iterates_until_convergence(spark):
    rng = random.Random(9)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    expected_groups = [[f"{group}{i}" for i in range(24)] for group in "abcdef"]
    edges = [
        (*pair, 1)
        for group in expected_groups
        for pair in combinations(group, 2)
        if rng.random() < 0.8
    ]
    edges += [(left[0], right[1], 1) for left, right in pairwise(expected_groups)]
    existing_dirs = set(checkpoint_dir.glob("viewlake-communities-*"))
    communities = detect_communities(
        create_df(spark, "source string, target string, weight long", edges)
    )
    assert collect_groups(communities) == set(map(frozenset, expected_groups))

    iteration_dirs = sorted(
        set(checkpoint_dir.glob("viewlake-communities-*")) - existing_dirs,
        key=lambda path: path.stat().st_mtime,
    )
    third_iteration_labels = spark.read.parquet(
        str(iteration_dirs[3] / "communities")
    ).select("node", "label")
    assert collect_groups(third_iteration_labels) != collect_groups(communities)


@pytest.mark.parametrize(
    ("links", "moves_per_task"),
    [
        (
            [
                ("a", "b", 3),
                ("a", "hub", 1),
                ("b", "c", 1),
                ("c", "a", 2),
                ("hub", "", 5),
            ],
            3,
        ),
        ([("a", "b", 1), ("b", "a", 1)], 1000),
        ([], 1000),
    ],
)
def test_page_rank_matches_closed_form_solution(spark, links, moves_per_task):
    nodes = ["", "a", "b", "c", "hub", "unlinked"]
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    graph = create_df(spark, "node string", zip(nodes)), create_df(
        spark, "source string, target string, weight long", links
    )
    scores = dict(collect_sorted_rows(page_rank(*graph, moves_per_task=moves_per_task)))
    assert scores == pytest.approx(dict(zip(nodes, expected)), abs=1e-9)
