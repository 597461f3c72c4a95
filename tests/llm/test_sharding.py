"""Tests for consistent hashing with bounded loads: balance, clockwise overflow and minimal data movement."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import takewhile
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_ROWS, count_rows
from tests.settings import get_physical_plan
from viewlake.llm import queries
from viewlake.llm.documents import read_documents
from viewlake.llm.sharding import (
    MAX_NODES,
    assign_shards,
    build_hash_ring,
    write_shards,
)


def validated_shard_sizes(rows) -> dict[int, int]:
    """Assert that each shard's slots have no gaps or duplicates, and return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(4003).toDF("doc_id")


@pytest.fixture(scope="module")
def eight(ids):
    return (
        assign_shards(ids, 8)
        .withColumn("hashed", F.xxhash64(F.col("doc_id").cast("string")))
        .collect()
    )


def test_edge_case_rows_are_sharded_evenly_without_python_udfs(spark, odd_corpus):
    result_df = queries.ring_shards(spark, odd_corpus)
    rows = result_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in ODD_ROWS]
    expected = Counter(
        (doc_id, len(data) + 1, crc32(data), "rows", None) for doc_id, data in encoded
    )
    assert Counter((*row[:4], row.grown_shard) for row in rows) == expected
    shard_sizes = validated_shard_sizes(rows)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", get_physical_plan(result_df)
    )


def test_clockwise_probing_skips_only_full_shards(spark, ids):
    ring = build_hash_ring(spark, 6, 2)
    assigned_df = assign_shards(ids, 6, virtual_nodes=2, slack=0.1)
    rows = assigned_df.withColumn(
        "hashed", F.xxhash64(F.col("doc_id").cast("string"))
    ).collect()
    shard_sizes = validated_shard_sizes(rows)
    capacity = 734
    assert min(shard_sizes.values()) < capacity == max(shard_sizes.values())
    for row in rows:
        home_index = bisect_left(ring, (row.hashed,))
        probe_order = [shard for _, shard in ring[home_index:] + ring[:home_index]]
        assert row.home_shard == probe_order[0]
        assert all(
            shard_sizes[skipped] == capacity
            for skipped in takewhile(row.shard.__ne__, probe_order)
        )


def test_adding_a_shard_reassigns_few_rows(ids, eight):
    before = {row.doc_id: row for row in eight}
    after = assign_shards(ids, 9).collect()
    assert set(validated_shard_sizes(eight).values()) == {500, 501} and set(
        validated_shard_sizes(after).values()
    ) == {444, 445}
    assert all(row.home_shard in (8, before[row.doc_id].home_shard) for row in after)
    assert sum(row.shard != before[row.doc_id].shard for row in after) < 0.2 * len(
        after
    )


def test_assignment_is_independent_of_input_order_and_partitioning(ids, eight):
    assert count_rows(
        assign_shards(ids.orderBy(F.desc("doc_id")).repartition(3), 8)
    ) == Counter(row[:4] for row in eight)


def test_hot_key_overflows_and_shards_stay_balanced(ids):
    rows = assign_shards(
        ids.select(F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")).alias("doc_id")), 8
    ).collect()
    assert set(validated_shard_sizes(rows).values()) == {500, 501}
    assert len({row.home_shard for row in rows if row.doc_id is None}) == 1


def test_writes_complete_rows_in_slot_order_and_allows_more_shards_than_rows(
    spark, odd_corpus, tmp_path
):
    docs = read_documents(spark, odd_corpus)
    assert set(
        validated_shard_sizes(
            assign_shards(docs, 200, virtual_nodes=4).collect()
        ).values()
    ) == {1}
    write_shards(assign_shards(docs, 2), str(tmp_path / "out"), rows_per_file=30)
    first_part = pq.read_table(tmp_path / "out" / "shard=1" / "part=0")
    assert first_part["slot"].to_pylist() == list(range(30)) and set(
        first_part["arc"].to_pylist()
    ) == {"arc"}
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert set(CONFLICTING_COLUMNS) < set(written_df.columns)
    assert count_rows(written_df.select("doc_id", "text", "lang")) == Counter(ODD_ROWS)


@pytest.mark.parametrize(
    "settings", [{"shards": 0}, {"shards": MAX_NODES}, {"shards": 2, "slack": -0.1}]
)
def test_rejects_invalid_ring_settings(ids, settings):
    with pytest.raises(ValueError):
        assign_shards(ids, **settings)
