"""Sharding by consistent hashing with bounded loads, using only DataFrame operations.

Every shard has many virtual nodes on a 64-bit hash ring. A document maps to the first node at or
after the hash of its id. If that node's shard is full, it overflows clockwise to the first one with
capacity. All documents in an *arc*, the hash range ending at a node, share a probe sequence. Allocation
therefore needs only each arc's row count, and a document's rank within its arc determines its shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlake.llm.documents import row_struct
from viewlake.llm.heavy_hitters import find_heavy_hitters
from viewlake.sources.scratch import materialize

# Maximum number of ring nodes, which bounds everything that is collected or broadcast here.
MAX_NODES = 2**18
# Approximate number of ranking buckets, and the row count at which a hot id is salted across several buckets.
_LANES, _SHORT_LANE = 2**16, 1000
_FIRST, _LAST = -(2**63), 2**63 - 1
_OUTPUT_COLUMNS = ("shard", "slot", "home_shard")


def _literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[int]]
) -> DataFrame:
    """Build a DataFrame of integer rows from a single SQL literal."""
    values_df = spark.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>")).alias(
            "values"
        )
    )
    return values_df.select(
        *(F.col("values")[index].alias(name) for index, name in enumerate(columns))
    )


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return (position, shard) for every node in clockwise order. Adding a shard never moves existing nodes."""
    if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_NODES:
        raise ValueError(
            f"shards times virtual_nodes must be between 1 and {MAX_NODES}"
        )
    shard = F.floor(F.col("id") / virtual_nodes)
    replica = F.col("id") % virtual_nodes
    return sorted(
        map(
            tuple,
            spark.range(shards * virtual_nodes)
            .select(F.xxhash64(shard, replica), shard)
            .collect(),
        )
    )


def _with_arcs(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add the ``arc`` containing each ``position``, using an equi-join on its leading bits."""
    lower_bounds = [_FIRST, *(position + 1 for position in positions)]
    upper_bounds = [*positions, _LAST]
    arc_ranges = [
        (index % len(positions), *bounds)
        for index, bounds in enumerate(zip(lower_bounds, upper_bounds))
    ]
    shift = 64 - len(positions).bit_length()
    arcs_df = _literal_table(
        df.sparkSession, ["arc", "low", "high"], arc_ranges
    ).withColumn(
        "sector",
        F.explode(F.sequence(F.shiftright("low", shift), F.shiftright("high", shift))),
    )
    candidates_df = df.withColumn("sector", F.shiftright("position", shift)).join(
        F.broadcast(arcs_df), "sector"
    )
    return candidates_df.filter(
        F.col("position").between(F.col("low"), F.col("high"))
    ).select(*df.columns, "arc")


def _with_priority_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add each row's ``priority`` within its arc (an id hash, salted for hot keys) and priority bucket (``lane``)."""
    hot_keys_df = find_heavy_hitters(df, "position", at_least=_SHORT_LANE)
    priority = F.shiftrightunsigned(
        F.xxhash64("position", F.when(F.col("group_size") > 0, F.col("serial"))), 32
    )
    prioritized_df = df.join(F.broadcast(hot_keys_df), "position", "left").withColumn(
        "priority", priority
    )
    return prioritized_df.withColumn(
        "lane", F.shiftright(F.col("priority") * num_buckets, 32)
    )


def _shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _allocate_shard_ranges(
    owners: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (arc, home shard, start rank, stop rank, shard, first slot) for each rank range assigned to a shard.

    All arcs advance one node per round. A shard without capacity for all incoming rows accepts the
    same fraction from each arc, which spreads its overflow across many neighbors.
    """
    loads, pending, hops = [0] * len(capacities), dict(sorted(arc_counts.items())), 0
    while pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[owners[(arc + hops) % len(owners)]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            demand = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                allocated = min(
                    pending[arc],
                    (capacities[shard] - loads[shard]) * pending[arc] // demand,
                )
                start_rank = arc_counts[arc] - pending[arc]
                if allocated:
                    yield arc, owners[
                        arc
                    ], start_rank, start_rank + allocated, shard, loads[shard]
                demand -= pending[arc]
                pending[arc] -= allocated
                loads[shard] += allocated
        pending, hops = {
            arc: count for arc, count in pending.items() if count
        }, hops + 1


def assign_shards(
    docs: DataFrame, shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` in that shard (contiguous from 0) and its ``home_shard`` on the ring.

    With zero ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the mean
    by that fraction, and fewer rows overflow their home shard. Only ``doc_id`` is required, not the text,
    so pass just the columns you want back; existing output columns are overwritten. Rows with duplicate
    or null ids share a ring position but each get a slot. Empty input produces empty output.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    spark = docs.sparkSession
    positions, owners = zip(*build_hash_ring(spark, shards, virtual_nodes))
    hashed_df = docs.drop(*_OUTPUT_COLUMNS).select(
        row_struct(), F.xxhash64(F.col("doc_id").cast("string")).alias("position")
    )
    materialized_df = materialize(
        _with_arcs(hashed_df, positions).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "ring",
    )
    bucketed_df = _with_priority_buckets(materialized_df, max(_LANES // len(owners), 1))

    bucket_counts_df = materialize(bucketed_df.groupBy("arc", "lane").count(), "lanes")
    arc_counts = dict(bucket_counts_df.groupBy("arc").agg(F.sum("count")).collect())
    allocations = list(
        _allocate_shard_ranges(
            owners,
            arc_counts,
            _shard_capacities(sum(arc_counts.values()), shards, slack),
        )
    )
    allocations_df = _literal_table(
        spark,
        ["arc", "home_shard", "first", "stop", "shard", "first_slot"],
        allocations,
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("arc").orderBy("lane")
    ) - F.col("count")
    sort_keys = (
        "priority",
        "position",
        F.xxhash64(F.col("row").cast("string")),
        "serial",
    )
    ranked_df = (
        bucketed_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("arc", "lane").orderBy(*sort_keys)),
        )
        .join(
            F.broadcast(
                bucket_counts_df.select("arc", "lane", bucket_offset.alias("ahead"))
            ),
            ["arc", "lane"],
        )
        .withColumn("rank", F.col("ahead") + F.col("place") - 1)
    )
    assigned_df = ranked_df.join(F.broadcast(allocations_df), "arc").filter(
        "first <= rank AND rank < stop"
    )
    slot = (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
    return assigned_df.select(
        "row.*", F.col("shard").cast("int"), slot, F.col("home_shard").cast("int")
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned as ``shard=N/part=M`` and sorted by slot."""
    partitioned_df = assigned_df.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
