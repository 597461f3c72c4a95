"""Find a column's heavy hitters (very frequent values) without shuffling the full column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.sources.scratch import materialize

# Six counters per part keep the sketch's undercount below half the frequency threshold (total / parts),
# so every value that reaches the threshold is reported.
_COUNTERS_PER_PART = 6
# Pre-merge the per-partition sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def _misra_gries(hashed_df: DataFrame, num_counters: int) -> DataFrame:
    """Return candidate heavy hitters from a single pass over the ``item`` column.

    Spark's ``approx_top_k`` aggregates are mergeable Misra-Gries sketches: they hold a fixed number
    of counters and decrement them all when none is free for a new value.
    """
    sketch = F.expr(f"approx_top_k_accumulate(item, {num_counters})").alias("summary")
    sketches = hashed_df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(sketch)
    # Group by a constant: in a global aggregate, a task with no input sketch fails on its empty buffer.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary")
    )
    return merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(summary, {num_counters})"))
    ).select("item")


def find_heavy_hitters(
    df: DataFrame,
    column: str,
    *aggregates: Column,
    parts: int = 1024,
    at_least: int = 2,
) -> DataFrame:
    """Return (column, group_size, *aggregates) for values in more than 1/``parts`` of the rows.

    Misra-Gries selects candidates and a second pass counts only those, so the result is exact. It has
    fewer than ``parts`` rows and is safe to broadcast. ``df`` is read twice and should be materialized.
    """
    row_count = df.count()
    hashed_df = df.withColumn("item", F.xxhash64(column))
    candidates = _misra_gries(hashed_df, _COUNTERS_PER_PART * parts)
    candidate_rows = hashed_df.join(F.broadcast(candidates), "item", "left_semi")
    group_stats = candidate_rows.groupBy(column).agg(
        F.count("*").alias("group_size"), *aggregates
    )
    return materialize(
        group_stats.filter(
            F.col("group_size") >= max(row_count // parts + 1, at_least)
        ),
        "heavy-hitters",
    )
