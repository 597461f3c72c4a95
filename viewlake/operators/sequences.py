"""Order-dependent operations on groups that are too large for one task.

A standard window sends an entire group to one task. These operators split each group into segments,
process the segments in parallel, and pass only one summary row per segment through a group-wide
window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.sources.scratch import materialize


def with_even_segments(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal segments and add a non-decreasing ``segment`` column.

    Use this when fixed boundaries would cause skew, such as with bursty timestamps. The boundaries
    are sampled, so the result is materialized to give every consumer the same segments.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("segment", F.spark_partition_id()),
        "segments",
    )


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    segment: Column,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Assign consecutive 0-based row numbers within each group, ordered by ``segment`` and then ``order``.

    ``segment`` must be deterministic. Null is treated as a regular group value.
    """
    segmented = df.withColumn("_place", F.struct(*group, segment.alias("_segment")))
    sizes = segmented.groupBy("_place").agg(F.count("*").alias("_size"))
    group_window = Window.partitionBy(
        *[f"_place.{column}" for column in group]
    ).orderBy("_place._segment")
    offsets = sizes.select(
        "_place", (F.sum("_size").over(group_window) - F.col("_size")).alias("_offset")
    )
    segment_row_number = F.row_number().over(
        Window.partitionBy("_place").orderBy(*order)
    )
    # The window reuses the join's shuffle and sort, so a broadcast would save nothing.
    joined = segmented.join(offsets.hint("merge"), "_place")
    return joined.select(
        *df.columns, (F.col("_offset") + segment_row_number - 1).alias(name)
    )


def consecutive_pairs(
    df: DataFrame, group: str, segment: Column, order: Sequence[str], value: str
) -> DataFrame:
    """Return (group, earlier, later) for each pair of consecutive values in a group.

    ``segment`` must be non-decreasing when rows are sorted by ``order``.
    """
    segment_window = Window.partitionBy(group, "_segment").orderBy(*order)
    pairs = df.withColumn("_segment", segment).select(
        group,
        "_segment",
        F.lag(value).over(segment_window).alias("earlier"),
        F.col(value).alias("later"),
        (F.row_number().over(segment_window) == 1).alias("_opens"),
        F.lead(F.lit(False), default=True).over(segment_window).alias("_closes"),
        F.first(value)
        .over(segment_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_opening"),
    )
    group_window = Window.partitionBy(group).orderBy("_segment")
    boundary_pairs = pairs.filter("_closes").select(
        group,
        F.lag("later").over(group_window).alias("earlier"),
        F.col("_opening").alias("later"),
        (F.row_number().over(group_window) == 1).alias("_opens"),
    )
    return (
        pairs.select(*boundary_pairs.columns)
        .unionByName(boundary_pairs)
        .filter(~F.col("_opens"))
        .drop("_opens")
    )


def peak_overlap(intervals: DataFrame, group: str, segment_length: int) -> DataFrame:
    """Return (group, peak, at): each group's maximum number of concurrent intervals and where it first occurs.

    ``intervals`` has integer columns ``start`` and ``end``; ``end`` is exclusive, and null means open-ended.
    Equal endpoints are aggregated first, so a segment has at most ``segment_length`` rows.
    """
    endpoints = intervals.select(
        group,
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("at", "step"),
    )
    deltas = (
        endpoints.filter(F.col("at").isNotNull())
        .groupBy(group, "at")
        .agg(F.sum("step").alias("step"))
    )
    segments = (
        deltas.withColumn("segment", F.floor(F.col("at") / segment_length))
        .withColumn(
            "rise",
            F.sum("step").over(Window.partitionBy(group, "segment").orderBy("at")),
        )
        .groupBy(group, "segment")
        .agg(F.sum("step").alias("net"), *_earliest_max_aggs("rise"))
    )
    offset = F.sum("net").over(Window.partitionBy(group).orderBy("segment")) - F.col(
        "net"
    )
    return (
        segments.withColumn("peak", offset + F.col("rise"))
        .groupBy(group)
        .agg(*_earliest_max_aggs("peak"))
    )


def _earliest_max_aggs(name: str) -> list[Column]:
    return [
        F.max(name).alias(name),
        F.min_by("at", F.struct(-F.col(name), "at")).alias("at"),
    ]


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, so even a very large group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
