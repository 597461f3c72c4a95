"""Deduplication and upsert operators that keep one complete row per key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# With at least this many columns, ranking with a window is faster than copying rows through an aggregation.
_WIDE_COLUMNS = 10


def all_not_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(operator.and_, [F.col(key).isNotNull() for key in keys])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key, preserving all its columns, including nulls.

    Rows are compared on ``recency`` and then on the other columns from left to right; the greatest
    is kept and nulls sort lowest. The result therefore never depends on row order, and dropping trailing
    columns beforehand does not change the remaining ones.

    Each task shuffles at most one row per key regardless of the number of duplicates, on both the
    aggregation and window paths. ``count_as`` names an extra column with the input row count per key.
    """
    sort_columns = [
        name for name in dict.fromkeys([*recency, *df.columns]) if name not in keys
    ]
    if keys and len(sort_columns) >= _WIDE_COLUMNS and not count_as:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, sort_columns))
        )
        return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("_winner"), F.count("*").alias("_copies")
    )
    count_columns = [F.col("_copies").alias(count_as)] if count_as else []
    return latest.select(*keys, "_winner.*", "_copies").select(
        *df.columns, *count_columns
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
    prefer_incoming: bool = True,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key, replacing whole rows and keeping all keys and columns of both.

    On a ``recency`` tie the incoming row takes precedence, so a rerun can correct stored data.
    If ``prefer_incoming`` is false, ties are broken by column values only, so merge order does not matter.
    """
    combined = stored.withColumn("_preferred", F.lit(False)).unionByName(
        incoming.withColumn("_preferred", F.lit(prefer_incoming)),
        allowMissingColumns=True,
    )
    return latest_per_key(combined, keys, [*recency, "_preferred"]).drop("_preferred")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter(F.col("_net") != 0)
        .drop("_net")
    )
