"""Helpers for joining a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

# Maximum size of a broadcast lookup table, and the assumed per-row overhead on top of its values.
MAX_BROADCAST_BYTES = 256 * 2**20
_ROW_OVERHEAD_BYTES = 96


def key_hash(keys: Iterable[StructField]) -> Column:
    """Return a 64-bit hash of the key columns. It is never null and does not depend on integer width."""
    columns = [
        (
            F.col(key.name).cast("long")
            if isinstance(key.dataType, IntegralType)
            else key.name
        )
        for key in keys
    ]
    return F.xxhash64(*columns)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` so that a skewed key in ``facts`` is split across many tasks.

    No join hints are used: Spark broadcasts the lookup only if it is below the broadcast threshold,
    and otherwise shuffles both sides and splits skewed partitions. Spark skips this skew join
    optimization when either side is already partitioned by the key, or when a downstream operator
    reuses the join's partitioning, which is typical next to an aggregation. Adding the key hash as
    an extra join key prevents both cases, and lets the sort compare a numeric column first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hashed_key = key_hash(lookup.schema[key] for key in keys)
    hashed_facts, hashed_lookup = (
        df.withColumn("_key_hash", hashed_key) for df in (facts, lookup)
    )
    return hashed_facts.join(hashed_lookup, ["_key_hash", *keys], how).drop("_key_hash")


def estimate_size(lookup: DataFrame) -> tuple[int, int]:
    """Return a lookup table's row count and estimated broadcast size in bytes."""
    values = F.concat_ws("", *[F.col(name).cast("string") for name in lookup.columns])
    row_count, size_bytes = lookup.agg(
        F.count("*"), F.sum(F.octet_length(values) + _ROW_OVERHEAD_BYTES)
    ).first()
    return row_count, size_bytes or 0


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Measure a lookup now, and have it broadcast if it is within ``MAX_BROADCAST_BYTES``.

    This is for joins straight onto a large scan. Adaptive execution would notice a small lookup too,
    but only after it had begun to shuffle the other side. A larger lookup is left to be shuffled.
    """
    _, size_bytes = estimate_size(lookup)
    return F.broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else lookup
