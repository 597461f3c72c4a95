"""Join rows to their group aggregates when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join_to_groups(
    df: DataFrame,
    group_stats: DataFrame,
    on: str | list[str],
    size: str,
    parts: int = 2**14,
) -> DataFrame:
    """Inner join ``df`` to ``group_stats``, whose ``size`` column is an upper bound on each key's row count.

    A key is hot if it exceeds 1/``parts`` of the total size. There are fewer than ``parts`` hot keys, so
    their aggregates are broadcast. Only the remaining rows are shuffled, which avoids skew with or
    without adaptive query execution. Both inputs are read twice and should be materialized.
    """
    total_size = group_stats.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > total_size // parts
    hot_groups = F.broadcast(group_stats.filter(is_hot))
    return df.join(hot_groups, on).unionByName(
        df.join(hot_groups, on, "left_anti").join(group_stats.filter(~is_hot), on)
    )
