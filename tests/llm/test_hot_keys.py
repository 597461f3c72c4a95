"""Tests for the skew join, which avoids shuffling rows with hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import count_rows
from tests.settings import configured
from viewlake.llm.hot_keys import skew_join_to_groups
from viewlake.llm.terms import MAX_COMMON_BYTES, join_to_vocabulary
from viewlake.sources.scratch import materialize

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows in ten partitions (a third with one hot key, one with a null key) and their per-key counts."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") > 1, F.col("id") % 500)
    df = spark.range(3000, numPartitions=10).withColumn("key", key)
    return df, materialize(df.groupBy("key").count(), "groups")


@pytest.mark.parametrize("parts", [1, 10, 2**14])
def test_skew_join_matches_inner_join_regardless_of_hot_key_threshold(skewed, parts):
    df, groups_df = skewed
    assert count_rows(
        skew_join_to_groups(df, groups_df, "key", "count", parts)
    ) == count_rows(df.join(groups_df, "key"))


def test_hot_key_is_spread_across_partitions_without_aqe(spark, skewed):
    with configured(spark, SHUFFLE_JOIN_CONF):
        partition_sizes = count_rows(
            skew_join_to_groups(*skewed, "key", "count", parts=10).select(
                F.spark_partition_id()
            )
        )
    assert max(partition_sizes.values()) < 500


def test_hot_term_exceeding_max_common_bytes_is_spread_across_partitions(spark, skewed):
    # Single-digit keys produce terms that just fit in MAX_COMMON_BYTES; the hot key's term exceeds it.
    terms_df = skewed[0].select(
        "id", F.concat(F.lit("x" * (MAX_COMMON_BYTES - 1)), "key").alias("term")
    )
    vocabulary_df = materialize(
        terms_df.filter("id % 7 > 0").groupBy("term").count(), "vocabulary"
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_to_vocabulary(terms_df, vocabulary_df)
        assert count_rows(joined_df) == count_rows(
            terms_df.join(vocabulary_df, "term").drop("term")
        )
        assert max(count_rows(joined_df.select(F.spark_partition_id())).values()) < 500


def test_skew_join_with_empty_groups_returns_no_rows(skewed):
    df, groups_df = skewed
    assert skew_join_to_groups(df, groups_df.limit(0), "key", "count").isEmpty()
