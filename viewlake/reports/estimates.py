"""Approximate reports built on sketches, whose size is fixed regardless of the number of plays."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.labels import has_text
from viewlake.functions.times import utc_date

_QUANTILES = (25, 50, 75, 90)
# Frequent-items sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def estimate_reach(plays: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate unique viewers per media and month, with totals over all media or months marked by null.

    Distinct counts are not additive, but their HyperLogLog sketches can be merged, so the plays are
    read once. The default precision has a standard error of 0.8%; small counts are nearly exact.
    """
    sketches = plays.groupBy(
        "media_id", F.trunc(utc_date("received_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("plays"),
        F.hll_sketch_agg("visitor_key", precision_bits).alias("sketch"),
    )
    return sketches.cube("media_id", "month_start").agg(
        F.sum("plays").alias("plays"),
        F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("plays")).alias(
            "visitors"
        ),
    )


def depth_quantiles(plays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles and 90th percentile of watch depth per media. Each estimate is an observed value."""
    fractions = [percent / 100 for percent in _QUANTILES]
    estimates = F.percentile_approx(
        "percent_viewed", fractions, math.ceil(1 / rank_error)
    )
    return (
        plays.filter(F.col("percent_viewed").isNotNull())
        .groupBy("media_id")
        .agg(F.count("*").alias("plays"), estimates.alias("estimates"))
        .select(
            "media_id",
            "plays",
            *[F.col("estimates")[i].alias(f"p{q}") for i, q in enumerate(_QUANTILES)],
        )
    )


def frequent_pages(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every embedding page with at least ``min_share`` of all plays, and none with less than half of that.

    Nearly all URLs are rare, so exact counts would shuffle almost every play. A frequent-items sketch
    has an error below a quarter of ``min_share``, and the threshold lies midway between the two bounds.
    """
    capacity = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        plays.filter(has_text("embed_url"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("plays"),
            F.expr(f"approx_top_k_accumulate(embed_url, {capacity})").alias("sketch"),
        )
    )
    # Grouping by a constant prevents tasks with no rows from emitting empty sketches, which Spark cannot merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("plays").alias("total_plays"),
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
    )
    pages = merged.select(
        "total_plays", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return pages.filter(
        F.col("count") >= 0.75 * min_share * F.col("total_plays")
    ).select(
        F.col("item").alias("embed_url"), F.col("count").alias("plays"), "total_plays"
    )
