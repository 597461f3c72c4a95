"""Reports on audience composition, location and watch depth. None of them exposes an address, name or email."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.labels import embed_site, has_text, mail_address, fill_unknown
from viewlake.operators.components import connected_components
from viewlake.operators.joins import lookup_join
from viewlake.operators.overlap import top_overlaps
from viewlake.sources.scratch import materialize

_DEPTH_BINS, _BIN_WIDTH = 10, 10
_FUNNEL_PERCENTS = (25, 50, 75, 100)


def audience_summary(viewers: DataFrame) -> DataFrame:
    """Return visitor and country counts, and the mobile share among visitors with a known device."""
    return viewers.agg(
        F.count("*").alias("visitors"),
        F.count_distinct("country").alias("countries"),
        F.avg(F.col("is_mobile").cast("int")).alias("mobile_share"),
    )


def top_labels(viewers: DataFrame, attribute: str, limit: int) -> DataFrame:
    """Return the most common values of a visitor attribute, ranked from 1. Ties are broken by ascending label."""
    order_by = [F.desc("visitors"), attribute]
    counts = viewers.groupBy(fill_unknown(attribute).alias(attribute)).agg(
        F.count("*").alias("visitors")
    )
    return (
        counts.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def breakdown(viewers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return a cube of visitor and play counts over the attributes, where null means "all"."""
    counts = viewers.groupBy(
        *[fill_unknown(name).alias(name) for name in attributes]
    ).agg(F.count("*").alias("visitors"), F.sum("tracked_event_count").alias("plays"))
    return counts.cube(*attributes).agg(
        F.sum("visitors").alias("visitors"), F.sum("plays").alias("plays")
    )


def watch_depth_histogram(visitor_days: DataFrame, media: DataFrame) -> DataFrame:
    """Build a ten-bin histogram of visitors' daily maximum watch depth per media. Upper bin edges are inclusive."""
    depth = F.least(F.greatest("max_watched_percent", F.lit(0.0)), F.lit(100.0))
    bucket = F.greatest(F.ceil(depth / _BIN_WIDTH) - 1, F.lit(0))
    counts = (
        visitor_days.filter(F.col("max_watched_percent").isNotNull())
        .select("media_id", bucket.alias("bucket"))
        .groupBy("media_id")
        .agg(
            F.array(
                *[F.count_if(F.col("bucket") == index) for index in range(_DEPTH_BINS)]
            ).alias("bins")
        )
    )
    bins = F.posexplode(
        F.coalesce("bins", F.array_repeat(F.lit(0), _DEPTH_BINS))
    ).alias("bucket", "visitor_days")
    label = F.concat_ws(
        "-", F.col("bucket") * _BIN_WIDTH, (F.col("bucket") + 1) * _BIN_WIDTH
    )
    return (
        media.join(counts, "media_id", "left")
        .select("media_id", bins)
        .select("media_id", "bucket", label.alias("label"), "visitor_days")
    )


def viewing_funnel(plays: DataFrame) -> DataFrame:
    """Count each media's viewers, those who ever reached each playback quartile, and those who converted."""
    viewers = plays.groupBy("media_id", "visitor_key").agg(
        F.max("percent_viewed").alias("depth"),
        F.bool_or(has_text("conversion_type")).alias("converted"),
    )
    reached = [
        F.count_if(F.col("depth") >= percent / 100).alias(f"reached_{percent}")
        for percent in _FUNNEL_PERCENTS
    ]
    return viewers.groupBy("media_id").agg(
        F.count("*").alias("viewers"),
        *reached,
        F.count_if("converted").alias("converted"),
    )


def site_performance(plays: DataFrame) -> DataFrame:
    """Aggregate plays, visitors, watch depth and conversions per embedding site. Unknown sites are grouped as null."""
    return (
        plays.withColumn("site", embed_site("embed_url"))
        .groupBy("site")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("visitor_key").alias("visitors"),
            F.count_distinct("media_id").alias("media_count"),
            (F.avg("percent_viewed") * 100).alias("watched_percent"),
            F.count_if(has_text("conversion_type")).alias("conversions"),
        )
    )


def shared_audiences(plays: DataFrame, limit: int = 5) -> DataFrame:
    """For each media, return the other media with the largest audience overlap."""
    audiences = (
        plays.filter(has_text("visitor_key"))
        .select("media_id", "visitor_key")
        .toDF("item", "member")
    )
    return top_overlaps(audiences, limit).toDF(
        "media_id", "other_media_id", "rank", "shared_visitors", "jaccard"
    )


def identity_clusters(visitor_emails: DataFrame) -> DataFrame:
    """Cluster visitor keys that are transitively linked by shared emails, using the smallest key as the cluster ID.

    ``visitor_emails`` has columns (visitor_key, email). Each key is linked only to the smallest key with
    the same email, so even a widely shared email adds just one edge per key.
    """
    identified = visitor_emails.filter(has_text("visitor_key"))
    key_email_pairs = materialize(
        identified.select(
            F.col("visitor_key").alias("node"), mail_address("email").alias("address")
        ).distinct(),
        "addresses",
    )
    with_email = key_email_pairs.filter(F.col("address").isNotNull())
    email_groups = with_email.groupBy("address").agg(
        F.min("node").alias("target"), F.count("*").alias("keys")
    )
    edges = lookup_join(with_email, email_groups.filter(F.col("keys") > 1), "address")
    components = materialize(
        connected_components(edges.select(F.col("node").alias("source"), "target")),
        "clusters",
    )
    clusters = components.groupBy("label").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        key_email_pairs.select("node")
        .distinct()
        .join(lookup_join(components, clusters, "label"), "node", "left")
        .select(
            F.col("node").alias("visitor_id"),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
