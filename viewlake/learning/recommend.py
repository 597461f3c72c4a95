"""Video recommendations based on the play history of all viewers.

A *taste* is a community in the media transition graph. A viewer's next play is modelled as a mixture:
a popularity-weighted draw from one of the tastes in their history, or from the whole catalogue. The
ranking within a taste is the same for all viewers, so the exact top unplayed media can be found from
the first entries of a few ranked lists, without scoring the full catalogue per viewer.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import utc_date
from viewlake.operators.communities import detect_communities
from viewlake.operators.joins import broadcast_if_small, lookup_join
from viewlake.operators.sequences import number_rows, top_per_group
from viewlake.reports.behaviour import transitions
from viewlake.session import union_all
from viewlake.sources.scratch import materialize

_CATALOGUE, _TASTE_PREFIX = "catalogue", "taste:"
_AFFINITY_WEIGHT = 0.5
_HALF_LIFE_DAYS = 30
# Lower bound on the time-decayed weight of a play, so popularity is always positive.
_MIN_WEIGHT = 1e-6


def _build_catalogue(
    history: DataFrame, interactions: DataFrame, as_of: date
) -> DataFrame:
    """Return (media_id, popularity, taste), where popularity is the recency-weighted count of distinct viewers."""
    decay = F.greatest(
        F.pow(0.5, F.datediff(F.lit(as_of), "last_day") / _HALF_LIFE_DAYS),
        F.lit(_MIN_WEIGHT),
    )
    # Decimal sums are order-independent, so ties between media do not depend on partitioning.
    popularity = F.sum(decay.cast("decimal(18,9)")).cast("double").alias("popularity")
    communities = detect_communities(transitions(history)).withColumnRenamed(
        "node", "media_id"
    )
    taste = F.concat(F.lit(_TASTE_PREFIX), F.coalesce("label", "media_id")).alias(
        "taste"
    )
    media = interactions.groupBy("media_id").agg(popularity)
    return media.join(communities, "media_id", "left").select(
        "media_id", "popularity", taste
    )


def _rank_candidates(catalogue: DataFrame) -> DataFrame:
    """Rank media by descending popularity, per taste and catalogue-wide, and compute their popularity shares."""
    entries = catalogue.select(
        F.explode(F.array("taste", F.lit(_CATALOGUE))).alias("taste"),
        "media_id",
        "popularity",
        (-F.col("popularity")).alias("rarity"),
    )
    ranked = number_rows(
        entries,
        ["taste"],
        F.floor(-100 * F.log("popularity")),
        ["rarity", "media_id"],
        "place",
    )
    totals = entries.groupBy("taste").agg(F.sum("popularity").alias("total"))
    return lookup_join(ranked, totals, "taste").select(
        "taste",
        "place",
        "media_id",
        (F.col("popularity") / F.col("total")).alias("taste_share"),
        (F.col("popularity") / catalogue.agg(F.sum("popularity")).scalar()).alias(
            "catalogue_share"
        ),
    )


def _visitor_affinities(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the ``played`` media count and ``affinity`` for each visitor and ranked list."""
    visitor_tastes = lookup_join(interactions, catalogue, "media_id").select(
        "visitor_id", F.explode(F.array("taste", F.lit(_CATALOGUE))).alias("taste")
    )
    counts = visitor_tastes.groupBy("visitor_id", "taste").agg(
        F.count("*").alias("played")
    )
    totals = interactions.groupBy("visitor_id").agg(F.count("*").alias("overall"))
    affinity = F.when(
        F.col("taste") != _CATALOGUE, F.col("played") / (F.col("overall") + 1)
    ).otherwise(0.0)
    return lookup_join(counts, totals, "visitor_id").withColumn("affinity", affinity)


def recommend(history: DataFrame, as_of: date, limit: int = 5) -> DataFrame:
    """Return (visitor_id, rank, media_id, score) for each visitor's top ``limit`` unplayed media."""
    interactions = history.groupBy(
        F.col("visitor_key").alias("visitor_id"), "media_id"
    ).agg(F.max(utc_date("received_at")).alias("last_day"))
    interactions = materialize(interactions, "seen")
    catalogue = materialize(_build_catalogue(history, interactions, as_of), "catalogue")

    # Fetch enough positions to leave ``limit`` unplayed media even if the played media all rank highest.
    positions = F.explode(F.sequence(F.lit(0), F.col("played") + limit - 1))
    candidate_slots = _visitor_affinities(interactions, catalogue).withColumn(
        "place", positions
    )
    score = _AFFINITY_WEIGHT * F.col("affinity") * F.col("taste_share") + (
        1 - _AFFINITY_WEIGHT
    ) * F.col("catalogue_share")
    # Broadcast if possible to avoid join skew: every visitor joins to the top catalogue positions.
    ranked_lists = broadcast_if_small(
        materialize(_rank_candidates(catalogue), "ranked-lists")
    )
    candidates = lookup_join(
        candidate_slots, ranked_lists, ["taste", "place"]
    ).withColumn("score", score)
    unplayed = (
        union_all([candidates, interactions])
        .groupBy("visitor_id", "media_id")
        .agg(F.max("score").alias("score"), F.count("last_day").alias("times_seen"))
        .filter(F.col("times_seen") == 0)
    )
    recommendations = top_per_group(
        unplayed, ["visitor_id"], [F.desc("score"), "media_id"], limit
    )
    return recommendations.select("visitor_id", "rank", "media_id", "score")


def backtest(plays: DataFrame, cutoff: date, limit: int = 5) -> DataFrame:
    """Build recommendations from plays before ``cutoff`` and flag those played on or after it as ``hit``."""
    plays = materialize(plays, "plays")
    is_past = utc_date("received_at") < cutoff
    holdout = (
        plays.filter(~is_past)
        .select(F.col("visitor_key").alias("visitor_id"), "media_id")
        .distinct()
    )
    return (
        recommend(plays.filter(is_past), cutoff, limit)
        .join(
            holdout.withColumn("hit", F.lit(True)), ["visitor_id", "media_id"], "left"
        )
        .select(
            "visitor_id",
            "rank",
            "media_id",
            "score",
            F.col("hit").isNotNull().alias("hit"),
        )
    )
