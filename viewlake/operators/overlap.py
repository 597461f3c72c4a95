"""Exact top-k overlaps for each set, without an all-pairs comparison.

Counting overlaps requires pairing the sets that contain each member, which is quadratic for a member
of many sets: a single crawler that opens every video would cross join the catalogue with itself. So
only *narrow* members, whose width (the number of sets containing them) is bounded, are paired directly.

*Wide* members are bucketed into bands of similar width. Within a band, sets with identical members
in that band and all wider bands form an equivalence class, and classes are paired instead of sets.
Sets in a class tie on those members, so only the first few can reach the top k on them alone.
These are added to the narrow pairs as candidates. A candidate is pruned if it could not reach the top k
even if all its uncounted members were shared, and exact counts are computed for the rest. The crawler's
band has a single class and costs a few rows per set. Class pairs are pruned before any are
materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.operators.sequences import top_per_group
from viewlake.session import shuffle_partitions
from viewlake.sources.scratch import materialize

_BAND_RATIO = 4.0


def _count_items_per_member(df: DataFrame) -> DataFrame:
    return df.groupBy("member").agg(F.count("*").alias("width"))


def _sum_overlaps(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _narrow_overlaps(narrow: DataFrame) -> DataFrame:
    """Return (item, other, shared) for members within the width limit. Each pair is counted once, then mirrored."""
    item_lists = narrow.groupBy("member").agg(F.collect_list("item").alias("items"))
    pairs = item_lists.select(F.explode("items").alias("item"), "items").select(
        "item", F.explode("items").alias("other")
    )
    counts = (
        pairs.filter(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )
    return counts.select(
        F.stack(F.lit(2), "item", "other", "other", "item").alias("item", "other"),
        "shared",
    )


def _equivalence_classes(wide: DataFrame) -> DataFrame:
    """Return (item, band, class, members, wider): an item's class and its member counts in this and wider bands.

    Items share a class if their members in that band and all wider bands have the same 128-bit fingerprint.
    """
    hashes = {f"half_{seed}": F.xxhash64(F.lit(seed), "member") for seed in (1, 2)}
    per_band = wide.groupBy("item", "band").agg(
        F.count("*").alias("members"),
        *[F.bit_xor(member_hash).alias(name) for name, member_hash in hashes.items()],
    )
    band_window = Window.partitionBy("item").orderBy(F.desc("band"))
    fingerprint = F.struct(
        "band", *[F.bit_xor(name).over(band_window).alias(name) for name in hashes]
    )
    wider_count = F.sum("members").over(band_window) - F.col("members")
    fingerprints = per_band.select(
        "item",
        "band",
        fingerprint.alias("fingerprint"),
        "members",
        wider_count.alias("wider"),
    )
    # Assign numeric IDs, which make the subsequent pairing of classes much cheaper.
    class_ids = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("class", F.monotonically_increasing_id())
    )
    return lookup_join(
        fingerprints, materialize(class_ids, "class-numbers"), "fingerprint"
    ).drop("fingerprint")


def _class_overlaps(class_members: DataFrame, block_size: int) -> DataFrame:
    """Return (class, other_class, shared) within each band, pairing each member's classes in blocks."""
    block_count = F.ceil(F.col("width") / block_size)
    blocks = class_members.groupBy(
        "member", F.pmod(F.xxhash64("class"), block_count).alias("block")
    ).agg(F.collect_list("class").alias("others"))
    probes = class_members.select(
        "member",
        "class",
        F.explode(F.sequence(F.lit(0), block_count - 1)).alias("block"),
    )
    # Fix the partition count, since Spark would size partitions by the small input rather than the exploded output.
    repartitioned = probes.repartition(
        shuffle_partitions(probes.sparkSession), "member", "block"
    )
    pairs = repartitioned.join(blocks, ["member", "block"]).select(
        "class", F.explode("others").alias("other_class")
    )
    return pairs.groupBy("class", "other_class").agg(F.count("*").alias("shared"))


def _count_shared_members(pairs: DataFrame, class_members: DataFrame) -> DataFrame:
    """Return (class, other_class, shared) for ``pairs`` by looking up the smaller class's members in the larger."""
    sizes = class_members.groupBy("class").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(
        lookup_join(pairs, sizes, "class"),
        sizes.toDF("other_class", "other_size"),
        "other_class",
    )
    sides = F.struct("size", "class"), F.struct(
        F.col("other_size").alias("size"), F.col("other_class").alias("class")
    )
    oriented = with_sizes.select(
        *pairs.columns, F.least(*sides)["class"], F.greatest(*sides)["class"]
    )
    memberships = class_members.select("member", "class")
    probes = lookup_join(
        memberships.toDF("member", "small"),
        oriented.toDF(*pairs.columns, "small", "large"),
        "small",
    )
    shared = probes.join(
        memberships.toDF("member", "large"), ["member", "large"], "left_semi"
    )
    return shared.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))


def _prune_candidates(
    counts: DataFrame, key: str, uncounted: DataFrame, limit: int
) -> DataFrame:
    """Keep candidates that could reach the top ``limit`` per ``key`` if all ``uncounted`` members were shared."""
    kth_best = top_per_group(counts, [key], [F.desc("shared"), "other"], limit).filter(
        F.col("rank") == limit
    )
    thresholds = kth_best.join(uncounted, key, "left").select(
        key,
        (F.col("shared") - F.coalesce("uncounted", F.lit(0))).alias("needed"),
        F.col("other").alias("rival"),
    )
    shared, needed = F.col("shared"), F.col("needed")
    can_qualify = (
        needed.isNull()
        | (shared > needed)
        | ((shared == needed) & (F.col("other") <= F.col("rival")))
    )
    return (
        lookup_join(counts, thresholds, key, "left")
        .filter(can_qualify)
        .select(key, "other", "shared")
    )


def _add_wide_overlaps(
    narrow_overlaps: DataFrame, wide: DataFrame, limit: int, block_size: int
) -> DataFrame:
    classes = materialize(_equivalence_classes(wide), "classes")
    item_classes = classes.select("item", "band", "class")
    other_classes = item_classes.toDF("other", "band", "other_class")
    memberships = (
        lookup_join(wide, item_classes, ["item", "band"])
        .select("member", "class")
        .distinct()
    )
    class_members = materialize(
        lookup_join(memberships, _count_items_per_member(memberships), "member"),
        "met-classes",
    )
    class_overlaps = _class_overlaps(class_members, block_size)

    # Take limit + 1, since a set may itself be among the top items of its own class.
    top_items = top_per_group(
        other_classes, ["other_class"], ["other"], limit + 1
    ).select("other_class", "other")
    in_wider_bands = classes.select(
        "class", F.col("wider").alias("uncounted")
    ).distinct()
    class_candidates = _prune_candidates(
        lookup_join(class_overlaps, top_items, "other_class"),
        "class",
        in_wider_bands,
        limit + 1,
    )
    wide_pairs = lookup_join(item_classes, class_candidates, "class").filter(
        F.col("item") != F.col("other")
    )
    in_any_band = classes.groupBy("item").agg(F.sum("members").alias("uncounted"))
    narrow_pairs = _prune_candidates(narrow_overlaps, "item", in_any_band, limit)
    candidates = materialize(
        _sum_overlaps(narrow_pairs.union(wide_pairs.select("item", "other", F.lit(0)))),
        "candidates",
    )

    with_classes = lookup_join(
        lookup_join(candidates.drop("shared"), item_classes, "item"),
        other_classes,
        ["other", "band"],
    )
    with_classes = materialize(with_classes, "classed-candidates")
    keys = ["class", "other_class"]
    wide_overlaps = lookup_join(
        with_classes,
        _count_shared_members(with_classes.select(*keys).distinct(), class_members),
        keys,
    )
    return _sum_overlaps(candidates.union(wide_overlaps.select(*candidates.columns)))


def top_overlaps(
    memberships: DataFrame, limit: int, max_narrow_width: int = 64
) -> DataFrame:
    """For each item, return the ``limit`` others that share the most members, breaking ties by ascending ``other``.

    ``memberships`` has columns (item, member) and may contain duplicates. The result has (item, other, rank,
    shared, jaccard). ``max_narrow_width`` only affects the execution strategy, never the result.
    """
    deduped = materialize(
        memberships.select("item", "member").distinct(), "memberships"
    )
    band = F.floor(F.log(_BAND_RATIO, "width")).alias("band")
    wide = materialize(
        _count_items_per_member(deduped)
        .filter(F.col("width") > max_narrow_width)
        .select("member", band),
        "wide-members",
    )
    overlaps = _narrow_overlaps(lookup_join(deduped, wide, "member", "left_anti"))
    if not wide.isEmpty():
        overlaps = _add_wide_overlaps(
            overlaps, lookup_join(deduped, wide, "member"), limit, max_narrow_width
        )

    top_pairs = top_per_group(overlaps, ["item"], [F.desc("shared"), "other"], limit)
    sizes = deduped.groupBy("item").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(
        top_pairs.join(sizes, "item"), sizes.toDF("other", "other_size"), "other"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return with_sizes.select(
        "item",
        "other",
        "rank",
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )
