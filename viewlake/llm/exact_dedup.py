"""Skew-aware exact deduplication using only DataFrame operations.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
Misra-Gries finds the hot digests; their surviving rows are verified and broadcast, so their
duplicates are resolved map-side. Only the remaining digests are shuffled, and none of them accounts
for more than ``1 / parts`` of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.documents import (
    keep_first_per_group,
    split_by_candidate_ids,
    row_struct,
    sanitized_text,
)
from viewlake.llm.heavy_hitters import find_heavy_hitters
from viewlake.sources.scratch import materialize

# Matches any whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def _text_digest() -> Column:
    return F.sha2(F.regexp_replace(sanitized_text(), _IRREGULAR_SPACE, " "), 256).alias(
        "text_sha256"
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull(), "doc_id", "serial")


def _digests_and_hot_key_survivors(
    docs: DataFrame, parts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest with a unique ``serial``, and the surviving row for each hot digest."""
    digests = materialize(
        docs.select(
            "doc_id", _text_digest(), F.monotonically_increasing_id().alias("serial")
        ),
        "digests",
    )
    aggregates = F.min("doc_id").alias("keep_id"), F.min_by(
        "serial", _dedup_sort_key()
    ).alias("keep_serial")
    return digests, F.broadcast(
        find_heavy_hitters(digests, "text_sha256", *aggregates, parts=parts)
    )


def _mark_digests(digests: DataFrame, hot_key_survivors: DataFrame) -> DataFrame:
    window = Window.partitionBy("text_sha256").orderBy(
        F.col("doc_id").asc_nulls_last(), "serial"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    aggregates = {
        "group_size": F.count("*"),
        "keep_id": F.first("doc_id"),
        "keep_serial": F.first("serial"),
    }
    cold_digests = digests.join(hot_key_survivors, "text_sha256", "left_anti")
    cold_annotated = cold_digests.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    annotated = digests.join(hot_key_survivors, "text_sha256").unionByName(
        cold_annotated
    )
    is_kept = (F.col("serial") == F.col("keep_serial")).alias("kept")
    return annotated.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def mark_duplicates(docs: DataFrame, parts: int = 1024) -> DataFrame:
    """Flag exact duplicates, returning (doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Each duplicate group keeps exactly one row, the one with the smallest id, even if that row is repeated.
    Null ids sort last. Null and empty texts are equal, and texts are never truncated for comparison.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _mark_digests(*_digests_and_hot_key_survivors(docs, parts))


def drop_duplicates(docs: DataFrame, parts: int = 1024) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, preserving all columns.

    Unique texts bypass the shuffle, and duplicates of hot digests are dropped map-side.
    Only the remaining candidate duplicates are shuffled.
    """
    digests, survivors = _digests_and_hot_key_survivors(docs, parts)
    duplicate_ids = materialize(
        _mark_digests(digests, survivors).filter("group_size > 1").select("doc_id"),
        "copies",
    )
    unique_docs, candidates = split_by_candidate_ids(docs, duplicate_ids)
    rows = candidates.select(row_struct(), _text_digest().alias("digest"))
    is_hot_duplicate = (F.col("digest") == F.col("text_sha256")) & ~F.col(
        "row.doc_id"
    ).eqNullSafe(F.col("keep_id"))
    return unique_docs.union(
        keep_first_per_group(
            rows.join(survivors, is_hot_duplicate, "left_anti"), "digest"
        )
    )
