"""Document keys and helpers for processing a subset of documents without shuffling the whole corpus."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlake.operators.sieve import KeyFilter


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus from ``folder`` as (doc_id, text, lang) plus any additional columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must not appear in the corpus."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a composite ``key`` that tolerates null or duplicate ids. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def split_by_candidate_ids(
    docs: DataFrame, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose id is definitely not in ``listed`` and those whose id may be.

    ``listed`` should be materialized. Neither output is shuffled, so a join or window on the
    second avoids shuffling most of the corpus.
    """
    key_filter = KeyFilter(listed.select("doc_id"), listed.count())
    rows = docs.select(row_struct(), "doc_id")
    return key_filter.held_back(rows).select("row.*"), key_filter.passing(rows).select(
        "row.*"
    )


def keep_first_per_group(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Keep and unpack the ``row`` with the smallest id in each group, breaking ties by row hash.

    Spark applies the group limit before the shuffle, so each task emits one row per group regardless of its size.
    """
    sort_keys = F.col("row.doc_id").asc_nulls_last(), F.xxhash64(
        F.col("row").cast("string")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_keys)
    )
    return df.withColumn("place", row_number).filter("place = 1").select("row.*")
