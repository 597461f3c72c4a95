"""Join documents to a vocabulary of any size without shuffling every word.

A few *common* terms make up most of any text. They are bounded in number and length, so they are sent to
the tasks for a map-side join. That leaves a short list of *rare* terms per document, which goes through
a shuffle join. Hot terms that are too long to be common also bypass that shuffle.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import map_chunks
from viewlake.llm.hot_keys import skew_join_to_groups
from viewlake.sources.scratch import materialize

# Longer terms are never treated as common, so capping the number of common terms also caps their total size.
MAX_COMMON_BYTES = 48
RARE_COLUMN = "rare array<struct<term: string, frequency: int>>"


def count_terms(
    docs: DataFrame, tokenize: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Return (term, count) over all documents. ``tokenize`` returns a chunk's distinct terms and each token's term id."""

    def count_chunk_terms(texts: pa.Array) -> list:
        terms, term_ids = tokenize(texts)
        return [terms, np.bincount(term_ids, minlength=len(terms))]

    partial_counts = map_chunks(docs, count_chunk_terms, "term string, count bigint")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def is_common(min_count: int) -> Column:
    """Return a predicate for the ``count_terms`` rows that qualify for the map-side join."""
    return (F.col("count") >= min_count) & (F.octet_length("term") <= MAX_COMMON_BYTES)


def term_frequencies(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, frequency) for each distinct term in each text, ordered by text."""
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def join_to_vocabulary(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join term occurrences to a (term, count) vocabulary, replacing ``term`` with the vocabulary's other columns.

    A long term, such as a URL in a footer, can appear in any fraction of the documents. Its join key is its
    SHA-256 digest, which cannot collide with a short term and keeps the entry small enough to broadcast if hot.
    """
    join_key = F.when(
        F.octet_length("term") <= MAX_COMMON_BYTES, F.col("term")
    ).otherwise(F.sha2("term", 256))
    keyed_occurrences, keyed_vocabulary = (
        df.withColumn("term", join_key) for df in (occurrences, vocabulary)
    )
    return skew_join_to_groups(
        keyed_occurrences, keyed_vocabulary, "term", "count"
    ).drop("term")


def with_rare_totals(
    df: DataFrame, vocabulary: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Replace each row's ``rare`` array with frequency-weighted sums of the given vocabulary ``values``.

    Out-of-vocabulary terms contribute nothing. Rows are first materialized with a surrogate key, so
    the sums join back correctly even if ids are null or duplicated.
    """
    materialized = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "rare-terms"
    )
    matched = join_to_vocabulary(
        materialized.select("serial", F.inline("rare")), vocabulary
    )
    sums = [
        F.sum(F.col("frequency").cast("long") * value).alias(name)
        for name, value in values.items()
    ]
    totals = materialized.drop("rare").join(
        matched.groupBy("serial").agg(*sums), "serial", "left"
    )
    return totals.drop("serial").fillna(0, list(values))
