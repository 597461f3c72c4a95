"""Benchmark decontamination with suffix arrays of the training text.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every test item. Training text is never shuffled,
and the benchmark is sent to executors in blocks of bounded size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import (
    group_structs_by_text,
    group_indices,
    map_texts,
    lookup_indices,
    concat_ranges,
)
from viewlake.llm.documents import (
    document_key,
    split_by_candidate_ids,
    row_struct,
    sanitized_text,
)
from viewlake.llm.suffix_array import SuffixArray
from viewlake.llm.words import Words, byte_class
from viewlake.operators.joins import lookup_join
from viewlake.session import union_all
from viewlake.sources.scratch import materialize

WINDOW_WORDS = 10
# Approximate size of each benchmark block sent to tasks. Every block requires a full scan of the corpus.
BLOCK_BYTES = 2**23

_is_word_byte = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


class _BenchmarkBlock:
    """A block of test items encoded as one sequence of term ids, with a -1 separator after each item.

    ``least`` holds the minimum match length in words at each position: ``window``, or the item length if shorter.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Words(
            pc.ascii_lower(items["text"].combine_chunks().cast(pa.string())),
            _is_word_byte,
        )
        self.ids = items["item_id"].combine_chunks()
        self.terms, term_ids = words.coded()
        self.uses = np.insert(term_ids, words.bounds[1:], -1)
        self.starts = words.bounds[:-1] + np.arange(len(items))
        min_lengths = np.minimum(words.counts, window)
        window_counts = words.counts - min_lengths + 1
        self.least = np.zeros(len(self.uses), np.int32)
        self.least[concat_ranges(self.starts, window_counts)] = min_lengths[
            group_indices(window_counts)
        ]


def _search_shard(texts: pa.Array, items: _BenchmarkBlock) -> list:
    words = Words(pc.ascii_lower(texts), _is_word_byte)
    terms, term_ids = words.coded()
    row_indices = np.arange(len(texts))
    suffix_array = SuffixArray(
        np.insert(term_ids, words.bounds[1:], len(terms) + row_indices)
    )
    query = np.append(lookup_indices(terms, items.terms), -1)[items.uses]
    shard_pos, query_pos, lengths = suffix_array.longest_matches(query, items.least)

    starts = words.bounds[:-1] + row_indices
    text_idx = np.searchsorted(starts, shard_pos, "right") - 1
    item_idx = np.searchsorted(items.starts, query_pos, "right") - 1
    spans = {
        "start": shard_pos - starts[text_idx],
        "length": lengths,
        "item_start": query_pos - items.starts[item_idx],
    }
    return [
        words.counts,
        group_structs_by_text(
            text_idx, len(texts), item_id=items.ids.take(item_idx), **spans
        ),
    ]


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, n_words) for every row and (key, item_id, start, length, item_start) for every match."""
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema_ddl = f"n_words bigint, matches array<struct<item_id: {id_type}, start: int, length: int, item_start: int>>"

    block_results = []
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        search = partial(
            _search_shard, items=_BenchmarkBlock(block_items.toArrow(), window)
        )
        block_results.append(
            materialize(
                docs.select(document_key(), map_texts(search, schema_ddl)), "matches"
            )
        )
    return block_results[0].select("key", "n_words"), union_all(block_results).select(
        "key", F.inline("matches")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the (start, length) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["start"] + span["length"])
        covered_words = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(covered_words.alias("words"), max_end.alias("reach"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.sort_array(spans), initial, merge_span)["words"]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, item_id, start, length, item_start) for each maximal exact match, with 0-based word offsets.

    ``benchmark`` has columns (item_id, text). Words are runs of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased. A match spans at least ``window`` words or an entire shorter item.
    Null and empty texts have no words and never match. Duplicate benchmark items are searched once,
    while duplicate document rows each report their matches.
    """
    _, matches = _search_corpus(docs, benchmark, window, block_bytes)
    return matches.select("key.doc_id", "item_id", "start", "length", "item_start")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Summarize ``find_matches`` per row as (doc_id, n_words, n_hit, item_ids, longest_match, longest_start).

    ``n_hit`` counts the words covered by any match. Ties for the longest match go to the earliest start;
    with no matches, its length is 0 and its start is null. Items with a null id count towards ``n_hit``
    but are omitted from ``item_ids``. Texts are never truncated, and rows with null or duplicate ids each
    get a result. Other columns are ignored. An empty corpus produces no rows, and an empty benchmark no hits.
    """
    word_counts, matches = _search_corpus(docs, benchmark, window, block_bytes)
    hits = matches.groupBy("key").agg(
        _count_covered_words(F.collect_set(F.struct("start", "length")))
        .cast("long")
        .alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("length").alias("longest_match"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
    )
    report = lookup_join(word_counts, hits, "key", "left").fillna(
        0, ["n_hit", "longest_match"]
    )
    item_ids = F.coalesce(
        "item_ids", F.array().cast(hits.schema["item_ids"].dataType)
    ).alias("item_ids")
    return report.select(
        "key.doc_id", "n_words", "n_hit", item_ids, "longest_match", "longest_start"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_matches`` finds a match, preserving all columns."""
    _, matches = _search_corpus(docs, benchmark, window, block_bytes)
    contaminated_keys = materialize(matches.select("key").distinct(), "contaminated")
    clean_docs, candidates = split_by_candidate_ids(
        docs, contaminated_keys.select("key.doc_id")
    )
    unmatched = lookup_join(
        candidates.select(row_struct(), document_key()),
        contaminated_keys,
        "key",
        "left_anti",
    )
    return clean_docs.union(unmatched.select("row.*"))
