"""Count the tokens in each document without materializing its token ids."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.bpe import BytePairCodec
from viewlake.llm.chunks import group_structs_by_text, map_texts, lookup_indices
from viewlake.llm.pretokens import Pretokenizer
from viewlake.llm.terms import (
    RARE_COLUMN,
    term_frequencies,
    is_common,
    count_terms,
    with_rare_totals,
)
from viewlake.sources.scratch import materialize

# Resolution of the log2 histogram used to find the count threshold for common pre-tokens.
_BINS_PER_DOUBLING = 8


def count_pretoken_pieces(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return (term, count, pieces): each distinct pre-token, its corpus frequency and its number of BPE tokens."""
    pretokenizer = codec.pretokenizer

    def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pretokens, pretoken_ids = pretokenizer.split(texts)
        return pretokens, pretoken_ids.flatten().to_numpy()

    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(codec.merge(pretoken))
                for pretoken in pretokens.to_numpy(zero_copy_only=False)
            ],
            pa.int32(),
        )

    return count_terms(docs, pretokenize).withColumn(
        "pieces", F.arrow_udf(count_pieces, "int")("term")
    )


def _common_count_threshold(vocabulary: DataFrame, term_budget: int) -> int:
    """Return a count threshold that selects at most ``term_budget`` terms, using a histogram of a few hundred bins."""
    bins = vocabulary.groupBy(F.floor(F.log2("count") * _BINS_PER_DOUBLING)).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, bin_size in sorted(bins.collect(), reverse=True):
        term_budget -= bin_size
        if term_budget < 0:
            return max_count + 1
    return 1


def _join_common_terms(
    texts: pa.Array, pretokenizer: Pretokenizer, common: pa.Array, pieces: np.ndarray
) -> list:
    pretokens, pretoken_ids = pretokenizer.split(texts)
    text_indices, term_ids, frequencies = term_frequencies(
        pretoken_ids.value_parent_indices().to_numpy(),
        pretoken_ids.flatten().to_numpy(),
    )
    vocab_indices = lookup_indices(common, pretokens)[term_ids]
    is_rare = vocab_indices < 0
    token_counts = np.bincount(
        text_indices[~is_rare],
        frequencies[~is_rare] * pieces[vocab_indices[~is_rare]],
        len(texts),
    )
    rare_terms = group_structs_by_text(
        text_indices[is_rare],
        len(texts),
        term=pretokens.take(term_ids[is_rare]),
        frequency=frequencies[is_rare],
    )
    return [pc.binary_length(texts), token_counts.astype(np.int64), rare_terms]


def count_tokens(
    docs: DataFrame, codec: BytePairCodec, max_common_terms: int = 2**18
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, where ``n_tokens`` is the length of the ``bpe.encode`` output.

    Pieces are counted once per distinct pre-token in the corpus, then joined to per-document term
    frequencies. Up to ``max_common_terms`` of the most frequent pre-tokens use a map-side join and
    the rest use a shuffle join, so this setting does not affect the result.

    A null or empty text has zero bytes and tokens, and long texts are not truncated. Rows with null or
    duplicate ids are counted separately. Other columns are ignored, and empty input returns an empty result.
    """
    vocabulary = materialize(count_pretoken_pieces(docs, codec), "piece-counts")
    is_common_term = is_common(_common_count_threshold(vocabulary, max_common_terms))
    common = vocabulary.filter(is_common_term).select("term", "pieces").toArrow()
    join_common = partial(
        _join_common_terms,
        pretokenizer=codec.pretokenizer,
        common=common["term"].combine_chunks(),
        pieces=common["pieces"].to_numpy(),
    )
    partial_counts = docs.select(
        "doc_id",
        map_texts(join_common, f"n_bytes bigint, common_tokens bigint, {RARE_COLUMN}"),
    )
    totals = with_rare_totals(
        partial_counts,
        vocabulary.filter(~is_common_term),
        {"rare_tokens": F.col("pieces")},
    )
    return totals.select(
        "doc_id",
        "n_bytes",
        (F.col("common_tokens") + F.col("rare_tokens")).alias("n_tokens"),
    )
