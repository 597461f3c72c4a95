"""Text scoring with a probabilistic suffix tree, a variable-order Markov model over words.

The root holds the add-one smoothed unigram distribution over the training vocabulary. Each deeper state
extends the context by one word to the left, and is retained only if its next-word distribution diverges
from that of its suffix. A token is scored using the longest retained suffix of the preceding words.

The root and all levels grow with the corpus, so they remain DataFrames. Only their most frequent entries,
the *head*, are sent to the tasks; the rest are shuffle-joined to the texts with at most one lookup per word.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import (
    group_structs_by_text,
    map_chunks,
    map_texts,
    lookup_indices,
)
from viewlake.llm.packing import MAX_CODED_WORDS, WORD_COLUMNS, WordCodec
from viewlake.llm.sequence_join import sum_gains_per_text
from viewlake.llm.sequences import (
    HashBloomFilter,
    NgramBatch,
    TermIndex,
    count_frequent_ngrams,
    hash_terms,
)
from viewlake.llm.terms import (
    RARE_COLUMN,
    term_frequencies,
    is_common,
    join_to_vocabulary,
    count_terms,
)
from viewlake.llm.words import Words
from viewlake.session import union_all
from viewlake.sources.scratch import (
    materialize,
    scoped_scratch_folder,
    short_lived_shuffles,
)

# Sentinels that cannot collide with a word. The end marker counts as a token; the start marker is context only.
_START, _END = " ", ""
# An n-gram is hot, and belongs in the head, if it occurs more than once per this many training tokens.
_HOT_PARTS = 2**14


@dataclass(frozen=True)
class Level:
    """The states for one context length, stored as corrections to the next lower order.

    ``sequences`` holds the frequent n-grams (a ``context`` plus the next word), each with its
    ``probability`` at this level, its lower-order probability (``expected``), and the hash and count of
    each shorter suffix (``endings``). ``retained`` holds each ``context`` that survived pruning, with
    its ``backoff`` weight: the log10 ratio of the two probabilities for all other words.
    """

    sequences: DataFrame
    retained: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. ``vocabulary`` holds (term, count) for ``distinct`` terms totalling ``tokens`` training tokens."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    levels: Sequence[Level]
    codes: WordCodec


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunk's distinct terms (start marker first) and term ids, with start and end markers around each text."""
    words = Words(pc.ascii_lower(texts))
    terms, term_ids = words.coded()
    padded_ids = np.insert(
        term_ids + 2, np.repeat(words.bounds, 2)[1:-1], np.tile([0, 1], len(texts))
    )
    return pa.concat_arrays([pa.array([_START, _END]), terms]), padded_ids


def _pack_texts(texts: pa.Array, codes: WordCodec) -> list:
    terms, term_ids = _tokenize_texts(texts)
    return codes.pack(
        hash_terms(terms).take(term_ids),
        np.append(np.flatnonzero(term_ids == 0), len(term_ids)),
    )


def _estimate_probabilities(
    ngrams: DataFrame, lower_order: DataFrame, prior: float
) -> DataFrame:
    """Estimate n-gram probabilities, smoothed with ``prior`` pseudo-counts from the lower-order distribution."""
    endings = F.array_append("endings", F.struct("name", "count"))
    suffixes = lower_order.select("name", "probability", endings).toDF(
        "suffix", "expected", "endings"
    )
    contexts = lower_order.select("name", "count", "suffix").toDF(
        "context", "seen", "shorter"
    )
    probability = (F.col("count") + prior * F.col("expected")) / (F.col("seen") + prior)
    return (
        ngrams.join(contexts, "context")
        .join(suffixes, "suffix")
        .withColumn("probability", probability)
    )


def _build_states(ngrams: DataFrame, prior: float, significance: float) -> DataFrame:
    """Return (context, shorter, seen, backoff, diverges) for each context with a frequent next word.

    Infrequent next words share the remaining probability mass in proportion to the lower-order
    distribution. Divergence is checked with a G-test: twice the context count times the Kullback-Leibler
    divergence of its next-word distribution, against the Laurent-Massart chi-square tail bound at ``significance``.
    """
    count = F.col("count")
    context_count = F.col("seen")
    expected = F.col("expected")
    rare_count = context_count - F.sum(count)
    rare_expected = F.greatest(1 - F.sum(expected), F.lit(math.ulp(1.0)))
    divergence = F.sum(count * F.log(count / (context_count * expected)))
    divergence += rare_count * F.log(
        F.greatest(rare_count, F.lit(1)) / (context_count * rare_expected)
    )
    dof = F.count("*")
    surprisal = -math.log(significance)
    return ngrams.groupBy("context", "shorter", "seen").agg(
        F.log10((rare_count / rare_expected + prior) / (context_count + prior)).alias(
            "backoff"
        ),
        (2 * divergence > dof + 2 * F.sqrt(dof * surprisal) + 2 * surprisal).alias(
            "diverges"
        ),
    )


def _prune_levels(
    levels: Sequence[DataFrame], prior: float, significance: float
) -> list[Level]:
    """Retain the contexts that diverge, along with all suffixes of retained contexts."""
    pruned = []
    for ngrams in reversed(levels):
        states = _build_states(ngrams, prior, significance)
        is_retained = F.col("diverges")
        if pruned:
            required_suffixes = (
                pruned[-1]
                .retained.select("shorter", F.lit(True))
                .toDF("context", "is_needed")
                .distinct()
            )
            states = states.join(required_suffixes, "context", "left")
            is_retained = is_retained | F.col("is_needed")
        retained = states.filter(is_retained).select(
            "context", "shorter", "seen", "backoff"
        )
        pruned.append(Level(ngrams, materialize(retained, "states")))
    return pruned[::-1]


def fit_suffix_tree(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 5,
    significance: float = 1e-3,
    prior: float = 20.0,
) -> SuffixTree:
    """Fit a tree with contexts of up to ``depth`` words from corpus-wide n-gram counts.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. An n-gram is
    frequent if it occurs at least ``min_count`` times, regardless of corpus size. Below the root,
    n-grams are identified by 64-bit hashes. ``significance`` is the approximate false positive rate
    when testing whether a context diverges from its suffix.

    A null text contributes only an end token, and duplicate rows are counted each time. Empty input
    produces a tree with an empty vocabulary, which assigns probability 1 to every text.
    """
    with short_lived_shuffles(docs.sparkSession):
        counts = materialize(count_terms(docs, _tokenize_texts), "vocabulary")
        vocabulary = counts.filter(F.col("term") != _START)
        token_count, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        lower_order = counts.filter(F.col("count") >= min_count).select(
            F.xxhash64("term").alias("name"),
            F.lit(None).cast("long").alias("suffix"),
            F.array()
            .cast("array<struct<name: bigint, count: bigint>>")
            .alias("endings"),
            "count",
            ((F.col("count") + 1) / (token_count + vocab_size + 1)).alias(
                "probability"
            ),
        )
        top_words = (
            lower_order.filter(
                F.col("count") >= _head_count_threshold(lower_order, MAX_CODED_WORDS)
            )
            .select("name", "count")
            .toArrow()
        )
        codes = WordCodec(
            top_words.sort_by([("count", "descending")])["name"].to_numpy()
        )

        levels = []
        with scoped_scratch_folder(docs.sparkSession, "counting") as folder:
            texts = materialize(
                map_chunks(docs, partial(_pack_texts, codes=codes), WORD_COLUMNS),
                "texts",
                folder,
            )
            for length in range(2, depth + 2):
                ngrams = count_frequent_ngrams(
                    texts,
                    codes,
                    length,
                    HashBloomFilter(lower_order),
                    token_count,
                    min_count,
                )
                ngrams = materialize(ngrams, f"frequent-{length}", folder)
                if ngrams.isEmpty():
                    break
                lower_order = materialize(
                    _estimate_probabilities(ngrams, lower_order, prior), "sequences"
                )
                levels.append(lower_order)
        return SuffixTree(
            vocabulary,
            token_count,
            vocab_size,
            _prune_levels(levels, prior, significance),
            codes,
        )


def _compute_gains(tree: SuffixTree, head_threshold: int) -> DataFrame:
    """Return (name, in_head, anchor, gain), where gain is what each n-gram occurrence adds to the unigram score.

    A retained context adds its backoff weight, since a token always follows it. A frequent next word
    adds its own log ratio minus the backoff weight. Summed across levels, these corrections turn the
    root probability into that of the longest retained suffix.

    The head includes every n-gram that occurs at least ``head_threshold`` times, even with zero gain,
    because head membership determines the anchors.
    """
    hot_words = tree.vocabulary.filter(F.col("count") >= head_threshold).withColumn(
        "name", F.xxhash64("term")
    )
    contributions = [
        hot_words.select(
            "name", "count", F.col("name").alias("anchor"), F.lit(0.0).alias("gain")
        )
    ]
    anchor = F.get(
        F.filter("endings", lambda suffix: suffix["count"] < head_threshold), 0
    )["name"]
    gain = F.log10(F.col("probability") / F.col("expected")) - F.col("backoff")
    for level in tree.levels:
        ngrams = level.sequences.withColumn("anchor", anchor).join(
            level.retained, "context", "left"
        )
        contributions.append(
            level.retained.select("context", "seen", "backoff").toDF(
                "name", "count", "gain"
            )
        )
        contributions.append(
            ngrams.select("name", "count", "anchor", gain.alias("gain"))
        )
    gains = (
        union_all(contributions)
        .groupBy("name")
        .agg(
            (F.max("count") >= head_threshold).alias("in_head"),
            F.coalesce(F.max("anchor"), F.col("name")).alias("anchor"),
            F.sum("gain").alias("gain"),
        )
    )
    return gains.filter(F.col("in_head") | F.col("gain").isNotNull()).fillna(
        0.0, "gain"
    )


def _head_count_threshold(entries: DataFrame, size: int) -> int:
    """Return the lowest count threshold that selects at most ``size`` entries."""
    for count, num_entries in sorted(
        entries.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        size -= num_entries
        if size < 0:
            return count + 1
    return 0


def _hot_count_threshold(tree: SuffixTree, size: int) -> int:
    """Return the count threshold for hot words and n-grams, raised if needed to select at most ``size``."""
    min_count = tree.tokens // _HOT_PARTS + 1
    tables = [tree.vocabulary, *(level.sequences for level in tree.levels)]
    counts = union_all([table.select("count") for table in tables])
    return max(
        min_count,
        _head_count_threshold(counts.filter(F.col("count") >= min_count), size),
    )


def _score_head(
    texts: pa.Array,
    places_of: TermIndex,
    log_counts: np.ndarray,
    head: pa.Array,
    gains: np.ndarray,
    codes: WordCodec,
    depth: int,
) -> list:
    terms, term_ids = _tokenize_texts(texts)
    hashes = hash_terms(terms)
    vocab_indices = places_of(terms, hashes).take(term_ids)
    is_token = term_ids != 0
    text_indices = np.cumsum(~is_token) - 1

    def sum_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[positions], values, len(texts))

    ngrams = NgramBatch(hashes.take(term_ids), is_token)
    gain = np.zeros(len(texts))
    for length in range(depth + 1):
        if length:
            ngrams.lengthen()
        head_indices = lookup_indices(head, ngrams.names)
        gain += sum_per_text(
            ngrams.ends[head_indices >= 0], gains[head_indices[head_indices >= 0]]
        )
        # Every sub-n-gram of a head n-gram is also in the head, except possibly the start marker.
        ngrams.keep((head_indices >= 0) | ~is_token[ngrams.ends])
    packed_words = codes.pack(
        ngrams.words, np.append(np.flatnonzero(~is_token), len(term_ids))
    )

    common_pos = np.flatnonzero(is_token & (vocab_indices >= 0))
    rare_pos = np.flatnonzero(is_token & (vocab_indices < 0))
    rare_text_indices, rare_term_ids, frequencies = term_frequencies(
        text_indices[rare_pos], term_ids[rare_pos]
    )
    rare_terms = group_structs_by_text(
        rare_text_indices,
        len(texts),
        term=terms.take(rare_term_ids),
        frequency=frequencies,
    )
    log_sums = sum_per_text(common_pos, log_counts[vocab_indices[common_pos]])
    return [
        sum_per_text(is_token),
        sum_per_text(common_pos),
        log_sums,
        gain,
        rare_terms,
        np.arange(len(texts)),
        *packed_words,
    ]


def _with_tail_totals(
    head_scores: DataFrame, tree: SuffixTree, head: pa.Array, tail: DataFrame
) -> DataFrame:
    """Add per-row totals for rare words and ``tail`` n-grams, joined back on a surrogate key."""
    materialized = materialize(
        head_scores.withColumn("serial", F.monotonically_increasing_id()), "head-scores"
    )
    frequency = F.col("frequency").cast("long")
    word_scores = join_to_vocabulary(
        materialized.select("serial", F.inline("rare")), tree.vocabulary
    ).select(
        "serial",
        frequency.alias("rare_known"),
        (frequency * F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    ngram_gains = sum_gains_per_text(
        materialized, tail, tree.codes, head, len(tree.levels) + 1
    )
    contributions = union_all(
        [word_scores, ngram_gains.select("serial", F.col("gain").alias("tail_gain"))]
    )
    sum_columns = ["rare_known", "rare_logs", "tail_gain"]
    totals = contributions.groupBy("serial").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return materialized.join(totals, "serial", "left").fillna(0, sum_columns)


def score_texts(docs: DataFrame, tree: SuffixTree, head_size: int = 2**19) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row.

    ``score`` is the log10 probability of the whole text under the tree, and ``base_score`` uses only
    the root. All out-of-vocabulary words map to a single unknown symbol. A null or empty text is a
    single end token. Rows with null or duplicate ids are scored separately. Other columns are
    ignored, and empty input returns an empty result.

    Statistics for at most ``head_size`` words and ``head_size`` n-grams are sent to the tasks for
    map-side lookup. This setting does not affect the scores.
    """
    with short_lived_shuffles(docs.sparkSession):
        gains = materialize(
            _compute_gains(tree, _hot_count_threshold(tree, head_size)), "gains"
        )
        head = gains.filter("in_head").select("name", "gain").toArrow()
        head_hashes = head["name"].combine_chunks()
        common = tree.vocabulary.filter(
            is_common(_head_count_threshold(tree.vocabulary, head_size))
        ).toArrow()
        score_head = partial(
            _score_head,
            places_of=TermIndex(common["term"].combine_chunks()),
            log_counts=np.log10(common["count"].to_numpy() + 1),
            head=head_hashes,
            gains=head["gain"].to_numpy(),
            codes=tree.codes,
            depth=len(tree.levels),
        )
        totals_schema = (
            "n_tokens bigint, common_known bigint, common_logs double, head_gain double"
        )
        head_scores = docs.select(
            "doc_id",
            map_texts(
                score_head, f"{totals_schema}, {RARE_COLUMN}, place int, {WORD_COLUMNS}"
            ),
        )
        totals = _with_tail_totals(
            head_scores, tree, head_hashes, gains.filter(~F.col("in_head"))
        )
    base_score = (
        F.col("common_logs")
        + F.col("rare_logs")
        - F.col("n_tokens") * math.log10(tree.tokens + tree.distinct + 1)
    )
    score = base_score + F.col("head_gain") + F.col("tail_gain")
    return totals.select(
        "doc_id",
        "n_tokens",
        (F.col("common_known") + F.col("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10), -score / F.col("n_tokens")).alias("perplexity"),
    )
