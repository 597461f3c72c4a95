"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import time
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, documents, is_held_out, split_words
from tests.made_up import collect_sorted_rows
from viewlake.llm import queries, sequence_join, sequences
from viewlake.llm.packing import MAX_CODED_WORDS, WordCodec
from viewlake.llm.suffix_tree import fit_suffix_tree, score_texts
from viewlake.sources.scratch import SHUFFLE_CLEANUP_SETTING

START = "<start> "
END = "<end> "
UNKNOWN = "<unknown> "


class ReferenceSuffixTree:
    """Pure-Python suffix tree that uses the default parameters and processes one word at a time."""

    def __init__(self, texts):
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][word] += 1
        self.root, self.probability = self.following[()], cache(self._probability)
        self.divisor = self.root.total() + len(self.root) + 1
        diverging = [
            context for context in self.following if context and self.diverges(context)
        ]
        self.states = {
            (),
            *(
                context[start:]
                for context in diverging
                for start in range(len(context))
            ),
        }

    @staticmethod
    def steps(text):
        tokens = [START, *split_words(text), END]
        return [
            (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def outcomes(self, context) -> dict:
        """Map each frequent next word to (count, backoff probability), pooling all other words under None."""
        counts = self.following[context]
        frequent = {
            word: (n, self.probability(context[1:], word))
            for word, n in counts.items()
            if n >= 5
        }
        remainder = counts.total() - sum(n for n, _ in frequent.values()), 1 - sum(
            p for _, p in frequent.values()
        )
        return frequent | {None: remainder}

    def _probability(self, context, word) -> float:
        if not context:
            return (self.root[word] + 1) / self.divisor
        outcomes = self.outcomes(context)
        count, backoff = outcomes.get(word, outcomes[None])
        return (
            (count / backoff + 20)
            / (self.following[context].total() + 20)
            * self.probability(context[1:], word)
        )

    def diverges(self, context) -> bool:
        outcomes = self.outcomes(context).values()
        total = self.following[context].total()
        neg_log_alpha = math.log(1000)
        g_statistic = 2 * sum(n * math.log(n / total / p) for n, p in outcomes if n)
        dof = len(outcomes) - 1
        return (
            g_statistic > dof + 2 * math.sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha
        )

    def scores(self, text) -> tuple[float, float]:
        base_score = score = 0.0
        for context, word in self.steps(text):
            state = next(
                context[start:] for start in range(4) if context[start:] in self.states
            )
            base_score += math.log10(self.probability((), word))
            score += math.log10(self.probability(state, word))
        return base_score, score


@pytest.fixture(scope="module")
def patterned() -> list[str]:
    """Generate texts that mix random words with two phrases whose last word depends on the word three positions back."""
    rng = random.Random(1)
    parts = [*"abcdefgh", "red x y apple", "blue x y sky"]
    return [" ".join([*rng.choices(parts, k=30), f"rare{i % 90}"]) for i in range(150)]


def test_edge_case_scores_match_reference(spark, odd_corpus):
    reference = ReferenceSuffixTree(
        text for doc_id, text, _ in ODD_ROWS if not is_held_out(doc_id, 7)
    )
    result_df = queries.suffix_tree_scores(spark, odd_corpus).drop("perplexity")
    tokenized = [[*split_words(text), END] for _, text, _ in ODD_ROWS]
    expected_rows = [
        (
            doc_id,
            is_held_out(doc_id, 7),
            len(tokens),
            sum(t in reference.root for t in tokens),
            reference.root.total(),
        )
        + reference.scores(text)
        for (doc_id, text, _), tokens in zip(ODD_ROWS, tokenized)
    ]
    assert_same_rows(
        result_df,
        pa.Table.from_pylist(
            [dict(zip(result_df.columns, row)) for row in expected_rows]
        ),
    )


def test_learns_variable_length_contexts_with_normalized_probabilities(
    spark, patterned
):
    reference = ReferenceSuffixTree(patterned)
    tree = fit_suffix_tree(documents(spark, patterned))
    assert {("red", "x", "y"), ("blue", "x", "y")} <= reference.states and (
        "a",
        "b",
    ) not in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, word) for word in [*reference.root, UNKNOWN]
        ) == pytest.approx(1)
    state_counts = Counter(map(len, reference.states))
    assert [level.retained.count() for level in tree.levels] == [
        state_counts[1],
        state_counts[2],
        state_counts[3],
    ]

    texts = [
        "a RED x y apple",
        "a red x y sky",
        "unseen x y apple rare3",
        "",
        *patterned[:3],
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_texts(documents(spark, texts), tree).select("doc_id", "score")
        )
    ]
    assert scores == pytest.approx([reference.scores(text)[1] for text in texts])
    assert scores[0] > scores[1] + 1


def test_learns_phrase_seen_five_times_among_millions_of_tokens(spark):
    filler_df = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 1_000).alias("text")
    )
    tree = fit_suffix_tree(filler_df.union(documents(spark, ["open sesame"] * 5)))
    scored = score_texts(documents(spark, ["open sesame"]), tree).first()
    assert tree.tokens > 6_000_000 and scored.score > scored.base_score + 10


def test_scores_match_reference_with_small_head_saturated_filters_and_long_words(
    spark, patterned, monkeypatch
):
    monkeypatch.setattr(sequences, "_MAX_SLOTS", 1)
    texts = [*patterned, *[f"{'long' * 20} tail"] * 6]
    reference = ReferenceSuffixTree(texts)
    docs_df = documents(spark, texts)
    scored = (
        score_texts(docs_df, fit_suffix_tree(docs_df), head_size=4)
        .sort("doc_id")
        .collect()
    )
    assert [(row.base_score, row.score) for row in scored] == [
        pytest.approx(reference.scores(text)) for text in texts
    ]


def test_multi_pass_scoring_matches_reference_with_at_most_one_lookup_per_token(
    spark, patterned, monkeypatch
):
    docs_df = documents(spark, patterned)
    lookup_dfs = []
    reference = ReferenceSuffixTree(patterned)
    tree = fit_suffix_tree(docs_df)
    map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(sequence_join, "_PASS_WORDS", 5_000)
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: lookup_dfs.append(map_in_arrow(*args)) or lookup_dfs[-1],
    )
    scored = score_texts(docs_df, tree, head_size=20).sort("doc_id").collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference.scores(text)[1] for text in patterned]
    )
    lookup_count = sum(
        len(row.lengths) for lookup_df in lookup_dfs for row in lookup_df.collect()
    )
    assert len(lookup_dfs) == 2 and 0 < lookup_count <= sum(
        row.n_tokens for row in scored
    )


def test_word_codec_round_trips_and_compresses_frequent_words():
    words = np.random.default_rng(1).integers(-(2**63), 2**63, MAX_CODED_WORDS + 1_000)
    for vocabulary, max_bytes in ((words, 2_100), (words[:0], 10_000)):
        codec = WordCodec(vocabulary)
        columns = codec.pack(words, np.array([0, 1_000, 1_000, 100_000, len(words)]))
        packed = pa.table(columns, ["codes", "low_bytes", "other_words"])
        assert np.array_equal(codec.unpack(packed), words) and np.array_equal(
            codec.unpack(packed[3:]), words[100_000:]
        )
        assert sum(len(column[0].as_py()) for column in columns) <= max_bytes


def test_term_index_finds_all_terms_and_rejects_hash_collisions():
    terms = pa.array([f"word{i}" for i in range(2_000)])
    index = sequences.TermIndex(terms[:1_000])
    hashes = sequences.hash_terms(terms)
    assert index(terms, hashes).tolist() == [*range(1_000), *[-1] * 1_000]
    assert index(terms[1_000:], hashes[:1_000]).tolist() == [-1] * 1_000


def test_fit_cleans_up_shuffle_files_and_restores_session_config(spark, patterned):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    fit_suffix_tree(documents(spark, patterned), depth=1)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - files_before
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_tree_fit_on_empty_corpus_assigns_probability_one(spark):
    scored_df = score_texts(
        documents(spark, ["some words"]), fit_suffix_tree(documents(spark, []))
    )
    assert collect_sorted_rows(scored_df) == [(0, 3, 0, 0.0, 0.0, 1.0)]


def test_context_improves_scores_on_held_out_documents(spark, medium_archive):
    held_out_df = queries.suffix_tree_scores(spark, medium_archive).filter("held_out")
    gain = F.col("score") - F.col("base_score")
    total_gain, improved_fraction = held_out_df.agg(
        F.sum(gain), F.avg((gain > 0).cast("int"))
    ).first()
    assert total_gain > 0 and improved_fraction > 0.8
