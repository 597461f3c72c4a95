"""Tests for suffix arrays and decontamination against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ODD_ITEMS,
    ODD_ROWS,
    sha256_hex,
    documents,
    lower_ascii,
    count_rows,
    count_corpus_rows,
)
from tests.made_up import create_df, collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from viewlake.llm.documents import read_benchmark, read_documents
from viewlake.llm.suffix_array import sorted_suffixes

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_matches(text: str | None) -> tuple[set[int], set[str]]:
    """Return the word positions covered by n-grams from the edge-case benchmark, and the matching item ids."""
    words = reference_words(text)
    positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item_text)) for item_id, item_text in ODD_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                positions.update(range(pos, pos + ngram_size))
                item_ids.update([str(item_id)] if item_id is not None else [])
    return positions, item_ids


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 40),
    st.sampled_from([3, 2**20, 2**40]),
)
def test_suffix_array_is_sorted_for_repetitive_input(pattern, repeats, sentinel):
    symbols = [*pattern * repeats, sentinel]
    assert sorted_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


def test_contamination_report_matches_brute_force_on_edge_cases(spark, odd_corpus):
    expected = Counter(
        (
            doc_id,
            len(reference_words(text)),
            len(positions),
            len(item_ids),
            sha256_hex(",".join(sorted(item_ids))),
            bool(positions),
        )
        for doc_id, text, _ in ODD_ROWS
        for positions, item_ids in [reference_matches(text)]
    )
    report = queries.benchmark_contamination(spark, odd_corpus).collect()
    assert Counter(row[:6] for row in report) == expected
    longest_matches = {row.doc_id: row[6:] for row in report}
    assert [longest_matches[doc_id] for doc_id in (16, 17, 18)] == [
        (0, None),
        (11, 0),
        (12, 0),
    ]


def test_drops_only_contaminated_rows_even_with_duplicate_ids(
    spark, odd_corpus, either_sieve
):
    clean_df = drop_contaminated(
        read_documents(spark, odd_corpus), read_benchmark(spark, odd_corpus)
    )
    assert count_rows(clean_df) == count_corpus_rows(
        row for row in ODD_ROWS if not reference_matches(row[1])[0]
    )


@pytest.mark.parametrize("block_bytes", [60, 10**6])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(20)]
    items = [rng.choices("aaabbbz", k=size) for size in (2, 3, 4, 5, 9, 20, 30)]
    expected = [
        (doc_id, item_id, doc_pos, length, item_pos)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        for doc_pos, item_pos in product(range(len(text)), range(len(item)))
        if (length := len(commonprefix([text[doc_pos:], item[item_pos:]])))
        >= min(4, len(item))
        and not (doc_pos and item_pos and text[doc_pos - 1] == item[item_pos - 1])
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    assert collect_sorted_rows(
        find_matches(
            documents(spark, map(" ".join, texts)), benchmark_df, 4, block_bytes
        )
    ) == sorted(expected)


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_sorted_rows(
        measure_contamination(
            documents(spark, ["a b"]), create_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(0, 2, 0, [], 0, None)]
