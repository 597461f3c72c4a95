"""Tests for substring deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    ODD_ROWS,
    by_id,
    documents,
    lower_ascii,
    random_text,
    random_sentence,
    split_words,
)
from tests.made_up import collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.sentence_spans import SpanSize, remove_repeated_spans

TWO_SENTENCE_SPAN_SIZE = SpanSize(sentences=2, min_words=2, enough_words=6)


def split_sentences(text: str | None) -> list[list[str]]:
    parts = re.split(
        r"""\n|(?<=[.!?])[ \t-\r]|(?<=[.!?]["')\]])[ \t-\r]""", lower_ascii(text)
    )
    return [words for part in parts if (words := split_words(part))]


def reference_sentence_spans(sentences: list[list[str]]) -> list[tuple[int, int]]:
    def is_valid_span(span: tuple[int, int]) -> bool:
        num_words = sum(map(len, sentences[slice(*span)]))
        return num_words >= 30 or (num_words >= 20 and span[1] - span[0] >= 3)

    num_sentences, spans = len(sentences), set()
    for pos in range(num_sentences):
        spans.add(
            next(
                filter(
                    is_valid_span,
                    ((pos, stop) for stop in range(pos + 1, num_sentences + 1)),
                ),
                None,
            )
        )
        spans.add(
            next(
                filter(
                    is_valid_span, ((start, pos + 1) for start in range(pos, -1, -1))
                ),
                None,
            )
        )
    return sorted(spans - {None})


def reference_word_spans(sentences: list[list[str]]) -> list[tuple[int, int]]:
    """Return sentence spans as word offsets, plus a fallback excerpt for each 50-word window containing no span."""
    offsets = [0, *accumulate(map(len, sentences))]
    spans = {
        (offsets[start], offsets[stop])
        for start, stop in reference_sentence_spans(sentences)
    }
    words = [word.encode() for sentence in sentences for word in sentence]
    hashes = [
        int.from_bytes([len(word) % 256, word[0], word[-1]], "big") * 0x9E3779B1 % 2**31
        for word in words
    ]
    uncovered_starts = set(range(len(words) - 49)).difference(
        *(range(stop - 49, start) for start, stop in spans)
    )
    excerpt_starts = {
        min(range(pos, pos + 21), key=hashes.__getitem__) for pos in uncovered_starts
    }
    return sorted(spans | {(start, start + 30) for start in excerpt_starts})


def deduplicate_texts(spark, texts, size: SpanSize = SpanSize()) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            remove_repeated_spans(documents(spark, texts), size).select(
                "doc_id", "text"
            )
        )
    ]


def test_span_deduplication_matches_reference_on_edge_cases(
    spark, odd_corpus, either_sieve
):
    seen, expected_by_doc = set(), {}
    for doc_id, text in sorted({row[:2] for row in ODD_ROWS}, key=by_id):
        words, removed_positions, num_duplicates = split_words(text), set(), 0
        for start, stop in reference_word_spans(split_sentences(text)):
            span = tuple(words[start:stop])
            if span in seen:
                removed_positions, num_duplicates = (
                    removed_positions | set(range(start, stop)),
                    num_duplicates + 1,
                )
            seen.add(span)
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected_by_doc[doc_id, text] = (
            doc_id,
            remaining_words if num_duplicates else text,
            num_duplicates,
            len((text or "").encode()),
        )

    actual = Counter(
        (
            doc_id,
            tuple(split_words(text)) if num_duplicates else text,
            num_duplicates,
            len((text or "").encode()) + removed_bytes,
        )
        for doc_id, text, num_duplicates, removed_bytes in queries.repeated_passages(
            spark, odd_corpus
        ).collect()
    )
    assert actual == Counter(expected_by_doc[row[:2]] for row in ODD_ROWS)


def test_keeps_first_occurrence_and_preserves_surrounding_formatting(spark):
    expected = {
        'Één a. "B b!" First only.': 'Één a. "B b!" First only.',
        'Own é. Één  A.\t"B b!"\n\nNew line.': "Own é. \nNew line.",
        'Title\nÉén a. "B b!"\nEnd? Yes. ': "Title\nEnd? Yes. ",
        'Één a. Apart. "B b!"': 'Één a. Apart. "B b!"',
        "X. Y. Between. X. Y. X. Y.": "X. Y. Between. ",
        "one long line without any stop": "one long line without any stop",
        "One long line without any stop\n": "",
    }
    assert deduplicate_texts(spark, expected, TWO_SENTENCE_SPAN_SIZE) == list(
        expected.values()
    )


def test_removes_frequent_passage_when_duplicate_starts_mid_sentence(spark):
    rng = random.Random(2)
    opening = random_sentence(rng)
    passage = " ".join(random_sentence(rng, words=9) for _ in range(6))
    unique_parts = [
        (random_text(rng, 4) + " Xy", random_text(rng, 4)) for _ in range(90)
    ]
    texts = [
        f"{a}{n} {opening} {passage} {b}" if n % 3 == 0 else f"{a} {b}"
        for n, (a, b) in enumerate(unique_parts)
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        *(text.replace(f"{passage} ", "") for text in texts[1:]),
    ]


def test_detects_50_word_duplicates_regardless_of_punctuation_and_keeps_unique_text(
    spark,
):
    rng = random.Random(3)

    def generate_words(prefix: str, count: int, period_prob: float) -> list[str]:
        return [
            f"{prefix * rng.randint(1, 5)}{rng.getrandbits(40):x}"
            + "." * (rng.random() < period_prob)
            for _ in range(count)
        ]

    cases = [
        (count, period_prob)
        for count in (50, 51, 70, 400)
        for period_prob in (0, 0.02, 0.05, 0.2)
        for _ in range(15)
    ]
    passages = [generate_words("p", *case) for case in cases]
    texts = [
        " ".join(
            [*generate_words("o", 25, 0.05), *passage, *generate_words("o", 25, 0.05)]
        )
        for passage in passages * 2
    ]
    results = deduplicate_texts(spark, texts)
    assert results[: len(passages)] == texts[: len(passages)]
    for passage, result in zip(passages, results[len(passages) :]):
        prefixes = "".join(word[0] for word in result.split())
        assert prefixes.count("o") == 50 and prefixes.count("p") <= len(passage) - 20
        assert not any(
            " ".join(passage[pos : pos + 50]) in result
            for pos in range(len(passage) - 49)
        )


def test_span_size_rejects_excerpt_longer_than_window():
    with pytest.raises(ValueError, match="sure_words"):
        SpanSize(enough_words=60)
