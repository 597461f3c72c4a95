"""Tests for PII patterns, belief propagation and tagging. All names, numbers, addresses and secrets are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_ROWS, sha256_hex
from viewlake.llm import pii, queries
from viewlake.llm.documents import read_documents
from viewlake.llm.pii_patterns import find_pattern_spans
from viewlake.llm.skip_chain import propagate_beliefs

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@...+- ()_\né",
    "a",
    "a@b.c",
    "1",
    "255.",
    "256",
    "0001.2.3",
    "4111111111111111",
    "+1 202 555 0143",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            luhn_doubled_sum = sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return (
                14 <= len(digits) <= 19
                and (luhn_doubled_sum + sum(digits[::-2])) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    patterns = PATTERNS.items() if re.search("[0-9@]", text) else ()
    return [
        (kind, *match.span())
        for kind, regex in patterns
        for match in re.finditer(regex, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_archive):
    return pii.bootstrap_tagger(read_documents(spark, small_archive))


def extract_tagged_spans(text: str, tagger) -> list[tuple[str, str]]:
    (spans,) = pii.tag_texts(pa.array([text]), tagger).to_pylist()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_do_not_cause_excessive_backtracking(tagger):
    assert extract_tagged_spans(
        "a" * 300_000 + " @ " + "9" * 300_000 + ".1.1.1 x@y.example", tagger
    ) == [("email", "x@y.example")]


@pytest.mark.parametrize(
    ("skips", "error"), [([[], []], 0.02), ([[0], [3]], 0.05)], ids=["chain", "loop"]
)
def test_belief_propagation_approximates_exact_marginals(skips, error):
    rng = np.random.default_rng(6)
    scores = rng.normal(size=(3, 4))
    potentials = rng.normal(size=(2, 3, 3))
    edges = [np.array([[0, 1, 2], [1, 2, 3]]), np.array(skips, int)]
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            table[labels[left], labels[right]].sum()
            for table, (left, right) in zip(potentials, edges)
        )
        exact[labels, range(4)] += np.exp(
            scores[labels, range(4)].sum() + pairwise_score
        )
    beliefs = np.exp(propagate_beliefs(scores, edges, potentials)[0])
    assert beliefs / beliefs.sum(axis=0) == pytest.approx(
        exact / exact.sum(axis=0), abs=error
    )


def test_beliefs_stay_finite_on_unsatisfiable_cycle():
    cycle_edges = np.array([[0, 1, 2], [1, 2, 0]])
    repulsive_potentials = -20 * np.eye(2)[None]
    assert np.isfinite(
        propagate_beliefs(
            np.array([[1.0, 0, 0], [0, 0, 0]]), [cycle_edges], repulsive_potentials
        )[0]
    ).all()


def test_skip_edges_propagate_label_to_mention_without_context_cue(tagger):
    without_cue = "We met Lindqvist in Oslo today.\n"
    with_cue = "The letter came from Mrs. Lindqvist herself."
    text = without_cue + "and so it goes on\n" * 500 + with_cue
    assert extract_tagged_spans(text, tagger) == [("name", "Lindqvist")] * 2
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * np.float32([1, 1, 0, 0])[:, None, None]
    )
    assert extract_tagged_spans(text, linear_chain_tagger) == [("name", "Lindqvist")]
    assert [
        len(spans) for spans in pii.tag_texts(pa.array([without_cue, with_cue]), tagger)
    ] == [0, 1]


def test_context_detects_pii_missed_by_patterns_without_false_positives(tagger):
    text = (
        "É “Dr. Alice Hartmann” spoke in Paris.\nHartmann said: call me at 202-555-0134 today. Again: 2025550134.\n"
        'Order number 202-555-0199 has shipped with commit 3f2a9c1d7e and token = "9c1d7e3f2a0b4c5d6e7f".'
    )
    names = ["Alice Hartmann", "Hartmann"]
    phones = ["202-555-0134", "2025550134"]
    expected = [
        *product(["name"], names),
        *product(["phone"], phones),
        ("secret", "9c1d7e3f2a0b4c5d6e7f"),
    ]
    assert extract_tagged_spans(text, tagger) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("log in with password: swordfish and wait", [("secret", "swordfish")]),
        ("hello, my name is anna and we met before", [("name", "anna")]),
        ("hello, my name is مريم and we met before", [("name", "مريم")]),
        (
            "We saw Dr. Hartmann today, and later hartmann left.",
            [("name", "Hartmann"), ("name", "hartmann")],
        ),
        ("The secret of a password is that it was signed by nobody.", []),
    ],
)
def test_words_without_uppercase_or_digits_are_tagged_from_context(
    tagger, text, expected
):
    assert extract_tagged_spans(text, tagger) == expected


def test_context_cues_do_not_cross_document_boundaries(tagger):
    assert pii.tag_texts(pa.array(["my name is", "anna", ""]), tagger).to_pylist() == [
        [],
        [],
        [],
    ]


def test_false_positive_rate_is_low_on_unseen_documents(tagger, medium_archive):
    texts = pq.read_table(f"{medium_archive}/documents.parquet")["text"].to_pylist()
    spans = pii.tag_texts(
        pa.array([text for text in texts if not re.search("[0-9@]", text)]), tagger
    )
    assert np.mean(spans.value_lengths().to_numpy() > 0) < 0.01


def test_report_includes_all_pattern_spans_on_edge_cases(spark, odd_corpus):
    def format_reference_spans(text: str | None) -> list[str]:
        return [
            ":".join(map(str, span))
            for span in sorted(reference_spans(text or ""), key=lambda span: span[1])
        ]

    expected = Counter(
        (
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in PATTERNS),
            sha256_hex(",".join(spans)),
        )
        for doc_id, text, _ in ODD_ROWS
        for spans in [format_reference_spans(text)]
    )
    rows = queries.personal_data(spark, odd_corpus).collect()
    assert Counter(row[:6] for row in rows) == expected
    spans_by_id = {row.doc_id: set(row.spans.split(",")) for row in rows}
    assert all(
        set(format_reference_spans(text)) <= spans_by_id[doc_id]
        for doc_id, text, _ in ODD_ROWS
    )


def test_redaction_replaces_only_tagged_spans(spark, odd_corpus, tagger):
    rows = (
        pii.redact(
            read_documents(spark, odd_corpus).filter("doc_id IN (1, 2, 22)"), tagger
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows[:2]] == [None, ""] and all(
        row[3:] == CONFLICTING_COLUMNS for row in rows
    )
    assert rows[2].text.startswith("Mail é👩 <email>") and rows[2].text.endswith(
        ", card <card>."
    )
    assert "host <ip> or" in rows[2].text and "example" not in rows[2].text
