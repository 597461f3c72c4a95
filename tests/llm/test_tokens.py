"""Tests for token encoding, decoding and counting against the tokenizers library."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_ROWS, sha256_hex, count_rows, tokenizer_path
from tests.made_up import create_df, collect_sorted_rows
from tests.settings import get_physical_plan
from viewlake.llm import bpe, queries
from viewlake.llm.documents import read_documents
from viewlake.llm.token_counts import count_tokens

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1f",
    "'",
    "'s",
    "'LL",
    "́",
    "Σ",
    "é",
    "a",
    "1",
]
EDGE_CASE_FRAGMENTS += [".", ",", "<|endoftext|>"]


@cache
def both(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec.load(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(text: str | None, name: str = WORDS) -> list[int]:
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(texts: list[str], name: str) -> None:
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, name) for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_low_code_points_and_all_whitespace_match_reference(name):
    characters = [
        chr(code) for code in range(0x3001) if code < 0x400 or chr(code).isspace()
    ]
    assert_matches_reference_tokenizer(
        [f"a{c}b {c}{c} 1{c}  .{c}\n{c}, a.{c}" for c in characters], name
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(texts, name)


def test_pretoken_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 4)
    for _, text, _ in ODD_ROWS[:5]:
        assert_matches_reference_tokenizer([text], WORDS)


def test_round_trip_digests_match_reference_without_shuffle(spark, odd_corpus):
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text, _ in ODD_ROWS]
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(both(WORDS)[1].decode(ids, False)),
        )
        for doc_id, ids in encoded
    )
    result_df = queries.bpe_round_trip(spark, odd_corpus)
    assert count_rows(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_byte_level_round_trip_is_lossless(spark, odd_corpus):
    codec, _ = both(BYTES)
    decoded_df = bpe.decode(bpe.encode(read_documents(spark, odd_corpus), codec), codec)
    assert count_rows(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text, _ in ODD_ROWS
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = create_df(
        spark,
        "doc_id int, ids array<int>",
        [(1, None), (2, [0, None, -1, 10**6, 1]), (3, [49407])],
    )
    assert collect_sorted_rows(bpe.decode(ids_df, both(WORDS)[0])) == [
        (1, ""),
        (2, '! "'),
        (3, "<|endoftext|>"),
    ]


@pytest.mark.parametrize(
    "part",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(part):
    with pytest.raises(ValueError, match="not supported"):
        bpe.BytePairCodec(
            json.dumps(json.loads(Path(tokenizer_path()).read_text()) | part)
        )


def test_token_counts_match_reference(spark, odd_corpus):
    sizes = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text, _ in ODD_ROWS
    ]
    assert count_rows(queries.token_counts(spark, odd_corpus)) == Counter(
        (*row, row[2] > 2048) for row in sizes
    )


@pytest.mark.parametrize(("name", "common_terms"), [(WORDS, 0), (BYTES, 50)])
def test_token_counts_are_independent_of_common_terms_limit(
    spark, odd_corpus, name, common_terms
):
    counts_df = count_tokens(
        read_documents(spark, odd_corpus), both(name)[0], common_terms
    ).drop("n_bytes")
    assert count_rows(counts_df) == Counter(
        (doc_id, len(reference_token_ids(text, name))) for doc_id, text, _ in ODD_ROWS
    )
