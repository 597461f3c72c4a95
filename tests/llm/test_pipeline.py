"""Tests for the end-to-end pipeline and for behaviour shared by all operators."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    ODD_ROWS,
    documents,
    count_rows,
    tokenizer_path,
    count_corpus_rows,
    write_corpus,
)
from tests.made_up import collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.chunks import map_texts, batch_slices
from viewlake.llm.documents import read_documents

QUERIES = [
    function
    for name, function in vars(queries).items()
    if inspect.isfunction(function)
    and function.__module__ == queries.__name__
    and not name.startswith("_")
]


def test_each_stage_consumes_previous_stage_output(spark, odd_corpus, tmp_path):
    encoded_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    output_rows, dropped_ids = count_corpus_rows(ODD_ROWS), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        input_rows, output_rows = output_rows, count_rows(
            spark.read.parquet(str(tmp_path / name))
        )
        assert not output_rows - input_rows
        dropped_ids[name] = Counter(
            row[0] for row in (input_rows - output_rows).elements()
        )

    assert dropped_ids["language_id"].keys() >= {None, 1, 2, 3, 4, 5, 23}
    assert dropped_ids["exact_dedup"] == Counter([9, 12, None, 13])
    assert dropped_ids["near_dedup"] == Counter([8, 11])
    assert {15, 17} <= dropped_ids["decontamination"].keys() <= {7, 15, 17, 18}
    assert {row[0] for row in output_rows} >= {
        -10,
        13,
        14,
        15,
        16,
        20,
        *range(100, 160),
    }
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter(
        (row[0], tuple(tokenizer.encode(row[1], add_special_tokens=False).ids))
        for row in output_rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in encoded_df.collect())
        == expected
    )


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: query(spark, empty_corpus).collect(),
            [corpus_pipeline.run, *QUERIES],
        )
    assert list(results) == [[]] * 11


def test_all_queries_and_stages_handle_null_and_blank_texts(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, [(1, None, None), (2, "", "aa"), (None, " ", None)], [(None, None)]
    )
    stages = [
        partial(stage, spark, read_documents(spark, corpus_dir), corpus_dir)
        for _, stage in corpus_pipeline.STAGES
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = pool.map(
            lambda job: len(job().collect()),
            [*stages, *(partial(q, spark, corpus_dir) for q in QUERIES)],
        )
    assert list(row_counts) == [0, 2, 1, 3, 3, *[3] * 10]


@pytest.mark.parametrize(
    ("members", "stops"), [(9, [2, 3, 4, 7]), (2, [2, 3, 4, 6, 7])]
)
def test_batches_are_bounded_without_splitting_texts(members, stops):
    assert [
        batch.stop
        for batch in batch_slices(np.array([4, 6, 1, 30, 0, 0, 10]), 10, members)
    ] == stops


def test_map_texts_preserves_row_alignment_across_batches_and_replaces_invalid_utf8(
    spark,
):
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(50, 51).select(
        "id", F.unhex(F.lit("61FF")).cast("string")
    )
    docs = (
        documents(spark, ["é" * size for size in range(50)])
        .union(invalid_utf8_df)
        .coalesce(1)
    )
    result_df = docs.select(
        "doc_id", map_texts(lambda texts: [texts], "echo string", chunk_bytes=64)
    )
    assert collect_sorted_rows(result_df) == [
        *((size, "é" * size) for size in range(50)),
        (50, "a�"),
    ]
