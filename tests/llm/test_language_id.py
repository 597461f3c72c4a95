"""Tests for language identification: held-out accuracy, calibration, label leakage and batch independence."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ODD_ROWS,
    SYLLABLES,
    is_held_out,
    random_sentence,
    count_rows,
    count_corpus_rows,
    write_corpus,
)
from tests.made_up import create_df, collect_sorted_rows
from tests.settings import get_physical_plan
from viewlake.llm import queries
from viewlake.llm.documents import read_documents
from viewlake.llm.ftrl import Ftrl, fit_temperature, log_softmax
from viewlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
)


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return fit_language_model(read_documents(spark, odd_corpus), sample_rows=45)


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_archive):
    predictions_df = queries.document_languages(spark, medium_archive).filter(
        "held_out"
    )
    eval_df = predictions_df.join(read_documents(spark, medium_archive), "doc_id")
    accuracy, mean_score = eval_df.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")
    ).first()
    assert accuracy > 0.95 and mean_score == pytest.approx(accuracy, abs=0.04)


def test_edge_case_predictions_are_valid_and_independent_of_held_out_labels(
    spark, odd_corpus, tmp_path
):
    predictions = queries.document_languages(spark, odd_corpus).toArrow()
    rows = predictions.to_pylist()
    expected = Counter(
        (doc_id, is_held_out(doc_id, 4), any(map(str.isalpha, text or "")))
        for doc_id, text, _ in ODD_ROWS
    )
    assert (
        Counter(
            (row["doc_id"], row["held_out"], row["lang_pred"] in SYLLABLES)
            for row in rows
        )
        == expected
    )
    assert all(
        1 / 3 <= row["score"] <= 1 or (row["lang_pred"], row["score"]) == ("und", 0)
        for row in rows
    )
    relabelled = [
        (doc_id, text, "zz" if is_held_out(doc_id, 4) else lang)
        for doc_id, text, lang in reversed(ODD_ROWS)
    ]
    assert_same_rows(
        queries.document_languages(spark, write_corpus(tmp_path, relabelled)),
        predictions,
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(4)
    texts = [*(random_sentence(rng, lang) for lang in SYLLABLES), "", "1 2", "é"]
    texts.append(random_sentence(rng, "aa", 300) + random_sentence(rng, "cc", 30_000))
    languages, scores = model.predict(pa.array(texts))
    assert [languages[i].as_py() for i in (0, 1, 2, 3, 4, 6)] == [
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "cc",
    ]
    assert [model.predict(pa.array([text]))[1][0] for text in texts] == pytest.approx(
        scores
    )


def test_filter_keeps_complete_rows_in_target_language_and_evaluates_udf_once(
    spark, odd_corpus, model
):
    docs = read_documents(spark, odd_corpus).filter(
        "lang IS NOT NULL OR doc_id BETWEEN 1 AND 5"
    )
    filtered_df = keep_languages(docs, model, languages=["bb", "und"], min_score=0)
    assert count_rows(filtered_df) == count_corpus_rows(
        row for row in ODD_ROWS if row[2] == "bb"
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_all_texts_are_undetermined_without_labels(spark):
    docs = create_df(
        spark,
        "doc_id int, text string, lang string",
        [(1, "word", None), (2, "?", None)],
    )
    assert collect_sorted_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "und", 1.0),
        (2, "und", 0.0),
    ]


def test_l1_penalty_zeroes_uninformative_feature_weights():
    labels = np.arange(200) % 2
    examples = [
        (np.array([label, 2 + i]), np.array([1, 0.1])) for i, label in enumerate(labels)
    ]
    assert Ftrl(l1=0).fit(examples, labels, 202, 2).all()
    weights = Ftrl(l1=0.5).fit(examples, labels, 202, 2)
    assert np.sign(weights[:2]).tolist() == [[1, -1], [-1, 1]] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = 2 * rng.normal(size=(4000, 3))
    labels = rng.multinomial(1, np.exp(log_softmax(logits))).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
