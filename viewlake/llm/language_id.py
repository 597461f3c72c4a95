"""Language identification: logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained with FTRL on a
bounded sample, and scores are calibrated on a holdout split of that sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.chunks import sizes_to_offsets, map_chunks, map_texts
from viewlake.llm.documents import row_struct, sanitized_text
from viewlake.llm.ftrl import Ftrl, fit_temperature, log_softmax
from viewlake.llm.words import as_buffer
from viewlake.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
# N-grams are hashed into buckets. A bucket ID and the text's index in its chunk pack into 32 bits.
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Each character produces several n-grams, so chunks are smaller than usual.
_CHUNK_BYTES = 2**18
_CALIBRATION_FOLDS = 5
_PREDICTION_SCHEMA = "lang_pred string, score double"


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and their text indices, with a 0 before each text and after each word."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    code_points = np.frombuffer(
        as_buffer(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    ).take(code_points)
    lengths = pc.utf8_length(padded).to_numpy()
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[sizes_to_offsets(lengths)[:-1]] = True
    return (code_points * is_letter)[keep_mask], np.repeat(
        np.arange(len(texts), dtype=np.uint32), lengths
    )[keep_mask]


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text n-gram counts as (offsets, buckets, counts). A text with no letters has only its leading 0."""
    letters, text_indices = _extract_letters(texts)
    hashes = np.ones(len(letters) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ letters[shift:]) * _MULTIPLIER
        packed_keys = text_indices[shift:] << _BUCKET_BITS | hashes >> (
            32 - _BUCKET_BITS
        )
        keys.append(packed_keys[text_indices[shift:] == text_indices[: len(hashes)]])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        sizes_to_offsets(np.bincount(unique_keys >> _BUCKET_BITS)),
        (unique_keys % _BUCKETS).astype(np.int32),
        counts,
    )


def _tf_idf(
    offsets: np.ndarray, buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF with sublinear term frequency, L2-normalized per text."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` is (languages, active buckets); ``columns`` maps other buckets to a zero column."""

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> list:
        """Return the most likely language and its calibrated probability for each text in a chunk."""
        offsets, buckets, counts = _ngram_counts(texts)
        values = _tf_idf(offsets, buckets, counts, self.idf).astype(float)
        columns = self.columns[buckets]
        logits = np.column_stack(
            [
                np.add.reduceat(row[columns] * values, offsets[:-1])
                for row in self.weights
            ]
        )
        scores = np.exp(log_softmax(logits / self.temperature).max(axis=1))
        has_letter = np.add.reduceat(counts, offsets[:-1]) > 1
        predictions = pa.array(self.languages).take(logits.argmax(axis=1))
        return [pc.if_else(has_letter, predictions, UNDETERMINED), scores * has_letter]


def _inverse_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    def count_docs_per_bucket(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_ngram_counts(texts)[1], return_counts=True)

    partial_counts = map_chunks(
        labelled_docs, count_docs_per_bucket, "bucket int, texts bigint", _CHUNK_BYTES
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_BUCKETS)
    frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    # Every text has a leading 0, so the maximum document frequency equals the document count.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _balanced_sample(labelled_docs: DataFrame, sample_rows: int) -> DataFrame:
    """Return (lang, place, text) for the distinct texts with the lowest hashes, with an equal quota per language."""
    hashed_docs = labelled_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    hashes = materialize(hashed_docs.select("lang", "draw").distinct(), "draws")
    lang_counts = materialize(hashes.groupBy("lang").count(), "languages")
    num_languages = lang_counts.count()
    if num_languages > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"{num_languages} languages are more than {MAX_LANGUAGES} or than the sample has rows"
        )
    quota = sample_rows // max(num_languages, 1)

    # Downsample first so each window partition holds only a few times the quota, even for large languages.
    candidates = hashes.join(F.broadcast(lang_counts), "lang").filter(
        F.col("draw") / 2.0**63 * F.col("count") < 2 * quota + 50
    )
    rank = (
        F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("place")
    )
    sampled_keys = candidates.select("lang", "draw", rank).filter(
        F.col("place") <= quota
    )
    return (
        hashed_docs.join(F.broadcast(sampled_keys), ["lang", "draw"])
        .select("lang", "place", "text")
        .distinct()
    )


def fit_language_model(
    docs: DataFrame, sample_rows: int = 8000, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier using only the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    At most ``sample_rows`` distinct texts are passed to the learner as feature vectors. The sample is
    balanced across languages, so rare ones are represented and scores assume a uniform prior. If no
    rows are labelled, the only language is ``und``.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    idf = _inverse_document_frequencies(labelled_docs)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        offsets, buckets, counts = _ngram_counts(texts)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (buckets, _tf_idf(offsets, buckets, counts, idf))
        ]

    features = map_texts(
        vectorize, "buckets array<int>, values array<float>", _CHUNK_BYTES
    )
    return _train_model(
        _balanced_sample(labelled_docs, sample_rows)
        .select("lang", "place", features)
        .toArrow(),
        idf,
        learner,
    )


def _train_model(sample: pa.Table, idf: np.ndarray, learner: Ftrl) -> LanguageModel:
    # Sort only the row indices to avoid copying the feature vectors.
    order = pc.sort_indices(sample, [("lang", "ascending"), ("place", "ascending")])
    encoded_langs = sample["lang"].take(order).combine_chunks().dictionary_encode()
    languages = encoded_langs.dictionary.to_pylist() or [UNDETERMINED]
    labels = encoded_langs.indices.to_numpy()
    seen_buckets = np.sort(pc.unique(pc.list_flatten(sample["buckets"])).to_numpy())
    vectors = (
        [sample[column][row].values.to_numpy() for column in ("buckets", "values")]
        for row in order.to_pylist()
    )
    examples = [
        (np.searchsorted(seen_buckets, buckets).astype(np.int32), values)
        for buckets, values in vectors
    ]
    is_holdout = sample["place"].take(order).to_numpy() % _CALIBRATION_FOLDS == 0
    train_set, holdout_set = (
        [examples[index] for index in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = learner.fit(
        train_set, labels[~is_holdout], len(seen_buckets), len(languages)
    )
    logits = np.array(
        [values @ weights[indices] for indices, values in holdout_set]
    ).reshape(-1, len(languages))

    active_features = np.flatnonzero(weights.any(axis=1))
    columns = np.full(_BUCKETS, len(active_features), np.int32)
    columns[seen_buckets[active_features]] = np.arange(len(active_features))
    pruned_weights = np.ascontiguousarray(
        np.vstack([weights[active_features], np.zeros(len(languages))]).T, np.float32
    )
    return LanguageModel(
        languages,
        idf,
        columns,
        pruned_weights,
        fit_temperature(logits, labels[is_holdout]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row, based only on its full text and without a shuffle.

    Null texts and texts with no letters get ``und`` and a score of 0. Ties are broken alphabetically.
    Null or duplicate IDs and extra columns have no effect on predictions, and empty input produces
    empty output.
    """
    return docs.select(
        "doc_id", map_texts(model.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows whose text contains a letter and scores at least ``min_score``, keeping all columns.

    If ``languages`` is given, the predicted language must also be one of them.
    """
    scored_docs = docs.select(
        row_struct(), map_texts(model.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)
    )
    is_allowed = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(list(languages))
    )
    return scored_docs.filter(
        is_allowed & (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("row.*")
