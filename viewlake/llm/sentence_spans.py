"""Substring deduplication: remove repeated passages from a corpus at sentence granularity.

A *span* is a sliding window of consecutive sentences, with a stride of one sentence. Spans are
grouped by hash across the corpus. The first occurrence is kept, and every sentence covered by a
later occurrence is removed. Only hashes and the texts that change are ever shuffled.

Where sentences are long enough that a repeated passage could be missed, *excerpts* with a fixed
word count serve as additional spans, so passages are detected regardless of punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import group_structs_by_text, map_texts, concat_ranges
from viewlake.llm.documents import document_key, split_by_candidate_ids, sanitized_text
from viewlake.llm.hot_keys import skew_join_to_groups
from viewlake.llm.words import Words
from viewlake.operators.joins import lookup_join
from viewlake.sources.scratch import materialize

_FULL_STOPS = list(b".!?")
_CLOSERS = list(b"\"')]")
# Use 128-bit span hashes, because 64-bit hashes would collide in a corpus of billions of sentences.
_HASH_COLUMNS = ["high", "low"]
_MULTIPLIER, _DRAWS = 0x9E3779B1, 2**31


@dataclass(frozen=True)
class SpanSize:
    """Span size thresholds. A span is the shortest window with ``sentences`` sentences and ``min_words`` words.

    The word minimum keeps stock phrases and runs of very short sentences from counting as passages.
    A window that reaches ``enough_words`` is a span regardless of its sentence count. Any ``sure_words``
    consecutive words contain a span or an excerpt of ``enough_words``, so repeats that long are always detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    sure_words: int = 50

    def __post_init__(self):
        if (
            min(self.sentences, self.enough_words) < 1
            or self.sure_words < self.enough_words
        ):
            raise ValueError(
                "a span needs a sentence and a word, and sure_words cannot be below enough_words"
            )


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.data, np.uint8)
    last_pos = words.ends - 1
    last_pos = last_pos - (
        np.isin(data[last_pos], _CLOSERS) & (last_pos > words.starts)
    )
    is_boundary = np.append(True, np.isin(data[last_pos], _FULL_STOPS))
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return np.flatnonzero(is_boundary)


def _span_ends(bounds: np.ndarray, size: SpanSize) -> np.ndarray:
    """Return the index in ``bounds`` where each sentence's span ends; out of range if too few words remain."""
    min_ends, max_ends = (
        np.searchsorted(bounds, bounds[:-1] + n)
        for n in (size.min_words, size.enough_words)
    )
    return np.minimum(
        np.maximum(np.arange(len(bounds) - 1) + size.sentences, min_ends), max_ends
    )


def _sentence_aligned_spans(
    words: Words, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word indices of sentence-aligned spans.

    Spans are built both forward and backward from each sentence to cover both ends of a passage.
    """
    bounds = _sentence_bounds(words)
    num_sentences = len(bounds) - 1
    starts = np.concatenate(
        [np.arange(num_sentences), num_sentences - _span_ends(-bounds[::-1], size)]
    )
    stops = np.concatenate(
        [_span_ends(bounds, size), num_sentences - np.arange(num_sentences)]
    )
    is_complete = (starts >= 0) & (stops <= num_sentences)
    starts = bounds[starts[is_complete]]
    stops = bounds[stops[is_complete]]
    in_one_text = stops <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    return starts[in_one_text], stops[in_one_text]


def _find_windows_without_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return the start of each ``length``-word window within a text that contains none of the given spans.

    A span only counts if the window has a word on both sides of it. Otherwise its boundaries may not
    be sentence boundaries in other occurrences of the window.
    """
    fits_window = stops - starts + 2 <= length
    count_by_position = partial(np.bincount, minlength=len(words))
    span_counts = np.cumsum(
        count_by_position(np.maximum(stops[fits_window] + 1 - length, 0))
        - count_by_position(starts[fits_window])
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
    )
    return window_starts[span_counts[window_starts] == 0]


def _select_excerpt_starts(
    words: Words, window_starts: np.ndarray, size: SpanSize
) -> np.ndarray:
    """Select each window's excerpt start by winnowing: the leftmost minimum-hash word where an excerpt fits.

    The hash depends only on the word, so identical windows select the same excerpt and adjacent ones usually do.
    """
    data = np.frombuffer(words.data, np.uint8)
    signatures = (
        (words.ends - words.starts) % 256 * 256 + data[words.starts]
    ) * 256 + data[words.ends - 1]
    sort_keys = signatures * _MULTIPLIER % _DRAWS * _DRAWS + np.arange(len(words))
    candidates = (
        sort_keys[window_starts + offset]
        for offset in range(size.sure_words - size.enough_words + 1)
    )
    return reduce(np.minimum, candidates) % _DRAWS


def _hash_spans(texts: pa.Array, size: SpanSize) -> list[pa.Array]:
    """Return the hash and byte range of each sentence-aligned span and excerpt."""
    words = Words(pc.ascii_lower(texts))
    starts, stops = _sentence_aligned_spans(words, size)
    excerpt_starts = _select_excerpt_starts(
        words, _find_windows_without_spans(words, starts, stops, size.sure_words), size
    )
    packed_spans = np.sort(
        np.append(starts, excerpt_starts) * (len(words) + 1)
        + np.append(stops, excerpt_starts + size.enough_words)
    )
    start_words, stop_words = np.divmod(
        packed_spans[np.diff(packed_spans, prepend=-1) > 0], len(words) + 1
    )

    text_indices = np.searchsorted(words.bounds, start_words, "right") - 1
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words.runs(start_words, stop_words))),
        "<i8",
    )
    byte_starts = words.starts[start_words]
    byte_ends = words.ends[stop_words - 1]
    byte_ranges = {
        "start": byte_starts - words.offsets[text_indices],
        "length": byte_ends - byte_starts,
    }
    return [
        group_structs_by_text(
            text_indices, len(texts), high=hashes[0::2], low=hashes[1::2], **byte_ranges
        )
    ]


def find_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Return (key, start, length, first_id): each duplicate span's byte range and its first occurrence's document id.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` with an optional
    closing quote or bracket. Spans are compared word by word, ignoring whitespace and ASCII case.
    The first occurrence is the earliest one in the document with the smallest id. Every later
    copy of ``size.sure_words`` words with the same line breaks yields at least one duplicate span.
    """
    schema = "spans array<struct<high: bigint, low: bigint, start: int, length: int>>"
    hashed_df = docs.select(
        document_key(), map_texts(partial(_hash_spans, size=size), schema)
    )
    spans_df = materialize(hashed_df, "spans").select("key", F.inline("spans"))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key", "start")
    stats_df = spans_df.groupBy(*_HASH_COLUMNS).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("occurrences")
    )
    repeated_df = materialize(stats_df.filter("occurrences > 1"), "repeated")
    duplicates_df = skew_join_to_groups(
        spans_df, repeated_df, _HASH_COLUMNS, "occurrences"
    ).filter(sort_key != F.col("first"))
    return duplicates_df.select(
        "key", "start", "length", F.col("first.key.doc_id").alias("first_id")
    )


def _retained_segments(data: bytes, cuts: pa.StructArray) -> Iterator[bytes]:
    """Yield the segments between cuts. Whitespace after a cut is dropped, except a newline ending a non-empty line."""
    position = 0
    is_mid_line = False
    for start, length in [
        *zip(cuts.field("start").to_pylist(), cuts.field("length").to_pylist()),
        (len(data), 0),
    ]:
        segment = data[position:start]
        trimmed = segment.lstrip() if position else segment
        if is_mid_line and b"\n" in segment[: len(segment) - len(trimmed)]:
            trimmed = b"\n" + trimmed
        if trimmed:
            is_mid_line = not trimmed.endswith(b"\n")
            yield trimmed
        position = max(position, start + length)


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    deduplicated = (
        b"".join(_retained_segments(text.as_buffer().to_pybytes(), text_cuts.values))
        for text, text_cuts in zip(texts, cuts)
    )
    return pa.array(deduplicated, pa.string())


def remove_repeated_spans(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Return (doc_id, text, repeated_spans, removed_bytes) per row, with ``find_repeated_spans`` matches removed.

    Texts without duplicate spans are unchanged, nulls stay null, and fully duplicated texts become
    empty. Repeats within a text are also removed, regardless of its length. Rows with the same id and
    text count as one document and get the same result. Other ties on id are broken by text hash, and
    null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    cuts = F.sort_array(F.collect_set(F.struct("start", "length"))).alias("cuts")
    edits_df = materialize(
        find_repeated_spans(docs, size).groupBy("key").agg(cuts), "edits"
    )
    unchanged_df, candidates_df = split_by_candidate_ids(
        docs.select("doc_id", "text"), edits_df.select("key.doc_id")
    )

    joined_df = lookup_join(
        candidates_df.select("doc_id", "text", document_key()), edits_df, "key", "left"
    )
    with_cuts_df = joined_df.withColumn(
        "cuts", F.coalesce("cuts", F.array().cast(edits_df.schema["cuts"].dataType))
    )
    edited_df = with_cuts_df.withColumn(
        "rest", F.arrow_udf(_remove_spans, "string")(sanitized_text(), "cuts")
    ).select(
        "doc_id",
        F.when(F.size("cuts") > 0, F.col("rest"))
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("cuts").cast("long").alias("repeated_spans"),
        (F.octet_length(sanitized_text()) - F.octet_length("rest"))
        .cast("long")
        .alias("removed_bytes"),
    )
    return edited_df.unionByName(
        unchanged_df.withColumns(
            {"repeated_spans": F.lit(0), "removed_bytes": F.lit(0)}
        )
    )
