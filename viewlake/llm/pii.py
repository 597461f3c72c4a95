"""PII detection using regex patterns and a skip-chain conditional random field (CRF).

The patterns match PII with a recognizable format. The CRF adds PII that depends on context: names,
secrets, and numbers in other formats. Its skip edges propagate evidence from a mention with
informative context to all other mentions in the same document.
"""

from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import group_structs_by_text, map_texts
from viewlake.llm.documents import row_struct, sanitized_text
from viewlake.llm.pii_examples import Example, generate_synthetic_examples
from viewlake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from viewlake.llm.pii_tokens import Tokens
from viewlake.llm.skip_chain import SkipChainCrf, fit_crf

# CRF labels. The first marks non-PII text.
LABELS = ("none", *PATTERN_KINDS, "name", "secret")

# PII is far more common in training examples than in a real corpus, so a 0.5 threshold is too low.
MIN_PROBABILITY = 0.8

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)


def _to_chunk_spans(
    tokens: Tokens, spans_by_text: Iterable[tuple[int, Sequence[tuple[str, int, int]]]]
) -> np.ndarray:
    """Convert (text index, spans) pairs to (start, end, label) rows with chunk-relative offsets."""
    offsets = tokens.offsets
    rows = [
        (offsets[i] + start, offsets[i] + end, LABELS.index(kind))
        for i, spans in spans_by_text
        for kind, start, end in spans
    ]
    return np.array(rows, np.int64).reshape(-1, 3)


def _match_patterns(tokens: Tokens, texts: pa.Array) -> np.ndarray:
    candidate_indices = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
    return _to_chunk_spans(
        tokens,
        (
            (index, find_pattern_spans(texts[index].as_py()))
            for index in candidate_indices
        ),
    )


def fit_tagger(examples: Sequence[Example]) -> SkipChainCrf:
    """Train on annotated (text, spans) examples, where a span is (kind, start, end) in code points.

    Pattern matches are also treated as annotations.
    """
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = Tokens(texts)
    pattern_spans = _match_patterns(tokens, texts)
    annotated_spans = _to_chunk_spans(tokens, enumerate(spans for _, spans in examples))
    return fit_crf(
        tokens.graph(pattern_spans),
        tokens.labels_of(np.vstack([pattern_spans, annotated_spans])),
        len(LABELS),
    )


def bootstrap_tagger(
    docs: DataFrame, sample_rows: int = 600, max_text_bytes: int = 20_000
) -> SkipChainCrf:
    """Train without annotations by injecting synthetic PII into a sample of the corpus.

    The sample only provides background text and may be empty. It holds up to ``sample_rows`` distinct
    texts, selected by hash from those no larger than ``max_text_bytes``.
    """
    # Downsample first so that, in a job with many tasks, each one does not send a full-size sample.
    sample_key = F.abs(F.xxhash64("text") / 2.0**63)
    fraction = 3 * sample_rows / max(docs.count(), 1)
    candidates = (
        docs.select(sanitized_text().alias("text"))
        .filter(sample_key < fraction)
        .filter(F.octet_length("text") <= max_text_bytes)
    )
    sample = [
        row.text
        for row in candidates.distinct()
        .orderBy(sample_key)
        .limit(sample_rows)
        .collect()
    ]
    return fit_tagger(list(generate_synthetic_examples(sample, sample_rows)))


def _labels_to_spans(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Merge joined nodes with the same label into (start, end, label) spans. Phones include a leading ``+`` or ``(``."""
    left_nodes = tokens.joined_to_next
    continues_span = np.zeros(len(labels), bool)
    continues_span[left_nodes] = labels[left_nodes] == labels[left_nodes + 1]
    first_nodes, last_nodes = (
        np.flatnonzero((labels > 0) & ~is_inner)
        for is_inner in (np.roll(continues_span, 1), continues_span)
    )
    has_prefix = (labels == LABELS.index("phone")) & np.isin(
        tokens.sign_before(), list(b"+(")
    )
    return np.column_stack(
        [
            (tokens.starts - has_prefix)[first_nodes],
            tokens.ends[last_nodes],
            labels[first_nodes],
        ]
    )


def tag_texts(
    texts: pa.Array, tagger: SkipChainCrf, min_probability: float = MIN_PROBABILITY
) -> pa.Array:
    """Return the PII spans for each text in a chunk."""
    tokens = Tokens(texts)
    pattern_spans = _match_patterns(tokens, texts)
    predicted_labels = tagger.labels(tokens.graph(pattern_spans), min_probability)
    spans = np.vstack(
        [
            pattern_spans,
            _labels_to_spans(
                tokens,
                predicted_labels
                * (tokens.labels_of(pattern_spans, whole_tokens=True) == 0),
            ),
        ]
    )

    order = np.lexsort((spans[:, 1], spans[:, 2], spans[:, 0]))
    starts, ends, labels = spans[order].T
    text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    span_offsets = {
        "start": starts - tokens.offsets[text_indices],
        "end": ends - tokens.offsets[text_indices],
    }
    kinds = pa.array(LABELS).take(labels)
    return group_structs_by_text(
        text_indices,
        len(texts),
        kind=kinds,
        **span_offsets,
        by_pattern=order < len(pattern_spans),
    )


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Detect PII and return (doc_id, spans) for every row, without a shuffle.

    Each span is (kind, start, end, by_pattern) in code points, end-exclusive, sorted by start and then by
    ``LABELS`` order. Pattern matches are always included; the CRF adds spans with a probability of at
    least ``min_probability``. Spans may overlap. Null or empty texts have no spans, and long texts are
    not truncated. Null or duplicate IDs and extra columns have no effect on detection, and empty input
    produces empty output.
    """
    return docs.select(
        "doc_id",
        map_texts(
            lambda texts: [tag_texts(texts, tagger, min_probability)], _SPANS_SCHEMA
        ),
    )


def _mask_text(text: str, spans: Sequence[dict]) -> str:
    segments, position = [], 0
    for span in spans:
        if span["start"] >= position:
            segments += [text[position : span["start"]], f"<{span['kind']}>"]
        position = max(position, span["end"])
    return "".join(segments) + text[position:]


def _mask_texts(texts: pa.Array, tagger: SkipChainCrf, min_probability: float) -> list:
    spans_by_text = tag_texts(texts, tagger, min_probability).to_pylist()
    return [
        [
            _mask_text(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]
    ]


def redact(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder such as ``<email>``, keeping all rows and columns.

    Overlapping spans merge into the first span's placeholder. Null texts and texts without PII are unchanged.
    """
    mask_chunk = partial(_mask_texts, tagger=tagger, min_probability=min_probability)
    masked_docs = docs.select(row_struct(), map_texts(mask_chunk, "masked string"))
    return masked_docs.select(
        F.col("row").withField("text", F.coalesce("masked", "row.text")).alias("row")
    ).select("row.*")
