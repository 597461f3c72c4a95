"""SimHash near-duplicate detection: find texts whose 64-bit fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.chunks import (
    SMALL_CHUNK_BYTES,
    group_indices,
    map_texts,
    concat_ranges,
)
from viewlake.llm.documents import (
    document_key,
    keep_first_per_group,
    split_by_candidate_ids,
    row_struct,
)
from viewlake.llm.hamming_tiles import find_hamming_links
from viewlake.llm.hot_keys import skew_join_to_groups
from viewlake.llm.words import Words
from viewlake.operators.components import connected_components
from viewlake.operators.joins import lookup_join
from viewlake.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = group_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.runs(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    # Deriving bit counts from a 256-bin histogram per byte takes 8 passes over the hashes instead of 64.
    histograms = (
        np.bincount(
            256 * text_indices + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    ]


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (key, fingerprint, label, component_id, group_size) for every row."""
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
        SMALL_CHUNK_BYTES,
    )
    fingerprints = materialize(docs.select(document_key(), fingerprint), "fingerprints")
    aggregates = F.min("key.doc_id").alias("least_id"), F.count("*").alias("copies")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregates), "distinct-fingerprints"
    )

    edges = find_hamming_links(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    nodes = materialize(labelled, "labelled-fingerprints")
    aggregates = F.min("least_id").alias("component_id"), F.sum("copies").alias(
        "group_size"
    )
    groups = materialize(nodes.groupBy("label").agg(*aggregates), "groups")
    clustered = materialize(
        skew_join_to_groups(nodes.drop("least_id"), groups, "label", "group_size"),
        "grouped-fingerprints",
    )
    return skew_join_to_groups(fingerprints, clustered, "fingerprint", "copies").drop(
        "copies"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, fingerprint, component_id, group_size) for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles. Fingerprints are connected if their
    Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the connected
    component, or null if all its ids are null.

    A text shorter than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    Duplicate rows share a group. Fingerprints are deduplicated before comparison, so exact duplicates
    add no comparisons. Other columns are ignored, and empty input returns an empty result.
    """
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    return clustered.select("key.doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, preserving all columns."""
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    duplicates = materialize(
        clustered.filter("group_size > 1").select("key", "label").distinct(),
        "near-copies",
    )
    unique_docs, candidates = split_by_candidate_ids(
        docs, duplicates.select("key.doc_id")
    )
    labelled = lookup_join(
        candidates.select(row_struct(), document_key()), duplicates, "key", "left"
    )
    return unique_docs.union(
        keep_first_per_group(
            labelled, "label", F.when(F.col("label").isNull(), F.col("key"))
        )
    )
