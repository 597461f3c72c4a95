"""Join texts to an n-gram table of any size, with at most one lookup per word.

The most frequent n-grams, the *head*, are available to every task. Every other n-gram has an *anchor*:
its shortest suffix outside the head, which is therefore never a hot key. All such n-grams ending at the
same text position share an anchor, so one lookup carrying the last few words matches them all.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.llm.chunks import (
    sizes_to_offsets,
    group_indices,
    batch_slices,
    lookup_indices,
    concat_ranges,
)
from viewlake.llm.packing import (
    WORD_COLUMNS,
    WordCodec,
    pack_values,
    unpack_values,
    word_counts,
)
from viewlake.llm.sequences import (
    OCCURRENCES_PER_BUCKET,
    HashBloomFilter,
    NgramBatch,
    bucket_count,
    group_bounds,
    unigrams_from_segments,
)
from viewlake.session import union_all
from viewlake.sources.scratch import materialize

# Corpora above this word count are joined in multiple passes to limit the lookup data on disk at any one time.
_PASS_WORDS, _MAX_PASSES = 10**8, 4


def _find_anchors(
    runs: NgramBatch, head: pa.Array, listed: HashBloomFilter, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's anchor and the length of the longest candidate n-gram ending there (0 if none)."""
    anchors = runs.words.copy()
    in_head = pc.is_in(runs.words, head).to_numpy(zero_copy_only=False, writable=True)
    lengths = listed.passes(runs.words).astype(np.min_scalar_type(longest))
    for length in range(2, longest + 1):
        runs.lengthen()
        unanchored = np.flatnonzero(in_head[runs.ends])
        ends = runs.ends[unanchored]
        hashes = runs.names[unanchored]
        anchors[ends], in_head[ends] = hashes, lookup_indices(head, hashes) >= 0
        lengths[runs.ends.compress(listed.passes(runs.names))] = length
    lengths[in_head] = 0
    return anchors, lengths


def _build_lookups(
    texts: pa.RecordBatch,
    codes: WordCodec,
    head: pa.Array,
    listed: HashBloomFilter,
    longest: int,
    buckets: int,
) -> list:
    """Build the lookups for one chunk of texts, packed into one row per anchor bucket."""
    words = codes.unpack(texts)
    sizes = word_counts(texts)
    anchors, lengths = _find_anchors(
        unigrams_from_segments(words, sizes), head, listed, longest
    )
    ends = np.flatnonzero(lengths)
    bucket_ids = (anchors[ends] % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    ends = ends[order]
    bucket_ids = bucket_ids[order].astype(np.int64)
    bounds = group_bounds(bucket_ids)
    lengths = lengths[ends]
    return [
        bucket_ids[bounds[:-1]],
        np.full(len(bounds) - 1, texts["chunk"][0].as_py()),
        pack_values(
            np.repeat(texts["place"].to_numpy().astype(np.uint16), sizes)[ends], bounds
        ),
        pack_values(lengths, bounds),
        *codes.pack(
            words[concat_ranges(ends + 1 - lengths, lengths)],
            sizes_to_offsets(lengths)[bounds],
        ),
    ]


def _lookup_gains(
    lookups: pa.Table, entries: pa.Table, codes: WordCodec, longest: int
) -> pa.Table:
    """For each lookup row, return the in-chunk indices of the texts that match ``entries`` and their summed gains."""
    lengths = unpack_values(lookups["lengths"], np.min_scalar_type(longest))
    ngrams = unigrams_from_segments(codes.unpack(lookups), lengths)
    gains = np.zeros(len(lengths))
    entry_hashes = entries["name"].combine_chunks()
    gain_or_zero = np.append(entries["gain"].to_numpy(), 0.0)
    for length in range(1, longest + 1):
        if length > 1:
            ngrams.lengthen()
        active_indices = np.flatnonzero(lengths >= length)
        suffix_indices = sizes_to_offsets(lengths[active_indices] - length + 1)[1:] - 1
        gains[active_indices] += gain_or_zero[
            lookup_indices(entry_hashes, ngrams.names[suffix_indices])
        ]

    matches = np.flatnonzero(gains)
    row_indices = group_indices(pc.binary_length(lookups["places"]).to_numpy() // 2)[
        matches
    ]
    text_indices = unpack_values(lookups["places"], np.uint16)[matches]
    group_starts = group_bounds(row_indices << 16 | text_indices)[:-1]
    bounds = np.searchsorted(row_indices[group_starts], np.arange(len(lookups) + 1))
    sums = pack_values(np.add.reduceat(gains[matches], group_starts), bounds)
    return pa.table(
        {
            "chunk": lookups["chunk"],
            "places": pack_values(text_indices[group_starts], bounds),
            "gains": sums,
        }
    )


def _gains_per_text(found: pa.Table) -> pa.Table:
    gains = np.bincount(
        unpack_values(found["places"], np.uint16),
        unpack_values(found["gains"], np.float64),
    )
    text_indices = np.flatnonzero(gains)
    return pa.table(
        {
            "serial": found["chunk"][0].as_py() + text_indices,
            "gain": pa.array(gains[text_indices], pa.float64()),
        }
    )


def sum_gains_per_text(
    texts: DataFrame, entries: DataFrame, codes: WordCodec, head: pa.Array, longest: int
) -> DataFrame:
    """Return (serial, gain) for each text with a nonzero gain, summed over all occurrences of the entries in it.

    ``entries`` holds (name, anchor, gain) for n-grams of up to ``longest`` words that are not in ``head``.
    ``texts`` has a unique ``serial``, the text's index in its chunk (``place``), ``n_tokens``, and at least one
    word in the ``WORD_COLUMNS``. Both are read several times and should be materialized.
    """
    total_words = texts.agg(F.sum("n_tokens")).first()[0] or 0
    num_passes = min(total_words // _PASS_WORDS + 1, _MAX_PASSES)
    num_buckets = bucket_count(
        texts.sparkSession, max(total_words // num_passes, entries.count())
    )
    build_chunk_lookups = partial(
        _build_lookups,
        codes=codes,
        head=head,
        listed=HashBloomFilter(entries),
        longest=longest,
        buckets=num_buckets,
    )
    schema = StructType.fromDDL(
        f"bucket bigint, chunk bigint, places binary, lengths binary, {WORD_COLUMNS}"
    )

    def generate_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(group_bounds(batch["chunk"].to_numpy())):
                yield pa.record_batch(
                    build_chunk_lookups(batch[start:stop]), schema.names
                )
        pa.default_memory_pool().release_unused()

    def join_bucket(lookups: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        slices = list(
            batch_slices(
                pc.binary_length(lookups["lengths"]).to_numpy(), OCCURRENCES_PER_BUCKET
            )
        ) or [slice(0, 0)]
        return pa.concat_tables(
            _lookup_gains(lookups[row_slice], bucket_entries, codes, longest)
            for row_slice in slices
        )

    chunk_id = (F.col("serial") - F.col("place")).alias("chunk")
    chunks_df = texts.select(chunk_id, "place", *StructType.fromDDL(WORD_COLUMNS).names)
    entries_by_bucket = entries.select(
        F.pmod("anchor", F.lit(num_buckets)).alias("bucket"), "name", "gain"
    ).groupBy("bucket")
    pass_results = []
    for pass_index in range(num_passes):
        lookups_df = chunks_df.filter(
            F.pmod(F.xxhash64("chunk"), F.lit(num_passes)) == pass_index
        ).mapInArrow(generate_lookups, schema)
        cogrouped = lookups_df.groupBy("bucket").cogroup(entries_by_bucket)
        gains_by_chunk = cogrouped.applyInArrow(
            join_bucket, "chunk bigint, places binary, gains binary"
        ).groupBy("chunk")
        pass_results.append(
            materialize(
                gains_by_chunk.applyInArrow(
                    _gains_per_text, "serial bigint, gain double"
                ),
                "text-gains",
            )
        )
    return union_all(pass_results)
