"""Count word n-grams in a corpus, at any cardinality.

Each n-gram is identified by a 64-bit hash (the ``name`` column). A unigram uses the hash of its word. A longer
n-gram combines the hashes of its *context* (all but the last word) and its *suffix* (all but the first word).
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.llm.chunks import sizes_to_offsets, batch_slices, lookup_indices
from viewlake.llm.packing import (
    WORD_COLUMNS,
    WordCodec,
    pack_values,
    unpack_values,
    word_counts,
)
from viewlake.session import shuffle_partitions

_SPARK_HASH_SEED = 42
# Approximate number of occurrences a task processes at a time.
OCCURRENCES_PER_BUCKET = 2**20
# The Bloom filter has one 64-bit slot for every few hashes, and each hash sets one bit per shift in its slot.
_MAX_SLOTS = 2**21
_NAMES_PER_SLOT = 3
_BIT_SHIFTS = (0, 6, 12, 18, 24)
# Process hashes in blocks of this size so that intermediate results fit in the CPU cache.
_BLOCK_SIZE = 2**13


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash each term, matching Spark's ``xxhash64``."""
    values = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, values, repeat(_SPARK_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(terms)).view(np.int64)


def _block_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + _BLOCK_SIZE) for start in range(0, size, _BLOCK_SIZE))


def _mix(values: np.ndarray) -> None:
    """Apply the SplitMix64 finalizer in place."""
    bits = values.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 31


def _names(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    hashes = contexts.copy()
    for block in _block_slices(len(hashes)):
        _mix(hashes[block])
        hashes[block] += suffixes[block]
        _mix(hashes[block])
    return hashes


class NgramBatch:
    """A chunk's n-grams of one length, initially unigrams, as end positions (``ends``) and hashes (``names``).

    A position where ``is_token`` is false starts a text, and no n-gram crosses that boundary.
    """

    def __init__(self, words: np.ndarray, is_token: np.ndarray):
        self.words, self._is_token = words, is_token
        self.ends = np.arange(len(words))
        self.names = words

    def keep(self, mask: np.ndarray) -> None:
        indices = np.flatnonzero(mask)
        self.ends, self.names = self.ends[indices], self.names[indices]

    def lengthen(self) -> None:
        """Advance to the (n+1)-grams whose context and suffix are both in the batch."""
        is_pair = (np.diff(self.ends) == 1) & self._is_token[self.ends[1:]]
        self.ends, self.names = (
            self.ends[1:][is_pair],
            _names(self.names[:-1], self.names[1:])[is_pair],
        )


def unigrams_from_segments(words: np.ndarray, sizes: np.ndarray) -> NgramBatch:
    """Build a unigram batch from consecutive non-empty segments. N-grams never cross segment boundaries."""
    is_continuation = np.ones(len(words), bool)
    is_continuation[sizes_to_offsets(sizes)[:-1]] = False
    return NgramBatch(words, is_continuation)


class HashBloomFilter:
    """A Bloom filter of at most 16 MB over a materialized DataFrame's ``name`` column, for use in tasks.

    There are no false negatives. False positives increase with the row count, but only affect performance.
    """

    def __init__(self, df: DataFrame):
        self._slots = np.zeros(
            min(df.count() // _NAMES_PER_SLOT + 1, _MAX_SLOTS), np.int64
        )
        slot = F.shiftright(
            F.shiftrightunsigned("name", 32) * len(self._slots), 32
        ).alias("slot")
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(name, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        slot_bits = df.groupBy(slot).agg(F.bit_or(bits).alias("bits")).toArrow()
        self._slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        might_contain = np.empty(len(hashes), bool)
        slots = self._slots.view(np.uint64)
        for block in _block_slices(len(hashes)):
            block_hashes = hashes[block].view(np.uint64)
            bits = slots[((block_hashes >> 32) * len(slots) >> 32).view(np.int64)]
            all_set = 1
            for shift in _BIT_SHIFTS:
                all_set &= bits >> (block_hashes >> shift & 63)
            might_contain[block] = all_set
        return might_contain


class TermIndex:
    """Like ``lookup_indices`` for a large vocabulary, without rehashing the vocabulary for every chunk."""

    def __init__(self, terms: pa.Array):
        hashes = hash_terms(terms)
        self._terms = terms
        self._codes = WordCodec(hashes)
        self._uncoded = np.flatnonzero(
            self._codes.ranks(hashes) != np.arange(len(terms))
        )

    def __call__(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Given terms and their hashes, return each term's vocabulary index, or -1 if it is missing."""
        indices = np.append(self._uncoded, -1)[
            lookup_indices(self._terms.take(self._uncoded), terms)
        ]
        ranks = self._codes.ranks(hashes)
        matches = np.flatnonzero(ranks >= 0)
        matches = matches[
            pc.equal(self._terms.take(ranks[matches]), terms.take(matches)).to_numpy(
                zero_copy_only=False
            )
        ]
        indices[matches] = ranks[matches]
        return indices


def bucket_count(spark: SparkSession, uses: int) -> int:
    """Return the number of buckets to partition ``uses`` occurrences into."""
    return max(uses // OCCURRENCES_PER_BUCKET + 1, shuffle_partitions(spark))


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(np.diff(keys, prepend=~keys[:1])), len(keys))


def _sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct hash, sorted by hash."""
    # np.sort is far faster than argsort, so pack indices into the low bits and fix the order with a cheap second sort.
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    nearly_sorted = hashes[order]
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    order = order[fixup_order]
    group_starts = group_bounds(nearly_sorted[fixup_order])[:-1]
    return order[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def count_frequent_ngrams(
    texts: DataFrame,
    codes: WordCodec,
    length: int,
    lower_order_filter: HashBloomFilter,
    uses: int,
    min_count: int,
) -> DataFrame:
    """Return (name, context, suffix, count) for n-grams of ``length`` words that occur at least ``min_count`` times.

    ``texts`` has about ``uses`` words in total, packed by ``codes``. All frequent (n-1)-grams must pass
    ``lower_order_filter``. Most n-grams occur once, so shuffling a row for each would be expensive. Instead,
    a chunk's counts are shuffled as one packed row per hash bucket, and the bucket count scales with the corpus.
    """
    num_buckets = bucket_count(texts.sparkSession, uses)
    schema = StructType.fromDDL(f"bucket bigint, counts binary, {WORD_COLUMNS}")

    def compute_partial_counts(chunk: pa.RecordBatch) -> list:
        ngrams = unigrams_from_segments(codes.unpack(chunk), word_counts(chunk))
        for _ in range(2, length):
            ngrams.lengthen()
        ngrams.keep(lower_order_filter.passes(ngrams.names))
        ngrams.lengthen()
        indices, counts = _sum_counts_by_hash(
            ngrams.names, np.ones(len(ngrams.names), np.int32)
        )
        # Buckets are hash ranges, so sorted hashes give sorted bucket ids.
        bucket_ids = (ngrams.names[indices] >> 32) * num_buckets >> 32
        bounds = group_bounds(bucket_ids)
        words = ngrams.words[
            ngrams.ends[indices, None] + np.arange(1 - length, 1)
        ].ravel()
        return [
            bucket_ids[bounds[:-1]],
            pack_values(counts.astype(np.int32), bounds),
            *codes.pack(words, bounds * length),
        ]

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(word_counts(batch), OCCURRENCES_PER_BUCKET):
                yield pa.record_batch(
                    compute_partial_counts(batch[row_slice]), schema.names
                )
        pa.default_memory_pool().release_unused()

    def merge_and_filter_counts(bucket: pa.Table) -> pa.Table:
        hash_columns = list(codes.unpack(bucket).reshape(-1, length).T)
        while len(hash_columns) > 2:
            hash_columns = list(map(_names, hash_columns, hash_columns[1:]))
        contexts, suffixes = hash_columns
        hashes = _names(contexts, suffixes)
        indices, counts = _sum_counts_by_hash(
            hashes, unpack_values(bucket["counts"], np.int32)
        )
        frequent = indices[counts >= min_count]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "name": hashes[frequent],
                "context": contexts[frequent],
                "suffix": suffixes[frequent],
                "count": counts,
            }
        )

    counts_by_bucket = texts.mapInArrow(count_chunks, schema).groupBy("bucket")
    return counts_by_bucket.applyInArrow(
        merge_and_filter_counts,
        "name bigint, context bigint, suffix bigint, count bigint",
    )
