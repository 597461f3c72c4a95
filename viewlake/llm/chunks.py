"""Helpers for applying vectorized kernels to a text column in chunks of a few megabytes.

Task memory scales with the chunk size (or the longest text, if larger) rather than the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.llm.documents import sanitized_text

CHUNK_BYTES, CHUNK_TEXTS = 2**22, 2**12
# For kernels with no per-chunk overhead (such as a search or a term table) to amortize over many texts.
SMALL_CHUNK_BYTES = 2**20

# Maps a chunk of non-null texts to output columns.
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element in consecutive groups with the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batch_slices(
    sizes: np.ndarray, max_size: int, max_items: int = CHUNK_TEXTS
) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_items)
        yield slice(start, stop)
        start = stop


def group_structs_by_text(
    text_indices: np.ndarray, num_texts: int, **fields: pa.Array | np.ndarray
) -> pa.Array:
    """Group entries into one list of structs per text. Entries must be sorted by text index."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=num_texts)), entries
    )


def lookup_indices(value_set: pa.Array, values: pa.Array | np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _apply_kernel(
    kernel: Kernel, batches: Iterable[pa.Array], schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for texts in batches:
        for chunk_slice in batch_slices(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        ):
            columns = kernel(texts[chunk_slice].cast(pa.string()))
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(columns, schema)
                ],
                schema,
            )
    # Workers are reused across tasks, so Arrow would otherwise retain freed pages through all later stages.
    pa.default_memory_pool().release_unused()


def map_texts(
    kernel: Kernel, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Return an expression for the kernel's per-text output columns, to select alongside other columns.

    The result is expanded with the ``inline`` generator so a downstream filter does not re-evaluate the kernel.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            result.to_struct_array()
            for result in _apply_kernel(kernel, batches, arrow_schema, chunk_bytes)
        )

    return F.inline(F.array(F.arrow_udf(compute, schema)(sanitized_text())))


def map_chunks(
    docs: DataFrame, kernel: Kernel, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply a kernel to each chunk of texts and return its output rows, such as partial counts."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _apply_kernel(
            kernel, (batch.column(0) for batch in batches), arrow_schema, chunk_bytes
        )

    return docs.select(sanitized_text().alias("text")).mapInArrow(compute, schema)
