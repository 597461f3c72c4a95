"""The per-task step of connected components: union-find over the edges in a single partition.

This module imports nothing else from the package, so it can be pickled by value and sent to executors.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in the connected component of each node in ``range(size)``."""
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_representatives(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate(
        [edges["source_rank"], edges["target_rank"]]
    )
    by_rank = np.argsort(ranks)
    roots = by_rank[
        find_component_roots(
            len(ranks), *np.split(np.argsort(by_rank)[endpoints.indices], 2)
        )
    ]
    nodes = endpoints.dictionary
    return pa.record_batch(
        {"node": nodes.take(by_rank), "label": nodes.take(roots), "rank": ranks[roots]}
    )


def find_local_representatives(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable within a bounded chunk of edges."""
    buffer, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            size += buffer[-1].num_rows
            if size >= chunk_size:
                yield _find_representatives(pa.Table.from_batches(buffer))
                buffer, size = [], 0
    if buffer:
        yield _find_representatives(pa.Table.from_batches(buffer))
