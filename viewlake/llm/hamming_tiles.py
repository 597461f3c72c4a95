"""Exact search for fingerprints within a Hamming radius, using tiled pairwise comparison.

Flipping a bit changes the popcount by one, so fingerprints whose popcounts differ by more than the
radius cannot match. The same bound holds for the sum of per-segment popcount differences. A *cell*
groups fingerprints with identical segment popcounts, and a *tile* is a size-bounded subset of a
cell. Only tiles whose cells are within the radius are compared.

At radius 2, a single 64-bit popcount prunes two thirds of the pairs, four segments prune 98.6%, and
twelve prune all but one in 100,000. Larger inputs use more segments, which affects only the cost.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.operators.union_find import find_component_roots
from viewlake.sources.scratch import materialize

_MAX_SEGMENTS = 16
# Approximate cost, in comparisons, of shuffling a fingerprint to one additional tile.
_SHUFFLE_COST = 300
# Tile rows compared per block, sized so that the XOR results fit in the CPU cache.
_ROWS_PER_BLOCK = 64


def _segment_widths(segments: int) -> list[int]:
    return [(64 + index) // segments for index in range(segments)]


def optimal_segment_count(num_fingerprints: int, radius: int) -> int:
    """Return the segment count that minimizes comparison and shuffle cost for random fingerprints."""

    def estimate_cost(segments: int) -> float:
        num_neighbor_cells = sum(
            2**k * math.comb(segments, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        same_cell_prob = math.prod(
            math.comb(2 * width, width) / 4**width
            for width in _segment_widths(segments)
        )
        return num_neighbor_cells * (num_fingerprints * same_cell_prob + _SHUFFLE_COST)

    return min(range(1, _MAX_SEGMENTS + 1), key=estimate_cost)


def _cell_id(widths: list[int]) -> Column:
    """Encode the segment popcounts as a single mixed-radix cell ID."""
    cell_id, shift = F.lit(0).cast("long"), 0
    for width in widths:
        segment = F.shiftrightunsigned(F.shiftleft("fingerprint", shift), 64 - width)
        cell_id = cell_id * (width + 1) + F.bit_count(segment)
        shift = shift + width
    return cell_id


def _neighbor_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the ID offsets from a cell to itself and to each higher cell within the radius."""
    states = [(0, radius)]
    for width in widths:
        states = [
            (offset * (width + 1) + delta, budget - abs(delta))
            for offset, budget in states
            for delta in range(-budget, budget + 1)
        ]
    return sorted({offset for offset, _ in states if offset >= 0})


def _build_tiles(
    fingerprints: DataFrame, widths: list[int], tile_size: int
) -> DataFrame:
    """Hash-partition each cell into (cell, tile, members) rows of up to roughly ``tile_size`` members."""
    with_cell = fingerprints.withColumn("cell", _cell_id(widths))
    tile_counts = with_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    with_tile = lookup_join(with_cell, tile_counts, "cell").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    return with_tile.groupBy("cell", "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )


def _tile_pairs(tiles: DataFrame, offsets: list[int]) -> DataFrame:
    """Return (members, others) for each candidate tile pair. Keys are paired before members are joined in."""
    other_tiles = tiles.toDF("other_cell", "other_tile", "others")
    offset_col = F.explode(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    ).alias("step")
    neighbors = tiles.select("cell", "tile", offset_col).withColumn(
        "other_cell", F.col("cell") + F.col("step")
    )
    key_pairs = neighbors.join(other_tiles.drop("others"), "other_cell").filter(
        "step > 0 OR tile <= other_tile"
    )
    return (
        key_pairs.join(tiles, ["cell", "tile"])
        .join(other_tiles, ["other_cell", "other_tile"])
        .select("members", "others")
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = left.view(np.uint64), right.view(np.uint64)
    matches = [
        np.flatnonzero(
            np.bitwise_count(left[row : row + _ROWS_PER_BLOCK, None] ^ right) <= radius
        )
        + row * len(right)
        for row in range(0, len(left), _ROWS_PER_BLOCK)
    ]
    return np.divmod(np.concatenate(matches), len(right))


def _spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Reduce the matching pairs to at most one edge per fingerprint, preserving connected components."""
    left_indices, right_indices = _find_close_pairs(left, right, radius)
    nodes, endpoints = np.unique(
        np.concatenate([left[left_indices], right[right_indices]]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _compare_tile_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = (
            (left.values.to_numpy(), right.values.to_numpy())
            for left, right in zip(*batch.columns)
        )
        links = np.hstack([_spanning_links(*pair, radius) for pair in pairs])
        yield pa.record_batch(list(links), ["source", "target"])


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = 2048,
    segments: int | None = None,
) -> DataFrame:
    """Return (source, target) edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Skewed cells are
    split into tiles whose pairs are spread across tasks, and each task emits only spanning edges
    rather than every matching pair.
    """
    widths = _segment_widths(
        segments or optimal_segment_count(fingerprints.count(), radius)
    )
    tiles = materialize(_build_tiles(fingerprints, widths, tile_size), "tiles")
    pairs = _tile_pairs(tiles, _neighbor_offsets(widths, radius))
    return pairs.mapInArrow(
        partial(_compare_tile_pairs, radius=radius), "source bigint, target bigint"
    )
