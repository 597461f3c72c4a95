"""Community detection by modularity optimization."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.operators.joins import lookup_join
from viewlake.session import union_all
from viewlake.sources.scratch import materialize

# Fraction of nodes that may change label per iteration. Updating all of them could make labels oscillate forever.
_UPDATE_FRACTION = 0.75


class _LabelState(NamedTuple):
    """A label assignment (node, degree, label, best, gain), its modularity up to a constant, and its best move."""

    nodes: DataFrame
    modularity: float
    top_gain: float
    top_node: str


def _evaluate_labels(
    edges: DataFrame, labels: DataFrame, total_weight: float
) -> _LabelState:
    """Score a label assignment and find each node's ``best`` label, the one with the highest modularity gain."""
    neighbour_labels = lookup_join(
        edges, labels.select(F.col("node").alias("neighbour"), "label"), "neighbour"
    )
    candidates = (
        union_all([neighbour_labels, labels.withColumnRenamed("degree", "own_part")])
        .groupBy("node", "label")
        .agg(total("weight").alias("pull"), total("own_part").alias("own_part"))
    )
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    candidate_stats = lookup_join(
        lookup_join(candidates, volumes, "label"), labels.drop("label"), "node"
    )
    expected_weight = (
        F.col("degree") / total_weight * (F.col("volume") - F.col("own_part"))
    )
    candidate = F.struct(
        ((F.col("pull") - expected_weight) / total_weight).alias("score"),
        "volume",
        "label",
    )
    current_and_best = F.max_by(candidate, "own_part").alias("own"), F.max(
        candidate
    ).alias("top")
    choices = candidate_stats.groupBy("node", "degree").agg(*current_and_best)

    # A singleton may only join a larger community, which prevents two singletons from swapping labels.
    target_is_larger = F.struct("top.volume", "top.label") > F.struct(
        "own.volume", "own.label"
    )
    can_move = target_is_larger | (F.col("own.volume") > F.col("degree"))
    gain = (
        F.when(can_move, 2 * (F.col("top.score") - F.col("own.score")))
        .otherwise(0.0)
        .alias("gain")
    )
    best = F.col("top.label").alias("best")
    nodes = materialize(
        choices.select("node", "degree", "own.label", "own.score", best, gain),
        "communities",
    )
    modularity, best_move = nodes.agg(
        total("score"), F.max(F.struct("gain", "node"))
    ).first()
    return _LabelState(nodes, modularity, *(best_move or (0.0, "")))


def detect_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return (node, label) for each non-isolated node. Nodes with the same label form a community.

    ``edges`` has columns (source, target, weight) and is treated as undirected. In each iteration, a
    hash-sampled subset of nodes adopts the label with the highest modularity gain, until the improvement
    falls below ``tolerance``. An iteration with conflicting moves is discarded and retried with half as
    many nodes. The node with the highest gain always moves, so a retry eventually succeeds.
    """
    symmetric = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    adjacency = materialize(
        symmetric.toDF("node", "neighbour", "weight").filter("node <> neighbour"),
        "ties",
    )
    total_weight = float(adjacency.agg(F.sum("weight")).first()[0] or 1)
    singletons = (
        adjacency.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("label", F.col("node"))
    )
    state = _evaluate_labels(adjacency, singletons, total_weight)
    fraction = _UPDATE_FRACTION
    for iteration in count():
        selected = (
            F.abs(F.xxhash64(F.lit(iteration), "node") / 2.0**63) < fraction
        ) | (F.col("node") == state.top_node)
        label = (
            F.when(selected & (F.col("gain") > 0), F.col("best"))
            .otherwise(F.col("label"))
            .alias("label")
        )
        next_state = _evaluate_labels(
            adjacency, state.nodes.select("node", "degree", label), total_weight
        )
        improvement = next_state.modularity - state.modularity
        if improvement < state.top_gain - tolerance:
            fraction /= 2
        elif improvement < tolerance:
            return (next_state if improvement > 0 else state).nodes.select(
                "node", "label"
            )
        else:
            state, fraction = next_state, _UPDATE_FRACTION
