"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.operators.union_find import find_local_representatives
from viewlake.sources.scratch import materialize


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    return (
        lookup_join(df, mapping, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _find_representatives(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Return (node, label), where the label is the lowest-hash node that any single task connects it to."""
    ranked = edges.withColumns(
        {f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in ("source", "target")}
    )
    node_type = edges.schema["source"].dataType.simpleString()
    local_labels = ranked.mapInArrow(
        lambda batches: find_local_representatives(batches, batch_size),
        f"node {node_type}, label {node_type}, rank bigint",
    )
    return local_labels.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def connected_components(edges: DataFrame, batch_size: int = 1_000_000) -> DataFrame:
    """Return (node, label) for each non-isolated node. Nodes with the same label form a component.

    ``edges`` has string or numeric columns (source, target). In each iteration, tasks run union-find on
    their local edges, ``batch_size`` at a time, and the graph is contracted to the resulting representatives.
    Choosing them by hash shrinks even a long chain by a constant factor per iteration. No step needs a whole
    component in one task, and each iteration is materialized, so losing an executor costs at most that iteration.
    """
    remaining = materialize(_deduplicate_edges(edges), "edges")
    label_history = []
    while not remaining.isEmpty():
        labels = materialize(
            _find_representatives(remaining, len(label_history), batch_size), "labels"
        )
        label_history.append(labels)
        contracted = _relabel(_relabel(remaining, "source", labels), "target", labels)
        remaining = materialize(_deduplicate_edges(contracted), "edges")

    components = (
        label_history.pop() if label_history else remaining.toDF("node", "label")
    )
    for labels in reversed(label_history):
        components = materialize(
            _relabel(labels, "label", components).select("node", "label"), "components"
        )
    return components
