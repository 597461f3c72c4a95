"""Weighted PageRank, iterated to convergence."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators.joins import lookup_join
from viewlake.session import shuffle_partitions, union_all
from viewlake.sources.scratch import create_scratch_folder

_HUB, _NODE_PREFIX = "hub", "node:"
_HUB_SELF_LOOP_PROBABILITY = 0.5
_STEPS_PER_PASS = 16
# Below this many transitions, the overhead of an extra task in every step outweighs the benefit.
_MIN_TRANSITIONS_PER_TASK = 25_000

_TRANSITIONS_SCHEMA = "source string, lane bigint, target string, share double"
_SCORES_SCHEMA = "source string, score double"


def _add_node_prefix(column: str) -> Column:
    return F.concat(F.lit(_NODE_PREFIX), column)


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, moves_per_task: int
) -> DataFrame:
    """Build the random walk's transition probabilities, which sum to 1 for each source.

    Teleportation is routed through an extra hub node. This expresses redistributing the leftover score
    across all nodes as ordinary transitions, so a step needs no global aggregation. The hub has a
    self-loop, which prevents scores from oscillating between it and the other nodes. Transitions from
    a source with a very high out-degree are salted across multiple ``lane`` values.
    """
    node_count = max(nodes.count(), 1)
    hub = F.lit(_HUB)
    out_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"), F.count("*").alias("degree")
    )
    sources = nodes.toDF("source").join(out_stats, "source", "left")
    edge_prob = damping * F.col("weight") / F.col("outflow")
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    parts = [
        lookup_join(edges, out_stats, "source").select(
            _add_node_prefix("source"), _add_node_prefix("target"), edge_prob, "degree"
        ),
        sources.select(_add_node_prefix("source"), hub, teleport_prob, F.lit(1)),
        nodes.select(
            hub,
            _add_node_prefix("node"),
            F.lit((1 - _HUB_SELF_LOOP_PROBABILITY) / node_count),
            F.lit(node_count),
        ),
        nodes.sparkSession.range(0, 1, numPartitions=1).select(
            hub, hub, F.lit(_HUB_SELF_LOOP_PROBABILITY), F.lit(1)
        ),
    ]
    transitions = union_all(
        [part.toDF("source", "target", "share", "degree") for part in parts]
    )
    salt = F.pmod(F.xxhash64("target"), F.ceil(F.col("degree") / moves_per_task))
    return transitions.select("source", salt.alias("lane"), "target", "share")


def _create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a separate session tuned for long chains of identical, fixed-size steps that need no re-planning."""
    session = spark.newSession()
    for setting, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(setting, value)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.constraintPropagation.enabled", False)
    # Allow all steps to reuse the same generated code.
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    return session


def _propagate_scores(
    transitions: DataFrame, salts: DataFrame | None, scores: DataFrame
) -> DataFrame:
    """Run one pass of power iteration steps. Only the scores are shuffled, not the transitions."""
    destination = F.col("target").alias("source")
    inflow = F.sum(F.col("share") * F.col("score")).alias("score")
    join_keys = "source" if salts is None else ["source", "lane"]
    for _ in range(_STEPS_PER_PASS):
        salted_scores = (
            scores
            if salts is None
            else salts.join(scores.hint("shuffle_hash"), "source")
        )
        scores = (
            transitions.join(salted_scores.hint("shuffle_hash"), join_keys)
            .groupBy(destination)
            .agg(inflow)
        )
    return scores


def _l1_distance(scores: DataFrame, other_scores: DataFrame) -> float:
    signed = scores.union(other_scores.withColumn("score", -F.col("score")))
    return (
        signed.groupBy("source")
        .agg(F.abs(F.sum("score")).alias("gap"))
        .agg(F.sum("gap"))
        .first()[0]
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    moves_per_task: int = 250_000,
) -> DataFrame:
    """Return (node, score), with scores summing to 1 and an L1 error of at most roughly ``tolerance``.

    ``nodes`` has the string column ``node``, and ``edges`` has (source, target, weight) between those nodes.
    Scores are checkpointed to Parquet after every pass, so losing an executor costs at most that pass.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = nodes.sparkSession
    folder = create_scratch_folder(spark, "page-rank")
    _build_transitions(nodes, edges, damping, moves_per_task).write.parquet(
        f"{folder}/moves"
    )
    stored_transitions = spark.read.schema(_TRANSITIONS_SCHEMA).parquet(
        f"{folder}/moves"
    )
    transition_count, max_salt = stored_transitions.agg(
        F.count("*"), F.max("lane")
    ).first()

    parallelism = min(
        transition_count // _MIN_TRANSITIONS_PER_TASK, shuffle_partitions(spark)
    )
    session = _create_iteration_session(
        spark, max(math.ceil(transition_count / moves_per_task), parallelism)
    )
    keys = ["source", "lane"] if max_salt else ["source"]
    transitions = (
        session.read.schema(_TRANSITIONS_SCHEMA)
        .parquet(f"{folder}/moves")
        .repartition(*keys)
        .persist()
    )
    salts = transitions.select(*keys).distinct() if max_salt else None
    scores = session.range(0, 1, numPartitions=1).select(
        F.lit(_HUB).alias("source"), F.lit(1.0).alias("score")
    )
    # Every node can transition to the hub, so each step reduces the error by at least a known factor.
    contraction_factor = max(damping, 1 - _HUB_SELF_LOOP_PROBABILITY) ** _STEPS_PER_PASS
    try:
        for pass_index in count():
            path = f"{folder}/scores-{pass_index}"
            _propagate_scores(transitions, salts, scores).write.parquet(path)
            previous_scores, scores = scores, session.read.schema(
                _SCORES_SCHEMA
            ).parquet(path)
            if (
                _l1_distance(scores, previous_scores)
                * contraction_factor
                / (1 - contraction_factor)
                < tolerance
            ):
                break
    finally:
        transitions.unpersist()

    final_scores = (
        spark.read.schema(_SCORES_SCHEMA).parquet(path).filter(F.col("source") != _HUB)
    )
    node = F.substr("source", F.lit(len(_NODE_PREFIX) + 1)).alias("node")
    return final_scores.select(
        node,
        (F.col("score") / final_scores.agg(F.sum("score")).scalar()).alias("score"),
    )
