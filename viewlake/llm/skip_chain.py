"""A skip-chain conditional random field (Sutton and McCallum 2004) over a chunk of documents.

In addition to edges between adjacent tokens, skip edges connect distant mentions of the same entity.
These create cycles, so inference uses loopy belief propagation instead of a single forward-backward pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewlake.llm.chunks import lookup_indices

# A message update smaller than this, in log probability, does not trigger further messages.
_CONVERGENCE_TOLERANCE = 0.05
# After a node has sent this many times, its updates are damped exponentially to prevent endless oscillation.
_UNDAMPED_SENDINGS, _DAMPING = 10, 0.6
# Minimum document frequency of a training feature, to avoid memorizing individual names.
_MIN_DOCUMENTS = 5


@dataclass(frozen=True)
class Graph:
    """The CRF's input graph.

    ``features`` holds feature hashes with shape (templates, nodes), and ``documents`` maps each node to
    its document. ``edges`` holds the left and right nodes for each edge type. All edges of a type share
    one potential, and within a type a node appears at most once on each side.
    """

    features: np.ndarray
    documents: np.ndarray
    edges: Sequence[np.ndarray]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def propagate_beliefs(
    scores: np.ndarray, edges: Sequence[np.ndarray], potentials: np.ndarray
) -> tuple[np.ndarray, list]:
    """Run sum-product belief propagation to convergence.

    Returns log beliefs with shape (labels, nodes) and the messages for each edge type. Within a type,
    ``messages[side]`` holds the incoming messages for the nodes on that side. A node sends again only
    after an incoming message changes, so each document's result is independent of the others.
    """
    beliefs = scores.copy()
    factors = np.exp(potentials)
    messages = [
        np.zeros((2, len(scores), endpoints.shape[1]), scores.dtype)
        for endpoints in edges
    ]
    send_counts = np.zeros(scores.shape[1], scores.dtype)
    is_updated = np.ones(scores.shape[1], bool)
    while is_updated.any():
        is_active = is_updated
        is_updated = np.zeros_like(is_updated)
        send_counts += is_active
        for endpoints, factor, incoming in zip(edges, factors, messages):
            for side, transition in ((1, factor.T), (0, factor)):
                active_edges = np.flatnonzero(is_active[endpoints[1 - side]])
                senders = endpoints[1 - side, active_edges]
                receivers = endpoints[side, active_edges]
                cavity_beliefs = beliefs.take(senders, axis=1) - incoming[
                    1 - side
                ].take(active_edges, axis=1)
                message = np.log(transition @ _softmax(cavity_beliefs))
                delta = (
                    message
                    - message.max(axis=0)
                    - incoming[side].take(active_edges, axis=1)
                )
                delta *= _DAMPING ** np.maximum(
                    send_counts[senders] - _UNDAMPED_SENDINGS, 0
                )
                incoming[side][:, active_edges] += delta
                beliefs[:, receivers] += delta
                is_updated[
                    receivers[np.abs(delta).max(axis=0) > _CONVERGENCE_TOLERANCE]
                ] = True
    return beliefs, messages


@dataclass(frozen=True)
class SkipChainCrf:
    """The parameters of a skip-chain CRF.

    ``weights`` has one row per label and one column per feature, plus a final column of zeros for
    unknown features. ``potentials`` holds a (left label, right label) matrix for each edge type.
    """

    features: pa.Array
    weights: np.ndarray
    potentials: np.ndarray

    def labels(self, graph: Graph, min_probability: float) -> np.ndarray:
        """Predict each node's most likely label, or 0 if its marginal is below ``min_probability``.

        At least one node in the same document must also reach the threshold for that label from its unary
        scores alone. Otherwise, weak evidence from a heavily repeated line would add up to high confidence.
        """
        scores = _node_scores(self.weights, _feature_indices(self.features, graph))
        marginals = _softmax(propagate_beliefs(scores, graph.edges, self.potentials)[0])
        predictions = marginals.argmax(axis=0)
        is_confident = marginals.max(axis=0) >= min_probability
        has_unary_support = np.zeros(
            (len(scores), graph.documents.max(initial=0) + 1), bool
        )
        labels, supporting_nodes = np.nonzero(_softmax(scores) >= min_probability)
        has_unary_support[labels, graph.documents[supporting_nodes]] = True
        return predictions * (
            is_confident & has_unary_support[predictions, graph.documents]
        )


def _feature_indices(features: pa.Array, graph: Graph) -> np.ndarray:
    return lookup_indices(features, graph.features.ravel()).reshape(
        graph.features.shape
    ) % (len(features) + 1)


def _node_scores(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    return sum(weights.take(indices, axis=1) for indices in feature_indices)


def _select_frequent_features(graph: Graph) -> pa.Array:
    occurrences = pa.table(
        {
            "feature": graph.features.ravel(),
            "document": np.tile(graph.documents, len(graph.features)),
        }
    )
    counts = (
        occurrences.group_by("feature")
        .aggregate([("document", "count_distinct")])
        .sort_by("feature")
    )
    return (
        counts["feature"]
        .filter(counts["document_count_distinct"].to_numpy() >= _MIN_DOCUMENTS)
        .combine_chunks()
    )


def _compute_gradients(
    model: SkipChainCrf, graph: Graph, feature_indices: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Compute log-likelihood gradients: observed minus expected counts for each feature and label pair."""
    beliefs, messages = propagate_beliefs(
        _node_scores(model.weights, feature_indices), graph.edges, model.potentials
    )
    errors = np.tile(targets - _softmax(beliefs), len(feature_indices))
    weight_grads = np.array(
        [
            np.bincount(feature_indices.ravel(), row, model.weights.shape[1])
            for row in errors
        ]
    )
    weight_grads[:, -1] = 0

    potential_grads = []
    for endpoints, factor, incoming in zip(
        graph.edges, np.exp(model.potentials), messages
    ):
        left, right = (
            _softmax(beliefs[:, nodes] - message)
            for nodes, message in zip(endpoints, incoming)
        )
        expected_counts = factor * (
            (left / (left * (factor @ right)).sum(axis=0)) @ right.T
        )
        potential_grads.append(
            targets[:, endpoints[0]] @ targets[:, endpoints[1]].T - expected_counts
        )
    return [weight_grads, np.array(potential_grads)]


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    label_count: int,
    steps: int = 50,
    learning_rate: float = 0.4,
    l2: float = 0.2,
) -> SkipChainCrf:
    """Maximize the L2-regularized log likelihood with Adam, decaying the learning rate to zero over ``steps``.

    Pairwise potentials are capped at that of the label pair (0, 0), where 0 is the background label.
    This lets edges propagate evidence without a long run of repeated tokens reinforcing itself.
    """
    features = _select_frequent_features(graph)
    weights = np.zeros((label_count, len(features) + 1), np.float32)
    potentials = np.zeros((len(graph.edges), label_count, label_count), np.float32)
    model = SkipChainCrf(features, weights, potentials)
    feature_indices = _feature_indices(features, graph)
    targets = np.eye(label_count, dtype=np.float32)[:, labels]
    moments = [np.zeros((2, *params.shape)) for params in (weights, potentials)]
    for step in range(1, steps + 1):
        gradients = _compute_gradients(model, graph, feature_indices, targets)
        for params, gradient, (first_moment, second_moment) in zip(
            (weights, potentials), gradients, moments
        ):
            gradient = gradient - l2 * params
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
            params += learning_rate * (1 - (step - 1) / steps) * direction
        np.minimum(potentials, potentials[:, :1, :1], out=potentials)
    return model
