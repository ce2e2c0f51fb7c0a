"""A conditional random field on any graph, with loopy belief propagation and gradient training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A fixed iteration count keeps each document's result independent of the others in its block.
PROPAGATION_ITERATIONS = 6


class Graph(NamedTuple):
    """A graph with binary node `features`, edge endpoints (`ends`) and edge types (`kinds`)."""

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


class Weights(NamedTuple):
    """Log potentials: `unary` by feature and label, symmetric `pairwise` by edge type and labels."""

    unary: np.ndarray
    pairwise: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _propagate(
    graph: Graph, weights: Weights, allowed: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Run synchronous sum-product message passing along all edges, in both directions.

    Return each node's log belief and each directed edge's cavity distribution (the sender's belief
    excluding the receiver's message). Both arrays have one row per label.
    """
    unary = weights.unary.T @ graph.features.T
    if allowed is not None:
        unary[~allowed.T] = -np.inf
    senders = graph.ends.ravel()
    receivers = graph.ends[::-1].ravel()
    potentials = (
        np.exp(weights.pairwise)
        .transpose(1, 2, 0)
        .take(np.tile(graph.kinds, 2), axis=2)
    )
    beliefs = unary
    cavities = _softmax(unary[:, senders])
    for _ in range(PROPAGATION_ITERATIONS):
        messages = np.log((potentials * cavities).sum(axis=1))
        beliefs = unary + [
            np.bincount(receivers, row, unary.shape[1]) for row in messages
        ]
        cavities = _softmax(
            beliefs[:, senders] - np.roll(messages, len(graph.kinds), axis=1)
        )
    return beliefs, cavities


def marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return label probabilities, one row per node. Exact on shallow trees, approximate on loops."""
    return _softmax(_propagate(graph, weights, None)[0]).T


def _expected_counts(
    graph: Graph, weights: Weights, allowed: np.ndarray | None
) -> Weights:
    beliefs, cavities = _propagate(graph, weights, allowed)
    forward, backward = np.split(cavities.T, 2)
    joint = (
        forward[:, :, None]
        * np.exp(weights.pairwise)[graph.kinds]
        * backward[:, None, :]
    )
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    by_kind = np.array(
        [joint[graph.kinds == k].sum(axis=0) for k in range(len(weights.pairwise))]
    )
    return Weights(
        graph.features.T @ _softmax(beliefs).T, (by_kind + by_kind.swapaxes(1, 2)) / 2
    )


def fit(
    graph: Graph,
    allowed: np.ndarray,
    prior: Weights,
    prior_strength: float = 1.0,
    steps: int = 30,
    learning_rate: float = 0.5,
) -> Weights:
    """Maximise the likelihood that every node takes one of its `allowed` labels, using AdaGrad.

    A node that allows all labels is unlabelled. A Gaussian prior centred on `prior` regularises
    weights that the training data does not constrain.
    """
    weights = Weights(*(np.array(values, float) for values in prior))
    grad_sq_sums = [np.ones_like(values) for values in weights]
    for _ in range(steps):
        observed, expected = (
            _expected_counts(graph, weights, mask) for mask in (allowed, None)
        )
        for i, values in enumerate(weights):
            gradient = observed[i] - expected[i] - prior_strength * (values - prior[i])
            grad_sq_sums[i] += gradient**2
            values += learning_rate * gradient / np.sqrt(grad_sq_sums[i])
    return weights
