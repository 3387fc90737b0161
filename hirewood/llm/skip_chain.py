"""A skip-chain conditional random field (Sutton and McCallum, 2004), batched over documents.

Chain edges between adjacent tokens share one pairwise potential table, and skip edges between
similar distant tokens share another. Skip edges create cycles, so both training and inference
compute marginals with loopy belief propagation. Label 0 means "no entity". Belief arrays have
shape (labels, tokens).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_SWEEPS = 6
_MIN_POTENTIAL = -12.0


class Graph(NamedTuple):
    """Token feature indices (one row per template) and the endpoints of chain and skip edges."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


class SkipChainCrf(NamedTuple):
    """A CRF with `weights` per (label, feature) and chain and skip log `potentials` per label pair.

    Label 0 has zero weights, and no label pair has a higher potential than (0, 0). The all-zero
    labelling is therefore optimal for a document where no token's unary features favour an entity.
    """

    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        num_labels: int,
        max_weights: np.ndarray,
        epochs: int = 12,
        learning_rate: float = 2.5,
    ) -> "SkipChainCrf":
        """Fit the model to labelled graphs by maximising the Bethe likelihood with AdaGrad.

        `max_weights` gives the upper bound on each feature's weight.
        """
        model = cls(
            np.zeros((num_labels, len(max_weights)), "f4"),
            np.zeros((2, num_labels, num_labels), "f4"),
        )
        # Initialise skip edges to penalise mismatched labels.
        model.potentials[1] = 3 * (np.eye(num_labels) - 1)
        squared_grad_sums = [np.ones_like(param) for param in model]
        for graph, true_labels in list(batches) * epochs:
            grads = model.gradient(graph, true_labels)
            for param, acc, grad in zip(model, squared_grad_sums, grads, strict=True):
                acc += grad**2
                param += learning_rate * grad / np.sqrt(acc)
            np.clip(model.potentials, _MIN_POTENTIAL, 0, out=model.potentials)
            np.minimum(model.weights, max_weights, out=model.weights)
            model.weights[0], model.potentials[:, 0, 0] = 0, 0
        return model

    def marginals(self, graph: Graph) -> np.ndarray:
        return self._propagate(graph)[0]

    def gradient(
        self, graph: Graph, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for the weights and potentials."""
        marginals, cavities = self._propagate(graph)
        residuals = np.eye(len(marginals))[:, true_labels] - marginals
        feature_ids = graph.features.ravel()
        num_features = self.weights.shape[1]
        weight_grads = [
            np.bincount(feature_ids, row, num_features)
            for row in np.tile(residuals, len(graph.features))
        ]
        potential_grads = np.zeros_like(self.potentials)
        for edge_type, edges in enumerate((graph.chain, graph.skips)):
            (src_cavity, dst_cavity), table = cavities[edge_type], np.exp(
                self.potentials[edge_type]
            )
            normalisers = np.sum(src_cavity * (table @ dst_cavity), axis=0)
            potential_grads[edge_type] = -table * (
                (src_cavity / normalisers) @ dst_cavity.T
            )
            np.add.at(potential_grads[edge_type], tuple(true_labels[edges]), 1)
        return np.array(weight_grads, "f4"), potential_grads

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """Run loopy belief propagation and return the marginals and cavity beliefs.

        A cavity belief is the belief at an edge's endpoint, excluding that edge's message.
        """
        unary_scores = sum(
            self.weights.take(template, axis=1) for template in graph.features
        )
        edge_sets = (graph.chain, graph.skips)
        tables = np.exp(self.potentials)
        beliefs, messages = unary_scores, [[0, 0], [0, 0]]
        for _ in range(_NUM_SWEEPS):
            cavities = [
                [
                    _softmax(beliefs.take(edges[end], axis=1) - edge_messages[end])
                    for end in (0, 1)
                ]
                for edges, edge_messages in zip(edge_sets, messages, strict=True)
            ]
            messages = [
                [np.log(table @ dst_cavity), np.log(table.T @ src_cavity)]
                for table, (src_cavity, dst_cavity) in zip(
                    tables, cavities, strict=True
                )
            ]
            beliefs = unary_scores.copy()
            for edges, edge_messages in zip(edge_sets, messages, strict=True):
                for end, message in zip(edges, edge_messages, strict=True):
                    for belief, label_message in zip(beliefs, message, strict=True):
                        np.add.at(belief, end, label_message)
        return _softmax(beliefs), cavities


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), 3 * _MIN_POTENTIAL))
    return exp_scores / exp_scores.sum(axis=0)
