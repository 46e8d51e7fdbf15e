"""A skip-chain conditional random field, trained and decoded by loopy belief propagation.

Follows Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction" (2004). In addition to adjacent tokens, the model links distant mentions of a word, so
'Dr Okafor' in the first line causes a bare 'Okafor' in the last line to be labelled as a name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimloom.llm.hash_table import HashTable
from claimloom.llm.mentions import (
    CHAIN,
    INTRODUCED,
    N_FEATURES,
    SKIP,
    MentionGraph,
    build_mention_graph,
    build_word_table,
)
from claimloom.llm.personal_patterns import Span

# Label 0 is a non-entity token; these kinds are numbered from 1.
LEARNED_KINDS = ("name", "account", "secret")
_N_LABELS = len(LEARNED_KINDS) + 1

PROPAGATION_ITERATIONS = 8
_DAMPING = 0.3

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.8
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class SkipChainModel:
    """Log potentials, indexed by (feature, label) and by (edge kind, source label, target label).

    One of the features is membership in ``ordinary_words``.
    """

    feature_weights: np.ndarray
    edge_weights: np.ndarray
    ordinary_words: HashTable = HashTable(0)

    def tokens(self, texts: pa.Array) -> list[tuple[int, Span]]:
        """Return the text index and span of every token predicted to be an entity, in order."""
        graph = build_mention_graph(texts, self.ordinary_words)
        # Chain and skip edges only reward agreement. If a text has no other edges and every token's unary
        # scores favour label 0, it has no entities and message passing can be skipped.
        is_candidate = (
            self.feature_weights.take(graph.features.T, axis=0)
            .sum(axis=0)
            .argmax(axis=1)
            > 0
        )
        is_candidate[graph.source[graph.kind == INTRODUCED]] = True
        graph = graph.within(np.isin(graph.row, graph.row[is_candidate]))
        labels = (
            BeliefPropagation(graph).run(self, PROPAGATION_ITERATIONS)[0].argmax(axis=0)
        )
        entity_indices = np.flatnonzero(labels)
        columns = (
            values[entity_indices].tolist()
            for values in (graph.row, labels, graph.start, graph.end)
        )
        return [
            (row, (LEARNED_KINDS[label - 1], start, end))
            for row, label, start, end in zip(*columns)
        ]


class BeliefPropagation:
    """Synchronous sum-product message passing in both directions of every edge. Labels are on the first axis."""

    def __init__(self, graph: MentionGraph):
        self._graph = graph
        self._of_kind = [
            np.flatnonzero(graph.kind == kind) for kind in range(INTRODUCED + 1)
        ]
        self._forward, self._backward = (
            np.zeros((_N_LABELS, len(graph.kind))) for _ in range(2)
        )
        # Average the messages that mentions send back to their introduction, so they cannot dominate by count alone.
        is_introduced = graph.kind == INTRODUCED
        mention_counts = np.bincount(
            graph.source[is_introduced], minlength=len(graph.row)
        )
        self._voice = 1 / np.where(is_introduced, mention_counts[graph.source], 1)

    def run(
        self, model: SkipChainModel, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Resume from the current messages and return the node marginals and the edge marginals summed by kind."""
        graph = self._graph
        unary_scores = (
            model.feature_weights.take(graph.features.T, axis=0).sum(axis=0).T
        )
        potentials = np.exp(model.edge_weights)
        for iteration in range(iterations + 1):
            log_beliefs = (
                unary_scores
                + self._gathered(graph.target, self._forward)
                + self._gathered(graph.source, self._backward)
            )
            source_beliefs = _softmax(
                log_beliefs.take(graph.source, axis=1) - self._backward
            )
            target_beliefs = _softmax(
                log_beliefs.take(graph.target, axis=1) - self._forward
            )
            if iteration < iterations:
                forward = np.log(self._passed(source_beliefs, potentials))
                backward = (
                    np.log(self._passed(target_beliefs, potentials.mT)) * self._voice
                )
                self._forward += (1 - _DAMPING) * (forward - self._forward)
                self._backward += (1 - _DAMPING) * (backward - self._backward)
        source_beliefs /= (
            self._passed(source_beliefs, potentials) * target_beliefs
        ).sum(axis=0)
        joint = [
            np.einsum("se,te->st", source_beliefs[:, edges], target_beliefs[:, edges])
            for edges in self._of_kind
        ]
        return _softmax(log_beliefs), potentials * joint

    def _passed(self, beliefs: np.ndarray, potentials: np.ndarray) -> np.ndarray:
        """Compute each edge's message from the ``beliefs`` at its sending end. Edges of one kind share a potential."""
        messages = np.empty_like(beliefs)
        for edges, potential in zip(self._of_kind, potentials):
            messages[:, edges] = np.einsum(
                "se,st->te", beliefs.take(edges, axis=1), potential
            )
        return messages

    def _gathered(self, receivers: np.ndarray, messages: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(receivers, values, len(self._graph.row))
                for values in messages
            ]
        )


def fit_skip_chain(
    examples: Sequence[tuple[str, Sequence[Span]]], ordinary_words: Sequence[str]
) -> SkipChainModel:
    """Fit a model by approximate maximum likelihood on ``examples``, texts annotated with ``LEARNED_KINDS`` spans."""
    word_table = build_word_table(sorted({word.lower() for word in ordinary_words}))
    graph = build_mention_graph(
        pa.array([text for text, _ in examples], pa.string()), word_table
    )
    labels = np.zeros(len(graph.row), int)
    bounds = np.searchsorted(graph.row, np.arange(len(examples) + 1))
    for (_, spans), first, last in zip(examples, bounds, bounds[1:]):
        for kind, start, end in spans:
            in_span = (graph.start[first:last] >= start) & (
                graph.end[first:last] <= end
            )
            labels[first:last][in_span] = LEARNED_KINDS.index(kind) + 1
    observed_edges = np.zeros((INTRODUCED + 1, _N_LABELS, _N_LABELS))
    np.add.at(
        observed_edges, (graph.kind, labels[graph.source], labels[graph.target]), 1
    )
    identity = np.eye(_N_LABELS)

    model = SkipChainModel(
        np.zeros((N_FEATURES, _N_LABELS)), np.zeros_like(observed_edges), word_table
    )
    weights = model.feature_weights, model.edge_weights
    squared_grad_sums = [np.ones_like(weight) for weight in weights]
    propagation = BeliefPropagation(graph)
    for _ in range(_TRAINING_STEPS):
        node_marginals, expected_edges = propagation.run(model, 2)
        error = np.repeat(
            identity[:, labels] - node_marginals, graph.features.shape[1], axis=1
        )
        feature_grad = np.stack(
            [
                np.bincount(graph.features.ravel(), values, N_FEATURES)
                for values in error
            ],
            axis=1,
        )
        edge_grad = observed_edges - expected_edges
        # Chain and skip edges each have a single agreement weight, tied across all labels.
        for kind in (CHAIN, SKIP):
            edge_grad[kind] = identity * edge_grad[kind].trace()
        for weight, grad, squared_grad_sum in zip(
            weights, (feature_grad, edge_grad), squared_grad_sums
        ):
            grad -= _L2_PENALTY * weight
            squared_grad_sum += grad**2 - 0.2 * squared_grad_sum
            weight += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum + 1)
        model.edge_weights[[CHAIN, SKIP]] = model.edge_weights[[CHAIN, SKIP]].clip(0, 1)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
