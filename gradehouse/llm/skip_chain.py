"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a task's tokens.

Chain edges connect adjacent tokens and share one potential matrix. Skip edges share another and
connect every mention of a word, at any distance, to its anchor: the word's highest-confidence
mention in the text. Skip edges create cycles, so marginals are computed with loopy belief
propagation, alternating between chain and skip messages. Label 0 means outside any entity.

Most mentions of a name have no contextual cue, so a missing cue is weak evidence. A linked
mention's local evidence for its label is therefore unrestricted, while evidence against it is
tightly capped. One confident mention can label any number of uncued mentions, but uncued mentions
alone stay below probability 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE = 0

# Each token has one incoming message slot per neighbour and one for skip edges. A message sent
# towards ``side`` is received in slot ``side ^ 1``.
PREVIOUS, NEXT = SIDES = range(2)
SKIP_SLOT = 2

# Convergence threshold on relative message change. Cycles may oscillate, so iterations are capped.
TOLERANCE = 0.02
MAX_SKIP_ITERATIONS = 30

# Repeated mentions are not independent evidence, so cap their combined weight at the anchor.
VOICES = 3

# Maximum penalty, in nats, that an uncued mention contributes against its group's label.
DOUBT = 0.2

# Minimum local probability for an anchor's label to be used to initialise its skip messages.
CLEAR = 0.75

# Clip scores to this distance from the outside label's score so that float32 is sufficient.
_MAX_SCORE = 30.0


class Graph(NamedTuple):
    """Token graph with a row of feature ids per template and of neighbours (or -1) per side.

    Linked mentions of the same word share a zero-based ``group`` id; other tokens have -1.
    ``open_to`` is the label each token may inherit from other mentions of its word, or 0.
    """

    features: np.ndarray
    neighbours: np.ndarray
    group: np.ndarray
    open_to: np.ndarray


class SkipEdges:
    """Edges from each ``mention`` to its ``anchor``, with messages ``up`` to it and ``down``."""

    def __init__(
        self, graph: Graph, beliefs: np.ndarray, potential: np.ndarray
    ) -> None:
        linked = np.flatnonzero(graph.group >= 0)
        linked = linked[
            np.lexsort((-beliefs[linked, graph.open_to[linked]], graph.group[linked]))
        ]
        is_anchor = np.diff(graph.group[linked], prepend=-1) > 0
        self.anchors = linked[is_anchor]
        self.mention = linked[~is_anchor]
        self.tokens = np.concatenate([self.anchors, self.mention])
        self.group = graph.group[self.mention]
        self.anchor = self.anchors[self.group]
        sizes = np.bincount(self.group)
        self.firsts = np.cumsum(sizes) - sizes
        self.weight = np.minimum(VOICES / sizes, 1).astype(beliefs.dtype)[
            self.group, None
        ]
        self.potential = potential

        # Cycles can have multiple fixed points, so start as if each anchor's label were known.
        label = graph.open_to[self.anchor]
        initial_label = np.where(beliefs[self.anchor, label] >= CLEAR, label, OUTSIDE)
        self.down = _normalise_rows(potential[initial_label])
        self.up = np.ones_like(self.down)

    def received(self) -> np.ndarray:
        """Return the incoming skip message for each of ``tokens``."""
        return np.vstack([self._pooled(), self.down])

    def cross(self, local_beliefs: np.ndarray) -> None:
        """Update messages to and from the anchors, given the non-skip beliefs of ``tokens``."""
        anchor_beliefs, mention_beliefs = np.split(
            _normalise_rows(local_beliefs), [len(self.anchors)]
        )
        self.up = _normalise_rows(mention_beliefs @ self.potential) ** self.weight
        cavity_beliefs = (anchor_beliefs * self._pooled()).take(
            self.group, axis=0
        ) / self.up
        self.down = _normalise_rows(cavity_beliefs @ self.potential)

    def _pooled(self) -> np.ndarray:
        return _normalise_rows(np.multiply.reduceat(self.up, self.firsts))


@dataclass(frozen=True, eq=False)
class Field:
    """CRF log-potentials for feature-label pairs, chain edges and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: Graph, observed: np.ndarray) -> np.ndarray:
        """Return each token's label probabilities, conditioned on non-zero ``observed`` labels."""
        evidence = self._evidence(graph, observed)
        messages, _ = self._propagate(evidence, graph)
        return _normalise_rows(evidence * messages.prod(axis=0))

    def gradient(self, graph: Graph, labels: np.ndarray) -> tuple["Field", float]:
        """Return expected minus observed counts (unary terms per token) and the total log loss."""
        # Skip the score floor for non-entity words so that they act as negative examples.
        training_graph = graph._replace(
            open_to=np.where(graph.open_to == labels, labels, OUTSIDE)
        )
        evidence = self._evidence(training_graph, np.zeros_like(labels)).astype(
            np.float64
        )
        messages, skip_edges = self._propagate(evidence, graph)
        beliefs = _normalise_rows(evidence * messages.prod(axis=0))
        one_hot = np.eye(len(self.chain))[labels]

        def edge_gradient(
            potential: np.ndarray, *endpoints: tuple[np.ndarray, np.ndarray]
        ) -> np.ndarray:
            """Compute the pairwise gradient from two (tokens, incoming edge messages) endpoints."""
            (left_tokens, _), (right_tokens, _) = endpoints
            left, right = (beliefs[tokens] / incoming for tokens, incoming in endpoints)
            left /= ((left @ potential) * right).sum(axis=1, keepdims=True)
            return (
                potential * (left.T @ right)
                - one_hot[left_tokens].T @ one_hot[right_tokens]
            )

        sources = np.flatnonzero(graph.neighbours[NEXT] >= 0)
        targets = graph.neighbours[NEXT, sources]
        endpoints = (sources, messages[NEXT, sources]), (
            targets,
            messages[PREVIOUS, targets],
        )
        skip_grad = edge_gradient(
            skip_edges.potential,
            (skip_edges.mention, skip_edges.down),
            (skip_edges.anchor, skip_edges.up),
        )
        # Matching labels always score zero, so repetition alone cannot produce an entity.
        np.fill_diagonal(skip_grad, 0)
        loss = -np.log((beliefs * one_hot).sum(axis=1)).sum()
        return (
            Field(
                beliefs - one_hot,
                edge_gradient(np.exp(self.chain), *endpoints),
                skip_grad + skip_grad.T,
            ),
            loss,
        )

    def _evidence(self, graph: Graph, observed: np.ndarray) -> np.ndarray:
        """Compute the unary potential for each token and label."""
        scores = sum(self.unary.take(features, axis=0) for features in graph.features)
        scores = (scores - scores[:, :1]).clip(-_MAX_SCORE, _MAX_SCORE)
        observed_tokens = np.flatnonzero(observed)
        scores[observed_tokens] = -np.inf
        scores[observed_tokens, observed[observed_tokens]] = 0

        candidate_labels = np.where(observed == OUTSIDE, graph.open_to, OUTSIDE)
        candidates = np.flatnonzero(candidate_labels)
        label = candidate_labels[candidates]
        floor = -DOUBT
        # Adjust the floor to offset the transition cost from each neighbour's most likely label.
        for side, transitions in ((PREVIOUS, self.chain), (NEXT, self.chain.T)):
            neighbour = graph.neighbours[side, candidates]
            neighbour_label = scores[neighbour].argmax(axis=1)
            neighbour_label[neighbour_label == label] = OUTSIDE
            boundary_score = (
                transitions[neighbour_label, label]
                - transitions[neighbour_label, OUTSIDE]
            )
            shared_score = (
                transitions[label, label] - transitions[OUTSIDE, OUTSIDE]
            ) / 2
            # A single token between two candidates, as in 1999-2004, may also take their label.
            second_neighbour = graph.neighbours[side, neighbour]
            bridge_score = np.maximum(
                boundary_score, 2 * shared_score + scores[neighbour, label] / 2
            )
            is_bridge = (
                (second_neighbour >= 0)
                & (candidate_labels[second_neighbour] == label)
                & (observed[neighbour] == OUTSIDE)
            )
            boundary_score = np.where(is_bridge, bridge_score, boundary_score)
            floor = floor - (neighbour >= 0) * np.where(
                candidate_labels[neighbour] == label, shared_score, boundary_score
            )
        scores[candidates, label] = np.maximum(scores[candidates, label], floor)
        return np.exp(scores)

    def _propagate(
        self, evidence: np.ndarray, graph: Graph
    ) -> tuple[np.ndarray, SkipEdges]:
        """Run loopy belief propagation and return the incoming messages and the skip edges.

        Chain messages are initialised as if every neighbour had the ``OUTSIDE`` label.
        """
        transitions = np.exp([self.chain.T, self.chain]).astype(evidence.dtype)
        messages = np.ones((SKIP_SLOT + 1, *evidence.shape), evidence.dtype)
        for side in SIDES:
            messages[side] = _normalise_rows(transitions[side ^ 1, :1])
            messages[side, graph.neighbours[side] < 0] = 1
        _propagate_chain_messages(
            evidence, messages, graph.neighbours, transitions, np.arange(len(evidence))
        )

        local_beliefs = _normalise_rows(evidence * messages[PREVIOUS] * messages[NEXT])
        skip_edges = SkipEdges(
            graph, local_beliefs, np.exp(self.skip).astype(evidence.dtype)
        )
        for _ in range(MAX_SKIP_ITERATIONS):
            updated = _update_messages(
                messages[SKIP_SLOT], skip_edges.tokens, skip_edges.received()
            )
            if len(updated) == 0:
                break
            _propagate_chain_messages(
                evidence, messages, graph.neighbours, transitions, updated
            )
            chain_product = (
                messages[:SKIP_SLOT].take(skip_edges.tokens, axis=1).prod(axis=0)
            )
            skip_edges.cross(evidence.take(skip_edges.tokens, axis=0) * chain_product)
        return messages, skip_edges


def build_connections(
    text_no: np.ndarray, mentions: np.ndarray, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's neighbours and group id, grouping ``mentions`` by text and stem."""
    neighbours = np.full((len(SIDES), len(text_no)), -1)
    non_final = np.flatnonzero(np.diff(text_no) == 0)
    neighbours[NEXT, non_final], neighbours[PREVIOUS, non_final + 1] = (
        non_final + 1,
        non_final,
    )

    stem_order = np.argsort(stems, kind="stable")
    mentions = mentions[stem_order]
    repeated = np.flatnonzero(
        (np.diff(stems[stem_order]) == 0) & (np.diff(text_no[mentions]) == 0)
    )
    group = np.full(len(text_no), -1)
    group_ids = np.cumsum(np.diff(repeated, prepend=-2) > 1) - 1
    group[mentions[repeated]] = group[mentions[repeated + 1]] = group_ids
    return neighbours, group


def train_crf(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    tolerance: float,
    learning_rate: float = 1.0,
) -> Field:
    """Fit a CRF to labelled graphs by maximum likelihood with AdaGrad. Feature -1 is not trained.

    Training stops when two epochs improve the per-token log loss by no more than ``tolerance``.
    """
    shapes = (n_features + 1, n_labels), (n_labels, n_labels), (n_labels, n_labels)
    model = Field(*(np.zeros(shape) for shape in shapes))
    squared_grads = Field(*(np.ones(shape) for shape in shapes))

    def adagrad_step(
        weights: np.ndarray, acc: np.ndarray, rows: np.ndarray, grad: np.ndarray
    ) -> None:
        acc[rows] += grad * grad
        weights[rows] -= learning_rate * grad / np.sqrt(acc[rows])

    n_tokens = max(sum(len(labels) for _, labels in batches), 1)
    losses = []
    while len(losses) < 3 or min(losses[:-2]) - min(losses) > tolerance:
        losses.append(0.0)
        for graph, labels in batches:
            gradient, batch_loss = model.gradient(graph, labels)
            losses[-1] += batch_loss / n_tokens
            feature_ids, inverse = np.unique(
                graph.features.ravel(), return_inverse=True
            )
            token_grads = np.tile(gradient.unary.T, len(graph.features))
            feature_grads = np.transpose(
                [np.bincount(inverse, errors) for errors in token_grads]
            )
            adagrad_step(
                model.unary,
                squared_grads.unary,
                feature_ids[feature_ids >= 0],
                feature_grads[feature_ids >= 0],
            )
            adagrad_step(
                model.chain, squared_grads.chain, np.arange(n_labels), gradient.chain
            )
            adagrad_step(
                model.skip, squared_grads.skip, np.arange(n_labels), gradient.skip
            )
    return model


def _propagate_chain_messages(
    evidence: np.ndarray,
    messages: np.ndarray,
    neighbours: np.ndarray,
    transitions: np.ndarray,
    senders: np.ndarray,
) -> None:
    """Update chain messages until convergence. Only tokens whose inputs changed send again."""
    while len(senders):
        incoming = messages.take(senders, axis=1)
        node_potentials = evidence.take(senders, axis=0) * incoming[SKIP_SLOT]
        updated = []
        for side in SIDES:
            targets = neighbours[side].take(senders)
            linked = np.flatnonzero(targets >= 0)
            outgoing = _normalise_rows(
                (node_potentials * incoming[side ^ 1]).take(linked, axis=0)
                @ transitions[side]
            )
            updated.append(
                _update_messages(messages[side ^ 1], targets.take(linked), outgoing)
            )
        senders = np.unique(np.concatenate(updated))


def _update_messages(
    messages: np.ndarray, tokens: np.ndarray, new_messages: np.ndarray
) -> np.ndarray:
    """Store messages that changed by more than ``TOLERANCE`` and return their target tokens."""
    delta = np.abs(new_messages / messages.take(tokens, axis=0) - 1) @ np.ones(
        messages.shape[1], messages.dtype
    )
    changed = np.flatnonzero(delta > TOLERANCE)
    messages[tokens[changed]] = new_messages[changed]
    return tokens[changed]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1],) * 2, rows.dtype))
