"""Subword lattices for a task's distinct words, with Viterbi and n-best decoding.

The words are concatenated. Each node is a byte offset, and each edge is a piece between two nodes.
Scores are integers, so sums are exact and ties are unaffected by rounding.
"""

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Sentinel margin for a word that has only one segmentation.
NO_ALTERNATIVE_MARGIN = 2**62

# Word terminator. This byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF

# Lower bounds of the UTF-8 continuation and lead byte ranges, and character length by first byte.
_UTF8_LEAD_BYTE_BOUNDS = (0x80, 0xC0, 0xE0, 0xF0, 0xF8)
_UTF8_CHAR_LENGTHS = np.array([1, 0, 2, 3, 4, 0], np.uint8)[
    np.digitize(range(256), _UTF8_LEAD_BYTE_BOUNDS)
]


class Vocabulary(NamedTuple):
    """A byte trie of the pieces, with fallbacks for out-of-vocabulary characters.

    Transition ``steps[i]`` is encoded as ``state << 8 | byte``. It leads to state ``i + 1`` and
    completes the piece ``completed[i]`` (-1 if none). ``byte_ids`` is empty unless there is a piece
    for every byte.
    """

    steps: pd.Index
    completed: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int


class Lattice:
    """Each word's best ``pieces``, score ``totals`` and ``margins`` over the second-best path."""

    def __init__(self, words: pa.LargeBinaryArray, vocabulary: Vocabulary) -> None:
        word_offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, word_offsets[-1])
        data = np.insert(word_bytes, word_offsets[1:], _END_OF_WORD)
        self.firsts = word_offsets[:-1] + np.arange(len(words))
        self.lasts = word_offsets[1:] + np.arange(len(words))

        self.start, end, self.piece = _build_edges(data, vocabulary)
        self.score = vocabulary.scores.take(self.piece)
        self.arrivals = np.concatenate(
            [[0], np.bincount(end, minlength=len(data)).cumsum()]
        )
        self.forward = self._viterbi(end, len(data))

        loss = self.forward.take(end) - self.forward.take(self.start) - self.score
        optimal_edges = np.flatnonzero(loss == 0)
        self.best_edge = np.full(len(data), -1)
        np.maximum.at(self.best_edge, end.take(optimal_edges), optimal_edges)
        loss[self.best_edge[self.best_edge >= 0]] = NO_ALTERNATIVE_MARGIN
        node_margins = np.full(len(data), NO_ALTERNATIVE_MARGIN)
        np.minimum.at(node_margins, end, loss)

        path = self._best_nodes()
        offsets = np.append(np.searchsorted(path, self.firsts), len(path)).astype(
            np.int32
        )
        self.pieces = pa.ListArray.from_arrays(
            offsets, self.piece.take(self.best_edge.take(path))
        )
        self.totals = self.forward.take(self.lasts)
        self.margins = np.minimum.reduceat(node_margins.take(path), offsets[:-1])

    def best_paths(
        self, word_ids: Sequence[int], n: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the ``n`` best paths through a word sequence as (score, pieces per word).

        Runs A* backwards from the last node. The forward Viterbi score is an exact heuristic, so
        paths complete in descending score order and the agenda can be capped at the number of
        results still needed. The first path is the one stored in ``pieces``.
        """
        word_starts = self.firsts[word_ids].tolist()
        word_ends = self.lasts[word_ids].tolist()
        prefix_scores = list(
            itertools.accumulate(self.totals[word_ids].tolist(), initial=0)
        )
        agenda = [((-prefix_scores[-1], 0), 0, len(word_ids) - 1, word_ends[-1], None)]
        while agenda and n:
            (_, n_deviations), suffix_score, word_idx, node, tail = agenda.pop(0)
            if node == word_starts[word_idx] and word_idx == 0:
                n -= 1
                yield suffix_score, _backtrack(tail, len(word_ids))
                continue
            if node == word_starts[word_idx]:
                word_idx, node = word_idx - 1, word_ends[word_idx - 1]
            best_edge = self.best_edge.item(node)
            for edge in range(self.arrivals.item(node), self.arrivals.item(node + 1)):
                start = self.start.item(edge)
                new_score = suffix_score + self.score.item(edge)
                estimate = (
                    new_score + self.forward.item(start) + prefix_scores[word_idx]
                )
                priority = -estimate, n_deviations + (edge != best_edge)
                if len(agenda) < n or priority < agenda[-1][0]:
                    new_path = (
                        priority,
                        new_score,
                        word_idx,
                        start,
                        (word_idx, self.piece.item(edge), tail),
                    )
                    bisect.insort(agenda, new_path, key=lambda path: path[0])
                    del agenda[n:]

    def _viterbi(self, end: np.ndarray, n_nodes: int) -> np.ndarray:
        """Compute each node's best score from the start of its word, vectorized across words."""
        depth = np.arange(n_nodes) - np.repeat(
            self.firsts, self.lasts - self.firsts + 1
        )
        end_depth = depth.astype(np.min_scalar_type(depth.max(initial=0))).take(end)
        by_depth = np.argsort(end_depth, kind="stable")
        forward = np.where(depth == 0, 0, -NO_ALTERNATIVE_MARGIN)
        for low, high in itertools.pairwise(np.bincount(end_depth).cumsum()):
            edges = by_depth[low:high]
            path_scores = forward.take(self.start.take(edges)) + self.score.take(edges)
            np.maximum.at(forward, end.take(edges), path_scores)
        return forward

    def _best_nodes(self) -> np.ndarray:
        """Return the end node of every piece on each word's best path."""
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.lasts
        while len(nodes):
            on_path[nodes] = True
            nodes = self.start.take(self.best_edge.take(nodes))
            nodes = nodes[self.best_edge.take(nodes) >= 0]
        return np.flatnonzero(on_path)


def _build_edges(
    data: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and piece of every edge, sorted by end and then by length."""
    char_lengths = _UTF8_CHAR_LENGTHS.take(data)
    is_unknown = char_lengths > 0
    start = np.flatnonzero(is_unknown).astype(np.int32)
    state = np.zeros(len(start), np.int64)
    edges = []
    while len(start):
        length = len(edges) + 1
        transition = vocabulary.steps.get_indexer(
            state << 8 | data[length - 1 :].take(start)
        )
        active = np.flatnonzero(transition >= 0)
        start = start.take(active)
        state = transition.take(active) + 1
        piece = vocabulary.completed.take(state - 1)
        matched = np.flatnonzero(piece >= 0)
        offsets = start.take(matched)
        edges.append((offsets, offsets + length, piece.take(matched)))
        is_unknown[offsets[char_lengths.take(offsets) == length]] = False

    unknown = np.flatnonzero(is_unknown).astype(np.int32)
    sizes = char_lengths.take(unknown)
    if len(vocabulary.byte_ids):
        offsets = np.concatenate(
            [unknown[sizes > byte_idx] + byte_idx for byte_idx in range(4)]
        )
        edges.insert(
            0, (offsets, offsets + 1, vocabulary.byte_ids.take(data.take(offsets)))
        )
    else:
        edges.insert(
            0, (unknown, unknown + sizes, np.full_like(unknown, vocabulary.unknown_id))
        )
    start, end, piece = map(np.concatenate, zip(*edges, strict=True))
    by_end = np.argsort(end, kind="stable")
    return start.take(by_end), end.take(by_end), piece.take(by_end)


def _backtrack(tail: tuple | None, n_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_words)]
    while tail:
        word_idx, piece, tail = tail
        pieces[word_idx].append(piece)
    return pieces
