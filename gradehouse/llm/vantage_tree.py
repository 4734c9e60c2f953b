"""Vantage-point trees (Yianilos, 1993) for nearest-neighbour search within a single task.

Euclidean distance between unit vectors is a metric that decreases as cosine similarity increases.
Each node splits its vectors by distance from a vantage point. By the triangle inequality, a query's
distance to the split boundary is a lower bound on its distance to any vector on the other side.

The tree is stored as an array, without pointers. Each node is a contiguous range of slots: the
vantage point, then the half outside its radius, then the half inside.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF_ROWS = 64

# Tolerances that prevent floating-point rounding errors from pruning valid candidates.
_COSINE_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-6


class Vectors:
    """Vectors of equal dimension. Power-of-two scaling prevents overflow and preserves cosines."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        flat = column.combine_chunks().flatten()
        values = flat.to_numpy().astype(np.float64).reshape(len(column), -1)
        self.scaled = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norm = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        self.unit = self.scaled / self.norm[:, None]


class VantagePointTree(NamedTuple):
    """The slot count and each internal node's unit vantage point and radius, keyed by start slot."""

    n_slots: int
    splits: dict[int, tuple[np.ndarray, float]]

    def descend(
        self,
        queries: np.ndarray,
        min_cosine: np.ndarray | None = None,
        approx_factor: float = 1.0,
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each visited node's slot range, active query indices and mask of off-path queries.

        Queries are unit vectors. Without ``min_cosine``, each follows only its primary path.
        Otherwise it also visits branches that may hold a vector ``approx_factor`` times closer than
        that threshold implies. The caller may raise ``min_cosine`` in place during the traversal.
        """
        stack = [
            (0, self.n_slots, np.arange(len(queries)), np.full(len(queries), -np.inf))
        ]
        while stack:
            start, end, active, lower_bound = stack.pop()
            search_radius = (
                -np.inf
                if min_cosine is None
                else _cosine_to_distance(min_cosine[active])
            )
            should_visit = (
                lower_bound - _DISTANCE_TOLERANCE
            ) * approx_factor <= search_radius
            active = active[should_visit]
            lower_bound = lower_bound[should_visit]
            if len(active):
                yield start, end, active, lower_bound >= 0
            if len(active) and start in self.splits:
                vantage_point, radius = self.splits[start]
                margin = _cosine_to_distance(queries[active] @ vantage_point) - radius
                for child, is_far_side in zip(
                    _child_ranges(start, end), (margin <= 0, margin > 0), strict=True
                ):
                    child_bound = np.where(is_far_side, np.abs(margin), -np.inf)
                    stack.append((*child, active, np.maximum(lower_bound, child_bound)))


def build_tree(
    unit_vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> tuple[np.ndarray, VantagePointTree]:
    """Build a balanced tree over unit vectors, returning each slot's row index and the tree."""
    order, splits = np.arange(len(unit_vectors)), {}
    stack = [(0, len(unit_vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 2):
            node_vectors = unit_vectors[order[start:end]]
            distances = _cosine_to_distance(node_vectors[1:] @ node_vectors[0])
            # Sort so each child starts with its farthest vector, which makes a good vantage point.
            farthest_first = np.argsort(-distances, kind="stable")
            order[start + 1 : end] = order[start + 1 : end][farthest_first]
            outer, inner = _child_ranges(start, end)
            splits[start] = (
                node_vectors[0].copy(),
                distances[farthest_first[inner[0] - outer[0]]],
            )
            stack += [outer, inner]
    return order, VantagePointTree(len(unit_vectors), splits)


def search(
    tree: VantagePointTree,
    points: Vectors,
    ids: np.ndarray,
    queries: Vectors,
    min_cosine: np.ndarray,
    k: int,
    approx_factor: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, slot and exact cosine similarity of each query's top ``k`` matches.

    The first pass follows each query's primary path to establish a pruning radius. The second pass
    visits the remaining branches that cannot be pruned. Ties are broken by smallest id.
    """
    top_scores = np.full((len(min_cosine), k), -np.inf)
    top_slots = np.zeros(top_scores.shape, np.intp)
    thresholds = min_cosine.copy()

    def update_top_k(query_idx: np.ndarray, slots: np.ndarray) -> None:
        dot_products = (queries.scaled[query_idx] * points.scaled[slots]).sum(axis=1)
        scores = dot_products / (queries.norm[query_idx] * points.norm[slots])
        affected = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected, k)])
        slots = np.concatenate([slots, top_slots[affected].ravel()])
        scores = np.concatenate([scores, top_scores[affected].ravel()])
        ranking = np.lexsort((ids[slots], -scores, query_idx))
        top_k = ranking[
            np.searchsorted(query_idx[ranking], affected)[:, None] + np.arange(k)
        ]
        top_slots[affected], top_scores[affected] = slots[top_k], scores[top_k]
        thresholds[affected] = np.maximum(
            thresholds[affected], top_scores[affected, -1]
        )

    for cutoff in (None, thresholds):
        for start, end, active, is_off_path in tree.descend(
            queries.unit, cutoff, approx_factor
        ):
            unscored = active if cutoff is None else active[is_off_path]
            # Prefilter pairs with a matrix product, then compute exact scores only for candidates.
            approx_scores = (
                queries.unit[unscored]
                @ points.unit[start : start + 1 if start in tree.splits else end].T
            )
            row, column = np.nonzero(
                approx_scores >= thresholds[unscored, None] - _COSINE_TOLERANCE
            )
            if len(row):
                update_top_k(unscored[row], start + column)

    query_idx, rank = np.nonzero(top_scores > -np.inf)
    return query_idx, top_slots[query_idx, rank], top_scores[query_idx, rank]


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)
