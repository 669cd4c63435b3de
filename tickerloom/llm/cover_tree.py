"""Cover trees over blocks of integer vectors, with dual-tree traversal for maximum inner product search.

The trees follow Beygelzimer, Kakade and Langford (2006), with buckets as leaves. The traversal and its bound follow
Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from tickerloom.llm.words import concat_ranges

NO_LOWER_BOUND = np.iinfo(np.int64).min
# Scores outside the int64 range are clamped to these values.
OVERFLOW_SENTINELS = (NO_LOWER_BOUND, np.iinfo(np.int64).max)

_LEAF_SIZE = 64
_RADIUS_SHRINK_FACTOR = 1.3
# Bounds are computed in floating point and widened by this relative tolerance, so rounding never prunes a top-k result.
_TOLERANCE = 1e-9


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product for each pair of balls from the two sets."""
    norms = lengths(centres)
    other_norms = lengths(other_centres)
    max_norm_products = np.outer(norms + radii, other_norms + other_radii)
    return (
        centres @ other_centres.T
        + (1 + _TOLERANCE) * max_norm_products
        - np.outer(norms, other_norms)
    )


def _split_into_balls(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition points into balls of ``radius`` whose centres (their first points) are more than ``radius`` apart.

    In high dimensions most balls contain a single point, so small balls are merged into leaves to keep the tree small.
    """
    balls = []
    small_balls = []
    remaining = np.arange(len(points))
    shifted = points - points[0]
    sq_norms = np.square(lengths(shifted))
    while len(remaining):
        in_ball = (
            sq_norms[remaining]
            + sq_norms[remaining[0]]
            - 2 * (shifted @ shifted[remaining[0]])[remaining]
            <= radius**2
        )
        in_ball[0] = True
        (balls if 8 * in_ball.sum() >= _LEAF_SIZE else small_balls).append(
            remaining[in_ball]
        )
        remaining = remaining[~in_ball]
    merged = np.concatenate([remaining, *small_balls])
    return balls + [
        merged[start : start + _LEAF_SIZE]
        for start in range(0, len(merged), _LEAF_SIZE)
    ]


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with node 0 as the root.

    Node ``n`` contains ``sizes[n]`` points starting at index ``firsts[n]``, all within ``radii[n]`` of the first.
    Its ``n_children[n]`` children are numbered consecutively from ``first_children[n]``.
    """

    ids: np.ndarray
    points: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build a tree from a non-empty set of points."""
        coords = points.astype(float)
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        nodes = []
        for start, size in spans:
            members = order[start : start + size].copy()
            radius = lengths(coords[members] - coords[members[0]]).max()
            children = (
                _split_into_balls(coords[members], radius / _RADIUS_SHRINK_FACTOR)
                if size > _LEAF_SIZE and radius
                else []
            )
            nodes.append((start, size, radius, len(spans), len(children)))
            for child in children:
                order[start : start + len(child)] = members[child]
                spans.append((start, len(child)))
                start += len(child)
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, payload: bytes) -> "CoverTree":
        """Deserialise a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(payload)))

    def to_bytes(self) -> bytes:
        """Serialise the tree, downcasting the points to the smallest dtype that fits."""
        downcast = self.points.astype(
            np.min_scalar_type(np.minimum(self.points, ~self.points).min(initial=-1))
        )
        np.savez(buffer := io.BytesIO(), **self._replace(points=downcast)._asdict())
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray | list[int] | int) -> np.ndarray:
        """Return the centre (first point) of each node."""
        return self.points[self.firsts[nodes]].astype(float)

    def rows(self, node: int) -> slice:
        """Return the slice that selects a node's points."""
        return slice(self.firsts[node], self.firsts[node] + self.sizes[node])


class TopKSearch:
    """Dual-tree search for each query's top ``k`` data points by inner product, excluding the query's own id.

    ``lower_bounds`` gives a known lower bound on each query's k-th best score, in query tree order.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, lower_bounds: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = lower_bounds.copy()
        max_norms = [
            lengths(tree.points.astype(float)).max() for tree in (queries, data)
        ]
        # Floating point is much faster, and exact while every partial sum stays below 2^53.
        max_score = max_norms[0] * max_norms[1]
        self._kind = (
            np.float64
            if max_score < 2**52
            else np.int64 if max_score < 2**62 else object
        )
        self._hits = [np.empty((3, 0), np.int64)]
        self.scored_pairs = 0

    def hits(self) -> np.ndarray:
        """Run the search and return an array with three rows: query ids, data ids and scores."""
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            candidates = self._descend(node, candidates)
            first_child, n_children = (
                self._queries.first_children[node],
                self._queries.n_children[node],
            )
            if not n_children:
                self._score_leaves(self._queries.rows(node), candidates)
            elif len(candidates):
                stack += [
                    (child, candidates)
                    for child in range(first_child, first_child + n_children)
                ]
        return np.hstack(self._hits)

    def _descend(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Expand data nodes down to the query node's scale, pruning those that cannot reach its minimum lower bound."""
        queries, data = self._queries, self._data
        ball = (queries.centres([node]), queries.radii[[node]])
        threshold = self._floors[queries.rows(node)].min()
        scale = queries.radii[node] if queries.n_children[node] else 0
        while True:
            candidates = candidates[
                score_upper_bounds(
                    *ball, data.centres(candidates), data.radii[candidates]
                )[0]
                >= threshold
            ]
            should_expand = (data.n_children[candidates] > 0) & (
                data.radii[candidates] >= scale
            )
            if not should_expand.any():
                return candidates
            children = concat_ranges(
                data.first_children[candidates[should_expand]],
                data.n_children[candidates[should_expand]],
            )
            candidates = np.append(candidates[~should_expand], children)

    def _score_leaves(self, rows: slice, leaves: np.ndarray) -> None:
        """Score a query leaf against growing batches of data leaves, best first, pruning as the lower bounds rise."""
        data = self._data
        ids = self._queries.ids[rows]
        points = self._queries.points[rows]
        lower_bounds = self._floors[rows]
        upper_bounds = score_upper_bounds(
            points.astype(float),
            np.zeros(len(ids)),
            data.centres(leaves),
            data.radii[leaves],
        )
        pending = np.argsort(-upper_bounds.max(axis=0))
        top_k = np.empty((3, 0), np.int64)
        batch_size = 2
        while len(pending):
            data_rows = concat_ranges(
                data.firsts[leaves[pending[:batch_size]]],
                data.sizes[leaves[pending[:batch_size]]],
            )
            scores = (
                points.astype(self._kind) @ data.points[data_rows].astype(self._kind).T
            )
            scores = (
                scores.clip(*OVERFLOW_SENTINELS) if self._kind is object else scores
            ).astype(np.int64)
            query_idx, data_idx = np.nonzero(
                (scores >= lower_bounds[:, None])
                & (ids[:, None] != data.ids[data_rows])
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        query_idx,
                        data.ids[data_rows[data_idx]],
                        scores[query_idx, data_idx],
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
            lower_bounds[top_k[0, ranks == self._k]] = top_k[2, ranks == self._k]
            pending = pending[batch_size:]
            top_k = top_k[:, ranks <= self._k]
            batch_size = 3 * batch_size
            pending = pending[
                (upper_bounds[:, pending] >= lower_bounds[:, None]).any(axis=0)
            ]
            self.scored_pairs += scores.size
        self._hits.append(np.array([ids[top_k[0]], top_k[1], top_k[2]]))
