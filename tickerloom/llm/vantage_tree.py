"""A vantage-point tree (Yianilos, 1993) over integer centroids, with batched best-first nearest-neighbour search."""

from typing import NamedTuple

import numpy as np

_NO_NODE = -1
# Bounds are floating-point square roots. Widen them by this relative tolerance so rounding never prunes a tie.
_TOLERANCE = 1e-9


def to_overflow_safe_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to int64, or to Python integers if their squared distances could overflow int64."""
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    dtype = np.int64 if (2 * max_abs) ** 2 * matrices[0].shape[1] < 2**63 else object
    return [matrix.astype(dtype, copy=False) for matrix in matrices]


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return (differences * differences).sum(axis=1)


class VantageTree(NamedTuple):
    """An array-backed tree in which centroid ``n`` is the vantage point of node ``n`` and node 0 is the root.

    Distances from ``n`` to the subtree at ``children[n, side]`` range from ``nearest[n, side]`` to ``farthest[n, side]``.
    """

    centroids: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "VantageTree":
        """Build a tree from one or more centroids, splitting at the median distance from each vantage point."""
        (points,), shape = to_overflow_safe_dtype(centroids), (len(centroids), 2)
        tree = cls(
            centroids, np.full(shape, _NO_NODE), np.zeros(shape), np.zeros(shape)
        )
        stack = [(0, np.arange(1, len(centroids)))]
        while stack:
            node, descendants = stack.pop()
            distances = np.sqrt(
                _squared_distances(points[descendants], points[node]).astype(float)
            )
            for side, half in enumerate(
                np.array_split(np.argsort(distances, kind="stable"), 2)
            ):
                if len(half):
                    # Use the farthest point in each half as its vantage point, since it gives the best split.
                    tree.children[node, side] = descendants[half[-1]]
                    tree.nearest[node, side], tree.farthest[node, side] = distances[
                        half[[0, -1]]
                    ]
                    stack.append((descendants[half[-1]], descendants[half[:-1]]))
        return tree

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each vector's nearest centroid index and squared distance, plus the number of distances computed.

        Each vector has its own frontier and expands the node with the smallest lower bound. Ties go to the lowest
        centroid index, so the search stops only once that bound strictly exceeds the best distance found.
        """
        points, centroids = to_overflow_safe_dtype(vectors, self.centroids)
        active = np.arange(len(points))
        best_ids = np.zeros(len(points), np.int64)
        n_distances = 0
        nodes, best_sq_dist = best_ids.copy(), None
        frontier = np.zeros((len(points), 0), np.int64)
        bounds = np.zeros((len(points), 0))
        while len(active) or best_sq_dist is None:
            sq_dist = _squared_distances(points[active], centroids[nodes])
            best_sq_dist = sq_dist.copy() if best_sq_dist is None else best_sq_dist
            improved = (sq_dist < best_sq_dist[active]) | (
                sq_dist == best_sq_dist[active]
            ) & (nodes < best_ids[active])
            best_ids[active[improved]], best_sq_dist[active[improved]] = (
                nodes[improved],
                sq_dist[improved],
            )
            n_distances += len(active)

            distance = np.sqrt(sq_dist.astype(float))[:, None]
            children = self.children[nodes]
            child_bounds = np.maximum(
                self.nearest[nodes] - distance, distance - self.farthest[nodes]
            )
            child_bounds -= _TOLERANCE * (distance + self.farthest[nodes])
            frontier = np.hstack([frontier, children])
            bounds = np.hstack(
                [bounds, np.where(children == _NO_NODE, np.inf, child_bounds)]
            )

            still_active = bounds.min(axis=1) <= np.sqrt(
                best_sq_dist[active].astype(float)
            )
            active = active[still_active]
            frontier = frontier[still_active]
            bounds = bounds[still_active]
            next_indices = np.arange(len(active)), bounds.argmin(axis=1)
            nodes, bounds[next_indices] = frontier[next_indices], np.inf
        return best_ids, best_sq_dist, n_distances
