"""An M-tree for exact maximum inner product search over one shard's integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that raises its
norm to the maximum norm M. For a query q padded with 0, distance^2 = |q|^2 + M^2 - 2 dot(q, x), so
the nearest neighbours have the largest inner products. See Ciaccia, Patella and Zezula, "M-tree: An
Efficient Access Method for Similarity Search in Metric Spaces" (1997).

Each query runs a best-first search, ordered by each page's lower bound on distance. Queries are
batched, and those that visit the same page in an iteration share one matrix multiplication.
"""

import math
from dataclasses import dataclass

import numpy as np

from leadoff.llm.arrays import group_indices_by_value, concat_ranges, run_bounds

# Widen bounds by this fraction of the vector norm so that rounding errors never prune a tie.
_DISTANCE_TOLERANCE = 1e-6
_IMBALANCE_THRESHOLD = 0.9
_QUERY_BATCH_SIZE = 2048
# Sentinel magnitude for a component or inner product that overflows int64.
OVERFLOW = np.iinfo(np.int64).max - 1
_NO_SCORE = -OVERFLOW - 1
# A query's pending visit to a page. `bound` is a lower bound on the distance to the page's vectors.
_VISIT_DTYPE = np.dtype(
    [("query", "i4"), ("page", "i4"), ("bound", "f8"), ("to_router", "f8")]
)


@dataclass(frozen=True, slots=True)
class Page:
    """A tree node. Entry `i` is vector `rows[i]`, at `parent_distances[i]` from the node's router.

    In an internal node, entry `i` is the router (routing object) of page `children[i]`, with
    covering radius `radii[i]`.
    """

    rows: np.ndarray
    points: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None = None


class _QueryBatch:
    """A batch of queries with their current top-k matches and search radii (`reach`)."""

    def __init__(
        self, vectors: np.ndarray, excluded_ids: np.ndarray, k: int, max_sq_norm: float
    ):
        self.vectors = vectors
        self.excluded_ids = excluded_ids
        self.points = np.column_stack([vectors, np.zeros(len(vectors))])
        self.squares = np.square(self.points).sum(axis=1) + max_sq_norm
        self._multiply = (
            np.matmul if self.squares.max() < 2.0**63 else _saturating_matmul
        )
        self.ids = np.zeros((len(vectors), k), np.int64)
        self.scores = np.full((len(vectors), k), _NO_SCORE)
        self.reach = np.full(len(vectors), math.inf)

    def distances(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.abs(
                self.squares[query_idx, None] - 2 * self.points[query_idx] @ points.T
            )
        )

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Merge `vectors` into the given queries' top-k matches, ranked by exact inner product."""
        scores = self._multiply(self.vectors[query_idx], vectors.T)
        scores[self.excluded_ids[query_idx, None] == ids] = _NO_SCORE
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort([ids, -scores])[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        full_idx = query_idx[self.scores[query_idx, -1] != _NO_SCORE]
        kth_distances = np.sqrt(
            np.abs(self.squares[full_idx] - 2.0 * self.scores[full_idx, -1])
        )
        self.reach[full_idx] = kth_distances + _DISTANCE_TOLERANCE * np.sqrt(
            self.squares[full_idx]
        )


class MTree:
    """An M-tree bulk-loaded top-down. `comparisons` counts distance computations in searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 256):
        self.ids = ids
        self.vectors = vectors
        self.page_size = page_size
        self.comparisons = 0
        sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._square = sq_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._square - sq_norms)])
        self._random = np.random.default_rng(0)
        self._pages: list[Page] = []
        self._root = self._load(np.arange(len(ids)), np.zeros(len(ids)))

    def search(
        self, vectors: np.ndarray, k: int, excluded_ids: np.ndarray
    ) -> np.ndarray:
        """Return the top `k` matches for each query, best first, breaking ties by smaller id.

        The result has one column per match and three rows: query index, match id and inner product.
        """
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            queries = _QueryBatch(vectors[chunk], excluded_ids[chunk], k, self._square)
            self._descend(queries)
            valid = (queries.scores != _NO_SCORE).nonzero()
            results.append(
                np.stack([start + valid[0], queries.ids[valid], queries.scores[valid]])
            )
        return np.hstack(results)

    def _descend(self, queries: _QueryBatch) -> None:
        """Visit pages best-first, twice as many per iteration, until all are visited or pruned."""
        pending = _build_visits(np.arange(len(queries.vectors)), self._root, 0.0, 0.0)
        limit = 1
        while len(pending):
            # A complex key sorts by (query, bound). A stable sort is fast on partly sorted input.
            order = np.argsort(pending["query"] + 1j * pending["bound"], kind="stable")
            pending = pending.take(order)
            queue_sizes = np.diff(run_bounds(pending["query"]))
            is_selected = concat_ranges(np.zeros_like(queue_sizes), queue_sizes) < limit
            selected = pending.compress(is_selected)
            deferred = [pending.compress(~is_selected)]
            for page_id, indices in group_indices_by_value(selected["page"]):
                deferred += self._open(
                    self._pages[page_id], selected.take(indices), queries
                )
            pending = np.concatenate(deferred)
            limit = 2 * limit
            pending = pending.compress(
                pending["bound"] <= queries.reach[pending["query"]]
            )

    def _open(
        self, page: Page, visits: np.ndarray, queries: _QueryBatch
    ) -> list[np.ndarray]:
        """Update the top-k matches from a leaf, or return visits to an internal page's children."""
        radius = queries.reach[visits["query"], None]
        router_distances = visits["to_router"][:, None]
        # Prune entries by the triangle inequality, using only precomputed distances.
        viable = np.abs(page.parent_distances - router_distances) - page.radii <= radius
        query_idx = visits["query"][viable.any(axis=1)]
        entries = viable.any(axis=0).nonzero()[0]
        self.comparisons += len(query_idx) * len(entries)
        distances = queries.distances(query_idx, page.points[entries])
        bounds = distances - page.radii[entries]
        in_range = bounds <= queries.reach[query_idx, None]
        if page.children is not None:
            query_pos, entry_pos = in_range.nonzero()
            children = page.children[entries[entry_pos]]
            return [
                _build_visits(
                    query_idx[query_pos],
                    children,
                    bounds[in_range],
                    distances[in_range],
                )
            ]
        if in_range.any():
            rows = page.rows[entries[in_range.any(axis=0)]]
            queries.offer(
                query_idx[in_range.any(axis=1)], self.ids[rows], self.vectors[rows]
            )
        return []

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> int:
        """Recursively bulk-load a subtree and return the index of its root page."""
        if len(rows) <= self.page_size:
            page = Page(rows, self._points[rows], parent_distances, np.zeros(len(rows)))
        else:
            routers, groups = self._split(rows)
            entries = rows[routers]
            children = np.empty(len(entries), np.int32)
            radii = np.empty(len(entries))
            for i, (router, group) in enumerate(zip(entries, groups)):
                distances = np.linalg.norm(
                    self._points[group] - self._points[router], axis=1
                )
                children[i], radii[i] = self._load(group, distances), distances.max()
            page = Page(
                entries,
                self._points[entries],
                parent_distances[routers],
                radii,
                children,
            )
        self._pages.append(page)
        return len(self._pages) - 1

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sample routers, as indices into `rows`, and group the rows by nearest router."""
        num_routers = min(self.page_size, math.ceil(2 * len(rows) / self.page_size))
        routers = self._random.choice(len(rows), num_routers, replace=False)
        labels = (self._points[rows] @ self._points[rows[routers]].T).argmax(axis=1)
        if np.bincount(labels).max() > _IMBALANCE_THRESHOLD * len(rows):
            # Use round-robin: duplicate vectors share a nearest router and would never be split.
            labels = np.arange(len(rows)) % num_routers
        used_labels = np.unique(labels)
        return routers[used_labels], [rows[labels == label] for label in used_labels]


def _saturating_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply matrices exactly, saturating at +/-OVERFLOW where a result does not fit in int64."""

    def to_bigint(matrix: np.ndarray) -> np.ndarray:
        exact = matrix.astype(object)
        return np.where(abs(exact) < OVERFLOW, exact, exact * 2**128)

    products = left @ right
    rows, columns = np.nonzero(
        np.abs(left, dtype=float) @ np.abs(right, dtype=float) >= 2.0**62
    )
    exact = (to_bigint(left[rows]) * to_bigint(right.T[columns])).sum(axis=1)
    products[rows, columns] = np.clip(exact, -OVERFLOW, OVERFLOW)
    return products


def _build_visits(
    query_idx: np.ndarray, *other_fields: np.ndarray | float
) -> np.ndarray:
    visits = np.empty(len(query_idx), _VISIT_DTYPE)
    for name, values in zip(_VISIT_DTYPE.names, [query_idx, *other_fields]):
        visits[name] = values
    return visits
