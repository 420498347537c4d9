"""Nearest-neighbour search in a codebook using Orchard's algorithm.

Each entry stores its neighbours sorted by distance. The search scans the neighbour list of the
current best entry and switches lists whenever it finds a closer one. By the triangle inequality,
an entry more than twice as far from the current best as the query point is cannot beat or tie it,
so the search stops there.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)


class NearestResult(NamedTuple):
    """Per point: the nearest entry's index, its squared distance, and a mask of visited entries."""

    index: np.ndarray
    distance: np.ndarray
    visited: np.ndarray


@dataclass(frozen=True)
class Codebook:
    """Integer vectors, each with a neighbour list sorted by squared distance (itself first)."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        distances = np.stack([_squared_distances(entries, entry) for entry in entries])
        neighbours = np.argsort(
            distances - np.eye(len(entries), dtype=int), axis=1, kind="stable"
        )
        return cls(
            entries, neighbours, np.take_along_axis(distances, neighbours, axis=1)
        )

    def nearest(self, points: np.ndarray) -> NearestResult:
        """Find each point's nearest entry in one vectorized search. Ties go to the lowest index."""
        active = np.arange(len(points))
        best = self._first_guess(points)
        best_dist = _squared_distances(points, self.entries[best])
        cursor = np.ones_like(best)
        visited = np.eye(len(self.entries), dtype=bool)[best]
        while len(active := active[cursor[active] < len(self.entries)]):
            active = active[
                self.gaps[best[active], cursor[active]] <= 4 * best_dist[active]
            ]
            candidates = self.neighbours[best[active], cursor[active]]
            cursor[active] += 1

            unvisited = ~visited[active, candidates]
            rows = active[unvisited]
            candidates = candidates[unvisited]
            visited[rows, candidates] = True
            dist = _squared_distances(points[rows], self.entries[candidates])

            is_better = (dist < best_dist[rows]) | (dist == best_dist[rows]) & (
                candidates < best[rows]
            )
            rows = rows[is_better]
            best[rows], best_dist[rows], cursor[rows] = (
                candidates[is_better],
                dist[is_better],
                1,
            )
        return NearestResult(best, best_dist, visited)

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry along the codebook's highest-variance axis."""
        axis = np.argmax(self.entries.astype(float).var(axis=0))
        order = np.argsort(self.entries[:, axis], kind="stable")
        sorted_coords = self.entries[order, axis]
        return order[
            np.searchsorted(sorted_coords[:-1] + sorted_coords[1:], 2 * points[:, axis])
        ]


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    differences = points - entries
    return (differences * differences).sum(axis=1)
