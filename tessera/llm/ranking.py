"""The best rows of a search, kept while blocks of scores go by."""

from __future__ import annotations

import numpy as np


class Ranking:
    """The ``best`` rows with ``least`` or more so far: highest scores first, equal ones by ascending id."""

    def __init__(self, best: int, least: float = 1):
        self.best, self.least, self.scores, self.ids = best, least, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = np.flatnonzero(scores >= self.least)
        if len(near) > self.best:  # all that tie with the last place stay
            near = near[scores[near] >= np.partition(scores[near], -self.best)[-self.best]]
        if len(near):
            scores, ids = np.append(self.scores, scores[near]), np.append(self.ids, ids[near])
            order = np.lexsort((ids, -scores))[:self.best]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.best:
                self.least = max(self.least, self.scores[-1])

    @property
    def full(self) -> bool:
        return len(self.ids) == self.best
