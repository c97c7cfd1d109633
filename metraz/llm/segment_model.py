"""A semi-Markov conditional random field: it scores whole spans of tokens and picks the best division of a run."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field

import numpy as np

#: Spans that may be an entity: first token, token after the last, and what their features depend on.
Candidates = list[tuple[int, int, Hashable]]


@dataclass
class SegmentModel:
    """Weights of span features and of neighbouring labels; label 0 is a single token outside of any entity."""

    features: Callable[[Hashable], Iterable[str]]
    labels: int
    names: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray | None = None
    follows: np.ndarray | None = None
    _scores: dict[Hashable, np.ndarray] = field(default_factory=dict)

    def scores(self, key: Hashable) -> np.ndarray:
        """Scores of the entity labels for a span; unknown features add nothing."""
        found = self._scores.get(key)
        if found is None:
            if len(self._scores) > 200_000:
                self._scores.clear()
            rows = [self.names[f] for f in self.features(key) if f in self.names]
            found = self._scores[key] = self.weights[rows].sum(0)
        return found

    def decode(self, tokens: int, candidates: Candidates) -> list[tuple[int, int, int]]:
        """The entities ``(first, after, label)`` of the best division of ``tokens`` into entities and single tokens."""
        if not candidates:
            return []
        best = np.full((tokens + 1, self.labels), -np.inf)
        best[0, 0] = 0.0
        came: dict[tuple[int, int], tuple[int, int]] = {}
        by_start: dict[int, list] = {}
        for first, after, key in candidates:
            by_start.setdefault(first, []).append((after, key))
        for at in range(tokens):
            enter = best[at][:, None] + self.follows
            origin = enter.argmax(0)
            enter = enter.max(0)
            if enter[0] > best[at + 1, 0]:
                best[at + 1, 0] = enter[0]
                came[at + 1, 0] = at, int(origin[0])
            for after, key in by_start.get(at, ()):
                total = enter[1:] + self.scores(key)
                for label in np.flatnonzero(total > best[after, 1:]) + 1:
                    best[after, label] = total[label - 1]
                    came[after, int(label)] = at, int(origin[label])
        out, at, label = [], tokens, int(best[tokens].argmax())
        while at:
            first, before = came[at, label]
            if label:
                out.append((first, at, label))
            at, label = first, before
        return out[::-1]

    def fit(self, runs: list[tuple[int, Candidates, set[tuple[int, int, int]]]], epochs: int = 6, rate: float = 0.3,
            penalty: float = 1e-4, seed: int = 0) -> SegmentModel:
        """Maximise the likelihood of the entities ``(first, after, label)`` given with each run, in seeded random order."""
        rng = np.random.default_rng(seed)
        rows = {key: np.array([self.names.setdefault(f, len(self.names)) for f in self.features(key)])
                for _, candidates, _ in runs for _, _, key in candidates}
        self.weights = np.zeros((len(self.names), self.labels - 1))
        self.follows = np.zeros((self.labels, self.labels))
        speed, speed_follows = np.full_like(self.weights, 1e-2), np.full_like(self.follows, 1e-2)
        for _ in range(epochs):
            for i in rng.permutation(len(runs)):
                tokens, candidates, entities = runs[i]
                if not candidates:
                    continue
                error, error_follows = self._errors(tokens, candidates, entities, [rows[key] for _, _, key in candidates])
                for (_, _, key), step in zip(candidates, error):
                    if np.abs(step).max() > 1e-4:
                        at = rows[key]
                        step = step - penalty * self.weights[at]
                        speed[at] += step ** 2
                        self.weights[at] += rate * step / np.sqrt(speed[at])
                speed_follows += error_follows ** 2
                self.follows += rate * error_follows / np.sqrt(speed_follows)
        self._scores.clear()
        return self

    def _errors(self, tokens: int, candidates: Candidates, entities: set[tuple[int, int, int]],
                rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts of each span and label, and of each pair of neighbouring labels."""
        scores = np.array([self.weights[r].sum(0) for r in rows])
        starts: dict[int, list[int]] = {}
        for n, (first, _, _) in enumerate(candidates):
            starts.setdefault(first, []).append(n)
        ahead = np.full((tokens + 1, self.labels), -np.inf)
        ahead[0, 0] = 0.0
        enter = np.zeros((tokens, self.labels))
        for at in range(tokens):
            enter[at] = np.logaddexp.reduce(ahead[at][:, None] + self.follows, axis=0)
            ahead[at + 1, 0] = np.logaddexp(ahead[at + 1, 0], enter[at, 0])
            for n in starts.get(at, ()):
                after = candidates[n][1]
                ahead[after, 1:] = np.logaddexp(ahead[after, 1:], enter[at, 1:] + scores[n])
        behind = np.full((tokens + 1, self.labels), -np.inf)
        behind[tokens] = 0.0
        rest = np.full((tokens, self.labels), -np.inf)
        for at in range(tokens - 1, -1, -1):
            rest[at, 0] = behind[at + 1, 0]
            for n in starts.get(at, ()):
                rest[at, 1:] = np.logaddexp(rest[at, 1:], scores[n] + behind[candidates[n][1], 1:])
            behind[at] = np.logaddexp.reduce(self.follows + rest[at][None, :], axis=1)
        total = np.logaddexp.reduce(ahead[tokens])
        error = np.array([-np.exp(enter[first, 1:] + scores[n] + behind[after, 1:] - total)
                          for n, (first, after, _) in enumerate(candidates)])
        for n, (first, after, _) in enumerate(candidates):
            for label in range(1, self.labels):
                if (first, after, label) in entities:
                    error[n, label - 1] += 1
        pairs = -np.exp(ahead[:tokens, :, None] + self.follows + rest[:, None, :] - total).sum(0)
        ends = {first: (after, label) for first, after, label in entities}
        at = before = 0
        while at < tokens:
            after, label = ends.get(at, (at + 1, 0))
            pairs[before, label] += 1
            at, before = after, label
        return error, pairs
