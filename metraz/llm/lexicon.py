"""A word lexicon as a minimal acyclic transducer in one memory-mapped file."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """The contents of a lexicon file for words and their outputs (token ids as 32-bit integers).

    The words are added in byte order. States that can't change any more are
    merged with an equal one, so that common endings are stored once. Each arc
    carries how many words come before its own below the same state; summed
    along a path, this is the word's rank and finds its ids.
    """
    entries = sorted(dict(entries).items())
    register: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    final: list[bool] = []
    below: list[int] = []
    path_states: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def settle(depth: int) -> None:
        while len(path_states) > depth:
            ends, out = path_states.pop()
            key = (ends, tuple(out))
            if key not in register:
                register[key] = len(arcs)
                arcs.append(key[1])
                final.append(ends)
                below.append(ends + sum(below[state] for _, state in out))
            if path_states:
                path_states[-1][1].append((last[len(path_states) - 1], register[key]))

    for word, _ in entries:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        settle(same + 1)
        path_states += [(False, []) for _ in word[same:]]
        path_states[-1] = (True, path_states[-1][1])
        last = word
    settle(0)
    keys, targets, before = [], [], []
    for state, out in enumerate(arcs):
        rank = int(final[state])
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            before.append(rank)
            rank += below[target]
    sizes = [len(ids) // 4 for _, ids in entries]
    parts = [np.array(keys, np.int32), np.array(targets, np.int32), np.array(before, np.int32),
             np.array(final, np.int32), np.cumsum([0, *sizes]).astype(np.int32),
             np.frombuffer(b"".join(ids for _, ids in entries), np.int32)]
    return b"".join(p.tobytes() for p in [np.array([len(p) for p in parts], np.int32), *parts])


class Lexicon:
    """Looks up many words at once in a file of ``compile_lexicon``; the file is mapped, not read."""

    def __init__(self, path: str | Path):
        data = np.memmap(path, np.int32, "r")
        ends = 6 + np.cumsum(data[:6])
        self.keys, self.targets, self.before, self.final, self.begins, self.ids = (
            data[e - n:e] for e, n in zip(ends, data[:6]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, or -1 for a word that it lacks; ``ids`` of a rank lie at ``begins``."""
        missing = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return missing
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state = np.where(lengths > 0, len(self.final) - 1, -1)
        rank = np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0)
        step = 0
        while alive.size:
            key = state[alive] << 8 | data[begins[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            state[alive] = np.where(known, self.targets[arc], -1)
            rank[alive] += self.before[arc]
            step += 1
            alive = alive[known & (lengths[alive] > step)]
        return np.where((state >= 0) & (self.final[state] == 1), rank, missing)
