"""Byte-pair merging of many pre-tokens at once in numpy arrays."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable

import numpy as np

_NONE = np.iinfo(np.int32).max
_HASH = np.uint64(0x9E3779B97F4A7C15)
#: Longer pre-tokens are merged one by one: rounds over all of their symbols would cost too much.
LONG_BYTES = 512


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 stays, the rest follows 255."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class MergeTable:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.uint64)
        right = np.array([vocab[b] for _, b in pairs], np.uint64)
        #: Id that the merge of a rank makes; the last entry is for pairs that don't merge.
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        bits = max(10, len(pairs).bit_length() + 3)
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self._ranks = np.full(1 << bits, _NONE, np.int32)
        keys = left << np.uint64(32) | right
        slots = (keys * _HASH >> self._shift).astype(np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), slots.tolist())):
            while self._ranks[slot] != _NONE:
                slot = (slot + 1) & self._mask
            self._keys[slot], self._ranks[slot] = key, rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or the largest int32 if the pair doesn't merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = (keys * _HASH >> self._shift).astype(np.int64)
        out = self._ranks[slots]
        wrong = np.flatnonzero((self._keys[slots] != keys) & (out != _NONE))
        while wrong.size:
            slots[wrong] = (slots[wrong] + 1) & self._mask
            out[wrong] = self._ranks[slots[wrong]]
            wrong = wrong[(self._keys[slots[wrong]] != keys[wrong]) & (out[wrong] != _NONE)]
        return out

    def merge(self, words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokens (UTF-8, none empty): all ids in a row, and the number for each word.

        The words lie in one ragged array of symbols. In every round each word
        applies its own lowest-ranked pair wherever it occurs; words without a
        mergeable pair are finished and leave the array.
        """
        words = list(words)
        counts = np.ones(len(words), np.int64)
        finished: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for w in np.flatnonzero(lengths > LONG_BYTES):
            ids = self._merge_long(words[w])
            finished.append((np.array([w]), np.array([len(ids)]), ids))
        word = np.flatnonzero(lengths <= LONG_BYTES)
        data = np.frombuffer(b"".join([words[w] for w in word] if len(word) < len(words) else words), np.uint8)
        length = lengths[word]
        symbols = self.inner[data]
        last = np.cumsum(length) - 1
        symbols[last] = self.final[data[last]]
        rank = np.full(len(symbols), _NONE, np.int32)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[last] = _NONE
        while len(word):
            starts = np.cumsum(length) - length
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NONE
            if done.any():
                out = np.repeat(done, length)
                finished.append((word[done], length[done], symbols[out]))
                symbols, rank = symbols[~out], rank[~out]
                word, length, lowest = word[~done], length[~done], lowest[~done]
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            touching = np.flatnonzero(np.diff(hit) == 1)
            if touching.size:  # a run like "aaa": pairs count from its left end
                fresh = np.ones(len(hit), bool)
                fresh[touching + 1] = False
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            ends = np.cumsum(length)
            owner = np.searchsorted(ends, hit, side="right")
            length = length - np.bincount(owner, minlength=len(length))
            at = hit - np.arange(len(hit))
            symbols, rank = symbols[keep], rank[keep]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(length) - 1] = True
            for near in (at, at[at > 0] - 1):
                inner = near[~last[near]]
                rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
            rank[at[last[at]]] = _NONE
        for w, n, _ in finished:
            counts[w] = n
        begins = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int32)
        for w, n, part in finished:
            ids[np.repeat(begins[w] - (np.cumsum(n) - n), n) + np.arange(len(part))] = part
        return ids, counts

    def _merge_long(self, word: bytes) -> np.ndarray:
        """One long pre-token: a heap of pairs by rank and place over a linked list of symbols."""
        data = np.frombuffer(word, np.uint8)
        symbols = self.inner[data]
        symbols[-1] = self.final[data[-1]]
        first = self.ranks(symbols[:-1], symbols[1:]).tolist()
        ids = symbols.tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.made[r]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    pair = ids[x], ids[y]
                    if pair not in known:
                        known[pair] = int(self.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] != _NONE:
                        heapq.heappush(heap, (known[pair], x, *pair))
        return np.array([i for i in ids if i >= 0], np.int32)
