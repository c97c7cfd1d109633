"""Levenshtein automata of a whole lexicon as one table: every word within the allowed edits of a term is accepted."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EXACT, MISSPELLED = 1, 2
#: Character classes: one for letters no term has, one for punctuation, then one for each letter of the terms.
_OTHER, _MARK = 0, 1


@dataclass(frozen=True)
class Term:
    """A word, or the stem that words start with; ``strict`` ones are only matched as written."""

    text: str
    stem: bool = False
    strict: bool = False

    @property
    def edits(self) -> int:
        """Letters that may be wrong, missing or too many: one for words from five letters on."""
        return int(not self.stem and not self.strict and len(self.text) >= 5)


class TermAutomaton:
    """The terms' trie run together with the edit distance, made deterministic.

    A state is a set of trie nodes with the edits spent on the way there. Words
    run through the table side by side, one letter at a time. Marks before a
    word are skipped and marks after it end it. ``ordinary`` words are no
    misspellings, however close to a term they are.
    """

    def __init__(self, terms: Iterable[Term], ordinary: Iterable[str] = ()):
        self.ordinary = pa.array(sorted(ordinary), pa.string())
        children: list[dict[str, int]] = [{}]
        ends: list[list[Term]] = [[]]
        allowed = [0]
        for term in terms:
            node = 0
            allowed[0] = max(allowed[0], term.edits)
            for letter in term.text:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append([])
                    allowed.append(0)
                node = children[node][letter]
                allowed[node] = max(allowed[node], term.edits)
            ends[node].append(term)
        self.letters = {c: i + 2 for i, c in enumerate(sorted({c for n in children for c in n}))}

        def closed(places: Iterable[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the nodes reached by leaving letters out; of a node only the fewest edits count."""
            best: dict[int, int] = {}
            todo = list(places)
            while todo:
                node, spent = todo.pop()
                if spent <= allowed[node] and spent < best.get(node, 9):
                    best[node] = spent
                    todo += [(child, spent + 1) for child in children[node].values()]
            return frozenset(best.items())

        def accepts(state: frozenset[tuple[int, int]], stems_only: bool) -> int:
            spent = [e for n, e in state for t in ends[n] if e <= t.edits and (t.stem or not stems_only)]
            return 0 if not spent else EXACT if min(spent) == 0 else MISSPELLED

        dead, start = frozenset(), closed([(0, 0)])
        # States 0 to 2 stay as they are: refused, accepted as written, accepted misspelled.
        number = {dead: 0, start: 3}
        rows, kinds, todo = [[0] * (len(self.letters) + 2), [1] * (len(self.letters) + 2), [2] * (len(self.letters) + 2)], [0, 1, 2], [start]
        while todo:
            state = todo.pop(0)
            kind = accepts(state, False)
            row = [0, 3 if state == start else kind]
            # All letters that no place goes on with lead where a letter of no term leads.
            ahead = {c for node, _ in state for c in children[node]}
            for letter in [None, *self.letters]:
                if letter is not None and letter not in ahead:
                    row.append(row[_OTHER])
                    continue
                places = []
                for node, spent in state:
                    places.append((node, spent + 1))
                    places += [(child, spent + (c != letter)) for c, child in children[node].items()]
                after = closed(places)
                stem = accepts(after, True)
                if stem:
                    target = stem
                elif after in number:
                    target = number[after]
                else:
                    target = number[after] = 3 + len(number) - 1
                    todo.append(after)
                if letter is None:
                    row[_OTHER] = target
                else:
                    row.append(target)
            rows.append(row)
            kinds.append(kind)
        self.table, self.kinds = np.array(rows, np.int32), np.array(kinds, np.int8)
        self.classes = np.full(0x110000, _OTHER, np.uint16)
        for c in range(0x3000):
            if not chr(c).isalnum():
                self.classes[c] = _MARK
        for c, i in self.letters.items():
            self.classes[ord(c)] = i

    def match(self, words: pa.Array) -> np.ndarray:
        """For each word in lower case: 0, ``EXACT`` or ``MISSPELLED``."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        text = "".join(words.to_pylist()).encode("utf-32-le")
        data = self.classes[np.frombuffer(text, np.uint32)]
        begins = np.cumsum(lengths) - lengths
        state = np.full(len(lengths), 3, np.int32)
        alive = np.flatnonzero(lengths > 0)
        step = 0
        while alive.size:
            state[alive] = self.table[state[alive], data[begins[alive] + step]]
            step += 1
            alive = alive[(state[alive] > 2) & (lengths[alive] > step)]
        kinds = self.kinds[state]
        near = np.flatnonzero(kinds == MISSPELLED)
        kinds[near[pc.is_in(words.take(pa.array(near)), self.ordinary).to_numpy(zero_copy_only=False)]] = 0
        return kinds
