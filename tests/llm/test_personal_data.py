"""Personal data: strict patterns against plain regular expressions, the segment model on made-up spellings and figures."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from metraz.llm import personal_data
from metraz.llm.segment_model import SegmentModel

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    def passes(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(digits[::-1]))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else all(int(p) <= 255 for p in found.split(".")))
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if passes(kind, m.group())]


def test_strict_patterns_equal_plain_ones():
    rng = random.Random(7)
    parts = ["a", "é", "@", ".", "-", "_", " ", "  ", "+", "(", ")", "1", "23", "255", "256", "0001", "4539578763621486", "x.y", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert personal_data.pattern_spans(text) == by_plain_patterns(text), text
    assert personal_data.pattern_spans("1" * 200_000 + "a" * 200_000 + "@" * 1000) == []


def test_segment_model_finds_the_best_of_all_divisions():
    """Random weights; every division of a short run is scored by hand."""
    rng = np.random.default_rng(5)
    spans = [(i, j, (i, j)) for i in range(5) for j in range(i + 1, 6) if (i + j) % 3]
    runs = [(5, spans, {(0, 2, 1)}), (5, spans, {(2, 3, 2)})]
    model = SegmentModel(lambda key: [str(key)], 3).fit(runs, epochs=1)
    for _ in range(20):
        model.weights, model.follows = rng.standard_normal(model.weights.shape), rng.standard_normal((3, 3))
        model._scores.clear()

        def divisions(at: int, before: int):
            if at == 5:
                yield 0.0, []
                return
            for score, rest in divisions(at + 1, 0):
                yield score + model.follows[before, 0], rest
            for (first, after, key), label in itertools.product(spans, (1, 2)):
                if first == at:
                    for score, rest in divisions(after, label):
                        yield score + model.follows[before, label] + model.scores(key)[label - 1], [(first, after, label), *rest]

        assert model.decode(5, spans) == max(divisions(0, 0), key=lambda d: d[0])[1]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up addresses and numbers in made-up texts."""
    rng = random.Random(11)
    rows = []
    for i in range(300):
        words = [f"w{'abcdefgh'[rng.randrange(8)]}" for _ in range(rng.randint(3, 30))]
        digits = next(d for d in iter(lambda: str(rng.randrange(10 ** 15, 10 ** 16)), None) if personal_data.passes_luhn(d))
        for text in (f"{rng.choice('abc')}n.{i}@mail{i}.example.com", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}",
                     ".".join(str(rng.randrange(256)) for _ in range(4)), digits):
            words.insert(rng.randrange(len(words)), text)
        rows.append((i, " ".join(words), "x", 1))
    rows += [(900, None, "x", 1), (901, "", "x", 1), (None, rows[0][1], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int")


def test_model_finds_other_spellings_and_spares_harmless_figures(corpus):
    model = personal_data.learn_model(corpus)
    rng = random.Random(12)
    missed = wrong = 0
    for i in range(400):
        kind = personal_data.KINDS[i % 4]
        strict = {"email": f"jo.{i}@post{i}.example.org", "ip": f"{i % 250}.7.88.{i % 99}", "card": f"{4000123412341234 + i}",
                  "phone": f"+1 (917) 555-{i:04}"}[kind]
        text = personal_data.rewritten(kind, strict, rng)
        spans = personal_data.find_spans(f"write to {text} today", model)
        missed += not any(s[:3] == (kind, 9, 9 + len(text)) for s in spans) and kind != "card"
        wrong += bool(personal_data.find_spans(f"seen in {personal_data.harmless(rng)} there", model))
    assert missed <= 30 and wrong <= 8


def test_every_row_keeps_its_strict_spans(corpus):
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    rows = personal_data.find_personal_data(corpus, personal_data.learn_model(corpus)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        strict = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]]
        assert strict == sorted(by_plain_patterns(texts[r["doc_id"]] or ""), key=lambda s: (personal_data.KINDS.index(s[0]), s[1]))
    assert personal_data.learn_model(corpus.limit(0)) is None
    assert personal_data.find_personal_data(corpus.limit(0)).count() == 0
