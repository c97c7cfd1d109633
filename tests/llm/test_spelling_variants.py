"""Spelling variants against comparing every word with every other one."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from metraz.llm import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows: list[tuple[int | None, str | None]], dropout: int) -> dict[str, int]:
    words = Counter()
    for doc, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc}:{run}".encode())
            words[run if doc is None or h % dropout else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(words: dict[str, int]) -> dict[str, tuple]:
    rows = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        form = min(near, key=lambda w: (-words[w], w), default=None)
        if form is not None and words[form] < 5 * n:
            form = None
        rows[word] = form, n, len(near), words.get(form)
    out = {}
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0] is not None:
            root = rows[root][0]
        out[word] = form, root, *rest
    return out


def test_variants_equal_brute_force(spark, monkeypatch):
    """Made-up words with accents and capitals, very long ones, chains of forms, nulls and clashing column names."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abeinorstéÉß÷", k=rng.randint(5, 9))) for _ in range(60)] + ["y" * 3000, "z" * 2999 + "a"]
    variants = [w[:i] + c + w[i + d:] for w in base for i in rng.sample(range(len(w)), 3) for c, d in (("", 1), ("e", 1), ("É", 0))]
    chain = ["aaaaaaaa"] * 150 + ["aaaaaaab"] * 30 + ["aaaaaabb"] * 6
    texts = [None, "", "- 12", " ".join(chain), "x".join(["Ünknown", "Straße"] * 6)]
    texts += [" ".join(rng.choices(base, k=40) + rng.choices(variants, k=25)).title() + ",Don't" for _ in range(60)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, word string, n int")
    for dropout, together in ((199, 64), (7, 1)):
        monkeypatch.setattr(spelling_variants, "ROW_WORDS", together)
        words = counted(rows, dropout)
        found = spelling_variants.word_counts(frame, dropout)
        assert {r["word"]: r["n"] for r in found.collect()} == words
        got = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(found).collect()}
        assert got == expected(words)
        assert any(form and form != root for form, root, *_ in got.values())
    assert spelling_variants.group_variants(spelling_variants.word_counts(frame.limit(0))).count() == 0
