"""Token alignment against pairing every token of one side with every token of the other."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from metraz.llm import alignment
from metraz.llm.token_counts import tokenizer_file

BYTES = {letter: bytes([b]) for b, letter in enumerate(alignment.byte_letters())}


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[:i + 1])) for i in range(len(pieces))]
    return list(zip([0, *ends], ends))


def by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, counts = {}, Counter()
    for doc, text in texts.items():
        found[doc] = ([], [], [], "")
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [b"".join(BYTES[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if max(s, t) < min(e, f)]
        counts.update(links)
        groups, low = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, where) if low <= s and e <= end)
                                   for ids, where in ((a, a_spans), (b, b_spans))))
            low = end
        found[doc] = a, b, links, ";".join(groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {doc: (len(a), len(b), groups.count(";") + 1 if a else 0, len(links), sum(counts[p] == most[p[1]] for p in links),
                  sum(counts[p] for p in links), groups) for doc, (a, b, links, groups) in found.items()}


def test_alignment_equals_brute_force(spark, monkeypatch):
    """Made-up texts with special strings, odd spaces, control characters and letters outside both vocabularies."""
    rng = random.Random(4)
    words = ["token", "tokens", "Überraschung", "它们", "1234567", "<|endoftext|>", "<s>", "</s>", "<0x41>", "don't", "é", "á",
             "\n\n", "  ", "\t", "🙂", "x" * 40, "the", "of"]
    texts = [None, "", " ", "▁", "a▁b", "\x00", " lead", "trail ", "x" * 700, "\r\n \n"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    texts.append(texts[-1])
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, block string, n_links int")
    expected = by_brute_force(dict(enumerate(texts)))
    files = tokenizer_file("byte_bpe_50k.json"), alignment.piece_file("piece_bpe_32k.model")
    for size in (alignment.BLOCK_BYTES, 300):
        monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
        got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(frame, *files).collect()}
        assert got == expected
    assert alignment.align_tokens(frame.limit(0), *files).count() == 0
    unnamed = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r["n_a"] for r in alignment.align_tokens(unnamed, *files).collect()) == [0, 2, 2]
