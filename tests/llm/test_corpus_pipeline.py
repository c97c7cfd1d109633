"""The corpus pipeline from written tables to packed sequences."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_keeps_clean_documents_once_and_packs_them(spark, tmp_path):
    """Made-up texts; one invented word stands for abuse."""
    rng = random.Random(8)
    texts = {i: rng.choices([f"word{j}" for j in range(80)], k=30) for i in range(200)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i][rng.randrange(30)] = "grumblefink"
    passage = " ".join(f"shared{j}" for j in range(60))
    own = {d: " ".join(f"own{d}x{j}" for j in range(40)) for d in (500, 501)}
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    rows += [(d, f"{passage} {t}") for d, t in own.items()]
    rows += [(300, rows[1][1]), (600, None), (601, ""), (None, "a text without id"), rows[2]]
    source = str(tmp_path)
    (spark.createDataFrame([(d, t, "en", None, len(t or "")) for d, t in rows], SCHEMA)
     .write.parquet(f"{source}/documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{source}/labels.parquet")

    packed = corpus_pipeline.run(spark, source).collect()
    assert sorted(str(r["doc_id"]) for r in packed) == sorted(map(str, [*(set(texts) - toxic), 500, 501, 600, None]))
    tokens = {r["doc_id"]: r["length"] for r in packed}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, text in ((500, f"{passage} {own[500]}"), (501, own[501]), (600, "")):
        assert tokens[doc] == len(library.encode(text, add_special_tokens=False).ids) + 1
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (s, at, length), (following, offset, _) in zip(places, places[1:]):
        assert offset == (at + length if s == following else 0)
