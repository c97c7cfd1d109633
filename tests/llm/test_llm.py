"""Corpus operators against brute force, round trips and the tokenizer library, on small rows with odd cases."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metraz.llm import (
    codec,
    components,
    embedding_dedup,
    fingerprints,
    packing,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from metraz.llm.lexicon import Lexicon, compile_lexicon
from metraz.llm.term_automaton import EXACT, MISSPELLED, Term, TermAutomaton

DOCS = "doc_id long, text string, places string, length int"


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, shared passages, nulls, blanks, special strings and clashing column names."""
    rng = random.Random(5)
    words = ["un", "deux", "trois", "É", "ß", "它们", "x1", "don't", "a-b", "zz."] + [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=70)
    texts = [None, "", " \n ", "<|endoftext|> a", "a  b \n c ", "a" * 3000]
    for i in range(40):
        body = rng.choices(words, k=rng.randint(1, 200))
        texts.append(" ".join(body + passage * (i % 3 == 0) + body[:5]))
    texts += [texts[10], texts[10] + " more", texts[12].replace(" ", "\n", 3)]
    return spark.createDataFrame([(i * 3, t, "x", 7) for i, t in enumerate(texts)], DOCS)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [
        (rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(500, 500), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == {n: c for n, c in groups(real, {x for p in real for x in p}).items() if n != c} | {
        n: c for n, c in got.items() if n == c}


@pytest.mark.parametrize("node_rows", [4096, 8])
def test_fingerprint_links_connect_all_close_fingerprints(spark, node_rows):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = set(base)
    for b in base[:3]:  # dense groups of close fingerprints
        prints.update(b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"), node_rows=node_rows)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    nodes = range(len(prints))
    assert groups([tuple(r) for r in found.collect()], nodes) == groups(near, nodes)


def test_simhash_handles_odd_rows(spark, docs):
    got = {r["doc_id"]: r for r in simhash.simhash_components(docs).collect()}
    assert len(got) == docs.count()
    assert got[0]["fingerprint"] == "0" * 16 and got[3]["component_id"] == got[6]["component_id"] == 0
    assert got[3 * 46]["component_id"] == got[30]["component_id"]
    assert simhash.simhash_components(docs.limit(0)).count() == 0
    repeated = simhash.keep_one_per_group(spark, docs.union(docs), "")
    assert repeated.columns == docs.columns
    assert repeated.count() == len({r["component_id"] for r in got.values()})


def test_repeats_are_cut_as_by_comparing_all_windows(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i:i + 50]), d)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for d, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < d for j in range(i, i + 50)}
        assert (got[d]["n_words"], got[d]["n_removed"]) == (len(w), len(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", got[d]["text"] or "") == [x for j, x in enumerate(w) if j not in gone]
        assert gone or got[d]["text"] == texts[d]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
    assert substring_dedup.cut_repeats_stage(spark, docs.withColumn("n_chars", F.lit(1)), "").columns == [*docs.columns, "n_chars"]


def test_token_counts_equal_the_library(docs):
    name = "byte_bpe_50k.json"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = {r["doc_id"]: r for r in token_counts.token_counts(docs, token_counts.tokenizer_file(name)).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        assert got[r["doc_id"]]["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert got[r["doc_id"]]["n_bytes"] == len(text.encode())


def test_codec_equals_the_library_with_and_without_lexicon(docs):
    name = "word_bpe_49k.json"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    vocabulary = token_counts.tokenizer_file(name)
    for lexicon in (None, codec.ship_lexicon(docs, vocabulary, most=50)):
        coded = codec.decode_documents(codec.encode_documents(docs, vocabulary, lexicon), vocabulary)
        got = {r["doc_id"]: r for r in coded.collect()}
        assert {r["doc_id"]: r for r in codec.recode_documents(docs, vocabulary, lexicon).collect()} == got
        for r in docs.collect():
            ids = library.encode(r["text"] or "", add_special_tokens=False).ids
            assert np.frombuffer(got[r["doc_id"]]["ids"], "<u4").tolist() == ids
            assert got[r["doc_id"]]["text"] == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = [b"a", b"ab", b"tap", b"taps", b"top", b"tops", "é".encode()]
    (tmp_path / "lexicon").write_bytes(compile_lexicon((w, np.arange(i, dtype="<u4").tobytes()) for i, w in enumerate(words)))
    lexicon = Lexicon(tmp_path / "lexicon")
    rank = lexicon.find([*words, b"", b"t", b"tapsy", b"b"])
    assert [int(lexicon.begins[r + 1] - lexicon.begins[r]) for r in rank[:7]] == list(range(7))
    assert (rank[7:] == -1).all()


@pytest.mark.parametrize("island_rows", [4000, 20])
def test_packing_places_every_token_once(docs, island_rows):
    pieces = packing.token_pieces(docs, token_counts.tokenizer_file("word_bpe_49k.json"), capacity=256)
    got = packing.pack(pieces.drop("ids"), 256, island_rows=island_rows).toPandas()
    assert got["length"].sum() == pieces.agg(F.sum("length")).first()[0] and len(got) == pieces.count()
    for _, rows in got.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() <= 256
    assert got["sequence_id"].nunique() <= 1.1 * got["length"].sum() / 256 + 1


def test_evolution_reaches_a_packing_that_best_fit_misses():
    lengths = [6, 5, 5, 4, 4, 3, 3] * 6  # best fit decreasing wastes room, 18 bins of 10 are enough
    bins = packing.evolve(lengths, 10, [], seed=1, generations=60)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 10
    assert len(bins) <= len(packing.best_fit([], list(range(len(lengths))), lengths, 10))


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    rows = [v + 0.03 * rng.standard_normal(16) for v in base[:8] for _ in range(9)] + list(base) + [base[0], 2 * base[1]]
    data = [(i, [float(x) for x in v], "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    data += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, node string")
    x = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    roots = groups(zip(*np.nonzero(links)), range(len(rows)))
    for block in (2000, 5):
        monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
        got = {r["vec_id"]: r for r in embedding_dedup.embedding_links(frame, recall=0.999999).collect()}
        assert [got[i]["n_links"] for i in range(len(rows))] == (links.sum(1) - 1).tolist()
        assert {i: got[i]["component_id"] for i in range(len(rows))} == roots
        assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_default_recall_at_the_limit_and_rows_without_id(spark):
    rng = np.random.default_rng(4)
    a = rng.standard_normal((1500, 48))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(1, keepdims=True) * a
    b = 0.9501 * a + np.sqrt(1 - 0.9501 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    data = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))] + [(None, a[0].tolist())] * 2
    got = embedding_dedup.embedding_links(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(data)
    assert sum(r["component_id"] == r["vec_id"] - 1500 for r in got if r["vec_id"] is not None and r["vec_id"] >= 1500) >= 0.99 * 1500
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in got if r["vec_id"] is None] == [(0, None, True)] * 2


def test_shard_shares_are_even_and_stay_when_one_leaves(docs):
    names = [f"s{i}" for i in range(10)]
    table = sharding.shard_table(names)
    sizes = np.unique(table, return_counts=True)[1]
    assert sizes.max() - sizes.min() <= 1
    without = sharding.shard_table(names[:-1])
    assert (table == without)[table != "s9"].mean() > 0.9
    assert sharding.assign_shards(docs, names).count() == docs.count()


def test_url_rules(spark):
    urls = {1: None, 2: "no scheme", 3: "http://A.Example.NET/en/x?y", 4: "http://example.net/de", 5: "https://example.com/de/",
            6: "http://badexample.com/de/", 7: "http://x.org/fr/#a/b", 8: "http://net", 9: "ftp://net/?u=http://x.org/fr/"}
    pages = spark.createDataFrame(list(urls.items()) * 2, "page_id long, url string").withColumn("rule", F.lit("x"))
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in rows}
    assert got == {1: (None, "allow"), 2: (None, "allow"), 3: ("example.net/en/", "allow"), 4: ("net/", "block"),
                   5: ("example.com/de/", "block"), 6: (None, "allow"), 7: ("org/fr/", "allow"), 8: (None, "allow"),
                   9: ("net/", "block")}


def test_term_automaton_allows_one_edit():
    terms = TermAutomaton([Term("idiot"), Term("scum"), Term("lowei", stem=True)])
    import pyarrow as pa
    words = ["idiot", "idiot!!", "(idiot", "idi0t", "idot", "idioot", "idits", "scum", "scun", "loweitz", "lowe", "", "plain"]
    assert terms.match(pa.array(words)).tolist() == [
        EXACT, EXACT, EXACT, MISSPELLED, MISSPELLED, MISSPELLED, 0, EXACT, 0, EXACT, 0, 0, 0]


def test_misspelled_terms_are_told_from_ordinary_words(spark):
    """Made-up texts; invented words stand for abuse, one with two forms and an ordinary word close to it."""
    rng = random.Random(9)
    rows = [(" ".join(rng.choices([f"word{j}" for j in range(80)], k=20) + [
        rng.choice(["grumblefink", "grumblefinks"]) if i % 4 == 0 else rng.choice(["crumblefink", "plain"])]), i % 4 == 0)
        for i in range(400)]
    terms, ordinary = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic boolean"))
    assert any(t.stem for t in terms) and ordinary == ["crumblefink"]
    import pyarrow as pa
    words = pa.array(["grumblefink", "grumblefinks", "grumblfink", "gumblefinks", "crumblefink", "plain"])
    assert TermAutomaton(terms, ordinary).match(words).tolist()[3:] == [MISSPELLED, 0, 0]


def test_toxicity_reads_every_word_of_a_token(spark):
    """Made-up texts; an invented word and an arbitrary pair of characters stand for abuse."""
    import pyarrow as pa
    tokens = ["hey,idiot", "you/idiot", "well...idiot", "idiot,idiot", "x/idi0t", "idiot2", "“idiot”", "plain,text", ""]
    exact, misspelled = toxicity.count_hits(TermAutomaton([Term("idiot")]), pa.array(tokens))
    assert exact.tolist() == [1, 1, 1, 2, 0, 1, 1, 0, 0] and misspelled.tolist() == [0, 0, 0, 0, 1, 0, 0, 0, 0]
    rng = random.Random(8)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        run = rng.choices("山川日月木火土金水石竹米糸貝車", k=30)
        if toxic:
            run.insert(rng.randrange(30), "它们")
        plain = " ".join(rng.choices([f"word{j}" for j in range(80)], k=30))
        rows.append((i, "".join(run) if i % 8 < 4 else plain + ",grumblefink" * toxic, int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_score(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    assert all((r["s"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in frame.select("toxic", score.alias("s")).collect())


def test_toxicity_learns_from_labels_and_spares_quotes(spark):
    """Made-up texts; one invented word stands for abuse."""
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(400):
        text = rng.choices(plain, k=30)
        if i % 4 == 0:
            text[rng.randrange(30)] = "grumblefink"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    extra = [(900, None, None), (901, "you grumblefnk", None), (902, 'she said "grumblefink" was rude', None)]
    frame = spark.createDataFrame(rows + extra, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_score(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    got = {r["doc_id"]: r["s"] for r in frame.select("doc_id", score.alias("s")).collect()}
    assert all((got[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows)
    assert got[900] < toxicity.THRESHOLD and got[902] < toxicity.THRESHOLD
    assert got[901] >= toxicity.THRESHOLD
    assert frame.select(toxicity.toxicity_score(frame, frame.limit(0)).alias("s")).distinct().collect() == [(0.0,)]


def test_passages_of_unspaced_text_share_hashes_at_any_offset(spark):
    rng = random.Random(3)
    passage, *others = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(17)) for _ in range(14))
    texts = [passage + others[0], *(others[i][:i] + passage + others[i] for i in range(1, 13))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    first, *rest = (set(r["fingerprint"]) for r in fingerprints.add_fingerprint(rows).collect())
    assert all(first & r for r in rest)


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    passage, own, other = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, passage), (2, f"{passage} {own}"), (2, f"{other} {own}"), (2, own)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(r["text"].strip() for r in substring_dedup.remove_repeats(frame).collect())
    assert got == sorted([passage, own, f"{other} {own}", own])


def test_near_duplicate_stage_keeps_different_texts_without_own_id(spark):
    rng = random.Random(2)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(4))
    rows = [(2, a), (1, a), (None, a), (None, b), (None, b), (3, c), (3, d), (3, d)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(spark, frame, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (3, c), (3, d)], key=str)


def test_winnowing_keeps_the_rightmost_least_hash_of_each_window(spark):
    rng = random.Random(6)
    texts = ["", None, "a", "a b", "a a a a a a a a a", *(" ".join(rng.choices("abcdefg", k=rng.randint(3, 40))) for _ in range(30))]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r["i"]: r for r in fingerprints.add_fingerprint(frame).collect()}
    grams = defaultdict(list)
    for i, t in enumerate(texts):
        w = (t or "").split()
        grams[i] = [(w + [None] * 3)[j:j + 3] for j in range(max(len(w) - 2, 1))] if w else []
    flat = [(i, j, *g) for i, gs in grams.items() for j, g in enumerate(gs)]
    hashed = {(r["i"], r["j"]): r["h"] for r in spark.createDataFrame(flat, "i int, j int, a string, b string, c string")
              .select("i", "j", F.shiftright(F.xxhash64("a", "b", "c"), 32).alias("h")).collect()}
    for i, gs in grams.items():
        keep = []
        for start in range(max(len(gs) - 3, 1) if gs else 0):
            at = min(range(start, min(start + 4, len(gs))), key=lambda j: (hashed[i, j], -j))
            keep += [at] * (at not in keep)
        assert got[i]["fingerprint_positions"] == keep
        assert got[i]["fingerprint"] == [hashed[i, j] for j in keep]


def test_a_passage_in_most_documents_is_cut_from_all_but_the_first(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SLICE", 4000)
    rng = random.Random(11)
    shared = " ".join(f"s{i}" for i in range(70))
    own = [" ".join(f"d{d}w{i}" for i in range(rng.randint(0, 90))) for d in range(300)]
    rows = [(d, f"{own[d]} {shared} {own[-d]}" if d % 3 else own[d]) for d in rng.sample(range(300), 300)]
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    words = {d: t.split() for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i:i + 50]), d)
    for d, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < d for j in range(i, i + 50)}
        assert got[d]["n_removed"] == len(gone)
        assert got[d]["text"].split() == [x for j, x in enumerate(w) if j not in gone]


def test_a_slice_sends_a_shared_block_at_most_twice():
    keys = np.array([7] * 1000 + [1, 2, 3], np.uint64)
    docs = np.concatenate([np.arange(1000), [5, 6, 7]])
    hit, sent = substring_dedup.settle_blocks(keys, docs, docs % 25 == 4)
    assert hit[:1000].all() and not hit[1000:].any()
    assert np.flatnonzero(sent).tolist() == [4, 999, 1000, 1001, 1002]
    repeat, sent = substring_dedup.settle_windows(keys, docs)
    assert np.flatnonzero(sent).tolist() == [0, 1000, 1001, 1002] and (repeat == ~sent).all()
