"""Toxicity scores from a learned lexicon, tolerant of misspellings, and the words around each hit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import SLICE_BYTES, cut_lineage, read, text_slices
from metraz.llm.term_automaton import EXACT, MISSPELLED, Term, TermAutomaton

#: Scripts that put no spaces between words, and the letters that a word has in them.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_UNSPACED_RUN = regex.compile(rf"(?:(?=\p{{L}}){_UNSPACED}){{2,}}")
UNSPACED_LETTERS = (2, 3, 4)
_QUOTES = '["“”„‟«»「」]'
#: Words to each side of a hit that tell whether it is quoted or part of abuse.
CONTEXT = 8
THRESHOLD = 0.3
#: Log likelihood ratio that a term needs; among very many rare words some fall into toxic texts alone by chance.
LEAST_SURPRISE = 9.0
STEM_LETTERS = (4, 5, 6, 7)
#: Part of a hit that a misspelled one counts for, as a few are other words by chance.
MISSPELLED_PART = 0.8
#: A word close to a term is an ordinary one if more clean texts than this hold it.
FEW_TEXTS = 2
#: How many times as frequent in toxic texts a term must be as each chance misspelling in clean ones.
SURE_SPELLING = 200


def runs(texts: pa.Array, between: str = r"\P{L}+") -> tuple[pa.Array, np.ndarray]:
    """The runs of letters in lower case, and for each the number of its text."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), between)
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy()


def term_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and clean texts that hold each word or stem: ``term``, ``stem``, ``toxic``, ``clean``.

    ``labelled`` has columns ``text`` and ``toxic``. In scripts without spaces
    every few letters in a row count as a word.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts: dict[tuple[str, bool], list[int]] = {}
            letters, owner = runs(part["text"])
            letters, ends = letters.to_pylist(), np.searchsorted(owner, np.arange(part.num_rows + 1))
            for i, toxic in enumerate(part["toxic"].to_pylist()):
                words = {w for w in letters[ends[i]:ends[i + 1]] if len(w) > 2}
                stems = {(w[:n], True) for w in words for n in STEM_LETTERS if len(w) > n}
                for run in _UNSPACED_RUN.findall(part["text"][i].as_py() or ""):
                    words.update(run[j:j + n] for n in UNSPACED_LETTERS for j in range(len(run) - n + 1))
                for term in stems.union((w, False) for w in words):
                    counts.setdefault(term, [0, 0])[0 if toxic else 1] += 1
            columns = [[t for t, _ in counts], [s for _, s in counts],
                       [n[0] for n in counts.values()], [n[1] for n in counts.values()]]
            kinds = [pa.string(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["term", "stem", "toxic", "clean"])

    return (labelled.mapInArrow(counted, "term string, stem boolean, toxic long, clean long")
            .groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_terms(labelled: DataFrame, most: int = 150) -> tuple[list[Term], list[str]]:
    """The terms that set toxic texts apart most surely, and the ordinary words that look like misspelled terms.

    Terms are ranked by the likelihood ratio of their counts. They must occur
    in three toxic texts and be twenty times as frequent there as in clean ones.
    At most ``most`` are chosen. Left out are terms that a chosen stem covers,
    and stems that only one chosen term has. As stems are only matched as
    written, up to ``most`` whole words that they cover stand beside them if
    their misspellings can be told from other words.
    """
    total = {bool(r["toxic"]): r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = total.get(True, 0), total.get(False, 0)
    if not toxic or not clean:
        return [], []
    share = toxic / (toxic + clean)
    surprise = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("clean")) * share))
    counts = cut_lineage(term_counts(labelled))
    telling = F.col("toxic") * clean >= 20 * F.col("clean") * toxic
    rows = (counts.filter((F.col("toxic") >= 3) & telling)
            .withColumn("surprise", F.round(surprise, 6))
            .filter(F.col("surprise") >= LEAST_SURPRISE)
            .orderBy(F.desc("surprise"), F.desc(F.length("term")), "stem", "term").limit(20 * most).collect())
    chosen: dict[Term, int] = {}
    beside: dict[Term, int] = {}
    for row in rows:
        term = Term(row["term"], row["stem"])
        covered = any(term.text.startswith(t.text) if t.stem else term.text == t.text for t in chosen)
        same = term.stem and any(t.text.startswith(term.text) and n == row["toxic"] for t, n in chosen.items())
        if covered and term.edits and len(beside) < most:
            beside[term] = row["toxic"]
        if not covered and not same and len(chosen) < most:
            chosen[term] = row["toxic"]

    automaton = TermAutomaton([*chosen, *beside])

    @F.arrow_udf("boolean")
    def misspelled(words: pa.Array) -> pa.Array:
        return pa.array(automaton.match(words) == MISSPELLED)

    near = counts.filter(~F.col("stem") & (F.col("clean") > 0) & ~telling).filter(misspelled("term")).toPandas()
    few = pa.array(near["term"][near["clean"] <= FEW_TEXTS], pa.string())

    def unsure(term: Term, n: int) -> bool:
        chance = np.count_nonzero(TermAutomaton([term]).match(few) == MISSPELLED)
        return bool(chance * toxic * SURE_SPELLING > n * clean)

    terms = [replace(t, strict=True) if t.edits and unsure(t, n) else t for t, n in chosen.items()]
    return ([*terms, *(t for t, n in beside.items() if not unsure(t, n))],
            near["term"][near["clean"] > FEW_TEXTS].tolist())


def set_apart(terms: list[Term]) -> str:
    """Pattern of the terms in scripts without spaces, longest first; empty if there are none."""
    words = [t.text for t in terms if not t.stem and _UNSPACED_RUN.fullmatch(t.text)]
    return "|".join(sorted(words, key=lambda w: (-len(w), w)))


def count_hits(automaton: TermAutomaton, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hits as written and misspelled hits in each token, which can hold several words (``well...you/they``).

    Words are runs of letters. A run with digits is also tried as one word, as
    digits can stand for letters.
    """
    words, owner = runs(tokens, r"[^\p{L}\p{N}]+")
    kind = automaton.match(words)
    exact, misspelled = (kind == EXACT).astype(np.int64), (kind == MISSPELLED).astype(np.int64)
    mixed = np.flatnonzero(pc.match_substring_regex(words, r"\p{L}\p{N}|\p{N}\p{L}").to_numpy(zero_copy_only=False))
    if mixed.size:
        parts, run = runs(words.take(pa.array(mixed)))
        kind = automaton.match(parts)
        written, near = (np.bincount(run[kind == k], minlength=mixed.size) for k in (EXACT, MISSPELLED))
        misspelled[mixed] = np.where(written > 0, near, np.maximum(near, misspelled[mixed]))
        exact[mixed] = np.maximum(written, exact[mixed])
    return tuple(np.bincount(owner, n, len(tokens)).astype(np.int64) for n in (exact, misspelled))


def hit_features(automaton: TermAutomaton, texts: pa.Array, apart: str = "") -> np.ndarray:
    """Per text: hits, hits close to another one, and quoted hits (as log(1 + n)).

    A hit is quoted if quotation marks stand within ``CONTEXT`` words both
    before and after it; quoted hits count nowhere else. A misspelled hit is
    ``MISSPELLED_PART`` of one, so it speaks for abuse even if no text learned
    from has any. What the pattern ``apart`` finds counts as a word of its own.
    """
    texts = pc.fill_null(texts, "")
    if apart:
        texts = pc.replace_substring_regex(texts, f"({apart})", r" \1 ")
    lists = pc.ascii_split_whitespace(texts)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    exact, misspelled = (n[codes] for n in count_hits(automaton, words.dictionary))
    marks = pc.match_substring_regex(words.dictionary, _QUOTES).to_numpy(zero_copy_only=False)[codes]
    hit = np.flatnonzero(exact + misspelled)
    ends = np.cumsum(sizes)
    owner = np.searchsorted(ends, hit, side="right")
    low = np.maximum(hit - CONTEXT, (ends - sizes)[owner])
    high = np.minimum(hit + CONTEXT + 1, ends[owner])
    quotes, hits = (np.concatenate([[0], np.cumsum(x)]) for x in (marks, exact + misspelled))
    quoted = (quotes[hit + 1] > quotes[low]) & (quotes[high] > quotes[hit])
    near = hits[high] - hits[low] > 1
    weight = exact[hit] + MISSPELLED_PART * misspelled[hit]
    groups = [weight * ~quoted, weight * (near & ~quoted), weight * quoted]
    return np.log1p(np.stack([np.bincount(owner, g, len(texts)) for g in groups], axis=1))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the first is the intercept, which has no penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that no model learns from: a quarter of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_score(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   sample_rows: int = 10_000) -> Column:
    """Learn from the labels; a column that scores ``text_col`` from 0 to 1.

    ``labels`` has ``id_col`` and ``toxic``. At most ``sample_rows`` labelled
    rows, picked by a hash of the id, are learned from, none of them held out.
    The score depends on the text alone. Null and empty texts get the score of
    a text without hits. Without both toxic and clean examples every score is 0.
    """
    picked = (labels.filter(~held_out(id_col)).filter("toxic is not null")
              .select(F.col(id_col).alias("__id"), (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("__id"), "__id", "toxic").limit(sample_rows))
    labelled = cut_lineage(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
                           .join(F.broadcast(picked), "__id").select("text", "toxic"))
    terms, ordinary = learn_terms(labelled)
    if not terms:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(TermAutomaton(terms, ordinary))
    apart = set_apart(terms)

    def features(texts: pa.Array) -> Iterator[np.ndarray]:
        for part in text_slices(iter([pa.record_batch([texts], ["text"])]), max_bytes=4 * SLICE_BYTES):
            yield hit_features(shared.value, part["text"], apart)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate([*features(batch["text"]), np.zeros((0, 3))])
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch["toxic"]], ["a", "b", "c", "toxic"])

    rows = labelled.mapInArrow(measured, "a double, b double, c double, toxic boolean").toPandas()
    weights = fit_logistic(rows[["a", "b", "c"]].to_numpy(), rows["toxic"].to_numpy(float))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.concatenate([*features(texts), np.zeros((0, 3))])
        return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30))))

    return score(F.col(text_col))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read(spark, root, "documents")
    score = toxicity_score(docs, read(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that score below the threshold.

    Null and empty texts stay, and so do rows without id. Repeated rows are
    judged alike. Without both toxic and clean labels every document stays.
    """
    score = toxicity_score(docs, read(spark, root, "labels"))
    return docs.withColumn("__score", score).filter(F.col("__score") < THRESHOLD).select(*docs.columns)
