"""Words that differ by one letter, and the common form that a rare one most likely stands for."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metraz.llm.batches import cut_lineage, read

RUN = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent as a word its form must be.
FORM_RATIO = 5

#: Letters by their frequency in European languages; dealt back and forth, they share few symbols evenly.
_FREQUENT = "enitarshoucldgbmzfwyqxvpkj"
SYMBOLS = 8
_ALPHABET = "abcdefgh"
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, SYMBOLS, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
#: Original words with the same reduced word that stand in one row.
ROW_WORDS = 64


def reduced(word: Column) -> Column:
    """The word in the reduced alphabet."""
    letters = _FREQUENT + "".join(map(chr, range(0xC0, 0x100)))
    seats = (divmod(i, SYMBOLS) for i in range(len(letters)))
    return F.translate(word, letters, "".join(_ALPHABET[seat if turn % 2 == 0 else -1 - seat] for turn, seat in seats))


def codes_by_length(words: pa.Array, neighbours: bool) -> list[np.ndarray]:
    """Codes of reduced words: of each itself, or of all reduced words within one edit of it.

    A code is the sum of the symbols' values times a power for their place, so
    that an edit changes it by a few terms and long words need no copies.
    """
    texts = words.to_pylist()
    out: list = [None] * len(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, (1 << 18) // (int(length) * SYMBOLS))
        for part in np.split(rows, range(step, len(rows), step)):
            letters = np.array([texts[i] for i in part]).view(np.uint32).reshape(len(part), length)
            powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length, _FACTOR)]))
            terms = _VALUES[letters - ord(_ALPHABET[0])] * powers[:-1]
            whole = terms.sum(1, dtype=np.uint64)[:, None]
            found = [whole]
            if neighbours:
                before = np.concatenate([np.zeros_like(whole), np.cumsum(terms, 1, dtype=np.uint64)], axis=1)
                deleted = before[:, :-1] + (whole - before[:, 1:]) * _INVERSE
                replaced = (whole - terms)[:, :, None] + powers[:-1, None] * _VALUES
                inserted = (before + (whole - before) * _FACTOR)[:, :, None] + powers[:, None] * _VALUES
                found += [deleted, replaced.reshape(len(part), -1), inserted.reshape(len(part), -1)]
            for i, codes in zip(part, np.concatenate(found, axis=1).view(np.int64)):
                out[i] = np.unique(codes) if neighbours else codes[0]
    return out


@F.arrow_udf(T.LongType())
def reduced_code(words: pa.Array) -> pa.Array:
    return pa.array(codes_by_length(words, neighbours=False), pa.int64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def near_codes(words: pa.Array) -> pa.Array:
    return pa.array(codes_by_length(words, neighbours=True), pa.list_(pa.int64()))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; accented capitals stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def word_counts(docs: DataFrame, dropout: int = 199, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for the runs of Latin letters of all texts that have six letters or more and occur five times.

    Where ``dropout`` divides the CRC-32 of ``<id>:<run>``, one letter of the
    run is left out, which plants misspellings that don't depend on the order
    of rows. Rows without an id have none. Null texts have no words.
    """
    runs = docs.select(F.col(id_col).cast("string").alias("id"),
                       F.explode(F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(f"{RUN}{{{LEAST_LETTERS},}}"), F.lit(0)))
                       .alias("run"))
    checksum = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    at = F.col("h") % F.length("run")
    shorter = F.concat(F.substring("run", F.lit(1), at.cast("int")), F.substring("run", (at + 2).cast("int"), F.length("run")))
    return (runs.withColumn("h", checksum).select(F.when(F.col("h") % dropout == 0, shorter).otherwise(F.col("run")).alias("word"))
            .filter(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``, ``near_n``) that one inserted, deleted or replaced letter sets apart.

    ``words`` has different values of ``word``, of Latin letters, and ``n``. Every
    pair comes from both sides. Letters are reduced to a few symbols first: two
    near words have reduced words that are equal or near. So each reduced word
    looks for its whole neighbourhood among the others, and only the words behind
    those that exist are compared. Words with the same reduced word stand together
    in rows of bounded size.
    """
    place = F.row_number().over(Window.partitionBy("reduced").orderBy("word"))
    rows = cut_lineage(words.select("word", "n", reduced(F.col("word")).alias("reduced"))
                       .withColumn("part", F.floor((place - 1) / ROW_WORDS)).groupBy("reduced", "part")
                       .agg(F.collect_list(F.struct("word", "n")).alias("words"))
                       .select("reduced", "words", F.monotonically_increasing_id().alias("row"))
                       .withColumn("code", reduced_code("reduced")))
    sought = rows.select("row", F.explode(near_codes("reduced")).alias("code"))
    found = sought.join(rows.select("code", F.col("words").alias("others")), "code").select("row", "others")
    both = found.join(rows.select("row", "words"), "row").select(F.explode("words").alias("a"), "others")
    return (both.select(F.col("a.word").alias("word"), F.explode("others").alias("b"))
            .filter(F.levenshtein("word", F.col("b.word"), 1) == 1)
            .select("word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from ``word``; chains can't close, as counts grow."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.filter("moved").isEmpty():
        to = roots.select(F.col("word").alias("__from"), F.col("root").alias("__to"))
        roots = cut_lineage(roots.join(to, roots["root"] == to["__from"], "left")
                            .select("word", F.coalesce("__to", "root").alias("root"), F.col("__to").isNotNull().alias("moved")))
    return roots.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """The common form of every word, if it has one.

    ``words`` has ``word`` and ``n``. Per word: ``form``, its near word of largest
    ``n`` (of equal ones the smallest), if that is five times as frequent or more;
    ``root``, the end of the chain of forms, or the word itself; ``n``; ``n_near``,
    the number of near words; ``form_n``. An empty table gives no rows.
    """
    words = cut_lineage(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    form_n = -F.col("best.less")
    common = form_n >= FORM_RATIO * F.col("n")
    rows = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, form_n).alias("form_n")))
    roots = follow_forms(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variants among the words of all documents, with planted misspellings."""
    return group_variants(word_counts(read(spark, root, "documents")))
