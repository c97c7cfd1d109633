"""Winnowed fingerprints of texts, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW = (1 << 32) - 1
#: Whole words of up to 12 letters; of longer ones the 12 letters from each place on.
_WORDS = r"(?=([^ \t-\r]{1,12}))(?:[^ \t-\r]{1,12}+(?![^ \t-\r])|[^ \t-\r])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def winnowed(text: Column, gram: int = 3, window: int = 4) -> Column:
    """Array of structs ``hash`` (int) and ``position`` (of the gram, from 0) that stand for a text.

    Words form overlapping grams. A word of over 12 letters, such as a sentence
    in an unspaced script, counts as all runs of 12 letters in it. Of each ``window`` neighbouring grams the one with the
    least hash is kept, of equal ones the rightmost. Texts that share a run of
    ``gram + window - 1`` words therefore share a hash, and so do long words that
    share ``gram + window + 10`` letters, wherever these stand. A shorter text has one
    window of all its grams, or one gram of all its words; null, empty and
    blank texts have none.
    """

    def picked(words: Column) -> Column:
        grams = F.greatest(F.size(words) - gram + 1, F.lit(1))
        parts = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(gram)])
        # Hash above, position below and counted down: the least number is the least hash furthest right.
        keyed = F.transform(F.sequence(F.lit(0), grams - 1), lambda i: F.shiftleft(F.shiftright(parts(i), 32), 32)
                            .bitwiseOR(F.lit(_LOW) - i))
        return _let(keyed, lambda keys: F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(keys) - window, F.lit(0))),
            lambda i: F.least(*[F.get(keys, i + j) for j in range(window)]) if window > 1 else F.get(keys, i))))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORDS), F.lit(1))
    keys = _let(words, lambda w: F.when(F.size(w) > 0, picked(w)).otherwise(F.array().cast("array<bigint>")))
    return F.transform(keys, lambda k: F.struct(
        F.shiftright(k, 32).cast("int").alias("hash"),
        (F.lit(_LOW) - k.bitwiseAND(F.lit(_LOW))).cast("int").alias("position")))


def likeness(one: Column, other: Column) -> Column:
    """Share of different hashes that two arrays of hashes have in common, from 0 to 1; 1 if both are empty."""
    both = F.size(F.array_union(one, other))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / both)


def as_text(hashes: Column) -> Column:
    """A fingerprint's hashes as one string of hexadecimal numbers."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(_LOW))))), " ")


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the winnowed hashes of ``text_col`` as ``name`` and their places as ``name_positions``.

    Every row keeps its other columns; columns of these names are replaced.
    Equal texts have equal fingerprints.
    """
    return (docs.withColumn("__marks", winnowed(F.col(text_col)))
            .withColumns({name: F.col("__marks.hash"), f"{name}_positions": F.col("__marks.position")}).drop("__marks"))
