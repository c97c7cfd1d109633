"""Token counts of documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import read, text_slices
from metraz.llm.bpe import MergeTable

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = r"[\s\v\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Here a space doesn't belong to the word after it but to a longer run of white space.
_LONG_RUN = f"{_SPACE} (?:{_SPACE}|$)"
#: Words whose counts a worker remembers; it starts anew beyond that.
MEMO_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TokenCounter:
    """Counts tokens of text slices: each different word with its leading space is merged once."""

    def __init__(self, tokenizer_json: str):
        self.table = MergeTable(tokenizer_json)
        self.special = regex.compile("|".join(map(regex.escape, self.table.special)) or r"(?!)")
        self.memo: dict[str, int] = {}

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece on its own."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = [p for p in dict.fromkeys(pieces) if p not in self.memo]
        mixed = {p: PRE_TOKENS.findall(p) for p in new if not p[1:].isalpha() or p[0] != " "}
        flat = list(dict.fromkeys([*(p for p in new if p not in mixed), *chain.from_iterable(mixed.values())]))
        if flat:
            counts = self.table.merge([t.encode() for t in flat])[1].tolist()
            known = dict(zip(flat, counts))
            self.memo.update((p, known[p]) for p in new if p not in mixed)
            self.memo.update((p, sum(map(known.__getitem__, part))) for p, part in mixed.items())
        return np.fromiter(map(self.memo.__getitem__, pieces), np.int64, len(pieces))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, _LONG_RUN)
        for name in self.table.special:
            odd = pc.or_(odd, pc.match_substring(texts, name))
        whole = pc.if_else(odd, "", texts)
        split = pc.split_pattern(whole, " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        words = split.flatten().dictionary_encode()
        each = self.count_pieces([" " + w for w in words.dictionary.to_pylist()])
        sums = np.concatenate([[0], np.cumsum(each[words.indices.to_numpy()])])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        first = words.take(pa.array(begins)).cast(pa.string()).to_pylist()
        total = sums[ends] - sums[begins + 1] + self.count_pieces(first)
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            text = texts[i].as_py()
            total[i] = len(self.special.findall(text)) + sum(self._count_runs(s) for s in self.special.split(text))
        return total

    def _count_runs(self, text: str) -> int:
        return int(self.count_pieces(PRE_TOKENS.findall(text)).sum())


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the tokenizer library for the given file, without
    added begin or end tokens; a special token's string inside a text counts as
    that token. Null texts count as empty. Every row gives one row, repeated
    ids and null ids too; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for part in text_slices(batches, max_bytes=16 << 20):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64()),
                 pa.array(counter.count(part["text"]), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents by the 50k byte-level vocabulary."""
    return token_counts(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
