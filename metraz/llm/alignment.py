"""How the tokens of two tokenizers cover the same text: overlapping pairs, common boundaries, usual partners."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import read, text_slices
from metraz.llm.bpe import byte_letters
from metraz.llm.token_counts import PRE_TOKENS, tokenizer_file
from metraz.sources.tables import new_run_dir, overwrite_table

#: Text whose pairs are numbered together; a task holds one such block at a time.
BLOCK_BYTES = 2 << 20
#: Text aligned at once.
BATCH_BYTES = 1 << 18
#: What begins at a link: a token on both sides (and so a group), only one of the first side, or only one of the second.
BOTH, FIRST, SECOND = range(3)

_ALIGNED = "block long, doc_id long, n_links long, links binary, pairs array<long>, counts array<long>"
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


class TokenPair:
    """Both tokenizers and the bytes that each of their tokens stands for."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        spec = json.loads(byte_level_json)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"] for t in spec["added_tokens"]}
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        a = {i: bytes(map(of_letter.__getitem__, t)) for t, i in vocab.items() if t not in special}
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made) or spec["normalizer"]:
            raise ValueError("the byte-level vocabulary must keep every byte and number its tokens in the order of its merges")
        self.encoder = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS.pattern, special_tokens={},
                                         mergeable_ranks={b: i for i, b in a.items()})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_sizes = np.zeros(max(a) + 1, np.int64)
        self.a_sizes[list(a)] = [len(b) for b in a.values()]
        self.b_sizes = np.array([len(b) for b in self.b], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where there is no text or the pieces don't give it back with its leading space."""
        if text:
            spaced, b = " " + text, self.pieces.encode(text)
            if b"".join(map(self.b.__getitem__, b)) == spaced.encode():
                return np.array(self.encoder.encode_ordinary(spaced), np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def link(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of all texts in text order: the pair ``a << 32 | b``, what begins there, and the number for each text.

        Each token start of one side finds the token of the other side that
        covers it; both directions together give every overlap once.
        """
        ids = [self.encode(t) for t in texts]
        a, b = (self._starts([i[side] for i in ids], sizes) for side, sizes in enumerate((self.a_sizes, self.b_sizes)))
        a, b = a.assign(a_start=a["start"]), b.assign(b_start=b["start"])
        of_a = pd.merge_asof(a.rename(columns={"id": "a"}), b.rename(columns={"id": "b"}), on="start", by="doc")
        of_b = pd.merge_asof(b.rename(columns={"id": "b"}), a.rename(columns={"id": "a"}), on="start", by="doc")
        of_b = of_b[of_b["a_start"] != of_b["start"]]
        begins = np.concatenate([np.where(of_a["b_start"] == of_a["start"], BOTH, FIRST), np.full(len(of_b), SECOND)]).astype(np.int8)
        columns = {c: np.concatenate([of_a[c].to_numpy(np.int64), of_b[c].to_numpy(np.int64)]) for c in ("doc", "start", "a", "b")}
        order = np.argsort(columns["start"], kind="stable")
        return ((columns["a"] << 32 | columns["b"])[order], begins[order], np.bincount(columns["doc"], minlength=len(texts)))

    @staticmethod
    def _starts(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
        """Tokens of all documents laid end to end, with the byte at which each starts."""
        flat = np.concatenate([*ids, np.zeros(0, np.int64)])
        ends = np.cumsum(sizes[flat])
        return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "start": ends - sizes[flat], "id": flat})


@lru_cache(maxsize=1)
def _token_pair(byte_level_json: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_level_json, piece_model)


def pack_links(codes: np.ndarray, begins: np.ndarray) -> bytes:
    """Links of a document in few bytes: equal places of all numbers stand together, as the high ones are mostly zero."""
    return pa.compress((codes << 2 | begins).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_links(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    both = np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.int64)
    return both >> 2, both & 3


@lru_cache(maxsize=1)
def _numbers(size: int) -> np.ndarray:
    """The texts of all ids behind each separator that the text of groups has."""
    return np.array([[f"{mark}{i}" for i in range(size)] for mark in ",;|"], dtype=object)


def group_text(a: np.ndarray, b: np.ndarray, begins: np.ndarray) -> str:
    """Groups between common boundaries as ``a1,a2|b1;a3|b2,b3``, from the links of a document."""
    if not len(begins):
        return ""
    group = np.cumsum(begins == BOTH) - 1
    of_a, of_b = begins != SECOND, begins != FIRST
    n_a, n_b = np.bincount(group[of_a]), np.bincount(group[of_b])
    out = np.empty(int(of_a.sum() + of_b.sum()), dtype=object)
    names = _numbers(1 << max(int(a.max()), int(b.max()), 65_535).bit_length())
    opens = begins == BOTH
    out[np.arange(of_a.sum()) + (np.cumsum(n_b) - n_b)[group[of_a]]] = names[opens[of_a].astype(int), a[of_a]]
    out[np.arange(of_b.sum()) + np.cumsum(n_a)[group[of_b]]] = names[2 * opens[of_b], b[of_b]]
    return "".join(out.tolist())[1:]


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align two tokenizations of every text: byte-level BPE (A) and sentence pieces (B), which both see a leading space.

    Per row: ``doc_id``, the number of tokens ``n_a`` and ``n_b``, of ``n_groups``
    between boundaries that both sides share, and of ``n_links``, the pairs of
    tokens that overlap. A pair of ids counts as often as it is linked in all
    texts: ``n_best`` links have the highest count that their B id has with any A
    id, and ``count_sum`` adds the counts of the links. ``groups`` lists the ids
    of each group as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty, or changed by a tokenizer have zeros and no
    groups. Every row gives one row, repeated and null ids too; other columns
    of ``docs`` are not read.

    Documents are linked in blocks of bounded size. Each block meets only the
    counts of its own pairs, so no task holds the counts of the whole corpus.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_level_json, piece_model))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_pair(*shared.value)
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(text_slices(batches, max_bytes=BLOCK_BYTES)):
            found = [tokens.link(part["text"].to_pylist()) for part in text_slices(iter([block]), max_bytes=BATCH_BYTES)]
            pairs, begins, sizes = (np.concatenate(x) for x in zip(*found))
            codes, known = pd.factorize(pairs)
            counts = np.bincount(codes, minlength=len(known))
            often = np.argsort(-counts, kind="stable")
            place = np.empty_like(often)
            place[often] = np.arange(len(often))
            codes, ends = place[codes], np.cumsum(sizes).tolist()
            links = [pack_links(codes[s:e], begins[s:e]) for s, e in zip([0, *ends], ends)]
            rows = block.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array([first + number] * (rows + 1), pa.int64()), pa.array([*block["doc_id"].to_pylist(), None], pa.int64()),
                pa.array([*sizes.tolist(), None], pa.int64()), pa.array([*links, None], pa.binary()),
                pa.array([None] * rows + [known[often]], pa.list_(pa.int64())),
                pa.array([None] * rows + [counts[often]], pa.list_(pa.int64()))],
                ["block", "doc_id", "n_links", "links", "pairs", "counts"])

    blocks = overwrite_table(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                             .mapInArrow(linked, _ALIGNED), new_run_dir(spark, "token-links"))
    lists = blocks.filter("pairs is not null")
    totals = (lists.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy("pairs").agg(F.sum("counts").alias("n"))
              .withColumn("b", F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))))
    highest = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = totals.join(highest, "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    own = lists.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("code", "pairs")).join(totals, "pairs")

    def counted(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("code")
        ids, n, best = (pairs[c].to_numpy() for c in ("pairs", "n", "best"))
        out = []
        for doc, links, data in zip(*(rows[c].to_pylist() for c in ("doc_id", "n_links", "links"))):
            codes, begins = unpack_links(data, links)
            a, b = ids[codes] >> 32, ids[codes] & (1 << 32) - 1
            out.append((doc, int((begins != SECOND).sum()), int((begins != FIRST).sum()), int((begins == BOTH).sum()), links,
                        int(best[codes].sum()), int(n[codes].sum()), group_text(a, b, begins)))
        kinds = [*[pa.int64()] * 7, pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    texts = blocks.filter("links is not null").select("block", "doc_id", "n_links", "links")
    return texts.groupBy("block").cogroup(own.groupBy("of_block")).applyInArrow(counted, _RESULT)


def piece_file(name: str, folder: str | None = None) -> bytes:
    """A sentence piece model, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the 50k byte-level vocabulary and the 32k sentence pieces cover every document, with a digest of the groups."""
    aligned = align_tokens(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_file("piece_bpe_32k.model"))
    return aligned.select(*[c for c in aligned.columns if c != "groups"],
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
