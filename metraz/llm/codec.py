"""Encoding documents to token ids with a word-level BPE vocabulary, and decoding them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import read, text_slices
from metraz.llm.bpe import MergeTable
from metraz.llm.lexicon import Lexicon, compile_lexicon
from metraz.llm.token_counts import tokenizer_file
from metraz.sources.tables import new_run_dir

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of a text that is already in lower case; a line feed ends a piece.
_WORDS_AND_ENDS = regex.compile(WORDS.pattern + r"|\n")
#: Text encoded at once: larger slices merge fewer repeated words, but their arrays take up to 25 times the text.
ENCODE_BYTES = 4 << 20


def normalized(text: str) -> str:
    """Composed (NFC) and in lower case letter by letter, so without the special form of a final sigma."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def gather(flat: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``flat`` from ``begins`` with ``counts`` entries, one after the other."""
    shift = begins - (np.cumsum(counts) - counts)
    return flat[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


class Codec:
    """Turns texts into ids and back, like the tokenizer library for the same file."""

    def __init__(self, tokenizer_json: str, lexicon: Lexicon | None = None):
        self.table = MergeTable(tokenizer_json)
        self.lexicon = lexicon
        self.special = regex.compile("(" + ("|".join(map(regex.escape, self.table.special)) or r"(?!)") + ")")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number for each: from the lexicon, else by merging."""
        data = [w.encode() for w in words]
        if self.lexicon is None:
            return self.table.merge(data) if data else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        rank = self.lexicon.find(data)
        unseen = np.flatnonzero(rank < 0)
        held = self.lexicon.begins[rank]
        counts = np.where(rank < 0, 0, self.lexicon.begins[rank + 1] - held).astype(np.int64)
        ids = gather(self.lexicon.ids, held.astype(np.int64), counts)
        begins = np.cumsum(counts) - counts
        if unseen.size:
            merged, sizes = self.table.merge([data[i] for i in unseen])
            begins[unseen] = len(ids) + np.cumsum(sizes) - sizes
            counts[unseen] = sizes
            ids = np.concatenate([ids, merged])
        return gather(ids, begins, counts), counts

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces without ASCII white space, all in a row, and the number for each piece."""
        found = _WORDS_AND_ENDS.findall(normalized("\n".join([*pieces, ""])))
        words = pa.array(found, pa.string()).dictionary_encode()
        names, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
        ends = codes == names.index("\n") if names else np.zeros(0, bool)
        ids, counts = self.encode_words([n if n != "\n" else "a" for n in names])
        counts_here = np.where(ends, 0, counts[codes])
        flat = gather(ids, (np.cumsum(counts) - counts)[codes], counts_here)
        total = np.cumsum(counts_here)[ends]
        return flat, np.diff(total, prepend=0)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts, "")
        odd = pa.array([False] * len(texts))
        for name in self.table.special:
            odd = pc.or_(odd, pc.match_substring(texts, name))
        split = pc.ascii_split_whitespace(pc.if_else(odd, "", texts))
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        pieces = split.flatten().dictionary_encode()
        ids, counts = self.encode_pieces(pieces.dictionary.to_pylist())
        codes = pieces.indices.to_numpy()
        here = counts[codes]
        data = gather(ids, (np.cumsum(counts) - counts)[codes], here).astype("<u4").tobytes()
        stops = (np.concatenate([[0], np.cumsum(here)])[ends] * 4).tolist()
        out = [data[s:e] for s, e in zip([0, *stops], stops)]
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            parts = self.special.split(texts[i].as_py())
            out[i] = b"".join(
                self.table.special[part].to_bytes(4, "little") if part in self.table.special
                else self.encode(pa.array([part]))[0] for part in parts)
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by spaces, as a tokenizer file without decoder gives them."""
        return " ".join(map(self.table.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec_of(tokenizer_json: str, lexicon_file: str | None = None) -> Codec:
    """The worker's codec; the lexicon is a file that Spark has sent to the executor."""
    return Codec(tokenizer_json, Lexicon(SparkFiles.get(lexicon_file)) if lexicon_file else None)


def frequent_words(docs: DataFrame, most: int, text_col: str = "text", at_least: int = 4) -> DataFrame:
    """The ``most`` frequent words of all texts with their counts.

    Each slice of text reports words that occur ``at_least`` times in it, so
    rare words aren't shuffled. A word's count may fall short by less than that
    per slice; this only decides which words the lexicon holds, never an id.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=16 << 20):
            pieces = pc.ascii_split_whitespace(part["text"]).flatten().value_counts()
            pieces = pieces.filter(pc.greater_equal(pieces.field("counts"), at_least))
            words: dict[str, int] = {}
            for piece, n in zip(pieces.field("values").to_pylist(), pieces.field("counts").to_pylist()):
                for word in WORDS.findall(normalized(piece or "")):
                    words[word] = words.get(word, 0) + n
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                             ["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most))


def ship_lexicon(docs: DataFrame, tokenizer_json: str, most: int = 100_000, text_col: str = "text") -> str:
    """Compile the frequent words of ``docs`` into a lexicon on every executor; returns the file's name.

    At most ``most`` words reach the driver, which bounds the file to a few MB.
    It lies in the session's shared folder, from which later executors get it too.
    """
    words = [r["word"] for r in frequent_words(docs, most, text_col).select("word").toLocalIterator()]
    ids, counts = Codec(tokenizer_json).encode_words(words)
    ends = (np.cumsum(counts) * 4).tolist()
    data = ids.tobytes()
    outputs = [data[s:e] for s, e in zip([0, *ends], ends)]
    spark = docs.sparkSession
    path = new_run_dir(spark, "lexicon")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop)
    out.write(compile_lexicon((w.encode(), i) for w, i in zip(words, outputs)))
    out.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_documents(docs: DataFrame, tokenizer_json: str, lexicon_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    Ids equal those of the tokenizer library without added special tokens. Null
    and empty texts have no ids. Every row gives one row, repeated and null ids
    too; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value, lexicon_file)
        for part in text_slices(batches, max_bytes=ENCODE_BYTES):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(codec.encode(part["text"]), pa.binary())],
                                             ["doc_id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encoded, "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the tokens of the ids as the tokenizer library decodes them; null ids are empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for part in text_slices(batches, "ids"):
            yield with_texts(codec, part["doc_id"], part["ids"].to_pylist())

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def with_texts(codec: Codec, doc_ids: pa.Array, ids: list[bytes | None]) -> pa.RecordBatch:
    """A batch of ids with the texts decoded from them."""
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), pa.array([codec.decode(i or b"") for i in ids])],
                                      ["doc_id", "ids", "text"])


def recode_documents(docs: DataFrame, tokenizer_json: str, lexicon_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """:func:`encode_documents` and :func:`decode_documents` in one step, with one codec in memory instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def recoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value, lexicon_file)
        for part in text_slices(batches, max_bytes=ENCODE_BYTES):
            yield with_texts(codec, part["doc_id"], codec.encode(part["text"]))

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(recoded, "doc_id long, ids binary, text string"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them (49k word-level vocabulary)."""
    docs, vocabulary = read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")
    coded = recode_documents(docs, vocabulary, ship_lexicon(docs, vocabulary))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
