"""Removing passages that repeat across documents, found from fixed blocks of words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metraz.llm.batches import as_bytes, cut_lineage, read, text_slices

_FACTOR = 0x9E3779B97F4A7C15
_WORD = re.compile(rb"[^ \t-\r]+")
_SLICE = 8 << 20
#: Windows are dealt to buckets by their hash; a task holds one bucket, the windows of about this much text.
_BUCKET_BYTES = 32 << 20
#: What tells a row from others: its id, and a digest of its text in case different texts share the id.
_ROW = np.dtype([("id", "<i8"), ("digest", "<i8")])
_SHARE = "bucket int, keys binary, at binary, docs binary, begins binary"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of words of each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    names = as_bytes(words.dictionary)
    each = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    codes = words.indices.to_numpy()
    real = np.fromiter(map(bool, names), bool, len(names))[codes]
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return each[codes[real]], np.diff(np.concatenate([[0], np.cumsum(real)])[ends], prepend=0)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbours, put together from runs of powers of two."""
    out, done, power, size = None, 0, hashes, 1
    while True:
        if width & size:
            if out is None:
                out = power
            else:
                n = len(hashes) - done - size + 1
                out = out[:max(n, 0)] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[done:done + max(n, 0)]
            done += size
        if 2 * size > width:
            break
        n = max(len(hashes) - 2 * size + 1, 0)
        power = power[:n] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[size:size + n]
        size *= 2
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def _planes(values: np.ndarray) -> bytes:
    """32-bit steps between rising numbers, byte by byte, so that Spark compresses the many zero bytes."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def _row_keys(part: pa.RecordBatch, id_col: str) -> np.ndarray:
    keys = np.empty(part.num_rows, _ROW)
    keys["id"], keys["digest"] = part[id_col].cast(pa.int64()).to_numpy(), part["__digest"].to_numpy()
    return keys


def _by_row(rows: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different rows in order, where the places of each begin, and the places sorted by row."""
    order = np.lexsort((place, rows["digest"], rows["id"]))
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])[:len(rows)])
    return rows[first], first, place[order]


def _group_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys begins, and its length."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return starts, np.diff(np.append(starts, len(keys)))


def settle_blocks(keys: np.ndarray, docs: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of a slice are hits among its own documents, and which to compare with other slices.

    A window that two documents of the slice share is a hit wherever it stands.
    Two occurrences speak for it elsewhere: the smallest document in which it is
    an indexed block, and the largest document.
    """
    order = np.argsort(keys)
    starts, sizes = _group_starts(keys[order])
    hit = np.zeros(len(keys), bool)
    if len(keys):
        least, most = (f.reduceat(docs[order], starts) for f in (np.minimum, np.maximum))
        hit[order] = np.repeat(least < most, sizes)
    sent = ~hit
    shared = np.flatnonzero(hit)
    shared = shared[np.lexsort((docs[shared], keys[shared]))]
    starts, sizes = _group_starts(keys[shared])
    sent[shared[starts + sizes - 1]] = True
    blocks = shared[indexed[shared]]
    sent[blocks[_group_starts(keys[blocks])[0]]] = True
    return hit, sent


def settle_windows(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of a slice repeat a smaller document of the slice, and which to compare with other slices."""
    order = np.argsort(keys)
    starts, sizes = _group_starts(keys[order])
    repeat = np.zeros(len(keys), bool)
    if len(keys):
        repeat[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], starts), sizes)
    return repeat, ~repeat


def _shares(keys: np.ndarray, at: np.ndarray, ids: np.ndarray, begins: np.ndarray, buckets: int, kind: type,
            settle: Callable[..., tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Deal windows to buckets by their hash: one row per bucket with hashes, places and the documents they lie in.

    ``settle`` gets the hash, document and place of each window and tells which
    are found within the slice and which other slices have to see. The found
    ones travel in one row without hashes, so that a passage that very many
    documents share is no larger in its bucket than any other.
    """
    owner = np.searchsorted(begins, at, side="right") - 1
    found, sent = settle(keys, ids["id"][owner], at - begins[owner])
    rows = []

    def add(bucket: int, hashes: bytes, places: np.ndarray) -> None:
        used = np.unique(np.searchsorted(begins, places, side="right") - 1)
        rows.append((bucket, hashes, _planes(places), ids[used].tobytes(), _planes(begins[used])))

    if found.any():
        first = owner[np.argmax(found)]
        add(int((ids["id"][first] ^ ids["digest"][first]) % buckets), b"", at[found])
    keys, at = keys[sent], at[sent]
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    keys, at = keys[order].astype(kind), at[order]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b, (s, e) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if e > s:
            add(b, keys[s:e].tobytes(), at[s:e])
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["bucket", "keys", "at", "docs", "begins"])


def _meet(shares: DataFrame, buckets: int, kind: type, choose: Callable[..., np.ndarray]) -> DataFrame:
    """Bring equal windows of all slices together; per document, the places of the windows found or chosen.

    ``choose`` gets for windows sorted by hash: the group's first index of each, its document and its place.
    """

    def met(table: pa.Table) -> pa.Table:
        keys, docs, owners, places, known, found = [], [], [], [], 0, []
        for row in range(table.num_rows):
            k, a, d, b = (table[c][row].as_py() for c in ("keys", "at", "docs", "begins"))
            at, begins, rows = _from_planes(a), _from_planes(b), np.frombuffer(d, _ROW)
            owner = np.searchsorted(begins, at, side="right") - 1
            place = (at - begins[owner]).astype(np.int32)
            if not k:
                found.append((rows[owner], place))
                continue
            keys.append(np.frombuffer(k, kind))
            docs.append(rows)
            owners.append((owner + known).astype(np.int32))
            known += len(rows)
            places.append(place)
        if keys:
            order = np.argsort(np.concatenate(keys), kind="stable")
            key, owner, place = (np.concatenate(x)[order] for x in (keys, owners, places))
            rows = np.concatenate(docs)
            starts, sizes = _group_starts(key)
            picked = choose(starts, sizes, rows["id"][owner], place)
            found.append((rows[owner[picked]], place[picked]))
        return pa.Table.from_batches([_replies(*map(np.concatenate, zip(*found)), buckets)])

    def gathered(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.repeat(np.frombuffer(d, _ROW), np.frombuffer(n, np.int32))
                               for d, n in zip(table["docs"].to_pylist(), table["sizes"].to_pylist())])
        place = np.concatenate([np.frombuffer(p, np.int32) for p in table["places"].to_pylist()])
        rows, first, place = _by_row(rows, place)
        places = [_planes(p) for p in np.split(place, first[1:])]
        return pa.table([*(pa.array(rows[c].copy(), pa.int64()) for c in _ROW.names), pa.array(places, pa.binary())],
                        ["__id", "__digest", "__places"])

    found = shares.groupBy("bucket").applyInArrow(met, "reply int, docs binary, sizes binary, places binary")
    return found.groupBy("reply").applyInArrow(gathered, "__id long, __digest long, __places binary")


def _replies(rows: np.ndarray, place: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places sorted by document, in one row for all documents that a later task handles together."""
    ids, first, place = _by_row(rows, place)
    sizes = np.diff(np.append(first, len(place)))
    reply = (((ids["id"] ^ ids["digest"]).astype(np.uint64) * np.uint64(_FACTOR)) >> np.uint64(32)) % np.uint64(buckets)
    rows = []
    for r in np.unique(reply):
        chosen = np.flatnonzero(reply == r)
        at = np.concatenate([place[first[i]:first[i] + sizes[i]] for i in chosen])
        rows.append((int(r), ids[chosen].tobytes(), sizes[chosen].astype(np.int32).tobytes(), at.tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      ["reply", "docs", "sizes", "places"])


def repeated_windows(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows of ``window`` words that also occur in a document with a smaller id.

    Columns ``__id``, ``__digest`` (of the text) and ``__places`` (packed word positions at which such
    windows start). Runs of neighbouring windows make up a maximal repeat.

    Every document is cut into blocks of half a window that don't overlap;
    they are the index. All rolling windows of that length probe it. Any
    repeat of ``window`` words holds a whole block of the earlier document, so
    only windows around a hit, on either side, can repeat; these are then
    compared in full. No pair of documents is ever formed. Each slice of text
    settles what its own documents share before anything is shuffled.
    """
    block = window // 2
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // _BUCKET_BYTES))
    texts = docs.select(F.col(id_col).cast("long").alias("__id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("__digest")).filter(
        "__id is not null and text is not null")

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=_SLICE):
            hashes, sizes = word_hashes(part["text"])
            begins = np.cumsum(sizes) - sizes
            left = np.repeat(begins + sizes, sizes) - np.arange(len(hashes))
            at = np.flatnonzero(left >= block)
            real = sizes > 0
            yield _shares(rolling(hashes, block)[at], at, _row_keys(part, "__id")[real], begins[real], buckets, np.uint32,
                          lambda keys, doc, place: settle_blocks(keys, doc, place % block == 0))

    def hits(starts: np.ndarray, sizes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
        indexed = place % block == 0
        first = np.minimum.reduceat(np.where(indexed, doc, np.iinfo(np.int64).max), starts)
        last = np.maximum.reduceat(doc, starts)
        return (doc > np.repeat(first, sizes)) | (indexed & (doc < np.repeat(last, sizes)))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, _SLICE):
            part = part.filter(pc.is_valid(part["__places"]))
            hashes, sizes = word_hashes(part[text_col])
            begins = np.cumsum(sizes) - sizes
            change = np.zeros(len(hashes) + 1, np.int32)
            for begin, size, places in zip(begins.tolist(), sizes.tolist(), part["__places"].to_pylist()):
                hit = _from_planes(places)
                np.add.at(change, begin + np.clip(hit - (window - block), 0, size), 1)
                np.add.at(change, begin + np.clip(hit + 1, 0, size), -1)
            left = np.repeat(begins + sizes, sizes) - np.arange(len(hashes))
            at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (left >= window))
            real = sizes > 0
            yield _shares(rolling(hashes, window)[at], at, _row_keys(part, id_col)[real], begins[real], buckets, np.uint64,
                          lambda keys, doc, place: settle_windows(keys, doc))

    def later(starts: np.ndarray, sizes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
        return doc > np.repeat(np.minimum.reduceat(doc, starts), sizes)

    near = cut_lineage(_meet(texts.mapInArrow(probes, _SHARE), buckets, np.uint32, hits))
    return _meet(with_places(docs, near, id_col, text_col).mapInArrow(around, _SHARE), buckets, np.uint64, later)


def with_places(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All of ``docs`` with their digest and places, or nulls.

    Both uses of this join in one plan deal out the same rows in the same way,
    so that Spark moves the texts only once.
    """
    same = (docs[id_col].cast("long") == places["__id"]) & (F.xxhash64(docs[text_col]) == places["__digest"])
    return docs.join(places, same, "left").drop("__id")


def cut_words(text: bytes, places: bytes, window: int) -> tuple[bytes, int]:
    """The text without the words that the windows at ``places`` cover, and how many words went."""
    spans = [m.span() for m in _WORD.finditer(text)]
    change = np.zeros(len(spans) + 1, np.int64)
    at = _from_planes(places)
    at = at[at + window <= len(spans)]
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
    out, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        out.append(text[at:spans[first][0]])
        at = spans[after][0] if after < len(spans) else spans[-1][1]
    return b"".join([*out, text[at:]]), int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns and rows of ``docs``, with repeated passages cut from the text, and ``n_words`` and ``n_removed``.

    A word goes if a run of ``window`` words around it also occurs in a document
    with a smaller id, judged on the input. Words are parted by ASCII white
    space; what stays keeps its white space. Null texts stay null, with 0 words.
    Rows with the same id never remove each other's words; rows without id stay
    as they are and remove nothing. Columns named like the added ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    again = repeated_windows(docs, window, id_col, text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    names = [*docs.columns, "n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, _SLICE):
            texts, words, removed = as_bytes(part[text_col]), [], []
            for i, places in enumerate(part["__places"].to_pylist()):
                words.append(len((texts[i] or b"").split()))
                gone = 0
                if places and texts[i]:
                    texts[i], gone = cut_words(texts[i], places, window)
                removed.append(gone)
            new = {text_col: pa.array(texts, pa.binary()).cast(part[text_col].type), "n_words": pa.array(words, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)

    return with_places(docs, again, id_col, text_col).mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words cut as repeats of 50 words or more, and a digest of the words that stay."""
    cut = remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def cut_repeats_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go."""
    cut = remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
