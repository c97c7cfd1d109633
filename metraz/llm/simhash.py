"""Near-duplicate documents by SimHash fingerprints, found by a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import as_bytes, cut_lineage, read, spanning_stars, text_slices, whole_groups
from metraz.llm.components import connected_components

SEED = 42
_TAIL_BITS = 32
_STEP = 4


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A-Z count as a-z. A bit is 1 if it is set in over half of the XXH64
    hashes of the word shingles, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED)
              for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(t, shingle_words) for t in as_bytes(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(hashed, "doc_id long, fingerprint long"))


def trie_pairs(group: np.ndarray, side: np.ndarray, tail: np.ndarray, prints: np.ndarray,
               max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of a group that differ in at most ``max_bits`` bits.

    Each group is a binary trie over ``tail`` (side 0), or a pair of tries
    (sides 1 and 2) of which only pairs across are wanted. A node is a range
    of the sorted rows. Pairs of nodes go down bit by bit together; a pair is
    dropped as soon as the bits in which its two paths differ exceed the budget.
    """
    order = np.lexsort((tail, side, group))
    _, gid = np.unique(group[order], return_inverse=True)
    keys = ((gid.astype(np.uint64) * np.uint64(2) + (side[order] == 2).astype(np.uint64)) << np.uint64(_TAIL_BITS)
            ) | tail[order].astype(np.uint64)
    prints = prints[order].astype(np.uint64)  # of signed numbers, bitwise_count counts the absolute value
    tries, first = np.unique(keys >> np.uint64(_TAIL_BITS), return_index=True)
    last = np.append(first[1:], len(keys))
    alone = side[order][first] == 0
    nodes = np.stack([first[alone], last[alone]])
    right = np.flatnonzero((tries[1:] == tries[:-1] + np.uint64(1)) & (tries[1:] % np.uint64(2) == 1) & ~alone[1:]) + 1
    pairs = np.stack([first[right - 1], last[right - 1], first[right], last[right], np.zeros_like(right)])
    found: list[np.ndarray] = []

    def settle(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        found.append(np.stack([a, b])[:, np.bitwise_count(prints[a] ^ prints[b]) <= max_bits])
        return pairs[:, ~single]

    def middle(low: np.ndarray, bit: int) -> np.ndarray:
        mask = np.uint64((1 << (bit + 1)) - 1)
        return np.searchsorted(keys, (keys[low] & ~mask) | np.uint64(1 << bit))

    pairs = settle(pairs)
    for bit in range(_TAIL_BITS - 1, -1, -1):
        nodes = nodes[:, nodes[1] - nodes[0] > 1]
        if not nodes.size and not pairs.size:
            break
        cut = middle(nodes[0], bit)
        a, b, c, d, differ = pairs
        left, right = middle(a, bit), middle(c, bit)
        pairs = settle(np.concatenate([
            np.stack([nodes[0], cut, cut, nodes[1], np.ones_like(cut)]),
            np.stack([a, left, c, right, differ]), np.stack([left, b, right, d, differ]),
            np.stack([a, left, right, d, differ + 1]), np.stack([left, b, c, right, differ + 1])], axis=1))
        nodes = np.concatenate([np.stack([nodes[0], cut]), np.stack([cut, nodes[1]])], axis=1)
    a, b = np.concatenate(found, axis=1)
    return order[a], order[b]


def fingerprint_links(prints: DataFrame, max_bits: int = 2, node_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per different ``fingerprint`` and its ``node``.
    The fingerprint is cut into four blocks: two close ones agree in at
    least two of them, so for each choice of two blocks as the top of the
    trie only subtries below the same top have to meet. Subtries with more
    than ``node_rows`` rows are first split into pairs of deeper nodes, which
    drops the pairs beyond the budget; each task then joins whole subtries. Of
    the links in a task only a spanning forest leaves it.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    blocks = 4
    edges = [64 * i // blocks for i in range(blocks + 1)]

    def moved(parts: list[int]) -> Column:
        """The fingerprint's blocks in the given order, as one long."""
        out = F.lit(0).cast("long")
        for i in parts:
            width = edges[i + 1] - edges[i]
            block = F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << width) - 1))
            out = F.shiftleft(out, width).bitwiseOR(block)
        return out

    tops = []
    for k, top in enumerate(combinations(range(blocks), 2)):
        rest = [i for i in range(blocks) if i not in top]
        tops.append(F.struct(F.xxhash64(F.lit(k), moved(list(top))).alias("pair"), moved(rest).alias("tail")))
    rows = (prints.withColumn("top", F.explode(F.array(*tops)))
            .select("node", "fingerprint", "top.pair", "top.tail", F.lit(0).alias("side"), F.lit(0).alias("used"),
                    F.lit(max_bits).alias("budget")))
    ready = _split_large(rows, node_rows)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            x = {c: table[c].to_numpy() for c in table.column_names}
            i, j = trie_pairs(x["pair"], x["side"], x["tail"], x["fingerprint"], max_bits)
            a, b = spanning_stars(x["node"][i], x["node"][j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (ready.select("pair", "side", "tail", "fingerprint", "node").repartition("pair")
            .sortWithinPartitions("pair").mapInArrow(joined, "a long, b long"))


def _split_large(rows: DataFrame, node_rows: int) -> DataFrame:
    """Replace pairs of trie nodes with over ``node_rows`` rows by the pairs of their descendants."""
    done = None
    while True:
        rows = cut_lineage(rows)
        large = cut_lineage(rows.groupBy("pair").agg(
            F.count(F.lit(1)).alias("n"), ((F.min("side") == 0) | (F.min("side") != F.max("side"))).alias("both"))
            .filter(F.col("n") > node_rows).select("pair", "both"))
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, "pair", "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = _descend(rows.join(large.filter("both").select("pair"), "pair", "left_semi"))


def _descend(rows: DataFrame) -> DataFrame:
    """Each row in all pairs of nodes ``_STEP`` bits deeper that stay within the budget."""
    masks = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(m.bit_count()).alias("cost")) for m in range(1 << _STEP)])
    own = F.expr(f"cast(shiftright(tail, {_TAIL_BITS - _STEP} - used) & {(1 << _STEP) - 1} as int)")
    return (rows.withColumn("own", own)
            .withColumn("m", F.explode(F.filter(masks, lambda m: m["cost"] <= F.col("budget"))))
            .withColumn("other", F.col("own").bitwiseXOR(F.col("m.mask")))
            .withColumn("new_side", F.when((F.col("side") > 0) | (F.col("m.mask") == 0), F.col("side"))
                        .when(F.col("own") < F.col("other"), 1).otherwise(2))
            .select("node", "fingerprint",
                    F.xxhash64("pair", F.when(F.col("new_side") == 2, F.col("other")).otherwise(F.col("own")),
                               F.when(F.col("new_side") == 2, F.col("own")).otherwise(F.col("other"))).alias("pair"),
                    "tail", F.col("new_side").alias("side"), (F.col("used") + _STEP).alias("used"),
                    (F.col("budget") - F.col("m.cost")).alias("budget")))


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                       text_col: str = "text", node_rows: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable by links. Null, empty and
    blank texts have fingerprint zero and link like any other. Rows with one
    id count as one document. A row without id gets the component of its exact
    fingerprint if a row with an id has it, else null, and connects nothing.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    prints = cut_lineage(add_fingerprints(docs, shingle_words, id_col, text_col))
    nodes = cut_lineage(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = fingerprint_links(nodes, max_bits, node_rows)
    repeated = (prints.filter("doc_id is not null").groupBy("doc_id")
                .agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).filter("x != y"))
    same_id = (prints.join(repeated.select("doc_id"), "doc_id", "left_semi").join(nodes, "fingerprint")
               .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    found = connected_components(links.unionByName(same_id))
    labels = cut_lineage(nodes.join(found, "node", "left")
                         .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(labels, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash components of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash_components(read(spark, root, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without near copies: of each SimHash component the one with the smallest id stays.

    Rows are told apart by id and text. So different texts that share an id, or
    have none, are judged like any others; rows without id come last in their
    component. Rows with the same id and text collapse to one.
    """
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = simhash_components(rows, id_col="__row").select(F.col("doc_id").alias("__row"), "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = (rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id")
            .agg(F.min(first)["__row"].alias("__row")).select("__row"))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
