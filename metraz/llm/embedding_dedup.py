"""Near-duplicate embeddings by random hyperplanes, confirmed by cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import cut_lineage, read, spanning_stars, whole_groups
from metraz.llm.components import connected_components

BLOCK_ROWS = 2000


def hash_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a signature and number of tables.

    The bits leave a few unrelated vectors in a bucket; the tables then find a
    pair exactly at ``cosine`` with probability ``recall``, closer pairs more often.
    """
    bits = max(4, round(math.log2(max(rows, 1) / 8 + 1)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree)))


def _unit_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id``, the vector of length 1 as bytes and its digest; both null if it can't be compared."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for values in batch["vector"]:
                x = np.array(values.as_py() or [], float)  # null components become NaN
                x = x / np.abs(x).max() if x.size and np.isfinite(x).all() and x.any() else np.zeros(0)
                vectors.append((x / np.linalg.norm(x)).tobytes() if x.size else None)
            digests = [v and blake2b(v, digest_size=16).digest() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(vectors, pa.binary()), pa.array(digests, pa.binary())],
                                             ["vec_id", "unit", "digest"])

    return (rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .mapInArrow(scaled, "vec_id long, unit binary, digest binary"))


def bucket_links(node: np.ndarray, copies: np.ndarray, part: np.ndarray, table: int, signatures: np.ndarray,
                 units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one bucket, or across its two parts: vectors newly linked to each node, and a spanning forest.

    A pair that shares an earlier table's bucket was counted there.
    """
    counts = np.zeros(len(node), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    split = part.min() != part.max()
    for start in range(0, len(node), 256):
        close = units[start:start + 256] @ units.T >= cosine
        i, j = np.nonzero(close)
        i += start
        wanted = (i < j) & (part[i] != part[j]) if split else i < j
        i, j = i[wanted], j[wanted]
        fresh = ~(signatures[i, :table] == signatures[j, :table]).any(axis=1)
        np.add.at(counts, i[fresh], copies[j[fresh]])
        np.add.at(counts, j[fresh], copies[i[fresh]])
        ends.append(spanning_stars(node[i], node[j]))
    a, b = (np.concatenate(x) for x in zip(*ends))
    return counts, *spanning_stars(a, b)


def embedding_links(rows: DataFrame, cosine: float = 0.95, recall: float = 0.995, id_col: str = "vec_id",
                    vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their cosine is at least ``cosine``, in double precision.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links and ``kept`` marks the vector that has
    it. Vectors that are null, empty, zero or hold null or non-finite values
    link with nothing, nor do vectors of different lengths. Ids should be
    unique; rows without id keep a row without links, and are kept.

    Equal vectors are taken together first. Several tables of sign bits then
    bring likely pairs into one bucket, where every pair is checked. Buckets
    over ``BLOCK_ROWS`` vectors are dealt out as pairs of blocks. What leaves a
    task is a count and at most one link for each vector, never the pairs.
    """
    vectors = cut_lineage(_unit_vectors(rows, id_col, vector_col).withColumn("digest", F.when(F.col("vec_id").isNotNull(), F.col("digest"))))
    classes = cut_lineage(vectors.filter("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")))
    bits, tables = hash_shape(classes.count(), cosine, recall)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [np.frombuffer(u) for u in batch["unit"].to_pylist()]
            keys = np.zeros((len(units), tables), np.int32)
            sizes = np.array([len(u) for u in units])
            for size in np.unique(sizes):
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                chosen = np.flatnonzero(sizes == size)
                above = (np.stack([units[i] for i in chosen]) @ planes > 0).reshape(-1, tables, bits)
                keys[chosen] = above @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["copies"], batch["unit"], pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.array(keys.tolist(), pa.list_(pa.int32()))], ["node", "copies", "unit", "signature", "keys"])

    dealt = (classes.select("node", "copies", "unit")
             .mapInArrow(signed, "node long, copies long, unit binary, signature binary, keys array<int>")
             .select("node", "copies", "unit", "signature", F.posexplode("keys").alias("table", "key"))
             .withColumn("bucket", F.xxhash64("table", "key", F.length("unit"))).drop("key"))
    large = cut_lineage(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_ROWS)
                        .select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")))
    blocks = (dealt.join(large, "bucket", "left").fillna(1, ["parts"])
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("group", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in whole_groups(batches, "group", min_rows=2 * BLOCK_ROWS):
            x = {c: found[c].to_numpy() for c in ("group", "node", "copies", "part", "table")}
            edges = np.flatnonzero(np.diff(x["group"], prepend=~x["group"][0], append=~x["group"][-1]))
            out = []
            for s, e in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if e - s < 2:
                    continue
                units = np.stack([np.frombuffer(u) for u in found["unit"][s:e].to_pylist()])
                signatures = np.stack([np.frombuffer(k, np.int32) for k in found["signature"][s:e].to_pylist()])
                counts, a, b = bucket_links(x["node"][s:e], x["copies"][s:e], x["part"][s:e], int(x["table"][s]), signatures,
                                            units, cosine)
                some = counts > 0
                out += [(x["node"][s:e][some], counts[some], x["node"][s:e][some]), (b, np.zeros_like(b), a)]
            columns = [np.concatenate([o[i] for o in out] or [np.zeros(0, np.int64)]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "to"])

    found = cut_lineage(blocks.select("group", "node", "copies", "part", "table", "unit", "signature").repartition("group")
                        .sortWithinPartitions("group").mapInArrow(linked, "node long, links long, to long"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = cut_lineage(classes.join(links, "node", "left").join(components, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    return (vectors.select("vec_id", "digest").join(labels, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more, whatever their labels."""
    return embedding_links(read(spark, root, "embeddings"))
