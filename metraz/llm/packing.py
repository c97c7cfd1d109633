"""Packing token pieces into sequences of limited length with a grouping genetic algorithm."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import cut_lineage, read, text_slices
from metraz.llm.codec import codec_of
from metraz.llm.token_counts import tokenizer_file

Packing = list[list[int]]
#: Text encoded at once: only ids are kept here, so slices can be larger than where texts are decoded too.
SLICE_BYTES = 8 << 20


def best_fit(bins: Packing, items: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put each item, longest first, into the fullest bin that has room for it; open a bin where none has."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        if left > lengths[item]:
            insort(room, (left - lengths[item], k))
    return bins


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, rng: Random) -> Packing:
    """Give ``one`` well-filled bins of ``other`` whole.

    Its own bins that share an item with them are dissolved, which removes the
    duplicates; what they held besides is placed again by best fit.
    """
    best = sorted(other, key=lambda b: -sum(lengths[i] for i in b))[: max(1, len(other) // 2)]
    given = rng.sample(best, max(1, len(best) // 2))
    taken = {i for b in given for i in b}
    kept, displaced = [], []
    for b in one:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(kept + given, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, start: Packing, seed: int = 0, population: int = 6,
           generations: int = 12) -> Packing:
    """The packing with the fewest bins that one island finds; ends early once no packing can be smaller.

    ``start`` holds bins that came with the items; the first member builds on them.
    """
    rng = Random(seed)
    items = list(range(len(lengths)))
    placed = {i for b in start for i in b}
    least = -(-sum(lengths) // capacity)

    def rank(p: Packing) -> tuple[int, int]:
        return len(p), -sum(sum(lengths[i] for i in b) ** 2 for b in p)

    members = [best_fit([], items, lengths, capacity)]
    if len(members[0]) > least:
        members.append(best_fit(start, [i for i in items if i not in placed], lengths, capacity))
        while len(members) < population:  # a random part is placed first, so that members differ
            first = rng.sample(items, len(items) // 4)
            rest = set(items).difference(first)
            members.append(best_fit(best_fit([], first, lengths, capacity), list(rest), lengths, capacity))
    members.sort(key=rank)
    for _ in range(generations if len(members) > 1 else 0):
        if len(members[0]) <= least:
            break
        children = [crossover(*rng.sample(members, 2), lengths, capacity, rng) for _ in range(population // 2)]
        members = sorted(members + children, key=rank)[:population]
    return members[0]


def _island(capacity: int, epoch: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The function that packs one island's pieces in an epoch."""

    def packed(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        number_of, lengths = int(key[0]), [int(n) for n in part["length"]]
        came = part.reset_index(drop=True).groupby("__group").indices.values()
        bins = evolve(lengths, capacity, [b.tolist() for b in came], seed=number_of)
        offsets, numbers, free = [], [], []
        for number, b in enumerate(bins):
            at = 0
            for i in b:
                offsets.append(at)
                at += lengths[i]
            numbers += [(epoch << 56) + (number_of << 24) + number] * len(b)
            free += [capacity - at] * len(b)
        return part.drop(columns=["__group", "__island"]).iloc[[i for b in bins for i in b]].assign(
            sequence_id=numbers, offset=offsets, __free=free)

    return packed


def pack(pieces: DataFrame, capacity: int = 4096, island_rows: int = 4000, epochs: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in as few sequences as can be found.

    ``pieces`` has a column ``length`` (1 to ``capacity``) and any others, which
    stay; columns named like the added ones are replaced. Repeated rows are
    packed each. Null lengths raise an error.

    Islands of about ``island_rows`` pieces evolve apart. After an epoch their
    full sequences settle. The others migrate whole, each with one of the best
    filled ones that isn't full, to fewer islands, where they are dissolved and
    combined anew; this repeats until one island is left or ``epochs`` is reached.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset").withColumn("__group", F.lit(None).cast("long")))
    columns = [f for f in pieces.schema.fields if f.name != "__group"]
    schema = pieces.select(*[f.name for f in columns]).schema.add("sequence_id", "long").add("offset", "long").add(
        "__free", "long")
    settled: list[DataFrame] = []
    rows = pieces.count()
    for epoch in range(epochs):
        islands = max(1, -(-rows // island_rows))
        last = islands == 1 or epoch == epochs - 1

        place = F.coalesce("__group", F.monotonically_increasing_id())
        packed = cut_lineage(pieces.withColumn("__island", F.pmod(F.xxhash64(place), F.lit(islands)))
                             .groupBy("__island").applyInPandas(_island(capacity, epoch), schema))
        if last:
            settled.append(packed.drop("__free"))
            break
        loose = (F.col("__free") > capacity // 64) | ((F.col("__free") > 0) & (F.pmod(F.xxhash64("sequence_id"), F.lit(64)) == 0))
        settled.append(packed.filter(~loose).drop("__free"))
        pieces = packed.filter(loose).withColumn("__group", F.col("sequence_id")).drop("sequence_id", "offset", "__free")
        rows = pieces.count()
        if not rows:
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every document followed by ``end_id``, cut only where longer than ``capacity``.

    Columns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). A null or empty text is the end
    id alone. Repeated and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            rows = [(doc, start // capacity, start, min(capacity, len(ids) // 4 - start),
                     ids[4 * start:4 * (start + capacity)])
                    for doc, ids in zip(part["doc_id"].to_pylist(), (i + end for i in codec.encode(part["text"])))
                    for start in range(0, len(ids) // 4, capacity)]
            names = ["doc_id", "piece", "start", "length", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document lies, with a CRC-32 of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_json, capacity=capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens (49k word-level vocabulary)."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packing of the documents that earlier stages kept.

    A null or empty text takes one token, its end. Rows without id and repeated
    rows are packed like any others. No documents give no rows.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
