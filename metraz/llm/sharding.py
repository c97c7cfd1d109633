"""Even placement of documents on shards that hardly changes when a shard comes or goes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.llm.batches import read

#: A prime, so that every step length visits all slots.
TABLE_SIZE = 65_537


def shard_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """Which shard holds each slot of the lookup table.

    Every shard has its own order of preference over all slots: a start and a
    step length from hashes of its name. The shards take turns, each claiming
    the first slot of its order that is still free, until the table is full. So
    shares differ by one slot at most, and without one shard nearly all other
    slots stay where they are.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be different names, at least one and no more than slots")
    names = sorted(shards)
    at = [xxhash.xxh64_intdigest(n, 1) % size for n in names]
    step = [xxhash.xxh64_intdigest(n, 2) % (size - 1) + 1 for n in names]
    table = np.full(size, -1, np.int32)
    for turn in range(size):
        k = turn % len(names)
        while table[at[k]] >= 0:
            at[k] = (at[k] + step[k]) % size
        table[at[k]] = k
    return np.array(names)[table]


def assign_shards(rows: DataFrame, shards: list[str], key_col: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by a hash of ``key_col``; columns of these names are replaced.

    Equal keys share a shard; null keys share one too. The lookup table always
    has ``TABLE_SIZE`` rows, so it is broadcast and no row is shuffled.
    """
    table = rows.sparkSession.createDataFrame(
        list(enumerate(shard_table(shards).tolist())), "slot int, shard string")
    slot = F.pmod(F.xxhash64(key_col), F.lit(TABLE_SIZE)).cast("int")
    placed = rows.drop("slot", "shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among 64."""
    return assign_shards(read(spark, root, "documents").select("doc_id"), [f"shard-{i:03d}" for i in range(64)])
