"""Gap-free surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metraz.sources.tables import workspace_dir

# monotonically_increasing_id puts the partition id in the upper 31 bits
# and the row position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], key: str,
                start: Column | int = 1, checkpoint: bool = True) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start + 1, ...`` in ``order``.

    The rows are range-partitioned and sorted on ``order``; each row's key
    is its position in its partition plus the number of rows in all
    earlier partitions. Only the per-partition counts (one row per
    partition) are combined, so no task ever holds the whole table. The
    sorted data is checkpointed so the counts and the keys see the same
    partitioning. ``order`` must be total for a deterministic result.
    ``start`` may be a one-row column expression such as a literal.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    # No explicit partition count: adaptive execution may merge adjacent
    # ranges of a small input, which keeps the global order intact.
    ranged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("__mid", F.monotonically_increasing_id()))
    if checkpoint:
        workspace_dir(spark)
        ranged = ranged.checkpoint(eager=True)
    located = (ranged
               .withColumn("__part", F.shiftright(F.col("__mid"), _POSITION_BITS))
               .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    counts = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the window below runs over at most
    # spark.sql.shuffle.partitions rows.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"))
    start_col = F.lit(start) if isinstance(start, int) else start
    return (located.join(F.broadcast(offsets), "__part")
            .withColumn(key, (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__pos") + start_col)
                        .cast("long"))
            .drop("__mid", "__part", "__pos", "__before"))


def next_key_start(existing: DataFrame, key: str) -> DataFrame:
    """One-row frame ``__start``: the largest existing key plus one, or 1 if empty."""
    return existing.agg((F.coalesce(F.max(key), F.lit(0)) + F.lit(1)).cast("long").alias("__start"))


def extend_keys(new_rows: DataFrame, existing: DataFrame, order: list[Column | str], key: str) -> DataFrame:
    """Number ``new_rows`` continuing after the largest ``key`` of ``existing``."""
    start = next_key_start(existing, key)
    numbered = number_rows(new_rows, order, "__k0", start=0)
    return (numbered.crossJoin(F.broadcast(start))
            .withColumn(key, (F.col("__k0") + F.col("__start")).cast("long"))
            .drop("__k0", "__start"))
