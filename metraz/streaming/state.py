"""Tables that a stream keeps current and that survive a stop at any moment.

Every micro-batch writes its rows to a folder of its own and never touches
what is there already; a batch that runs again after a stop replaces only its
own folder. Folders without Spark's success marker don't count, so a reader
never sees half a write. The newest rows are picked when reading.
Every ``SNAPSHOT_EVERY`` batches the merged table is written out, and readers
start from there, so that reading costs don't grow with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.sources.tables import exists

SNAPSHOT_EVERY = 50
_SNAPSHOTS = "snapshots"


def check_owner(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse to start a new checkpoint on a table of another stream, whose batches it would replace."""
    if exists(spark, path) and not exists(spark, checkpoint):
        raise ValueError(f"the table at {path} belongs to a stream with another checkpoint; choose a new folder")


def _complete_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches that were written to the end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def stored_rows(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """All rows since the last snapshot and those in it, with the number of their ``batch``.

    ``before`` leaves out snapshots of that batch and later ones.
    """
    snapshots = [n for n in _complete_batches(spark, f"{path}/{_SNAPSHOTS}") if before is None or n < before]
    start = snapshots[-1] if snapshots else -1
    reads = [(path, n) for n in _complete_batches(spark, path) if n > start]
    reads += [(f"{path}/{_SNAPSHOTS}", start)] if snapshots else []
    if not reads:
        raise FileNotFoundError(f"the stream has written nothing to {path} yet")
    out = None
    for base in dict.fromkeys(b for b, _ in reads):
        part = spark.read.option("basePath", base).parquet(*[f"{base}/batch={n}" for b, n in reads if b == base])
        out = part if out is None else out.unionByName(part)
    return out.withColumn("batch", F.col("batch").cast("long"))


def write_batch(rows: DataFrame, path: str, batch: int, newest: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows that a micro-batch adds or changes, and from time to time a snapshot.

    ``newest`` picks the current rows from all stored ones.
    """
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    if batch % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        merged = newest(stored_rows(rows.sparkSession, path, before=batch)).drop("batch")
        merged.write.mode("overwrite").parquet(f"{path}/{_SNAPSHOTS}/batch={batch}")
