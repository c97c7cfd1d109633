"""Reading the source tables and writing result tables.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of files).
Results are written as Parquet folders under a caller-chosen location;
every writer replaces data and schema, or appends, and never deletes a
path it did not create in the same call.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.sources.schemas import TABLE_SCHEMAS

LOOKUP_TABLES = ("variable_catalog", "ingestion_config", "quality_attribute", "credit_parameter")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of a table for a file stream source.

    Written as a one-alternative glob so that the stream source accepts a
    table stored as a single file as well as a folder of files.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference pass)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and result tables.

    It is the session's ``spark.checkpoint.dir`` (the folder every executor
    can reach). Jobs that write tables or cut lineage need it to be set.
    On a local master with nothing set, a fresh private folder on this
    machine is used, since there the driver is the only executor.
    """
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    directory = sc_dir or sc.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        directory = tempfile.mkdtemp(prefix="metraz-")
    if not sc_dir:
        sc.setCheckpointDir(directory)
        directory = sc.getCheckpointDir() or directory
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the workspace for one run of a job."""
    return f"{workspace_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (data and schema) and return a reader of it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per written table: its name and row count, read back from storage.

    Counts come from the Parquet footers through a single union of
    ``count`` aggregates, so no table passes through the driver.
    """
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_fingerprint(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """Identity of a set of source tables: path, size and modification time of every file, in subfolders too.

    Spark lists the files and puts them together in one job that opens none of
    them, so the driver gets one row, however many files there are.
    """
    paths = {name: table_path(root, name) for name in names}
    there = [path for path in paths.values() if exists(spark, path)]
    parts = [f"{name}:{path}:{path in there}" for name, path in paths.items()]
    if there:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there)
        parts += map(str, files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(
            F.xxhash64("path", "length", "modificationTime"))).first())
    return uuid.uuid5(uuid.NAMESPACE_URL, "|".join(sorted(parts))).hex
