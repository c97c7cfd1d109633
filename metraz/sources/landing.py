"""Landed API pages.

Pages arrive either as the ``landing_docs`` table (one row per landed
file with its nested ``results``) or as raw JSON files laid out as
``<root>/ingestion_date=<date>/variable_id=<id>/<file>.json``. Both give
the same columns: doc_id, ingestion_date, variable_id, page, results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metraz.sources.schemas import PAGE_SCHEMA
from metraz.sources.tables import read_table


def read_landing_docs(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages table."""
    return read_table(spark, root, "landing_docs")


def read_landing_json(spark: SparkSession, root: str) -> DataFrame:
    """Read landed JSON pages with the fixed nested schema.

    Each file holds one JSON document (pretty-printed or not); other fields
    are ignored. A malformed file fails the read instead of silently giving
    no rows. ``ingestion_date`` and ``variable_id`` come from the folder
    names. A file name like ``page-3_doc-77.json`` gives ``page`` and
    ``doc_id``; without them the page is 0 and the id a hash of the path.
    """
    raw = (spark.read
           .schema(T.StructType([*PAGE_SCHEMA.fields,
                                 T.StructField("ingestion_date", T.DateType()),
                                 T.StructField("variable_id", T.IntegerType())]))
           .option("multiLine", "true")
           .option("mode", "FAILFAST")
           .option("basePath", root)
           .json(f"{root.rstrip('/')}/ingestion_date=*/variable_id=*/*.json"))
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")

    def number(label: str) -> F.Column:
        return F.regexp_extract(name, rf"(?:^|_){label}-(-?\d+)", 1)

    return raw.select(
        F.coalesce(number("doc").try_cast("long"), F.xxhash64(path)).alias("doc_id"),
        "ingestion_date", "variable_id",
        F.coalesce(number("page").try_cast("int"), F.lit(0)).alias("page"),
        "results")
