"""Flattening landed pages into one row per landed value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metraz.operators.sizing import broadcast_if_small

PAGE_COLUMNS = ("doc_id", "ingestion_date", "variable_id", "page")


def landed_units(pages: DataFrame, keep: tuple[str, ...] = PAGE_COLUMNS) -> DataFrame:
    """One row per unit of every page, its values as the arrays ``year``, ``val`` and ``attribute_id``.

    A shuffle of such rows moves a unit's code and name once instead of once
    per value. ``year`` is as in :func:`flatten_pages`.
    """
    units = pages.select(*keep, F.inline("results"))
    return units.select(
        *keep, F.col("id").alias("teryt_code"), F.col("name").alias("unit_name"),
        F.transform("values", lambda v: v["year"].try_cast("int")).alias("year"),
        F.col("values.val").alias("val"), F.col("values.attrId").alias("attribute_id"))


def unpack_values(units: DataFrame) -> DataFrame:
    """One row per value of :func:`landed_units`; the other columns and the partitioning stay."""
    arrays = ["year", "val", "attribute_id"]
    rest = [c for c in units.columns if c not in arrays]
    return units.select(*rest, F.inline(F.arrays_zip(*arrays)))


def newest_values(pages: DataFrame) -> DataFrame:
    """The landed values without those that a landing of a later date replaces.

    What is left of a unit, variable and year was landed on one date, or has no
    readable year. Only whole units are shuffled and sorted, never all values.
    """
    units = landed_units(pages).withColumn("__day", F.coalesce(F.unix_date("ingestion_date"), F.lit(-10**9)))
    later = (Window.partitionBy("teryt_code", "variable_id").orderBy(F.desc("__day"))
             .rangeBetween(Window.unboundedPreceding, -1))
    left = (units.withColumn("__left", F.array_except("year", F.flatten(F.collect_set("year").over(later))))
            .filter(F.size("__left") > 0).drop("__day"))
    return (unpack_values(left).filter(F.col("year").isNull() | F.array_contains("__left", F.col("year")))
            .drop("__left"))


def flatten_pages(pages: DataFrame, keep: tuple[str, ...] = PAGE_COLUMNS) -> DataFrame:
    """One row per unit and value of every page.

    Null or empty ``results`` and ``values`` arrays give no rows. ``year`` is
    the integer of its string, null when it is not an integer.
    """
    units = pages.select(*keep, F.inline(F.col("results")))
    values = units.select(
        *keep,
        F.col("id").alias("teryt_code"),
        F.col("name").alias("unit_name"),
        F.inline(F.col("values")))
    return values.select(
        *keep, "teryt_code", "unit_name",
        F.col("year").try_cast("int").alias("year"),
        F.col("val").alias("val"),
        F.col("attrId").alias("attribute_id"))


def file_copies(pages: DataFrame) -> DataFrame:
    """How many times each file was delivered (reads only the file id column)."""
    return pages.groupBy("doc_id").agg(F.count(F.lit(1)).alias("__copies"))


def each_file_once(pages: DataFrame) -> DataFrame:
    """The pages without repeated deliveries; only files delivered more than once are shuffled."""
    repeated = broadcast_if_small(file_copies(pages).filter("__copies > 1").select("doc_id"))
    return (pages.join(repeated, "doc_id", "left_anti")
            .unionByName(pages.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))


def count_once_per_file(values: DataFrame, pages: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Count ``values`` per ``keys`` as if every file had been delivered once.

    Copies of a file carry identical values, so a file's count for a key
    is its count over all copies divided by its number of copies. Values
    are first reduced to one row per key and file (map-side combined), and
    only that small aggregate meets the per-file copy counts.
    """
    per_file = values.groupBy(*keys, "doc_id").agg(F.count(F.lit(1)).alias("__n"))
    weighted = per_file.join(file_copies(pages), "doc_id")
    # Keys may hold nulls (a year that is not an integer); grouping keeps them.
    return weighted.groupBy(*keys).agg(
        F.sum((F.col("__n") / F.col("__copies")).cast("long")).alias(out))
