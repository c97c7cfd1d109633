"""Medians and ranks that never hold a whole group in one task.

Values are first reduced to the different ones with their counts, which
Spark combines before the shuffle. However many rows share a value, such as
a zero for a missing figure, it then is one row. The different values of a
group are then counted in narrow ranges. Running counts over the ranges tell
in which one the middle lies, or how many values are above each range, so that
only values of one range are ever sorted together. Approximate medians use
Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows without a value to rank are dealt to this many join keys.
_UNRANKED_KEYS = 512


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns where null matches null (a null group is a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in on])


def value_range(value: str) -> Column:
    """Number of the narrow range that a value lies in, rising with the value; each is about a thousandth of its values wide."""
    v = F.col(value).cast("double")
    return F.when(F.isnan(v), F.lit(float("inf"))).otherwise(F.signum(v) * F.floor(F.log1p(F.abs(v)) * 1000))


def median_of_counts(counts: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """Exact median per group of values given with their counts.

    ``counts`` has ``value``, ``n`` (how often it occurs) and ``known`` (how many
    of these are real figures rather than filled in). The median is the middle
    value or the mean of the two middle ones, null for a group without real
    figures. Every group gets a row; null values count as absent.
    """
    present = F.when(F.col(value).isNotNull(), F.col("n")).otherwise(0)
    counted = counts.select(*groups, value, present.alias("__n"), "known", value_range(value).alias("__range"))
    whole = Window.partitionBy(*groups)
    upto = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (counted.groupBy(*groups, "__range").agg(F.sum("__n").alias("__in"), F.sum("known").alias("__known"))
              .withColumn("__before", F.sum("__in").over(upto) - F.col("__in"))
              .withColumn("__all", F.sum("__in").over(whole)).withColumn("__known", F.sum("__known").over(whole)))

    def holds_middle(before: Column, n: Column) -> Column:
        return (n > 0) & (before + n > F.floor((F.col("__all") - 1) / 2)) & (before <= F.floor(F.col("__all") / 2))

    chosen = ranges.filter(holds_middle(F.col("__before"), F.col("__in")) | (F.col("__all") == 0))
    # Both uses of the counts read all of their columns, so that Spark computes them once.
    inside = null_safe_join(counted.filter("known >= 0"), chosen, [*groups, "__range"])
    running = F.sum("__n").over(Window.partitionBy(*groups, "__range").orderBy(value)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = inside.withColumn("__upto", F.col("__before") + running)
    middle = holds_middle(F.col("__upto") - F.col("__n"), F.col("__n"))
    return located.groupBy(*groups).agg(F.when(F.max("__known") > 0, F.avg(F.when(middle, F.col(value)))).alias(out))


def zero_filled_median(df: DataFrame, groups: list[str], value: str, out: str,
                       blank_as_zero: bool = True) -> DataFrame:
    """Median with missing values counted as 0; null when no member has a value.

    ``df`` holds one row per member of each group in scope. Every group in
    ``df`` gets a row. With ``blank_as_zero`` false, missing values are
    skipped instead of counted as 0.
    """
    number = F.col(value).cast("double")
    filled = F.coalesce(number, F.lit(0.0)) if blank_as_zero else number
    counts = (df.select(*groups, filled.alias("__z"), number.isNotNull().cast("int").alias("__has"))
              .groupBy(*groups, "__z").agg(F.count(F.lit(1)).alias("n"), F.sum("__has").alias("known")))
    return median_of_counts(counts, groups, "__z", out)


def zero_filled_medians(df: DataFrame, groups: list[str], values: dict[str, str]) -> DataFrame:
    """Several zero-filled medians per group (``out -> value column``) in one pass.

    The value columns are stacked into one long column tagged by series and
    the medians pivoted back.
    """
    stacked = None
    for out, value in values.items():
        part = df.select(*groups, F.lit(out).alias("__series"), F.col(value).cast("double").alias("__val"))
        stacked = part if stacked is None else stacked.unionByName(part)
    med = zero_filled_median(stacked, ["__series", *groups], "__val", "__m")
    return med.groupBy(*groups).agg(*[F.max(F.when(F.col("__series") == out, F.col("__m"))).alias(out)
                                      for out in values])


def approx_zero_filled_median(df: DataFrame, groups: list[str], value: str, out: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate zero-filled median with Spark's percentile sketch.

    The sketch merges map-side, so a group of any size is summarised in
    bounded memory; with ``accuracy`` 10000 the returned value's rank is
    within n/10000 of the middle. Null when no member has a value.
    """
    z = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    return df.groupBy(*groups).agg(
        F.when(F.max(F.col(value).isNotNull().cast("int")) == 1,
               F.percentile_approx(z, 0.5, accuracy)).alias(out))


def dense_rank_desc(df: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: dense rank of ``value`` within its group, highest first.

    Equal values share a rank; a null value has no rank. Only different
    values are ranked. Rows without a value have nothing to find there and are
    dealt over many join keys, so that they don't meet in one task.
    """
    known = F.col(value).isNotNull()
    values = (df.filter(known).select(*groups, F.col(value).alias("__value")).distinct()
              .withColumn("__range", value_range("__value")))
    higher = Window.partitionBy(*groups).orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (values.groupBy(*groups, "__range").agg(F.count(F.lit(1)).alias("__in"))
              .withColumn("__above", F.coalesce(F.sum("__in").over(higher), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy(*groups, "__range").orderBy(F.desc("__value")))
    ranks = (null_safe_join(values, ranges, [*groups, "__range"]).withColumn(out, (F.col("__above") + inside).cast("int"))
             .select(*groups, "__value", out, F.lit(0).alias("__deal")))
    dealt = (df.withColumn("__value", F.col(value))
             .withColumn("__deal", F.when(known, 0).otherwise(1 + F.pmod(F.xxhash64(*df.columns), F.lit(_UNRANKED_KEYS)))
                         .cast("int")))
    return null_safe_join(dealt, ranks, [*groups, "__value", "__deal"], "left").drop("__value", "__deal")
