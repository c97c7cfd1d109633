"""Keeping the newest revision of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_revision(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (put newest first).

    Planned as a shuffle on the keys and a sort within each key; Spark
    applies its window group limit so each task keeps only the winner.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))
