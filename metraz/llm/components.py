"""Connected components of a link table, without holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metraz.llm.batches import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has columns ``a`` and ``b`` (long). Links to itself or with a
    null end are ignored, so a node without other links has no row.

    Each round points every node at its smallest neighbour, follows the
    pointers to their ends and shrinks the links to those ends, until no
    link is left. The minima are combined before the shuffle and joins read
    stored tables with one row per node on the other side, so adaptive
    execution can split a node with very many links.
    """
    left = cut_lineage(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("hi") != F.col("lo"))).distinct())
    roots = None
    while roots is None or not left.isEmpty():
        step = _follow(left.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")))
        to = step.select(F.col("node").alias("__from"), F.col("component").alias("__to"))
        if roots is None:
            roots = step
        else:
            moved = (roots.join(to, roots["component"] == to["__from"], "left")
                     .select("node", F.coalesce("__to", "component").alias("component")))
            roots = cut_lineage(moved.unionByName(step))
        high = left.join(to, left["hi"] == to["__from"]).select(F.col("__to").alias("x"), "lo")
        both = (high.join(to, high["lo"] == to["__from"], "left")
                .select("x", F.coalesce("__to", "lo").alias("y")).filter("x != y"))
        left = cut_lineage(both.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")).distinct())
    return roots


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the end of its chain; pointers always lead to smaller nodes."""
    pointers = cut_lineage(pointers.withColumn("moved", F.lit(True)))
    while not pointers.filter("moved").isEmpty():
        to = pointers.select(F.col("node").alias("__from"), F.col("component").alias("__to"))
        pointers = cut_lineage(
            pointers.join(to, pointers["component"] == to["__from"], "left")
            .select("node", F.coalesce("__to", "component").alias("component"), F.col("__to").isNotNull().alias("moved")))
    return pointers.drop("moved")
