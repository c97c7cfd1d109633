"""Medians and ranks against plain Python, and how many values are ever sorted together."""

from __future__ import annotations

import random
from statistics import median

from pyspark.sql import functions as F

from metraz.operators.quantiles import dense_rank_desc, median_of_counts, value_range, zero_filled_median


def test_medians_and_ranks_of_random_groups(spark):
    rng = random.Random(8)
    values = [0.0, -0.0, 1e-9, -3.5, 7.0, 7.0001, 1e12, -1e12, None] + [rng.uniform(-50, 9000) for _ in range(40)]
    rows = [(g, rng.choice(values[:rng.randint(1, len(values))])) for g in [None, *range(12)] for _ in range(rng.randint(1, 60))]
    rows += [(99, None)] * 3
    frame = spark.createDataFrame(rows, "g int, v double")
    of = {g: [v for h, v in rows if h == g] for g, _ in rows}
    for blank_as_zero in (True, False):
        got = {r["g"]: r["m"] for r in zero_filled_median(frame, ["g"], "v", "m", blank_as_zero).collect()}
        assert got.keys() == of.keys()
        for g, found in of.items():
            kept = [v or 0.0 for v in found] if blank_as_zero else [v for v in found if v is not None]
            assert got[g] == (median(kept) if any(v is not None for v in found) else None)
    for r in dense_rank_desc(frame, ["g"], "v", "rank").collect():
        assert r["rank"] == (None if r["v"] is None else 1 + len({v for v in of[r["g"]] if v is not None and v > r["v"]}))


def test_a_group_of_a_million_values_is_never_sorted_together(spark):
    million = spark.range(1, 1_000_001, numPartitions=8).select(F.lit(1).alias("g"), (F.col("id") / 7).alias("v"))
    together = million.groupBy(value_range("v")).count().agg(F.max("count")).first()[0]
    assert together <= 2000
    counts = million.withColumn("n", F.lit(3)).withColumn("known", F.lit(3))
    assert median_of_counts(counts, ["g"], "v", "m").first()["m"] == median([500_000 / 7, 500_001 / 7])
    ranked = dense_rank_desc(million, ["g"], "v", "rank")
    assert ranked.filter(F.col("rank") != 1_000_001 - F.round(F.col("v") * 7)).count() == 0
