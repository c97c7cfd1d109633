"""Scenarios are scored without pairing each with every county. All figures are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import CREDIT
from metraz.plans.mortgage import burden_bands, mortgage_burden_columns, ratio_bands, score_loan_scenarios
from metraz.plans.star import TABLES, Star


def test_scenarios_are_scored_exactly_without_meeting_every_county(spark):
    rng = random.Random(5)
    prices = [None, 0.0, 0.0, *[float(rng.randrange(2000, 20000)) for _ in range(400)]]
    pays = [None, 0.0, 5000.0, *[float(rng.randrange(3000, 12000)) for _ in range(400)]]
    panel = spark.createDataFrame([(2024, p, g) for p, g in zip(prices, reversed(pays))], "year int, price double, gross_salary double")
    star = Star(**dict.fromkeys(TABLES)).with_panel(panel)
    star.param_credit = spark.createDataFrame(CREDIT, "parameter_name string, parameter_value decimal(10,4), description string")
    odd = [(0.05, 1.0, 25, 50), (0.05, 1.5, 25, 50), (-0.05, 0.2, 25, 50), (-0.02, 0.2, 10, 40), (0.05, 0.2, 0, 50), (0.05, 0.2, -5, 50), (0.05, 0.2, 25, 0)]
    usual = [(rng.randrange(120) / 1000, rng.randrange(9) / 10, rng.randrange(5, 36), rng.randrange(20, 150)) for _ in range(200)]
    scenarios = spark.createDataFrame([(i, *s) for i, s in enumerate(odd + usual)],
                                      "scenario_id long, rate double, down_payment double, loan_years int, floor_area int")
    every = mortgage_burden_columns(
        panel.crossJoin(scenarios).withColumn("net_to_gross", F.lit(0.72)).withColumn("bank_margin", F.lit(0.02)),
        F.col("rate"), F.col("down_payment"), F.col("loan_years"), F.col("floor_area"))
    expected = every.groupBy("scenario_id").agg(*burden_bands(), F.min("payment_to_income").alias("lowest_payment_to_income"))
    got = score_loan_scenarios(star, scenarios)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    counties = (panel.select("price", F.col("gross_salary").alias("income"), F.lit(1).alias("n")).filter("income > 0")
                .withColumn("per_income", F.col("price") / F.col("income")))
    assert ratio_bands(counties).agg(F.max(F.size("near"))).first()[0] < 20
