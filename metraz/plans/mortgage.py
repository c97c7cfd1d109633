"""Mortgage burden: what a dwelling costs per month under credit scenarios.

Every county-year (or county in one year) is scored against a scenario
table. The scenario tables are fixed grids, so they are broadcast and the
county side keeps its partitioning; the output grows as counties times
scenarios and is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.functions.constants import (
    DEFAULT_FLOOR_AREA,
    DEFAULT_LOAN_YEARS,
    DEFAULT_RATE,
    DEFAULT_REPORT_YEAR,
    PTI_HIGH,
    PTI_MID,
)
from metraz.functions.expressions import monthly_payment, pti_colour, safe_divide
from metraz.operators.sizing import broadcast_if_small
from metraz.plans.analytics import calendar_years, county_year_panel, with_credit
from metraz.plans.dimensions import axis_rate, credit_settings, param_rate, scenario_grid
from metraz.plans.star import Star, open_star
from metraz.sources.tables import table_path

#: Counties are looked up by price per income in bands of about a ten-thousandth of it.
_BANDS = 10_000
BURDEN_COLUMNS = ["property_price", "loan_amount", "monthly_payment", "payment_to_income", "pti_colour"]


def mortgage_burden_columns(panel: DataFrame, rate: F.Column, down_payment: F.Column,
                            loan_years: F.Column, floor_area: F.Column) -> DataFrame:
    """Add price, loan, instalment, payment-to-income and colour to a scored panel.

    ``panel`` has price, gross_salary, net_to_gross and bank_margin.
    """
    price = F.col("price") * floor_area.cast("double")
    loan = price * (F.lit(1.0) - down_payment.cast("double"))
    payment = monthly_payment(loan, rate, F.col("bank_margin"), loan_years)
    pti = safe_divide(payment, F.col("gross_salary") * F.col("net_to_gross"))
    return (panel
            .withColumn("property_price", price)
            .withColumn("loan_amount", loan)
            .withColumn("monthly_payment", payment)
            .withColumn("payment_to_income", pti)
            .withColumn("pti_colour", pti_colour(F.col("payment_to_income"))))


def _score_pairs(counties: DataFrame, grid: DataFrame) -> DataFrame:
    """Every county paired with every scenario, generated in parallel.

    One year's counties are few rows, so after coalescing they would sit
    in one partition and one task would emit every pair. When the county
    side passes the size check it is broadcast and the scenario grid,
    spread over the cores, drives the output; otherwise the fixed-size
    grid is broadcast to the county partitions.
    """
    small = broadcast_if_small(counties, 100_000)
    if small is not counties:
        cores = grid.sparkSession.sparkContext.defaultParallelism
        return grid.repartition(cores).crossJoin(small)
    return counties.crossJoin(F.broadcast(grid))


def default_mortgage_burden(star: Star) -> DataFrame:
    """Per county and year: the default scenario (5.75%, minimum down payment, 25 years, 50 m2)."""
    p = with_credit(county_year_panel(star), star)
    scored = mortgage_burden_columns(p, F.lit(DEFAULT_RATE), F.col("min_down_payment"),
                                     F.lit(DEFAULT_LOAN_YEARS), F.lit(DEFAULT_FLOOR_AREA))
    return scored.select("teryt_code", "year", *BURDEN_COLUMNS)


def mortgage_burden(star: Star, year: int = DEFAULT_REPORT_YEAR, scenarios: DataFrame | None = None) -> DataFrame:
    """Every current county in ``year`` against every scenario (rate, down payment, term, area).

    ``scenarios`` defaults to the full 44,100-row grid; it must be bounded,
    as it is broadcast to every county partition.
    """
    spark = star.fact_market.sparkSession
    grid = scenarios if scenarios is not None else scenario_grid(spark)
    p = with_credit(county_year_panel(star).filter(F.col("year") == year), star)
    scored = mortgage_burden_columns(_score_pairs(p, grid), F.col("rate"), F.col("down_payment"),
                                     F.col("loan_years"), F.col("floor_area"))
    return scored.select("teryt_code", "rate", "down_payment", "loan_years", "floor_area", *BURDEN_COLUMNS)


def payment_rate_curve(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Per county: the default loan's instalment along the 0-12% rate axis in ``year``."""
    spark = star.fact_market.sparkSession
    p = with_credit(county_year_panel(star).filter(F.col("year") == year), star)
    curve = p.crossJoin(F.broadcast(axis_rate(spark)))
    loan = F.col("price") * F.lit(float(DEFAULT_FLOOR_AREA)) * (F.lit(1.0) - F.col("min_down_payment"))
    return curve.select("teryt_code", "rate",
                        monthly_payment(loan, F.col("rate"), F.col("bank_margin"),
                                        F.lit(DEFAULT_LOAN_YEARS)).alias("monthly_payment"))


def burden_bands() -> list[F.Column]:
    """Aggregates: counties with a high, medium and low payment-to-income ratio, and those without one."""
    ratio = F.col("payment_to_income")
    return [F.count_if(ratio > PTI_HIGH).alias("high_counties"),
            F.count_if((ratio > PTI_MID) & (ratio <= PTI_HIGH)).alias("medium_counties"),
            F.count_if(ratio <= PTI_MID).alias("low_counties"),
            F.count_if(ratio.isNull()).alias("unscored_counties")]


def rate_stress_test(star: Star) -> DataFrame:
    """Per year and base rate: counties by mortgage burden of the default loan, and the people in the hardest hit.

    Bands follow the payment-to-income ratio: high above 0.50, medium above
    0.35, low below. Counties without a ratio are unscored.
    """
    rates = F.broadcast(param_rate(star.fact_market.sparkSession).select("rate"))
    p = with_credit(county_year_panel(star).select("year", "price", "gross_salary", "population"), star).crossJoin(rates)
    ratio = F.col("payment_to_income")
    scored = mortgage_burden_columns(p, F.col("rate"), F.col("min_down_payment"), F.lit(DEFAULT_LOAN_YEARS),
                                     F.lit(DEFAULT_FLOOR_AREA))
    bands = scored.groupBy("year", "rate").agg(
        *burden_bands(),
        F.sum(F.when(ratio > PTI_HIGH, F.col("population"))).alias("high_population"))
    counts = [c for c in bands.columns if c not in ("year", "rate")]
    return (calendar_years(star).crossJoin(rates).join(bands, ["year", "rate"], "left").fillna(0, counts)
            .select("year", "rate", *counts))


def ratio_bands(counties: DataFrame) -> DataFrame:
    """Counties by price per income, to find how many lie beyond a limit without comparing it with each.

    ``counties`` has ``price``, ``income``, their quotient ``per_income`` and the number ``n`` of
    such counties. A row per ``side`` (sign of the quotient) and ``band`` of its size,
    gaps included, has the counties in and next to the band (``near``) and the number of those ``beyond``.
    """
    size = F.abs("per_income")
    bands = (counties.filter(size > 0)
             .groupBy(F.signum("per_income").alias("side"), F.floor(F.log(size) * _BANDS).alias("band"))
             .agg(F.sum("n").alias("n"), F.collect_list(F.struct("price", "income", "n")).alias("members")))
    grid = (bands.groupBy("side").agg(F.min("band").alias("first"), F.max("band").alias("last"))
            .select("side", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("band")))
    downwards = Window.partitionBy("side").orderBy(F.desc("band"))
    return grid.join(bands, ["side", "band"], "left").select(
        "side", "band", F.coalesce(F.sum("n").over(downwards.rowsBetween(Window.unboundedPreceding, -2)), F.lit(0)).alias("beyond"),
        F.flatten(F.collect_list("members").over(downwards.rowsBetween(-1, 1))).alias("near"))


def score_loan_scenarios(star: Star, scenarios: DataFrame, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """In how many counties each scenario is out of reach, strained or affordable in ``year``.

    ``scenarios`` has ``scenario_id``, ``rate``, ``down_payment``, ``loan_years`` and
    ``floor_area``, of any number of rows; a null setting takes the default
    scenario's. A county's ratio is its price per income times a factor of the
    scenario. So a limit on the ratio is one on price per income, looked up in
    :func:`ratio_bands`; only counties next to it are computed, which keeps the
    bands exact. The work grows with the scenarios, not with scenarios times counties.
    Bands are those of :func:`rate_stress_test`.
    """
    credit = F.broadcast(credit_settings(star.param_credit).select("min_down_payment", "bank_margin"))
    chosen = scenarios.crossJoin(credit).select(
        "scenario_id", F.coalesce(F.col("rate").cast("double"), F.lit(DEFAULT_RATE)).alias("rate"),
        (F.lit(1.0) - F.coalesce(F.col("down_payment").cast("double"), "min_down_payment")).alias("borrowed"),
        F.coalesce("loan_years", F.lit(DEFAULT_LOAN_YEARS)).alias("loan_years"),
        F.coalesce("floor_area", F.lit(DEFAULT_FLOOR_AREA)).cast("double").alias("floor_area"), "bank_margin")

    def instalment(price: F.Column) -> F.Column:
        return monthly_payment(price * F.col("floor_area") * F.col("borrowed"), "rate", "bank_margin", "loan_years")

    def ratio(county: F.Column) -> F.Column:
        return instalment(county["price"]) / county["income"]

    def above(limit: float) -> F.Column:
        return F.aggregate("near", F.col("beyond"), lambda n, c: n + F.when(ratio(c) > limit, c["n"]).otherwise(0))

    panel = county_year_panel(star).filter(F.col("year") == year)
    income = F.col("gross_salary") * F.col("net_to_gross")
    # Without a price the ratio is 0 on any income.
    counties = (with_credit(panel.select("price", "gross_salary"), star)
                .groupBy("price", F.when((F.col("price") == 0) & (income != 0), 1.0).otherwise(income).alias("income"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("per_income", safe_divide("price", "income")).checkpoint())
    per_income = F.col("per_income")
    total = counties.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("counties"),
                         F.coalesce(F.sum(F.when(per_income.isNotNull(), F.col("n"))), F.lit(0)).alias("scored"),
                         F.min("per_income").alias("least"), F.max("per_income").alias("most"))
    # Rounding can change the order of counties that are this close.
    close = F.lit(1e-9)
    ends = counties.crossJoin(F.broadcast(total.select("least", "most"))).agg(*[
        F.collect_list(F.when(F.abs(per_income - F.col(end)) <= F.abs(end) * close, F.struct("price", "income"))).alias(end)
        for end in ("least", "most")])
    bands = ratio_bands(counties).checkpoint()
    reach = bands.groupBy("side").agg(F.min("band").alias("first"), F.max("band").alias("last"))

    scored = (chosen.withColumn("factor", instalment(F.lit(1.0))).withColumn("side", F.signum("factor"))
              .crossJoin(F.broadcast(total.select("counties", "scored"))).crossJoin(F.broadcast(ends))
              .join(F.broadcast(reach), "side", "left"))
    lookup = broadcast_if_small(bands)
    for name, limit in (("above_high", PTI_HIGH), ("above_mid", PTI_MID)):
        band = F.floor(F.log(safe_divide(F.lit(limit), F.abs("factor"))) * _BANDS)
        scored = (scored.withColumn("band", F.greatest("first", F.least("last", band)))
                  .join(lookup, ["side", "band"], "left")
                  .withColumn(name, F.coalesce(above(limit), F.lit(0))).drop("band", "near", "beyond"))
    known = F.when(F.col("factor").isNotNull(), F.col("scored")).otherwise(0)
    lowest = F.array_min(F.transform(F.when(F.col("factor") < 0, F.col("most")).otherwise(F.col("least")), ratio))
    return scored.select("scenario_id", F.col("above_high").alias("high_counties"),
                         (F.col("above_mid") - F.col("above_high")).alias("medium_counties"),
                         (known - F.col("above_mid")).alias("low_counties"),
                         (F.col("counties") - known).alias("unscored_counties"), lowest.alias("lowest_payment_to_income"))


# Jobs over the source tables: each opens the star refreshed from ``root``.

def default_mortgage_burden_job(spark: SparkSession, root: str) -> DataFrame:
    return default_mortgage_burden(open_star(spark, root))


def mortgage_burden_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return mortgage_burden(open_star(spark, root), year)


def payment_rate_curve_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return payment_rate_curve(open_star(spark, root), year)


def rate_stress_test_job(spark: SparkSession, root: str) -> DataFrame:
    return rate_stress_test(open_star(spark, root))


def score_loan_scenarios_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return score_loan_scenarios(open_star(spark, root), spark.read.parquet(table_path(root, "loan_scenarios")), year)
