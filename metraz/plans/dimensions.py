"""Member dimensions, the calendar and the scenario grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metraz.functions.constants import (
    CALENDAR_END,
    CALENDAR_START,
    DOWN_PAYMENT_GRID,
    FLOOR_AREA_GRID,
    LOAN_YEARS_GRID,
    MARKET_CATEGORIES,
    PARAM_BANK_MARGIN,
    PARAM_MIN_DOWN_PAYMENT,
    PARAM_NET_TO_GROSS,
    RATE_AXIS,
    RATE_GRID,
    RELIABILITY_BANDS,
    SIZE_BAND_ORDER,
    UNKNOWN_SIZE_ORDER,
)
from metraz.operators.keys import number_rows
from metraz.sources.tables import read_table


def market_variables(variables: DataFrame) -> DataFrame:
    """Variables feeding the market fact, active or not."""
    return variables.filter(F.col("category").isin(*MARKET_CATEGORIES))


def distinct_members(variables: DataFrame, column: str) -> DataFrame:
    """Distinct non-null labels of a member column among market variables."""
    return (market_variables(variables).select(F.col(column).alias("label"))
            .filter(F.col("label").isNotNull()).distinct())


def dim_market_type(variables: DataFrame) -> DataFrame:
    """Market members keyed 1, 2, ... in byte order of the label."""
    members = distinct_members(variables, "dimension_1")
    keyed = number_rows(members, [F.col("label")], "market_type_sk")
    return keyed.select(F.col("market_type_sk").cast("int"), F.col("label").alias("market_type"))


def size_sort_order(label) -> F.Column:
    """Display order of a size label; unknown labels sort as 9."""
    expr = None
    for name, order in SIZE_BAND_ORDER.items():
        expr = (F.when(label == name, F.lit(order)) if expr is None
                else expr.when(label == name, F.lit(order)))
    return expr.otherwise(F.lit(UNKNOWN_SIZE_ORDER))


def dim_size_range(variables: DataFrame) -> DataFrame:
    """Size members ordered for display; keys follow sort order, then label."""
    members = distinct_members(variables, "dimension_2").withColumn("sort_order", size_sort_order(F.col("label")))
    keyed = number_rows(members, [F.col("sort_order"), F.col("label")], "size_range_sk")
    return keyed.select(F.col("size_range_sk").cast("int"), F.col("label").alias("size_range"),
                        F.col("sort_order").cast("int"))


def dim_reliability(spark: SparkSession) -> DataFrame:
    """The four reliability bands by number of sales."""
    schema = T.StructType([
        T.StructField("reliability_sk", T.IntegerType(), False),
        T.StructField("reliability", T.StringType(), False),
        T.StructField("min_transactions", T.IntegerType()),
        T.StructField("max_transactions", T.IntegerType()),
    ])
    return spark.createDataFrame(RELIABILITY_BANDS, schema)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day with its yyyymmdd key, year, quarter, month and year-end flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        ((F.month("full_date") == 12) & (F.dayofmonth("full_date") == 31)).alias("is_year_end"))


def calendar_years(calendar: DataFrame) -> DataFrame:
    """Distinct calendar years."""
    return calendar.select("year").distinct()


def _grid(spark: SparkSession, first: float, last: float, step: float, scale: int) -> DataFrame:
    """Values first, first + step, ..., last as exact decimals (integer steps, no float drift)."""
    unit = 10 ** scale
    lo, hi, st = round(first * unit), round(last * unit), round(step * unit)
    return spark.range(lo, hi + 1, st).select((F.col("id").cast(T.DecimalType(10, 0)) / F.lit(unit))
                                               .cast(T.DecimalType(6, 4)).alias("value"))


def _percent_label(c: F.Column, places: int) -> F.Column:
    return F.concat(F.format_number(c * 100, places), F.lit("%"))


def param_rate(spark: SparkSession) -> DataFrame:
    """Base rates 0 to 12% by 0.25 points, labelled like '5.75%'."""
    g = _grid(spark, *RATE_GRID, scale=4)
    return g.select(F.col("value").alias("rate"), _percent_label(F.col("value"), 2).alias("rate_label"))


def param_down_payment(spark: SparkSession) -> DataFrame:
    """Down-payment shares 10% to 50% by 5 points, labelled like '20%'."""
    g = _grid(spark, *DOWN_PAYMENT_GRID, scale=4)
    return g.select(F.col("value").alias("down_payment"),
                    _percent_label(F.col("value"), 0).alias("down_payment_label"))


def param_loan_years(spark: SparkSession) -> DataFrame:
    """Loan terms 15 to 35 years by 5."""
    first, last, step = LOAN_YEARS_GRID
    return spark.range(first, last + 1, step).select(F.col("id").cast("int").alias("loan_years"))


def param_floor_area(spark: SparkSession) -> DataFrame:
    """Dwelling areas 25 to 120 m2 by 5."""
    first, last, step = FLOOR_AREA_GRID
    return spark.range(first, last + 1, step).select(F.col("id").cast("int").alias("floor_area"))


def axis_rate(spark: SparkSession) -> DataFrame:
    """Rate axis 0 to 12% by 0.05 points."""
    return _grid(spark, *RATE_AXIS, scale=4).select(F.col("value").alias("rate"))


def scenario_grid(spark: SparkSession) -> DataFrame:
    """Every combination of rate, down payment, term and area (44,100 rows).

    All four inputs are fixed-size grids, so each cross join is a
    broadcast nested loop over bounded sides.
    """
    return (param_rate(spark).select("rate")
            .crossJoin(F.broadcast(param_down_payment(spark).select("down_payment")))
            .crossJoin(F.broadcast(param_loan_years(spark)))
            .crossJoin(F.broadcast(param_floor_area(spark))))


def credit_settings(parameters: DataFrame) -> DataFrame:
    """One row: net-to-gross, bank margin and minimum down payment as doubles.

    Each is null when its parameter row is absent.
    """
    def pick(name: str) -> F.Column:
        return F.max(F.when(F.col("parameter_name") == name, F.col("parameter_value"))).cast("double")
    return parameters.agg(
        pick(PARAM_NET_TO_GROSS).alias("net_to_gross"),
        pick(PARAM_BANK_MARGIN).alias("bank_margin"),
        pick(PARAM_MIN_DOWN_PAYMENT).alias("min_down_payment"))


# Jobs over the source tables.

def dim_market_type_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_market_type(read_table(spark, root, "variable_catalog"))


def dim_size_range_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_size_range(read_table(spark, root, "variable_catalog"))


def credit_settings_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_settings(read_table(spark, root, "credit_parameter"))
