"""Wide facts pivoted from the long observation panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metraz.functions.constants import CONTEXT_MEASURES, MARKET_CATEGORIES, MARKET_MEASURES
from metraz.functions.expressions import date_sk_of_year, reliability_sk
from metraz.operators.sizing import broadcast_if_small

FACT_MARKET_KEY = ["territory_sk", "date_sk", "market_type_sk", "size_range_sk"]
FACT_MARKET_COLUMNS = [*FACT_MARKET_KEY, "reliability_sk", *MARKET_MEASURES, "quality_flag"]
FACT_CONTEXT_COLUMNS = ["territory_sk", "date_sk", *CONTEXT_MEASURES]


def _pivot_measures(measures: dict[str, str]) -> list[F.Column]:
    """One ``max`` per measure column over the rows of that measure (a one-pass pivot)."""
    return [F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name) for name in measures]


def _stored(measures: dict[str, str]) -> list[F.Column]:
    """Cast pivoted doubles to their stored types: decimals round half up, integers truncate."""
    return [F.col(name).cast(dtype).alias(name) for name, dtype in measures.items()]


def load_fact_market(observations: DataFrame, variables: DataFrame, territory_current: DataFrame,
                     markets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Market fact: one row per territory version, year, market and size.

    Observations of price and transaction variables join their variable,
    the current version of their code and the market and size members by
    label; unmatched rows vanish. Years that aren't readable or too large for a
    date key share the group without one. Each measure is the largest value of the
    group's observations of that measure, all-null rows included. The
    reliability band uses the uncast number of sales, and the quality flag
    is the byte-wise largest flag.

    The lookups (variables, members, current territory versions) are
    broadcast after a size check, so a code holding many observations
    never lands in one join task. The observations are dealt out by the fact's
    key before they are grouped: the largest flag needs sorted rows, and so a
    task sorts those of one partition, not everything that it reads.
    """
    v = broadcast_if_small(variables.filter(F.col("category").isin(*MARKET_CATEGORIES))
                           .select("variable_id", "measure", "dimension_1", "dimension_2"))
    t = broadcast_if_small(territory_current.select("teryt_code", "territory_sk"))
    m = broadcast_if_small(markets.select(F.col("market_type").alias("dimension_1"), "market_type_sk"))
    s = broadcast_if_small(sizes.select(F.col("size_range").alias("dimension_2"), "size_range_sk"))
    joined = (observations.select("variable_id", "teryt_code", "year", "value", "quality_flag")
              .join(v, "variable_id")
              .join(t, "teryt_code")
              .join(m, "dimension_1")
              .join(s, "dimension_2")
              .withColumn("date_sk", date_sk_of_year("year"))
              .select(*FACT_MARKET_KEY, "measure", "value", "quality_flag"))
    grouped = (joined.repartition(*FACT_MARKET_KEY).groupBy(*FACT_MARKET_KEY)
               .agg(*_pivot_measures(MARKET_MEASURES), F.max("quality_flag").alias("quality_flag")))
    return grouped.select(
        F.col("territory_sk").cast("long"),
        "date_sk",
        F.col("market_type_sk").cast("int"),
        F.col("size_range_sk").cast("int"),
        reliability_sk("dwellings_sold").cast("int").alias("reliability_sk"),
        *_stored(MARKET_MEASURES),
        "quality_flag")


def load_fact_context(observations: DataFrame, variables: DataFrame, territory_current: DataFrame) -> DataFrame:
    """Context fact: one row per territory version and year.

    Observations of variables whose category is set and is neither prices
    nor transactions join their variable and current territory version; a
    null category goes nowhere.
    """
    v = broadcast_if_small(variables
                           .filter(F.col("category").isNotNull() & ~F.col("category").isin(*MARKET_CATEGORIES))
                           .select("variable_id", "measure"))
    t = broadcast_if_small(territory_current.select("teryt_code", "territory_sk"))
    joined = (observations.select("variable_id", "teryt_code", "year", "value")
              .join(v, "variable_id")
              .join(t, "teryt_code"))
    grouped = (joined.groupBy("territory_sk", date_sk_of_year("year").alias("date_sk"))
               .agg(*_pivot_measures(CONTEXT_MEASURES)))
    return grouped.select(
        F.col("territory_sk").cast("long"),
        "date_sk",
        *_stored(CONTEXT_MEASURES))


def load_param_credit(parameters: DataFrame) -> DataFrame:
    """The credit parameter lookup copied in full."""
    return parameters.select("parameter_name", "parameter_value", "description")
