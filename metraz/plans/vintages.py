"""How published figures looked after each landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.functions.constants import MARKET_CATEGORIES, TOTAL
from metraz.operators.nested import flatten_pages
from metraz.operators.quantiles import median_of_counts
from metraz.operators.revision import latest_revision
from metraz.plans.analytics import calendar_years
from metraz.plans.ingest import enrich, newest_first
from metraz.plans.star import Star, open_star
from metraz.plans.territory import current_territory
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import read_table


def price_periods(pages: DataFrame, statuses: DataFrame, config: DataFrame, variables: DataFrame) -> DataFrame:
    """How long each county price at total market and size was the newest: ``since``, and ``until`` when replaced.

    A landing that suppresses a price ends it, and itself gives no row.
    """
    prices = variables.filter(F.col("category").isin(*MARKET_CATEGORIES) & (F.col("measure") == "median_price_sqm")
                              & (F.col("dimension_1") == TOTAL) & (F.col("dimension_2") == TOTAL))
    values = flatten_pages(pages.join(prices.select("variable_id"), "variable_id", "left_semi"))
    keys = ["teryt_code", "year", "variable_id"]
    landed = latest_revision(enrich(values, statuses, config), [*keys, "ingestion_date"], newest_first())
    replaced = F.lead("ingestion_date").over(Window.partitionBy(*keys).orderBy("ingestion_date"))
    return (landed.withColumn("until", replaced).filter(F.col("is_value") & F.col("val").isNotNull())
            .select(*keys, F.col("ingestion_date").alias("since"), "until", F.col("val").alias("price")))


def price_vintages(star: Star, pages: DataFrame, periods: DataFrame) -> DataFrame:
    """The national price series as it stood after each landing date, and what changed since the one before.

    Counties without a price count as 0 in the median. They are not written
    out for every date and year; their number is the number of counties less
    those that have a price.
    """
    dates = pages.select("ingestion_date").distinct()
    counties = current_territory(star.dim_territory).select("territory_sk", "teryt_code")
    # One row per landing date, so the broadcast side grows with the calendar and not with the pages.
    held = (periods.join(counties, "teryt_code").join(
        F.broadcast(dates),
        (F.col("ingestion_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("ingestion_date") < F.col("until"))))
        .groupBy("ingestion_date", "year", "territory_sk")
        .agg(F.max("price").cast("decimal(12,2)").cast("double").alias("price")))
    priced = held.groupBy("ingestion_date", "year", "price").agg(F.count(F.lit(1)).alias("n"))
    with_price = priced.groupBy("ingestion_date", "year").agg(F.sum("n").alias("with_price"))
    grid = (dates.crossJoin(F.broadcast(calendar_years(star)))
            .join(with_price, ["ingestion_date", "year"], "left").fillna(0, ["with_price"])
            .crossJoin(F.broadcast(counties.agg(F.count(F.lit(1)).alias("counties")))))
    missing = grid.select("ingestion_date", "year", F.lit(0.0).alias("price"),
                          (F.col("counties") - F.col("with_price")).alias("n"), F.lit(0).cast("long").alias("known"))
    medians = median_of_counts(priced.withColumn("known", F.col("n")).unionByName(missing),
                               ["ingestion_date", "year"], "price", "national_median_price_sqm")
    before = F.lag("national_median_price_sqm").over(Window.partitionBy("year").orderBy("ingestion_date"))
    return (grid.join(medians, ["ingestion_date", "year"], "left")
            .select("ingestion_date", "year", "national_median_price_sqm",
                    (F.col("national_median_price_sqm") - before).alias("revision"),
                    F.col("with_price").alias("counties_with_price")))


def price_vintages_job(spark: SparkSession, root: str) -> DataFrame:
    """Vintages of the national price series over all landings in ``root``."""
    pages = read_landing_docs(spark, root)
    periods = price_periods(pages, read_table(spark, root, "quality_attribute"),
                            read_table(spark, root, "ingestion_config"), read_table(spark, root, "variable_catalog"))
    return price_vintages(open_star(spark, root), pages, periods)
