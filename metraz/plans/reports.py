"""Result tables behind the one-page housing report.

Every visual runs at total market and total size. Year-on-year figures
are computed on the full yearly series before the selected year filters
it, and national denominators ignore any territory selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.functions.constants import DEFAULT_REPORT_YEAR
from metraz.functions.expressions import growth, safe_divide, small_sample_flag
from metraz.operators.quantiles import zero_filled_median
from metraz.plans.analytics import (
    REGION,
    calendar_years,
    county_year_panel,
    coverage_by_year,
    national_price_series,
    prior,
    salary_series,
    with_credit,
    with_materialised_panel,
    years_of_work,
)
from metraz.plans.star import Star, open_star
from metraz.sources.tables import new_run_dir, row_counts

TOP_K = 6


def _one_year(series: DataFrame, year: int, star: Star) -> DataFrame:
    """Exactly one row for ``year``, null measures when the series lacks it."""
    wanted = star.dim_date.sparkSession.range(1).select(F.lit(year).cast("int").alias("year"))
    return wanted.join(series.filter(F.col("year") == year), "year", "left")


def kpi_price(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """National median price per m2 in ``year`` and its growth."""
    s = national_price_series(star).select("year", "national_median_price_sqm", "national_price_yoy_pct")
    return _one_year(s, year, star)


def kpi_transactions(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Dwellings sold nationally in ``year`` and the growth on the year before."""
    sold = (county_year_panel(star).groupBy("year")
            .agg(F.sum("dwellings_sold").cast("long").alias("dwellings_sold")))
    s = prior(sold, [], "dwellings_sold", "py")
    s = s.select("year", "dwellings_sold", growth("dwellings_sold", "py").alias("dwellings_sold_yoy_pct"))
    return _one_year(s, year, star)


def kpi_salary(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """National mean gross salary in ``year`` and its growth."""
    return _one_year(salary_series(star).select("year", "gross_salary", "salary_yoy_pct"), year, star)


def kpi_affordability(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """National m2 per monthly net salary and years of net pay for 50 m2 in ``year``."""
    p = county_year_panel(star).filter(F.col("year") == year)
    med = zero_filled_median(p, ["year"], "price", "m")
    sal = p.groupBy("year").agg(F.avg("gross_salary").alias("g"))
    s = with_credit(sal.join(med, "year", "left"), star)
    net = F.col("g") * F.col("net_to_gross")
    s = s.select("year", safe_divide(net, F.col("m")).alias("sqm_per_monthly_salary"),
                 years_of_work(F.col("m"), net).alias("years_of_work"))
    return _one_year(s, year, star)


def kpi_coverage(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Completeness of prices and counties with gaps in ``year``."""
    return _one_year(coverage_by_year(star), year, star)


def price_trend(star: Star) -> DataFrame:
    """National median price per m2 for every calendar year."""
    return national_price_series(star).select("year", "national_median_price_sqm")


def price_by_region(star: Star, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    """Zero-filled median price per voivodeship in ``year``, dearest first."""
    p = county_year_panel(star).filter(F.col("year") == year)
    med = zero_filled_median(p, [REGION], "price", "median_price_sqm")
    return med.orderBy(F.col("median_price_sqm").desc_nulls_last(), F.col(REGION).asc_nulls_first())


def _ranked_counties(star: Star, year: int, ascending: bool, by_name: bool = False) -> DataFrame:
    p = county_year_panel(star).filter(F.col("year") == year)
    order = F.col("median_price_sqm").asc() if ascending else F.col("median_price_sqm").desc()
    if by_name:
        # Grouped by name, a name shared by several counties has no single
        # stored price and is never listed.
        p = (p.groupBy("unit_name")
             .agg(F.count(F.lit(1)).alias("__n"), F.max("price").alias("__p"), F.max("dwellings_sold").alias("__s"))
             .filter(F.col("__n") == 1)
             .select(F.lit(None).cast("string").alias("teryt_code"), "unit_name",
                     F.col("__p").alias("price"), F.col("__s").alias("dwellings_sold")))
    ranked = (p.filter(F.col("price").isNotNull())
              .select("teryt_code", "unit_name", F.col("price").alias("median_price_sqm"),
                      small_sample_flag("dwellings_sold").alias("small_sample_flag")))
    tie = F.col("unit_name").asc() if by_name else F.col("teryt_code").asc()
    return ranked.orderBy(order, tie).limit(TOP_K)


def most_expensive_counties(star: Star, year: int = DEFAULT_REPORT_YEAR, by_name: bool = False) -> DataFrame:
    """The six dearest counties in ``year``, with small-sample flag.

    Counties are told apart by code; ``by_name`` groups by name instead,
    so namesakes drop out.
    """
    return _ranked_counties(star, year, ascending=False, by_name=by_name)


def cheapest_counties(star: Star, year: int = DEFAULT_REPORT_YEAR, by_name: bool = False) -> DataFrame:
    """The six cheapest counties in ``year``, with small-sample flag (see ``most_expensive_counties``)."""
    return _ranked_counties(star, year, ascending=True, by_name=by_name)


def available_years(star: Star) -> DataFrame:
    """Calendar years offered by the year selector, with or without facts."""
    return calendar_years(star).orderBy("year")


def report_visuals(star: Star, year: int = DEFAULT_REPORT_YEAR) -> dict[str, DataFrame]:
    """Every result table of the report page for ``year``."""
    return {
        "kpi_price": kpi_price(star, year),
        "kpi_transactions": kpi_transactions(star, year),
        "kpi_salary": kpi_salary(star, year),
        "kpi_affordability": kpi_affordability(star, year),
        "kpi_coverage": kpi_coverage(star, year),
        "price_trend": price_trend(star),
        "price_by_region": price_by_region(star, year),
        "most_expensive_counties": most_expensive_counties(star, year),
        "cheapest_counties": cheapest_counties(star, year),
        "available_years": available_years(star),
    }


def report_page(spark: SparkSession, star: Star, year: int = DEFAULT_REPORT_YEAR,
                target: str | None = None) -> DataFrame:
    """Write every visual's result table for ``year``; one row per table with its row count."""
    base = target or new_run_dir(spark, "report")
    paths = {}
    for name, df in report_visuals(with_materialised_panel(star), year).items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return row_counts(spark, paths)


# Jobs over the source tables: each opens the star refreshed from ``root``.

def kpi_price_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return kpi_price(open_star(spark, root), year)


def kpi_transactions_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return kpi_transactions(open_star(spark, root), year)


def kpi_salary_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return kpi_salary(open_star(spark, root), year)


def kpi_affordability_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return kpi_affordability(open_star(spark, root), year)


def kpi_coverage_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return kpi_coverage(open_star(spark, root), year)


def price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return price_trend(open_star(spark, root))


def price_by_region_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return price_by_region(open_star(spark, root), year)


def most_expensive_counties_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return most_expensive_counties(open_star(spark, root), year)


def cheapest_counties_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return cheapest_counties(open_star(spark, root), year)


def report_page_job(spark: SparkSession, root: str, year: int = DEFAULT_REPORT_YEAR) -> DataFrame:
    return report_page(spark, open_star(spark, root), year)


def available_years_job(spark: SparkSession, root: str) -> DataFrame:
    """The years that the report's year selector offers."""
    return available_years(open_star(spark, root))
