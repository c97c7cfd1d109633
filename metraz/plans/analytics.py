"""Price, market, affordability and coverage measures over the star.

Non-additive measures (medians, ratios, ranks) are recomputed from one
row per county and year at every grain. Counties come from the current
territory versions, with or without facts, and years from the calendar,
so a county or year without data still counts (as a gap, or as 0 in a
zero-filled median). The market and context facts are each reduced to
the county-year grain before they meet, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.functions.constants import (
    BASE_YEAR,
    DEFAULT_FLOOR_AREA,
    MARKET_PRIMARY,
    MARKET_SECONDARY,
    TOTAL,
)
from metraz.functions.expressions import date_sk_of_year, growth, safe_divide, small_sample_flag, year_of_date_sk
from metraz.operators.quantiles import (
    approx_zero_filled_median,
    dense_rank_desc,
    null_safe_join,
    zero_filled_median,
    zero_filled_medians,
)
from metraz.plans.dimensions import credit_settings
from metraz.plans.star import Star, open_star
from metraz.plans.territory import current_territory

REGION = "voivodeship"


# Building blocks.

def calendar_years(star: Star) -> DataFrame:
    """Calendar years (bounded by the calendar, so safe to broadcast)."""
    return star.dim_date.select("year").distinct()


def member_key(dim: DataFrame, label_col: str, key_col: str, label: str) -> DataFrame:
    """One-row frame with the key of a dimension member."""
    return dim.filter(F.col(label_col) == label).select(key_col)


def market_cells(star: Star, market: str = TOTAL, size: str = TOTAL) -> DataFrame:
    """Fact cells of one market and size member, at county-year grain."""
    m = member_key(star.dim_market_type, "market_type", "market_type_sk", market)
    s = member_key(star.dim_size_range, "size_range", "size_range_sk", size)
    return (star.fact_market
            .join(F.broadcast(m), "market_type_sk")
            .join(F.broadcast(s), "size_range_sk"))


def county_year_panel(star: Star) -> DataFrame:
    """One row per current county and calendar year with its headline cells.

    price is the total-market, total-size median price per m2 (p), null if
    absent; has_cell tells whether the fact has that cell at all. Context
    columns come from the context fact of the same county and year.
    """
    if star.panel is not None:
        return star.panel
    counties = current_territory(star.dim_territory).select("territory_sk", "teryt_code", "unit_name", REGION)
    grid = (counties.crossJoin(F.broadcast(calendar_years(star)))
            .withColumn("date_sk", date_sk_of_year("year")))
    cells = market_cells(star).select(
        "territory_sk", "date_sk",
        F.col("median_price_sqm").cast("double").alias("price"),
        F.col("avg_price_sqm").cast("double").alias("avg_price"),
        F.col("dwellings_sold").alias("dwellings_sold"),
        F.col("floor_area_sold").cast("double").alias("floor_area_sold"),
        "reliability_sk",
        F.lit(True).alias("has_cell"))
    context = star.fact_context.select(
        "territory_sk", "date_sk",
        F.col("avg_gross_salary").cast("double").alias("gross_salary"),
        "population", "dwellings_completed",
        F.col("dwellings_per_1000").cast("double").alias("dwellings_per_1000"))
    return (grid.join(cells, ["territory_sk", "date_sk"], "left")
            .join(context, ["territory_sk", "date_sk"], "left")
            .withColumn("has_cell", F.coalesce(F.col("has_cell"), F.lit(False))))


def with_materialised_panel(star: Star) -> Star:
    """The star with its county-year panel computed once and checkpointed.

    For jobs that derive many results from the same panel: each then
    reads the checkpoint instead of re-joining the facts.
    """
    return star.with_panel(county_year_panel(star).checkpoint(eager=True))


def with_credit(df: DataFrame, star: Star) -> DataFrame:
    """Attach the one-row credit settings (net_to_gross, bank_margin, min_down_payment)."""
    return df.crossJoin(F.broadcast(credit_settings(star.param_credit)))


def _year_window(keys: list[str]) -> Window:
    # A series holds one row per key and calendar year; without keys the
    # window spans one row per year, bounded by the calendar.
    return Window.partitionBy(*keys).orderBy("year") if keys else Window.orderBy("year")


def prior(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add the value at exactly ``year - 1`` of the same keys (null across gaps).

    A range frame of one year, so a missing year gives null rather than
    the value two years back.
    """
    return df.withColumn(out, F.max(F.col(value)).over(_year_window(keys).rangeBetween(-1, -1)))


def base_by(df: DataFrame, keys: list[str], value: str, out: str, base_year: int = BASE_YEAR) -> DataFrame:
    """The value of the same keys in the base year, whatever year a row has."""
    w = _year_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out, F.max(F.when(F.col("year") == base_year, F.col(value))).over(w))


def years_of_work(price: F.Column, net_salary: F.Column, area: int = DEFAULT_FLOOR_AREA) -> F.Column:
    """Years of net pay for a dwelling of ``area`` m2: price * area / (net * 12)."""
    return safe_divide(price * F.lit(float(area)), net_salary * F.lit(12.0))


# Prices.

def county_price_panel(star: Star, blank_as_zero: bool = True) -> DataFrame:
    """Per county and year: stored median and mean price, prior year, growth and rank."""
    p = county_year_panel(star)
    p = prior(p, ["teryt_code"], "price", "price_py")
    p = dense_rank_desc(p, ["year"], "price", "price_rank")
    return p.select(
        "teryt_code", "year",
        F.col("price").alias("median_price_sqm"),
        F.col("avg_price").alias("avg_price_sqm"),
        F.col("price_py").alias("median_price_sqm_py"),
        growth("price", "price_py", blank_as_zero).alias("price_yoy_pct"),
        "price_rank")


def national_median_by_year(star: Star, panel: DataFrame | None = None, blank_as_zero: bool = True) -> DataFrame:
    """Zero-filled median of p over all current counties, per calendar year."""
    p = panel if panel is not None else county_year_panel(star)
    med = zero_filled_median(p, ["year"], "price", "national_median_price_sqm", blank_as_zero)
    return calendar_years(star).join(med, "year", "left")


def national_price_series(star: Star, blank_as_zero: bool = True) -> DataFrame:
    """National median price per year with prior year, growth and change since the base year.

    ``blank_as_zero`` false skips counties without a price in the median and
    leaves growth null when the current value is missing.
    """
    s = national_median_by_year(star, blank_as_zero=blank_as_zero)
    s = prior(s, [], "national_median_price_sqm", "py")
    s = base_by(s, [], "national_median_price_sqm", "base")
    return s.select(
        "year", "national_median_price_sqm",
        F.col("py").alias("national_median_price_sqm_py"),
        growth("national_median_price_sqm", "py", blank_as_zero).alias("national_price_yoy_pct"),
        growth("national_median_price_sqm", "base", blank_as_zero).alias("price_change_since_2010_pct"))


def _market_pair(star: Star) -> DataFrame:
    """Primary and secondary total-size cells side by side per territory and year."""
    prim = market_cells(star, MARKET_PRIMARY, TOTAL).select(
        "territory_sk", "date_sk",
        F.col("median_price_sqm").cast("double").alias("primary_price_sqm"),
        F.col("dwellings_sold").alias("primary_sold"))
    sec = market_cells(star, MARKET_SECONDARY, TOTAL).select(
        "territory_sk", "date_sk",
        F.col("median_price_sqm").cast("double").alias("secondary_price_sqm"),
        F.col("dwellings_sold").alias("secondary_sold"))
    return prim.join(sec, ["territory_sk", "date_sk"], "full_outer")


def primary_market_premium(star: Star) -> DataFrame:
    """Per county and year: new-build against resale price per m2 at total size."""
    p = county_year_panel(star).select("territory_sk", "date_sk", "teryt_code", "year")
    joined = p.join(_market_pair(star), ["territory_sk", "date_sk"], "left")
    return joined.select(
        "teryt_code", "year", "primary_price_sqm", "secondary_price_sqm",
        growth("primary_price_sqm", "secondary_price_sqm").alias("primary_premium_pct"))


def national_primary_premium(star: Star) -> DataFrame:
    """Per year: largest primary against largest secondary county price (maybe different counties)."""
    pair = _market_pair(star).withColumn("year", year_of_date_sk("date_sk"))
    maxima = pair.groupBy("year").agg(F.max("primary_price_sqm").alias("max_primary_price_sqm"),
                                      F.max("secondary_price_sqm").alias("max_secondary_price_sqm"))
    return (calendar_years(star).join(maxima, "year", "left")
            .select("year", "max_primary_price_sqm", "max_secondary_price_sqm",
                    growth("max_primary_price_sqm", "max_secondary_price_sqm").alias("primary_premium_pct")))


# Market activity.

def national_sales(panel: DataFrame) -> DataFrame:
    """Total sales of all counties per year (null if no county has a value)."""
    return panel.groupBy("year").agg(F.sum("dwellings_sold").alias("national_sold"))


def market_activity_by_county(star: Star) -> DataFrame:
    """Per county and year: sales, prior year, growth, floor area and national share."""
    p = county_year_panel(star)
    p = prior(p, ["teryt_code"], "dwellings_sold", "sold_py")
    p = p.join(national_sales(p), "year", "left")
    return p.select(
        "teryt_code", "year",
        F.col("dwellings_sold").cast("long").alias("dwellings_sold"),
        "floor_area_sold",
        F.col("sold_py").cast("long").alias("dwellings_sold_py"),
        growth("dwellings_sold", "sold_py").alias("dwellings_sold_yoy_pct"),
        safe_divide("dwellings_sold", "national_sold").alias("national_share_pct"))


def region_year_summary(star: Star, blank_as_zero: bool = True) -> DataFrame:
    """Per voivodeship and year: median price, sales, national share and context figures."""
    p = county_year_panel(star)
    med = zero_filled_median(p, [REGION, "year"], "price", "median_price_sqm", blank_as_zero)
    sums = p.groupBy(REGION, "year").agg(
        F.sum("dwellings_sold").cast("long").alias("dwellings_sold"),
        F.sum("floor_area_sold").alias("floor_area_sold"),
        F.avg("gross_salary").alias("gross_salary"),
        F.sum("population").cast("long").alias("population"),
        F.sum("dwellings_completed").cast("long").alias("dwellings_completed"),
        F.avg("dwellings_per_1000").alias("dwellings_per_1000"))
    out = null_safe_join(sums, med, [REGION, "year"], "left").join(national_sales(p), "year", "left")
    return out.select(
        REGION, "year", "median_price_sqm", "dwellings_sold", "floor_area_sold",
        safe_divide("dwellings_sold", "national_sold").alias("national_share_pct"),
        "gross_salary", "population", "dwellings_completed", "dwellings_per_1000")


def size_band_prices(star: Star) -> DataFrame:
    """Per fact row at total market, any size: price and sales by size band, in display order."""
    m = member_key(star.dim_market_type, "market_type", "market_type_sk", TOTAL)
    rows = (star.fact_market.join(F.broadcast(m), "market_type_sk")
            .join(star.dim_territory.select("territory_sk", "teryt_code"), "territory_sk")
            .join(F.broadcast(star.dim_size_range), "size_range_sk"))
    return (rows.select(
        "teryt_code", year_of_date_sk("date_sk").alias("year"), "size_range", "sort_order",
        F.col("median_price_sqm").cast("double").alias("median_price_sqm"), "dwellings_sold")
        .orderBy("teryt_code", "year", "sort_order", "size_range"))


def market_split_by_county(star: Star) -> DataFrame:
    """Per territory version and year with total-size rows: new-build against resale."""
    s = member_key(star.dim_size_range, "size_range", "size_range_sk", TOTAL)
    markets = star.dim_market_type.select("market_type_sk", "market_type")
    cells = (star.fact_market.join(F.broadcast(s), "size_range_sk")
             .join(F.broadcast(markets), "market_type_sk"))

    def pick(market: str, column: str) -> F.Column:
        return F.max(F.when(F.col("market_type") == market, F.col(column)))

    per = cells.groupBy("territory_sk", "date_sk").agg(
        pick(MARKET_PRIMARY, "median_price_sqm").cast("double").alias("primary_price_sqm"),
        pick(MARKET_SECONDARY, "median_price_sqm").cast("double").alias("secondary_price_sqm"),
        pick(MARKET_PRIMARY, "dwellings_sold").alias("primary_sold"),
        pick(MARKET_SECONDARY, "dwellings_sold").alias("secondary_sold"),
        pick(TOTAL, "dwellings_sold").alias("total_sold"))
    return (per.join(star.dim_territory.select("territory_sk", "teryt_code"), "territory_sk")
            .select("teryt_code", year_of_date_sk("date_sk").alias("year"),
                    "primary_price_sqm", "secondary_price_sqm", "primary_sold", "secondary_sold",
                    safe_divide("primary_sold", "total_sold").alias("primary_sales_share")))


def drill_across_county_year(star: Star) -> DataFrame:
    """Market and context measures side by side per county and year."""
    return county_year_panel(star).select(
        "teryt_code", "year", F.col("price").alias("median_price_sqm"), "dwellings_sold",
        F.col("gross_salary").alias("avg_gross_salary"), "population", "dwellings_completed")


def wide_market_export(star: Star) -> DataFrame:
    """Every market fact row with its territory, calendar, market, size and reliability labels."""
    t = star.dim_territory.select("territory_sk", "teryt_code", "unit_name", REGION)
    return (star.fact_market
            .join(t, "territory_sk")
            .join(F.broadcast(star.dim_market_type), "market_type_sk")
            .join(F.broadcast(star.dim_size_range.select("size_range_sk", "size_range")), "size_range_sk")
            .join(F.broadcast(star.dim_reliability.select("reliability_sk", "reliability")), "reliability_sk")
            .select("teryt_code", "unit_name", REGION, year_of_date_sk("date_sk").alias("year"),
                    "market_type", "size_range", "reliability",
                    "median_price_sqm", "avg_price_sqm", "avg_dwelling_price", "dwellings_sold",
                    "floor_area_sold", "quality_flag"))


# Affordability.

def salary_by_year(star: Star, panel: DataFrame | None = None) -> DataFrame:
    """Unweighted mean gross salary over counties with a value, per calendar year."""
    p = panel if panel is not None else county_year_panel(star)
    return calendar_years(star).join(p.groupBy("year").agg(F.avg("gross_salary").alias("gross_salary")), "year", "left")


def salary_series(star: Star, blank_as_zero: bool = True) -> DataFrame:
    """National mean gross salary per year with prior year and growth."""
    s = prior(salary_by_year(star), [], "gross_salary", "py")
    return s.select("year", "gross_salary", F.col("py").alias("gross_salary_py"),
                    growth("gross_salary", "py", blank_as_zero).alias("salary_yoy_pct"))


def affordability_by_county(star: Star) -> DataFrame:
    """Per county and year: net salary, m2 per monthly net salary and years of work for 50 m2."""
    p = with_credit(county_year_panel(star), star)
    net = F.col("gross_salary") * F.col("net_to_gross")
    return p.select(
        "teryt_code", "year", "gross_salary",
        net.alias("net_salary"),
        safe_divide(net, F.col("price")).alias("sqm_per_monthly_salary"),
        years_of_work(F.col("price"), net).alias("years_of_work"))


def affordability_index_by_region(star: Star) -> DataFrame:
    """Per voivodeship and year: m2 per monthly net salary against the country (= 100).

    For a set of counties, A = mean salary times net-to-gross over the
    zero-filled median price. The regional and national medians are
    computed in one pass by stacking each county-year twice:
    once under its region and once under the whole country.
    """
    p = county_year_panel(star)
    stacked = (p.select(F.lit("region").alias("__level"), REGION, "year", "price", "gross_salary")
               .unionByName(p.select(F.lit("nation").alias("__level"), F.lit(None).cast("string").alias(REGION),
                                     "year", "price", "gross_salary")))
    groups = ["__level", REGION, "year"]
    med = zero_filled_median(stacked, groups, "price", "__median")
    sal = stacked.groupBy(*groups).agg(F.avg("gross_salary").alias("__salary"))
    a = with_credit(null_safe_join(sal, med, groups, "left"), star).select(
        *groups, safe_divide(F.col("__salary") * F.col("net_to_gross"), F.col("__median")).alias("__a"))
    region = a.filter(F.col("__level") == "region").select(REGION, "year", F.col("__a").alias("region_sqm_per_salary"))
    nation = a.filter(F.col("__level") == "nation").select("year", F.col("__a").alias("national_sqm_per_salary"))
    out = region.join(nation, "year", "left")
    return out.select(REGION, "year", "region_sqm_per_salary", "national_sqm_per_salary",
                      (F.lit(100.0) * safe_divide("region_sqm_per_salary", "national_sqm_per_salary"))
                      .alias("affordability_index"))


def median_lines(star: Star) -> DataFrame:
    """Per year: zero-filled median county salary and median county price."""
    p = county_year_panel(star)
    lines = zero_filled_medians(p, ["year"], {"median_salary_line": "gross_salary", "median_price_line": "price"})
    return calendar_years(star).join(lines, "year", "left")


def price_vs_salary_growth(star: Star) -> DataFrame:
    """Per voivodeship and year: price growth since the base year over salary growth."""
    p = county_year_panel(star)
    med = zero_filled_median(p, [REGION, "year"], "price", "m")
    sal = p.groupBy(REGION, "year").agg(F.avg("gross_salary").alias("g"))
    s = null_safe_join(sal, med, [REGION, "year"], "left")
    s = base_by(s, [REGION], "m", "m0")
    s = base_by(s, [REGION], "g", "g0")
    price_ratio = safe_divide("m", "m0")
    salary_ratio = safe_divide("g", "g0")
    return s.select(REGION, "year", price_ratio.alias("price_ratio"), salary_ratio.alias("salary_ratio"),
                    safe_divide(price_ratio, salary_ratio).alias("growth_ratio"))


def approx_national_median_price(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate zero-filled national median price per year (sketch-based)."""
    med = approx_zero_filled_median(county_year_panel(star), ["year"], "price", "approx_median_price_sqm", accuracy)
    return calendar_years(star).join(med, "year", "left")


def approx_region_median_price(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate zero-filled median price per voivodeship and year (sketch-based)."""
    return approx_zero_filled_median(county_year_panel(star), [REGION, "year"], "price",
                                     "approx_median_price_sqm", accuracy)


# Data quality.

def _coverage(panel: DataFrame, groups: list[str]) -> DataFrame:
    return panel.groupBy(*groups).agg(
        safe_divide(F.count("price"), F.count(F.when(F.col("has_cell"), F.lit(1)))).alias("completeness_pct"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).cast("long").alias("counties_with_gaps"))


def coverage_by_year(star: Star) -> DataFrame:
    """Per year: share of total cells with a median price, and counties without one."""
    coverage = _coverage(county_year_panel(star), ["year"])
    return calendar_years(star).join(coverage, "year", "left").fillna(0, ["counties_with_gaps"])


def coverage_by_region(star: Star) -> DataFrame:
    """Per voivodeship and year: coverage restricted to the region's counties."""
    return _coverage(county_year_panel(star), [REGION, "year"])


def reliability_flags(star: Star) -> DataFrame:
    """Per county and year: small-sample flag, reliability band and rank colour."""
    from metraz.functions.expressions import rank_colour
    p = with_credit(county_year_panel(star), star)
    bands = F.broadcast(star.dim_reliability.select("reliability_sk", "reliability"))
    p = p.join(bands, "reliability_sk", "left")
    flag = small_sample_flag("dwellings_sold")
    yow = years_of_work(F.col("price"), F.col("gross_salary") * F.col("net_to_gross"))
    return p.select("teryt_code", "year", flag.alias("small_sample_flag"),
                    F.when(F.col("has_cell"), F.col("reliability")).alias("reliability"),
                    rank_colour(flag, yow).alias("rank_colour"))


def reliability_distribution(star: Star) -> DataFrame:
    """Per year with fact rows and per reliability band: number of market fact cells."""
    cells = (star.fact_market.withColumn("year", year_of_date_sk("date_sk"))
             .groupBy("year", "reliability_sk").agg(F.count(F.lit(1)).alias("cells")))
    years = cells.select("year").distinct()
    grid = years.crossJoin(F.broadcast(star.dim_reliability.select("reliability_sk", "reliability")))
    return (null_safe_join(grid, cells, ["year", "reliability_sk"], "left")
            .select("year", "reliability", F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells")))


# Jobs over the source tables: each opens the star refreshed from ``root``.

def county_price_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return county_price_panel(open_star(spark, root))


def national_price_series_job(spark: SparkSession, root: str) -> DataFrame:
    return national_price_series(open_star(spark, root))


def primary_market_premium_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_market_premium(open_star(spark, root))


def national_primary_premium_job(spark: SparkSession, root: str) -> DataFrame:
    return national_primary_premium(open_star(spark, root))


def market_activity_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return market_activity_by_county(open_star(spark, root))


def region_year_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return region_year_summary(open_star(spark, root))


def size_band_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return size_band_prices(open_star(spark, root))


def market_split_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return market_split_by_county(open_star(spark, root))


def drill_across_county_year_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_across_county_year(open_star(spark, root))


def wide_market_export_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_market_export(open_star(spark, root))


def salary_series_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_series(open_star(spark, root))


def affordability_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return affordability_by_county(open_star(spark, root))


def affordability_index_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return affordability_index_by_region(open_star(spark, root))


def median_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return median_lines(open_star(spark, root))


def price_vs_salary_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return price_vs_salary_growth(open_star(spark, root))


def approx_national_median_price_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_national_median_price(open_star(spark, root))


def approx_region_median_price_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_region_median_price(open_star(spark, root))


def coverage_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_by_year(open_star(spark, root))


def coverage_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_by_region(open_star(spark, root))


def reliability_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return reliability_flags(open_star(spark, root))


def reliability_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return reliability_distribution(open_star(spark, root))
