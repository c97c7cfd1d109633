"""Headline measures at any grain: the semantic layer over the star.

``measures_at(star, by, filters)`` evaluates price, market, context and
coverage measures for every combination of the ``by`` columns, after
restricting dimension members with ``filters`` (column -> allowed values).
The rules follow how a report evaluates them:

- Market and size default to the 'total' member unless grouped or filtered,
  so sales are never counted once per market and size cell.
- Filters narrow dimensions, and facts follow one way; context measures
  ignore market, size and reliability. Counts of counties, years, markets
  and sizes are counts of dimension members in scope, not of fact rows.
- The stored median (``median_price_sqm``) is shown only where county,
  year, market and size are each a single member; above a county the
  price is the zero-filled median of the county prices in scope.
- The national share divides by the same measure with territory filters
  and territory grouping removed.

``compared_measures`` adds growth, affordability, premium, rank and colours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.functions.constants import MARKET_PRIMARY, MARKET_SECONDARY, TOTAL
from metraz.functions.expressions import growth, rank_colour, safe_divide, single_value, small_sample_flag, year_of_date_sk
from metraz.operators.quantiles import dense_rank_desc, median_of_counts, null_safe_join, zero_filled_median
from metraz.plans.analytics import base_by, calendar_years, county_year_panel, prior, with_credit, years_of_work
from metraz.plans.star import Star, open_star
from metraz.plans.territory import current_territory

TERRITORY_COLUMNS = ["teryt_code", "unit_name", "voivodeship", "subregion_code", "subregion_name", "county_type"]
MEMBER_COLUMNS = {"year", "market_type", "size_range", "reliability"}
GROUPABLE = set(TERRITORY_COLUMNS) | {"year", "market_type", "size_range"}


def slice_star(star: Star, filters: dict[str, list] | None) -> Star:
    """Keep only the chosen dimension members; facts keep the rows of kept members.

    Territory filters apply to current versions, year filters to the
    calendar. The context fact follows territory and year only.
    """
    filters = filters or {}
    unknown = set(filters) - set(TERRITORY_COLUMNS) - MEMBER_COLUMNS
    if unknown:
        raise ValueError(f"cannot filter on {sorted(unknown)}")

    def keep(df: DataFrame, cols: list[str]) -> DataFrame:
        for c in cols:
            if c in filters:
                df = df.filter(F.col(c).isin(*filters[c]))
        return df

    territory = keep(star.dim_territory, TERRITORY_COLUMNS)
    calendar = keep(star.dim_date, ["year"])
    markets = keep(star.dim_market_type, ["market_type"])
    sizes = keep(star.dim_size_range, ["size_range"])
    bands = keep(star.dim_reliability, ["reliability"])
    year_keys = calendar.select((F.col("year") * 10000 + 1231).cast("int").alias("date_sk")).distinct()
    fact_market = (star.fact_market
                   .join(territory.select("territory_sk"), "territory_sk", "left_semi")
                   .join(F.broadcast(year_keys), "date_sk", "left_semi")
                   .join(F.broadcast(markets.select("market_type_sk")), "market_type_sk", "left_semi")
                   .join(F.broadcast(sizes.select("size_range_sk")), "size_range_sk", "left_semi")
                   .join(F.broadcast(bands.select("reliability_sk")), "reliability_sk", "left_semi"))
    fact_context = (star.fact_context
                    .join(territory.select("territory_sk"), "territory_sk", "left_semi")
                    .join(F.broadcast(year_keys), "date_sk", "left_semi"))
    return Star(star.observations, territory, calendar, markets, sizes, bands, fact_market, fact_context,
                star.param_credit)


def _scope_filters(by: list[str], filters: dict[str, list] | None) -> dict[str, list]:
    scoped = dict(filters or {})
    for c in ("market_type", "size_range"):
        if c not in by and c not in scoped:
            scoped[c] = [TOTAL]
    return scoped


def _labelled_cells(s: Star) -> DataFrame:
    """Market fact rows in scope with their territory attributes, year and member labels."""
    counties = current_territory(s.dim_territory).select("territory_sk", *TERRITORY_COLUMNS)
    return (s.fact_market
            .join(counties, "territory_sk")
            .join(F.broadcast(s.dim_market_type), "market_type_sk")
            .join(F.broadcast(s.dim_size_range.select("size_range_sk", "size_range")), "size_range_sk")
            .withColumn("year", F.floor(F.col("date_sk") / 10000).cast("int")))


def _member_grid(s: Star, by: list[str]) -> DataFrame:
    """One row per county in scope and per grouped year, market and size member."""
    grid = current_territory(s.dim_territory).select("territory_sk", *TERRITORY_COLUMNS)
    if "year" in by:
        grid = grid.crossJoin(F.broadcast(s.dim_date.select("year").distinct()))
    if "market_type" in by:
        grid = grid.crossJoin(F.broadcast(s.dim_market_type.select("market_type")))
    if "size_range" in by:
        grid = grid.crossJoin(F.broadcast(s.dim_size_range.select("size_range")))
    return grid


def _single_members(s: Star, by: list[str]) -> DataFrame:
    """One row: whether year, market and size are each a single member in every group."""
    def count_of(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.countDistinct(col).alias(f"__n_{col}"))
    parts = []
    if "year" not in by:
        parts.append(count_of(s.dim_date, "year"))
    if "market_type" not in by:
        parts.append(count_of(s.dim_market_type, "market_type"))
    if "size_range" not in by:
        parts.append(count_of(s.dim_size_range, "size_range"))
    single = F.lit(True)
    out = s.dim_date.sparkSession.range(1).drop("id")
    for p in parts:
        out = out.crossJoin(p)
        single = single & (F.col(p.columns[0]) == 1)
    return out.select(single.alias("__single"))


def measures_at(star: Star, by: list[str], filters: dict[str, list] | None = None) -> DataFrame:
    """Headline measures for every combination of ``by`` within ``filters``.

    Columns: ``by``, counties, selected_year (the year when only one is in
    scope), median_price_sqm (stored, single-member
    guard), price_sqm (county price for one county, else the zero-filled
    median over counties), avg_price_sqm, dwellings_sold, floor_area_sold,
    national_share_pct, small_sample_flag, gross_salary, population,
    dwellings_completed, dwellings_per_1000, completeness_pct and
    counties_with_gaps.
    """
    bad = set(by) - GROUPABLE
    if bad:
        raise ValueError(f"cannot group by {sorted(bad)}")
    scoped = _scope_filters(by, filters)
    s = slice_star(star, scoped)
    cell_by = [c for c in by if c in ("year", "market_type", "size_range")]
    single = _single_members(s, by)

    cells = _labelled_cells(s)
    per_county_cells = cells.groupBy("territory_sk", *cell_by).agg(
        F.max("median_price_sqm").cast("double").alias("__median"),
        F.max("avg_price_sqm").cast("double").alias("__avg"))
    grid = _member_grid(s, by).crossJoin(F.broadcast(single))
    per_county = (grid.join(per_county_cells, ["territory_sk", *cell_by], "left")
                  .withColumn("__p", F.when(F.col("__single"), F.col("__median")))
                  .withColumn("__a", F.when(F.col("__single"), F.col("__avg"))))

    year_agg = [single_value("year").alias("selected_year")] if "year" in by else []
    counties = per_county.groupBy(*by).agg(
        F.countDistinct("territory_sk").alias("counties"),
        *year_agg,
        F.max("__p").alias("__p_max"),
        F.max("__a").alias("__a_max"),
        F.count(F.when(F.col("__p").isNull(), F.lit(1))).alias("counties_with_gaps"))
    med = zero_filled_median(per_county, by, "__p", "__p_median") if by else \
        zero_filled_median(per_county.withColumn("__all", F.lit(1)), ["__all"], "__p", "__p_median").drop("__all")

    sales = cells.groupBy(*by).agg(
        F.sum("dwellings_sold").cast("long").alias("dwellings_sold"),
        F.sum("floor_area_sold").cast("double").alias("floor_area_sold"),
        safe_divide(F.count("median_price_sqm"), F.count(F.lit(1))).alias("completeness_pct"))
    national = _national_sales(star, by, scoped)

    context_by = [c for c in by if c in TERRITORY_COLUMNS or c == "year"]
    ctx = (s.fact_context
           .join(current_territory(s.dim_territory).select("territory_sk", *TERRITORY_COLUMNS), "territory_sk")
           .withColumn("year", F.floor(F.col("date_sk") / 10000).cast("int"))
           .groupBy(*context_by).agg(
               F.avg(F.col("avg_gross_salary").cast("double")).alias("gross_salary"),
               F.sum("population").cast("long").alias("population"),
               F.sum("dwellings_completed").cast("long").alias("dwellings_completed"),
               F.avg(F.col("dwellings_per_1000").cast("double")).alias("dwellings_per_1000")))

    out = null_safe_join(counties, med, by, "left") if by else counties.crossJoin(med)
    out = null_safe_join(out, sales, by, "left") if by else out.crossJoin(sales)
    non_territory = [c for c in by if c not in TERRITORY_COLUMNS]
    out = null_safe_join(out, national, non_territory, "left") if non_territory else out.crossJoin(national)
    out = null_safe_join(out, ctx, context_by, "left") if context_by else out.crossJoin(ctx)
    one_county = F.col("counties") == 1
    if "year" not in by:
        years = s.dim_date.agg(single_value("year").alias("selected_year"))
        out = out.crossJoin(F.broadcast(years))
    return out.select(
        *by, "counties", "selected_year",
        F.when(one_county, F.col("__p_max")).alias("median_price_sqm"),
        F.when(one_county, F.col("__p_max")).otherwise(F.col("__p_median")).alias("price_sqm"),
        F.when(one_county, F.col("__a_max")).alias("avg_price_sqm"),
        "dwellings_sold", "floor_area_sold",
        safe_divide("dwellings_sold", "__national_sold").alias("national_share_pct"),
        small_sample_flag("dwellings_sold").alias("small_sample_flag"),
        "gross_salary", "population", "dwellings_completed", "dwellings_per_1000",
        "completeness_pct", F.col("counties_with_gaps").cast("long").alias("counties_with_gaps"))


def compared_measures(star: Star, by: list[str], filters: dict[str, list] | None = None) -> DataFrame:
    """:func:`measures_at` with what the report compares across years, markets and the country.

    ``by`` must hold ``year``. A year filter picks rows only: growth looks at the
    prior year and at 2010 whether chosen or not. Beside the measures themselves:
    their prior-year values and growth, ``price_since_2010_pct``, ``net_salary``,
    ``sqm_per_monthly_salary``, ``years_of_work``, ``affordability_index`` (the country
    without territory filters being 100), ``growth_ratio`` (price growth since 2010
    over salary growth), ``primary_premium_pct`` (the dearest new-build against the
    dearest resale county price at total size), ``price_rank`` among the rows of a
    year, the shared ``reliability`` band and ``rank_colour``.
    """
    if "year" not in by:
        raise ValueError("comparing years needs them in by")
    filters = dict(filters or {})
    years = filters.pop("year", None)
    series, shared = [c for c in by if c != "year"], [c for c in by if c not in TERRITORY_COLUMNS]
    everywhere = {c: v for c, v in filters.items() if c not in TERRITORY_COLUMNS}

    rows = measures_at(star, by, filters)
    for value, short in (("price_sqm", "price"), ("dwellings_sold", "sales"), ("gross_salary", "salary")):
        rows = prior(rows, series, value, f"{value}_py").withColumn(f"{short}_yoy_pct", growth(value, f"{value}_py"))
    rows = base_by(base_by(rows, series, "price_sqm", "__price"), series, "gross_salary", "__salary")
    rows = with_credit(rows, star).withColumn("net_salary", F.col("gross_salary") * F.col("net_to_gross"))
    country = with_credit(measures_at(star, shared, everywhere), star).select(
        *shared, safe_divide(F.col("gross_salary") * F.col("net_to_gross"), "price_sqm").alias("__country"))
    own = safe_divide("net_salary", "price_sqm")

    def dearest(market: str) -> F.Column:
        return F.max(F.when(F.col("market_type") == market, F.col("median_price_sqm")))

    cells = _labelled_cells(slice_star(star, {**filters, "market_type": [MARKET_PRIMARY, MARKET_SECONDARY], "size_range": [TOTAL]}))
    pair_by = [c for c in by if c not in ("market_type", "size_range")]
    premium = cells.groupBy(*pair_by).agg(growth(dearest(MARKET_PRIMARY), dearest(MARKET_SECONDARY)).alias("primary_premium_pct"))
    bands = (_labelled_cells(slice_star(star, _scope_filters(by, filters)))
             .join(F.broadcast(star.dim_reliability.select("reliability_sk", "reliability")), "reliability_sk")
             .groupBy(*by).agg(single_value("reliability").alias("reliability")))
    rows = null_safe_join(null_safe_join(null_safe_join(rows, country, shared, "left"), premium, pair_by, "left"), bands, by, "left")
    if years is not None:
        rows = rows.filter(F.col("year").isin(years))
    rows = (rows.withColumn("price_since_2010_pct", growth("price_sqm", "__price"))
            .withColumn("sqm_per_monthly_salary", own)
            .withColumn("years_of_work", years_of_work(F.col("price_sqm"), F.col("net_salary")))
            .withColumn("affordability_index", F.lit(100.0) * safe_divide(own, "__country"))
            .withColumn("growth_ratio", safe_divide(safe_divide("price_sqm", "__price"), safe_divide("gross_salary", "__salary")))
            .withColumn("rank_colour", rank_colour("small_sample_flag", "years_of_work"))
            .drop("__price", "__salary", "__country", "net_to_gross", "bank_margin", "min_down_payment"))
    return dense_rank_desc(rows, shared, "price_sqm", "price_rank")


def _national_sales(star: Star, by: list[str], scoped: dict[str, list]) -> DataFrame:
    """Sales with territory filters and territory grouping removed (the share's denominator)."""
    keep = {c: v for c, v in scoped.items() if c not in TERRITORY_COLUMNS}
    non_territory = [c for c in by if c not in TERRITORY_COLUMNS]
    cells = _labelled_cells(slice_star(star, keep))
    return cells.groupBy(*non_territory).agg(F.sum("dwellings_sold").alias("__national_sold"))


def _in_levels(counties: DataFrame) -> DataFrame:
    """Every row once per territorial level, with ``level`` and the ``code`` it has there."""
    codes = [("country", F.lit(None).cast("string")), ("voivodeship", F.col("voivodeship")),
             ("subregion", F.col("subregion_code")), ("county", F.col("teryt_code"))]
    return counties.select("*", F.inline(F.array(*[F.struct(F.lit(n).alias("level"), c.alias("code")) for n, c in codes])))


def measures_by_territory(star: Star) -> DataFrame:
    """Price, sales and affordability at every territorial level, per year, market and dwelling size."""
    counties = current_territory(star.dim_territory).select("territory_sk", "teryt_code", "voivodeship", "subregion_code")
    return scope_measures(star, _in_levels(counties), star.dim_market_type, star.dim_size_range)


def scope_measures(star: Star, scopes: DataFrame, markets: DataFrame, sizes: DataFrame) -> DataFrame:
    """The report's measures for sets of counties, per calendar year, market and dwelling size.

    ``scopes`` has a row per set (``level``, ``code``) and county (``territory_sk``). The
    set with level 'country' holds all counties and is what shares and the
    affordability index compare with. ``markets`` and ``sizes`` are the members
    wanted. Counties without a price count as 0 in a set's median. They are
    counted, not written out, so work grows with the facts and the result alone.
    Salary ignores market and size.
    """
    scope, member = ["level", "code"], ["market_type", "size_range"]
    cell = [*scope, "year", *member]
    years = F.broadcast(calendar_years(star))
    grid = (scopes.groupBy(*scope).agg(F.count(F.lit(1)).alias("counties")).crossJoin(years)
            .crossJoin(F.broadcast(markets.select("market_type")))
            .crossJoin(F.broadcast(sizes.select("size_range"))))
    facts = (star.fact_market.withColumn("year", year_of_date_sk("date_sk")).join(years, "year")
             .join(F.broadcast(markets.select("market_type_sk", "market_type")), "market_type_sk")
             .join(F.broadcast(sizes.select("size_range_sk", "size_range")), "size_range_sk")
             .select("territory_sk", "year", *member, F.col("median_price_sqm").cast("double").alias("price"), "dwellings_sold")
             .join(scopes, "territory_sk"))
    by_price = facts.groupBy(*cell, "price").agg(F.count("price").alias("n"), F.sum("dwellings_sold").alias("sold"))
    totals = by_price.groupBy(*cell).agg(F.sum("n").alias("priced"), F.sum("sold").alias("dwellings_sold"))
    rows = null_safe_join(grid, totals, cell, "left")
    missing = rows.select(*cell, F.lit(0.0).alias("price"), (F.col("counties") - F.coalesce("priced", F.lit(0))).alias("n"),
                          F.lit(0).cast("long").alias("known"))
    medians = median_of_counts(by_price.select(*cell, "price", "n", F.col("n").alias("known")).unionByName(missing),
                               cell, "price", "price_sqm")
    salaries = (star.fact_context.withColumn("year", year_of_date_sk("date_sk")).join(scopes, "territory_sk")
                .groupBy(*scope, "year").agg(F.avg(F.col("avg_gross_salary").cast("double")).alias("gross_salary")))
    out = null_safe_join(null_safe_join(rows, medians, cell, "left"), salaries, [*scope, "year"], "left")
    net = F.col("gross_salary") * F.col("net_to_gross")
    out = with_credit(out, star).withColumn("sqm_per_monthly_salary", safe_divide(net, "price_sqm"))
    series = [*scope, *member]
    out = base_by(prior(prior(out, series, "price_sqm", "price_py"), series, "dwellings_sold", "sold_py"),
                  series, "price_sqm", "price_base").checkpoint()
    # One row per year, market and size.
    country = F.broadcast(out.filter("level = 'country'").select(
        "year", *member, F.col("dwellings_sold").alias("all_sold"), F.col("sqm_per_monthly_salary").alias("all_sqm")))
    return out.join(country, ["year", *member]).select(
        *cell, "price_sqm", growth("price_sqm", "price_py").alias("price_yoy_pct"),
        growth("price_sqm", "price_base").alias("price_since_2010_pct"),
        "dwellings_sold", growth("dwellings_sold", "sold_py").alias("sales_yoy_pct"),
        safe_divide("dwellings_sold", "all_sold").alias("national_share_pct"),
        "gross_salary", "sqm_per_monthly_salary", years_of_work(F.col("price_sqm"), net).alias("years_of_work"),
        (F.lit(100.0) * safe_divide("sqm_per_monthly_salary", "all_sqm")).alias("affordability_index"))


def measures_of_selection(star: Star, counties: dict[str, list] | None = None, years: list[int] | None = None,
                          market: str = TOTAL, size: str = TOTAL) -> DataFrame:
    """The report's measures for a user's choice of counties, years, market and size.

    ``counties`` gives the allowed values of territory attributes; None among them
    allows a missing one. Rows: each chosen year for all chosen counties together
    (level 'selection'), those of each voivodeship, and each county. Growth looks
    at years outside the choice too, and shares and the affordability index
    compare with the whole country, in the same market and size.

    Beyond :func:`scope_measures`: ``price_rank`` among the chosen counties, dearest
    first; ``primary_premium_pct``, the dearest new-build against the dearest resale
    price at total size; ``reliability``, the band that all cells of the scope share;
    and ``rank_colour``. A choice without counties has no rows.
    """
    unknown = set(counties or {}) - set(TERRITORY_COLUMNS)
    if unknown:
        raise ValueError(f"cannot choose counties by {sorted(unknown)}")
    everywhere = current_territory(star.dim_territory).select("territory_sk", *TERRITORY_COLUMNS)
    chosen = everywhere
    for column, allowed in (counties or {}).items():
        fits = F.col(column).isin([v for v in allowed if v is not None])
        chosen = chosen.filter(F.coalesce(fits, F.lit(False)) | F.col(column).isNull() if None in allowed else fits)
    levels = [("selection", F.lit(None).cast("string")), ("voivodeship", F.col("voivodeship")), ("county", F.col("teryt_code"))]
    own = chosen.select("territory_sk", F.inline(F.array(*[F.struct(F.lit(n).alias("level"), c.alias("code")) for n, c in levels])))
    country = everywhere.select("territory_sk", F.lit("country").alias("level"), F.lit(None).cast("string").alias("code"))
    markets, sizes = (dim.filter(F.col(c) == label) for dim, c, label in (
        (star.dim_market_type, "market_type", market), (star.dim_size_range, "size_range", size)))
    rows = scope_measures(star, own.unionByName(country), markets, sizes).filter("level != 'country'")
    if years is not None:
        rows = rows.filter(F.col("year").isin(years))

    key = ["level", "code", "year"]
    labelled = (star.fact_market.withColumn("year", year_of_date_sk("date_sk"))
                .join(F.broadcast(star.dim_market_type), "market_type_sk")
                .join(F.broadcast(star.dim_size_range.select("size_range_sk", "size_range")), "size_range_sk")
                .join(F.broadcast(star.dim_reliability.select("reliability_sk", "reliability")), "reliability_sk"))
    here = (F.col("market_type") == market) & (F.col("size_range") == size)

    def dearest(label: str) -> F.Column:
        return F.max(F.when((F.col("market_type") == label) & (F.col("size_range") == TOTAL), F.col("median_price_sqm")))

    more = labelled.join(own, "territory_sk").groupBy(*key).agg(
        growth(dearest(MARKET_PRIMARY), dearest(MARKET_SECONDARY)).alias("primary_premium_pct"),
        single_value(F.when(here, F.col("reliability"))).alias("reliability"))
    out = dense_rank_desc(null_safe_join(rows, more, key, "left"), ["level", "year"], "price_sqm", "price_rank")
    return out.select(
        *key, "price_sqm", "price_yoy_pct", "price_since_2010_pct", F.when(F.col("level") == "county", F.col("price_rank")).alias("price_rank"),
        "primary_premium_pct", "dwellings_sold", "sales_yoy_pct", "national_share_pct", "gross_salary", "sqm_per_monthly_salary",
        "years_of_work", "affordability_index", "reliability",
        rank_colour(small_sample_flag("dwellings_sold"), "years_of_work").alias("rank_colour"))


def region_totals_as_was(star: Star) -> DataFrame:
    """Sales and population per voivodeship and subregion as counties were classified at the end of each year.

    Facts carry today's classification; each county's figures move to the
    version that was valid on 31 December. Counties without one form a group
    of nulls, so the totals of a year stay complete.
    """
    place = ["voivodeship", "subregion_code", "subregion_name"]
    versions = star.dim_territory.select(F.col("teryt_code").alias("__code"), *place, "valid_from", "valid_to")
    panel = county_year_panel(star).select("teryt_code", "year", "dwellings_sold", "population")
    day = F.make_date("year", F.lit(12), F.lit(31))
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return (panel.join(versions, (F.col("teryt_code") == F.col("__code")) & valid, "left")
            .groupBy("year", *place)
            .agg(F.count(F.lit(1)).alias("counties"), F.sum("dwellings_sold").alias("dwellings_sold"),
                 F.sum("population").alias("population")))


# Jobs over the source tables: each opens the star refreshed from ``root``.

def subregion_year_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per subregion and year: headline measures at total market and size."""
    return measures_at(open_star(spark, root), ["voivodeship", "subregion_code", "subregion_name", "year"])


def county_type_year_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """City against rural counties per year: headline measures at total market and size."""
    return measures_at(open_star(spark, root), ["county_type", "year"])


def measures_by_territory_job(spark: SparkSession, root: str) -> DataFrame:
    """Country, voivodeships, subregions and counties side by side."""
    return measures_by_territory(open_star(spark, root))


def measures_of_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """New dwellings in rural counties from 2015 to 2024."""
    return measures_of_selection(open_star(spark, root), {"county_type": ["rural"]}, list(range(2015, 2025)), MARKET_PRIMARY)


def region_totals_as_was_job(spark: SparkSession, root: str) -> DataFrame:
    """Regional totals under each year's own classification."""
    return region_totals_as_was(open_star(spark, root))
