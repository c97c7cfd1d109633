"""The measure layer agrees with the fixed-grain jobs at every grain it shares with them."""

from __future__ import annotations

import pytest

from helpers import data_dir, same_value
from metraz.plans import analytics
from metraz.plans.measures import compared_measures, measures_at, measures_by_territory, measures_of_selection, slice_star
from metraz.plans.star import open_star


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def assert_close(a, b, label):
    a = float(a) if isinstance(a, int) and not isinstance(a, bool) else a
    b = float(b) if isinstance(b, int) and not isinstance(b, bool) else b
    assert same_value(a, b, rel=1e-9), (label, a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_county_grain_matches_county_jobs(spark, scale):
    star = open_star(spark, data_dir(scale))
    got = keyed(measures_at(star, ["teryt_code", "year"]), "teryt_code", "year")
    prices = keyed(analytics.county_price_panel(star), "teryt_code", "year")
    activity = keyed(analytics.market_activity_by_county(star), "teryt_code", "year")
    drill = keyed(analytics.drill_across_county_year(star), "teryt_code", "year")
    assert set(got) == set(prices)
    for k, r in got.items():
        assert r["counties"] == 1 and r["selected_year"] == k[1]
        assert_close(r["median_price_sqm"], prices[k]["median_price_sqm"], ("median", k))
        assert_close(r["price_sqm"], prices[k]["median_price_sqm"], ("price", k))
        assert_close(r["avg_price_sqm"], prices[k]["avg_price_sqm"], ("avg", k))
        assert_close(r["dwellings_sold"], activity[k]["dwellings_sold"], ("sold", k))
        assert_close(r["national_share_pct"], activity[k]["national_share_pct"], ("share", k))
        assert_close(r["gross_salary"], drill[k]["avg_gross_salary"], ("salary", k))
        assert_close(r["population"], drill[k]["population"], ("population", k))
        assert r["counties_with_gaps"] == (1 if prices[k]["median_price_sqm"] is None else 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_national_and_region_grains(spark, scale):
    star = open_star(spark, data_dir(scale))
    n_counties = star.dim_territory.filter("is_current").count()
    nation = keyed(measures_at(star, ["year"]), "year")
    series = keyed(analytics.national_price_series(star), "year")
    coverage = keyed(analytics.coverage_by_year(star), "year")
    for (year,), r in nation.items():
        expected = series[(year,)]["national_median_price_sqm"]
        if n_counties > 1:
            assert r["median_price_sqm"] is None
            assert_close(r["price_sqm"], expected, ("national", year))
        assert_close(r["completeness_pct"], coverage[(year,)]["completeness_pct"], ("completeness", year))
        assert r["counties_with_gaps"] == coverage[(year,)]["counties_with_gaps"]
        if r["dwellings_sold"] is not None:
            assert_close(r["national_share_pct"], 1.0, ("share", year))
    region = keyed(measures_at(star, ["voivodeship", "year"]), "voivodeship", "year")
    summary = keyed(analytics.region_year_summary(star), "voivodeship", "year")
    assert set(region) == set(summary)
    for k, r in region.items():
        if r["counties"] > 1:
            assert_close(r["price_sqm"], summary[k]["median_price_sqm"], ("region price", k))
        assert_close(r["dwellings_sold"], summary[k]["dwellings_sold"], ("region sold", k))
        assert_close(r["gross_salary"], summary[k]["gross_salary"], ("region salary", k))
        assert_close(r["population"], summary[k]["population"], ("region population", k))
        assert_close(r["dwellings_per_1000"], summary[k]["dwellings_per_1000"], ("region per 1000", k))


def test_territory_filter_keeps_national_denominator(spark):
    star = open_star(spark, data_dir("sf0.01"))
    code = star.dim_territory.filter("is_current").orderBy("teryt_code").first()["teryt_code"]
    one = keyed(measures_at(star, ["year"], {"teryt_code": [code]}), "year")
    activity = keyed(analytics.market_activity_by_county(star), "teryt_code", "year")
    prices = keyed(analytics.county_price_panel(star), "teryt_code", "year")
    for (year,), r in one.items():
        assert r["counties"] == 1
        assert_close(r["median_price_sqm"], prices[(code, year)]["median_price_sqm"], ("median", year))
        assert_close(r["national_share_pct"], activity[(code, year)]["national_share_pct"], ("share", year))


def test_grouping_by_market_splits_the_cube(spark):
    star = open_star(spark, data_dir("sf0.01"))
    by_market = measures_at(star, ["market_type", "year"]).collect()
    totals = keyed(measures_at(star, ["year"]), "year")
    for r in by_market:
        if r["market_type"] == "total":
            assert_close(r["dwellings_sold"], totals[(r["year"],)]["dwellings_sold"], ("total", r["year"]))
    # Context measures ignore the market member.
    salaries = {(r["year"], r["gross_salary"]) for r in by_market}
    assert all(same_value(g, totals[(y,)]["gross_salary"]) for y, g in salaries)


def test_slice_rejects_unknown_columns(spark):
    star = open_star(spark, data_dir("sf0.01"))
    with pytest.raises(ValueError):
        slice_star(star, {"colour": ["red"]})


SHARED = ["price_sqm", "price_yoy_pct", "price_since_2010_pct", "dwellings_sold", "sales_yoy_pct", "national_share_pct", "gross_salary",
          "sqm_per_monthly_salary", "years_of_work", "affordability_index"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compared_measures_match_the_fixed_levels(spark, scale):
    star = open_star(spark, data_dir(scale))
    levels = measures_by_territory(star).filter("market_type = 'total' and size_range = 'total'").checkpoint()
    for by, level, code in ((["year"], "country", None), (["voivodeship", "year"], "voivodeship", "voivodeship")):
        expected = keyed(levels.filter(f"level = '{level}'"), "code", "year")
        got = compared_measures(star, by).collect()
        assert len(got) == len(expected)
        for r in got:
            for c in SHARED:
                assert_close(r[c], expected[r[code] if code else None, r["year"]][c], (by, c, r["year"]))


def test_compared_measures_under_filters(spark):
    star = open_star(spark, data_dir("sf0.01"))
    choice = {"county_type": ["rural"]}
    expected = keyed(measures_of_selection(star, choice, [2016, 2020], "primary"), "level", "code", "year")
    filters = {**choice, "year": [2016, 2020], "market_type": ["primary"]}
    for by, level, code in ((["year"], "selection", None), (["voivodeship", "year"], "voivodeship", "voivodeship"),
                            (["teryt_code", "year"], "county", "teryt_code")):
        got = compared_measures(star, by, filters).collect()
        assert len(got) == sum(k[0] == level for k in expected)
        for r in got:
            e = expected[level, r[code] if code else None, r["year"]]
            for c in [*SHARED, "primary_premium_pct", "reliability", "rank_colour", *(["price_rank"] if level == "county" else [])]:
                assert_close(r[c], e[c], (by, c, r["year"], r[code] if code else None))
    with pytest.raises(ValueError, match="years"):
        compared_measures(star, ["voivodeship"])
    assert measures_of_selection(star, {"teryt_code": ["none"]}).count() == 0
