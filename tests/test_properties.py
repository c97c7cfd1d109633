"""Laws the results must obey, checked against brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import data_dir
from metraz.plans import analytics, catalog, mortgage, territory
from metraz.plans.star import open_star
from metraz.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_fetch_by_fetch_merges(spark, scale):
    units = read_table(spark, data_dir(scale), "admin_units")
    fetches = sorted(r[0] for r in units.select("fetched_on").distinct().collect())
    dim = territory.first_load(territory.classify_counties(units, fetches[0]))
    for day in fetches[1:]:
        dim = territory.merge_classification(dim, territory.classify_counties(units, day), F.lit(day))
        dim = dim.checkpoint(eager=True)
    replayed = sorted(map(tuple, dim.collect()))
    one_pass = sorted(map(tuple, territory.territory_history(units).collect()))
    assert replayed == one_pass


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_laws(spark, scale):
    units = read_table(spark, data_dir(scale), "admin_units")
    hist = territory.territory_history(units).checkpoint(eager=True)
    rows = hist.collect()
    assert sorted(r["territory_sk"] for r in rows) == list(range(1, len(rows) + 1))
    by_code: dict = {}
    for r in rows:
        by_code.setdefault(r["teryt_code"], []).append(r)
    for versions in by_code.values():
        assert sum(v["is_current"] for v in versions) == 1
        versions.sort(key=lambda v: v["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
    last = max(r[0] for r in units.select("fetched_on").distinct().collect())
    again = territory.merge_classification(hist, territory.classify_counties(units, last), F.lit(last))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def _allowed(values: list[float]) -> tuple[float, float]:
    s = sorted(values)
    n = len(s)
    lo = min(max(math.floor(0.49 * n), 1), n)
    hi = min(max(math.ceil(0.51 * n), 1), n)
    return s[lo - 1], s[hi - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_medians_within_rank_band(spark, scale):
    root = data_dir(scale)
    panel = analytics.county_year_panel(open_star(spark, root)).collect()
    groups: dict = {}
    for r in panel:
        groups.setdefault((r["voivodeship"], r["year"]), []).append(r["price"])
    regional = {(r["voivodeship"], r["year"]): r["approx_median_price_sqm"]
                for r in analytics.approx_region_median_price_job(spark, root).collect()}
    for key, prices in groups.items():
        got = regional[key]
        if all(p is None for p in prices):
            assert got is None
        else:
            lo, hi = _allowed([p or 0.0 for p in prices])
            assert lo <= got <= hi, (key, got, lo, hi)
    national = {r["year"]: r["approx_median_price_sqm"]
                for r in analytics.approx_national_median_price_job(spark, root).collect()}
    for year in national:
        prices = [r["price"] for r in panel if r["year"] == year]
        if all(p is None for p in prices):
            assert national[year] is None
        else:
            lo, hi = _allowed([p or 0.0 for p in prices])
            assert lo <= national[year] <= hi


def test_shares_sum_to_one(spark):
    rows = analytics.market_activity_by_county_job(spark, data_dir("sf0.01")).collect()
    totals: dict = {}
    for r in rows:
        if r["national_share_pct"] is not None:
            totals[r["year"]] = totals.get(r["year"], 0.0) + r["national_share_pct"]
    assert totals and all(t == pytest.approx(1.0) for t in totals.values())


def test_payment_never_falls_as_rate_rises(spark):
    df = mortgage.mortgage_burden_job(spark, data_dir("sf0.01"))
    assert df.count() == 44100 * open_star(spark, data_dir("sf0.01")).dim_territory.filter("is_current").count()
    scenario = ["teryt_code", "down_payment", "loan_years", "floor_area"]
    w = Window.partitionBy(*scenario).orderBy("rate")
    falls = (df.withColumn("prev", F.lag("monthly_payment").over(w))
             .filter(F.col("prev").isNotNull() & (F.col("monthly_payment") < F.col("prev") - 1e-9)))
    assert falls.count() == 0


def test_seed_upserts_are_idempotent(spark):
    root = data_dir("sf0.01")
    src = catalog.build_variable_catalog_job(spark, root)
    once = catalog.upsert_variables(read_table(spark, root, "variable_catalog"), src).checkpoint(eager=True)
    twice = catalog.upsert_variables(once, src)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    ranges = catalog.derive_year_ranges_job(spark, root)
    c1 = catalog.upsert_ingestion_config(read_table(spark, root, "ingestion_config"), ranges).checkpoint(eager=True)
    c2 = catalog.upsert_ingestion_config(c1, ranges)
    assert sorted(map(tuple, c1.collect())) == sorted(map(tuple, c2.collect()))
    ids = [r["config_id"] for r in c1.collect()]
    assert len(ids) == len(set(ids))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
