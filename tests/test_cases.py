"""Hand-computed cases on small tables built in the tests."""

from __future__ import annotations

import os

import pytest

from builders import (
    CREDIT,
    D,
    STATUSES,
    TS,
    county,
    page,
    units_rows,
    variable_rows,
    write_tables,
)
from metraz.plans import analytics, audit, catalog, ingest, mortgage, reports, star, territory
from metraz.plans.ingest import UnknownStatusError
from metraz.sources.tables import source_fingerprint


def rows_by(df, *keys):
    """Rows keyed by one column, or by a tuple of several."""
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_null_or_empty_arrays_give_no_rows(spark):
    root = write_tables(spark, {"landing_docs": [
        page(1, D(2020, 1, 1), 731111, None),
        page(2, D(2020, 1, 1), 731111, [(county(1), "Alfa", None)]),
        page(3, D(2020, 1, 1), 731111, [(county(1), "Alfa", [])]),
    ]})
    assert ingest.refresh_observations(spark, root).count() == 0


def test_placeholders_masked_and_flags_trimmed(spark):
    root = write_tables(spark, {"landing_docs": [
        page(1, D(2020, 1, 1), 731111, [(county(1), "Alfa", [(2015, 0.0, 4), (2016, 0.0, 94), (2017, 0.0, 1)])]),
    ]})
    obs = rows_by(ingest.refresh_observations(spark, root), "year")
    assert [obs[y]["value"] for y in (2015, 2016, 2017)] == [None, 0.0, 0.0]
    assert [obs[y]["val"] for y in (2015, 2016, 2017)] == [0.0, 0.0, 0.0]
    assert [obs[y]["quality_flag"] for y in (2015, 2016, 2017)] == ["x", "z", None]
    assert obs[2015]["voivodeship_code"] == "02" and obs[2015]["subregion_code"] == "0002101"
    assert obs[2015]["level_name"] == "county"


def test_non_integer_year_becomes_null(spark):
    root = write_tables(spark, {"landing_docs": [
        page(1, D(2020, 1, 1), 731111, [(county(1), "Alfa", [("20x5", 1.0, 1), (2016, 2.0, 1)])]),
    ]})
    years = sorted((r["year"] for r in ingest.refresh_observations(spark, root).collect()),
                   key=lambda y: (y is not None, y))
    assert years == [None, 2016]


@pytest.mark.parametrize("status", [999, None])
def test_unknown_status_stops_the_refresh(spark, status):
    root = write_tables(spark, {"landing_docs": [
        page(1, D(2020, 1, 1), 731111, [(county(1), "Alfa", [(2015, 1.0, 1)])]),
        # An older, superseded landing still counts.
        page(2, D(2019, 1, 1), 731111, [(county(1), "Alfa", [(2015, 1.0, status)])]),
    ]})
    with pytest.raises(UnknownStatusError, match="999" if status else "null"):
        star.refresh_star(spark, root)
    found = [r["attribute_id"] for r in ingest.check_unknown_statuses(spark, root).collect()]
    assert found == [status]


def test_county_type_from_digits(spark):
    units = units_rows({county(0, "60"): "Sixty", county(0, "61"): "Sixty-one"})
    root = write_tables(spark, {"admin_units": units})
    got = rows_by(territory.classify_counties_job(spark, root), "teryt_code")
    assert got[county(0, "60")]["county_type"] == "rural"
    assert got[county(0, "61")]["county_type"] == "city"
    assert got[county(0, "61")]["voivodeship"] == "Testowe"
    assert got[county(0, "61")]["subregion_name"] == "Podregion a"


def test_capitalisation_is_unicode_aware(spark):
    units = [("000200000000", "ŁÓDZKIE X", 2, D(2019, 1, 10)), (county(1), "Alfa", 5, D(2019, 1, 10))]
    root = write_tables(spark, {"admin_units": units})
    assert territory.classify_counties_job(spark, root).collect()[0]["voivodeship"] == "Łódzkie x"


def test_year_ranges_start_no_earlier_than_2010(spark):
    root = write_tables(spark, {
        "api_subjects": [("K1101", "Prices", [2005, 2020]), ("K1104", "Sales", [])],
        "api_variables": [(1, "K1101", "total", "total", "PLN"), (2, "K1104", "total", "total", "pcs")],
    })
    got = [(r["variable_id"], r["year_from"], r["year_to"]) for r in catalog.derive_year_ranges_job(spark, root).collect()]
    assert got == [(1, 2010, 2020)]


def _market_root(spark, cells, counties=None, extra_pages=(), credit=None, extra_variables=None):
    """Tables with one page per variable; ``cells`` maps (variable, county, year) -> (val, status)."""
    by_var: dict = {}
    for (vid, code, year), (val, status) in cells.items():
        by_var.setdefault(vid, {}).setdefault(code, []).append((year, val, status))
    counties = counties or {county(1): "Alfa"}
    pages = [page(i + 1, D(2025, 3, 3), vid, [(c, counties.get(c, "X"), vals) for c, vals in units.items()])
             for i, (vid, units) in enumerate(sorted(by_var.items()))]
    tables = {"landing_docs": pages + list(extra_pages), "admin_units": units_rows(counties),
              "variable_catalog": variable_rows(extra_variables)}
    if credit is not None:
        tables["credit_parameter"] = credit
    return write_tables(spark, tables)


def test_quality_flag_is_bytewise_largest(spark):
    c = county(1)
    root = _market_root(spark, {(731111, c, 2020): (1.0, 98), (732111, c, 2020): (1.0, 3),
                                (734111, c, 2020): (0.0, 4)})
    fact = star.load_fact_market_job(spark, root).collect()
    assert [r["quality_flag"] for r in fact] == ["x"]


def test_reliability_bands_and_truncation(spark):
    sales = [None, 0.0, 9.0, 10.0, 49.0, 50.0, 9.7]
    counties = {county(i + 1): f"C{i}" for i in range(len(sales))}
    cells = {(734111, code, 2020): (s, 1) for code, s in zip(counties, sales) if s is not None}
    cells[(731111, county(1), 2020)] = (5000.0, 1)
    root = _market_root(spark, cells, counties)
    fact = star.load_fact_market_job(spark, root)
    terr = rows_by(territory.territory_history_job(spark, root), "territory_sk")
    got = {terr[r["territory_sk"]]["teryt_code"]: (r["reliability_sk"], r["dwellings_sold"]) for r in fact.collect()}
    assert got[county(1)] == (1, None)
    assert [got[county(i)] for i in range(2, 8)] == [(2, 0), (2, 9), (3, 10), (3, 49), (4, 50), (2, 9)]


def test_new_size_label_sorts_last_and_keeps_facts(spark):
    c = county(1)
    extra = {731159: ("prices", "median_price_sqm", "total", "size not stated")}
    root = _market_root(spark, {(731111, c, 2020): (5000.0, 1), (731159, c, 2020): (4000.0, 1)},
                        extra_variables=extra)
    sizes = rows_by(star.open_star(spark, root).dim_size_range, "size_range")
    assert sizes["size not stated"]["sort_order"] == 9
    assert sizes["size not stated"]["size_range_sk"] == max(r["size_range_sk"] for r in sizes.values())
    bands = analytics.size_band_prices_job(spark, root).collect()
    assert [(r["size_range"], r["median_price_sqm"]) for r in bands] == [("total", 5000.0), ("size not stated", 4000.0)]


def test_growth_counts_missing_current_as_zero(spark):
    c = county(1)
    root = _market_root(spark, {(731111, c, 2010): (4000.0, 1), (731111, c, 2011): (5000.0, 1)})
    series = rows_by(analytics.national_price_series_job(spark, root), "year")
    assert series[2010]["national_price_yoy_pct"] is None
    assert series[2011]["national_price_yoy_pct"] == pytest.approx(0.25)
    assert series[2012]["national_price_yoy_pct"] == pytest.approx(-1.0)
    assert series[2012]["national_median_price_sqm"] is None
    assert series[2011]["price_change_since_2010_pct"] == pytest.approx(0.25)
    kpi = reports.kpi_price_job(spark, root, 2012).collect()
    assert len(kpi) == 1 and kpi[0]["national_price_yoy_pct"] == pytest.approx(-1.0)


def test_zero_filled_median_and_coverage(spark):
    counties = {county(i): f"C{i}" for i in range(1, 5)}
    cells = {(731111, county(1), 2020): (3000.0, 1), (731111, county(2), 2020): (5000.0, 1),
             (731111, county(3), 2020): (7000.0, 1), (734111, county(4), 2020): (20.0, 1)}
    root = _market_root(spark, cells, counties)
    series = rows_by(analytics.national_price_series_job(spark, root), "year")
    assert series[2020]["national_median_price_sqm"] == pytest.approx(4000.0)
    assert series[2019]["national_median_price_sqm"] is None
    cov = rows_by(analytics.coverage_by_year_job(spark, root), "year")
    assert cov[2020]["completeness_pct"] == pytest.approx(3 / 4)
    assert cov[2020]["counties_with_gaps"] == 1
    assert cov[2019]["completeness_pct"] is None and cov[2019]["counties_with_gaps"] == 4


def test_coverage_counts_counties_without_rows(spark):
    counties = {county(i): f"C{i}" for i in range(1, 5)}
    cells = {(731111, county(1), 2020): (3000.0, 1), (731111, county(2), 2020): (5000.0, 1),
             (731111, county(3), 2020): (0.0, 4)}
    root = _market_root(spark, cells, counties)
    cov = rows_by(analytics.coverage_by_year_job(spark, root), "year")
    assert cov[2020]["completeness_pct"] == pytest.approx(2 / 3)
    assert cov[2020]["counties_with_gaps"] == 2


def test_share_uses_national_total(spark):
    counties = {county(1): "A", county(2): "B"}
    root = _market_root(spark, {(734111, county(1), 2020): (30.0, 1), (734111, county(2), 2020): (70.0, 1)}, counties)
    act = rows_by(analytics.market_activity_by_county_job(spark, root), "teryt_code", "year")
    assert act[(county(1), 2020)]["national_share_pct"] == pytest.approx(0.3)
    assert act[(county(2), 2020)]["national_share_pct"] == pytest.approx(0.7)


def test_prior_year_is_null_across_gaps(spark):
    c = county(1)
    root = _market_root(spark, {(731111, c, 2010): (4000.0, 1), (731111, c, 2012): (4400.0, 1)})
    panel = rows_by(analytics.county_price_panel_job(spark, root), "year")
    assert panel[2012]["median_price_sqm_py"] is None
    assert panel[2011]["median_price_sqm_py"] == 4000.0


def test_dense_rank_with_ties_and_gaps(spark):
    counties = {county(i): f"C{i}" for i in range(1, 5)}
    cells = {(731111, county(1), 2020): (9000.0, 1), (731111, county(2), 2020): (9000.0, 1),
             (731111, county(3), 2020): (7000.0, 1), (734111, county(4), 2020): (5.0, 1)}
    root = _market_root(spark, cells, counties)
    panel = rows_by(analytics.county_price_panel_job(spark, root), "teryt_code", "year")
    assert [panel[(county(i), 2020)]["price_rank"] for i in range(1, 5)] == [1, 1, 2, None]


def test_namesakes_are_listed_by_code(spark):
    counties = {county(1): "Brzozów", county(2): "Brzozów", county(3): "Celin"}
    cells = {(731111, county(1), 2024): (9000.0, 1), (731111, county(2), 2024): (8000.0, 1),
             (731111, county(3), 2024): (7000.0, 1), (734111, county(1), 2024): (4.0, 1)}
    root = _market_root(spark, cells, counties)
    top = reports.most_expensive_counties_job(spark, root).collect()
    assert [(r["teryt_code"], r["unit_name"], r["small_sample_flag"]) for r in top] == [
        (county(1), "Brzozów", 1), (county(2), "Brzozów", 0), (county(3), "Celin", 0)]
    low = reports.cheapest_counties_job(spark, root).collect()
    assert [r["teryt_code"] for r in low] == [county(3), county(2), county(1)]
    by_name = reports.most_expensive_counties(star.open_star(spark, root), 2024, by_name=True).collect()
    assert [r["unit_name"] for r in by_name] == ["Celin"]


def test_affordability_worked_example(spark):
    c = county(1)
    root = _market_root(spark, {(731111, c, 2024): (5000.0, 1), (845101, c, 2024): (6000.0, 1)})
    a = rows_by(analytics.affordability_by_county_job(spark, root), "year")[2024]
    assert a["net_salary"] == pytest.approx(4320.0)
    assert a["sqm_per_monthly_salary"] == pytest.approx(0.864)
    assert a["years_of_work"] == pytest.approx(4.8225, rel=1e-4)
    m = rows_by(mortgage.default_mortgage_burden_job(spark, root), "year")[2024]
    assert m["property_price"] == pytest.approx(250000.0)
    assert m["loan_amount"] == pytest.approx(200000.0)
    assert m["monthly_payment"] == pytest.approx(1510.66, abs=0.01)
    assert m["payment_to_income"] == pytest.approx(0.3497, abs=1e-4)
    assert m["pti_colour"] == "#3BA99C"
    # The stored loan_years (30) and base_floor_area (55) are not used.
    curve = rows_by(mortgage.payment_rate_curve_job(spark, root, 2024), "rate")
    assert len(curve) == 241
    assert curve[min(curve, key=lambda r: abs(float(r) - 0.0575))]["monthly_payment"] == pytest.approx(1510.66, abs=0.01)


def test_zero_rate_payment(spark):
    c = county(1)
    credit = [row if row[0] != "bank_margin" else ("bank_margin", CREDIT[1][1] * 0, "margin") for row in CREDIT]
    root = _market_root(spark, {(731111, c, 2024): (5000.0, 1), (845101, c, 2024): (6000.0, 1)}, credit=credit)
    curve = mortgage.payment_rate_curve_job(spark, root, 2024).collect()
    zero = [r for r in curve if float(r["rate"]) == 0.0][0]
    assert zero["monthly_payment"] == pytest.approx(200000.0 / 300, abs=0.01)


def test_missing_county_data_gets_favourable_colours(spark):
    counties = {county(1): "A", county(2): "B"}
    root = _market_root(spark, {(731111, county(1), 2024): (5000.0, 1)}, counties)
    m = rows_by(mortgage.default_mortgage_burden_job(spark, root), "teryt_code", "year")
    assert m[(county(2), 2024)]["pti_colour"] == "#3BA99C"
    f = rows_by(analytics.reliability_flags_job(spark, root), "teryt_code", "year")
    assert f[(county(2), 2024)]["rank_colour"] == "#3BA99C"
    assert f[(county(2), 2024)]["reliability"] is None
    assert f[(county(1), 2024)]["reliability"] == "unknown"


def test_batch_summary_counts(spark):
    log = [
        (1, "2020-01-06", 731111, "OK", 10, TS, TS, None),
        (2, "2020-01-06", 731112, "OK", None, TS, None, None),
        (3, "2020-01-06", 731113, "ERROR", 3, TS, TS, "boom"),
        (4, "2020-01-06", None, "ok", 5, TS, TS, None),
    ]
    root = write_tables(spark, {"ingestion_log": log})
    got = audit.batch_summary_job(spark, root).collect()[0]
    assert (got["error_count"], got["ok_count"], got["total_rows"]) == (1, 2, 18)
    missing = audit.batch_summary_of(spark.read.parquet(f"{root}/ingestion_log.parquet"), "1999-01-01").collect()
    assert [tuple(r) for r in missing] == [(None, None, None)]


def test_variable_upsert_overwrites_with_source_nulls(spark):
    target = [(7, "old", "K1101", "prices", "median_price_sqm", "PLN", 5, "total", "total", False, TS),
              (8, "kept", "K0001", "other", "m", "u", 5, None, None, True, TS)]
    root = write_tables(spark, {
        "variable_catalog": target,
        "api_subjects": [("K1101", "Prices", [2010])],
        "api_variables": [(7, "K1101", "total", "total", "PLN"), (845101, "K9", None, None, "PLN")],
    })
    got = rows_by(catalog.upsert_variables_job(spark, root), "variable_id")
    assert got[7]["is_active"] is False and str(got[7]["modified_at"]).startswith("2026-01-01")
    assert got[8]["modified_at"] == TS
    assert got[845101]["is_active"] is True and got[845101]["name"] == ""
    # Applying the same upsert to its own result changes nothing.
    src = catalog.build_variable_catalog_job(spark, root)
    once = catalog.upsert_variables(spark.read.parquet(f"{root}/variable_catalog.parquet"), src)
    twice = catalog.upsert_variables(once, src)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_variable_upsert_null_category(spark):
    target = [(845101, "old", "K9", "income", "avg_gross_salary", "PLN", 5, None, None, False, TS)]
    root = write_tables(spark, {"variable_catalog": target})
    src = spark.createDataFrame(
        [(845101, "new", "K9", None, "avg_gross_salary", "PLN", 5, None, None)],
        "variable_id int, name string, subject_id string, category string, measure string, "
        "unit_of_measure string, unit_level int, dimension_1 string, dimension_2 string")
    got = catalog.upsert_variables(spark.read.parquet(f"{root}/variable_catalog.parquet"), src).collect()[0]
    assert got["category"] is None and got["is_active"] is False and got["name"] == "new"


def test_status_classification(spark):
    root = write_tables(spark, {"api_attributes": [(1, "value", " ", "d"), (94, "zero", "z", None),
                                                   (5, "Value", "v", None), (6, None, None, None)]})
    got = {r["attribute_id"]: r["is_value"] for r in catalog.classify_statuses_job(spark, root).collect()}
    assert got == {1: True, 94: True, 5: False, 6: False}
    assert STATUSES  # the lookup used by the refresh is separate from the raw statuses


def test_strict_mode_skips_missing_values(spark):
    counties = {county(i): f"C{i}" for i in range(1, 5)}
    cells = {(731111, county(1), 2020): (3000.0, 1), (731111, county(2), 2020): (5000.0, 1),
             (731111, county(3), 2020): (7000.0, 1), (734111, county(4), 2020): (20.0, 1),
             (731111, county(1), 2019): (2500.0, 1)}
    root = _market_root(spark, cells, counties)
    s = star.open_star(spark, root)
    strict = rows_by(analytics.national_price_series(s, blank_as_zero=False), "year")
    assert strict[2020]["national_median_price_sqm"] == pytest.approx(5000.0)
    assert strict[2021]["national_price_yoy_pct"] is None
    default = rows_by(analytics.national_price_series(s), "year")
    assert default[2020]["national_median_price_sqm"] == pytest.approx(4000.0)
    assert default[2021]["national_price_yoy_pct"] == pytest.approx(-1.0)


def test_territory_changes_report_only_real_changes(spark):
    made_up = [
        (county(1), "Alfa", 5, D(2019, 1, 10)), (county(2), "Beta", 5, D(2019, 1, 10)),
        (county(1), "Alfa Nowa", 5, D(2021, 1, 12)), (county(2), "Beta ", 5, D(2021, 1, 12)),
        ("000200000000", "TESTOWE", 2, D(2019, 1, 10)), ("000200000000", "INNE", 2, D(2021, 1, 12)),
    ]
    root = write_tables(spark, {"admin_units": made_up})
    got = sorted((r["teryt_code"], r["attribute"], r["old_value"], r["new_value"])
                 for r in territory.territory_changes_job(spark, root).collect())
    assert got == [(county(1), "unit_name", "Alfa", "Alfa Nowa"), (county(1), "voivodeship", "Testowe", "Inne"),
                   (county(2), "voivodeship", "Testowe", "Inne")]


def test_source_check_sees_a_replaced_file_in_a_subfolder(spark, tmp_path):
    folder = tmp_path / "observations.parquet" / "year=2024"
    folder.mkdir(parents=True)
    file = folder / "part-0.parquet"
    file.write_bytes(b"one")
    os.utime(file, (1_700_000_000, 1_700_000_000))
    before = source_fingerprint(spark, str(tmp_path), ("observations", "absent"))
    assert source_fingerprint(spark, str(tmp_path), ("observations", "absent")) == before
    file.write_bytes(b"two")
    assert source_fingerprint(spark, str(tmp_path), ("observations", "absent")) != before
