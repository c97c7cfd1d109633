"""Repeated files and replaced values are dropped early. All figures are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import D, county, page, write_tables
from metraz.operators.nested import each_file_once, newest_values
from metraz.plans.facts import load_fact_market
from metraz.plans.incremental import changed_figures, replace_figures, table_changes
from metraz.plans.ingest import OBSERVATION_COLUMNS, write_observations
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import new_run_dir


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def before_the_shuffle(df) -> str:
    """The steps that run on whole input files."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning", 1)[1]


def landed(spark):
    old = page(1, D(2020, 1, 6), 731111, [(county(1), "Alfa", [(2017, 1.0, 1), (2018, 2.0, 1), ("n/a", 3.0, 1)])])
    new = page(2, D(2020, 2, 3), 731111, [(county(1), "Alfa", [(2018, None, 4), (2019, 4.0, 1)])])
    again = page(3, D(2020, 2, 3), 731111, [(county(1), "Alfa", [(2019, 5.0, 1)])])
    return read_landing_docs(spark, write_tables(spark, {"landing_docs": [old, old, new, again]}))


def test_replaced_values_are_dropped_before_values_are_sorted(spark):
    found = newest_values(each_file_once(landed(spark))).select("year", "val", "doc_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2017, 1.0, 1), (None, 3.0, 1), (2018, None, 2), (2019, 4.0, 2), (2019, 5.0, 3)], key=str)


def test_only_repeated_files_are_taken_once(spark):
    assert sorted(r["doc_id"] for r in each_file_once(landed(spark)).collect()) == [1, 2, 3]


def test_compared_tables_are_dealt_out_before_they_are_sorted(spark):
    was = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, flag string")
    now = spark.createDataFrame([(2, "b"), (3, "x"), (4, "e"), (None, "d")], "k int, flag string")
    changes = table_changes(was, now, ["k"], [])
    assert "Sort" not in before_the_shuffle(changes)
    assert tuple(changes.first()) == (1, 1, 1, 2)


def test_observations_are_dealt_out_before_fact_rows_are_sorted(spark):
    figures = spark.createDataFrame(
        [(1, county(1), 2018, 5.0, "a"), (2, county(1), 2018, 40.0, "b"), (1, county(1), None, 7.0, None)],
        "variable_id int, teryt_code string, year int, value double, quality_flag string")
    variables = spark.createDataFrame(
        [(1, "prices", "median_price_sqm", "total", "total"), (2, "transactions", "dwellings_sold", "total", "total")],
        "variable_id int, category string, measure string, dimension_1 string, dimension_2 string")
    fact = load_fact_market(figures, variables, spark.createDataFrame([(county(1), 9)], "teryt_code string, territory_sk long"),
                            spark.createDataFrame([("total", 1)], "market_type string, market_type_sk int"),
                            spark.createDataFrame([("total", 1)], "size_range string, size_range_sk int"))
    assert "Sort" not in before_the_shuffle(fact)
    assert sorted((r["date_sk"] is None, float(r["median_price_sqm"]), r["dwellings_sold"], r["quality_flag"]) for r in fact.collect()) == [
        (False, 5.0, 40, "b"), (True, 7.0, None, None)]


def test_observations_are_never_sent_whole_to_every_executor(spark):
    def stored(name, rows):
        figures = spark.createDataFrame(rows, "variable_id int, teryt_code string, year int, value double, quality_flag string")
        rest = [F.lit(None).cast("string").alias(c) for c in OBSERVATION_COLUMNS if c not in figures.columns]
        return write_observations(figures.select("*", *rest), f"{run}/{name}")

    run = new_run_dir(spark, "test")
    before = stored("before", [(1, county(1), 2018, 5.0, "a"), (1, county(1), None, 6.0, None), (1, county(2), 2018, 7.0, None)])
    newest = stored("newest", [(1, county(1), 2018, 5.0, "a"), (1, county(1), None, 8.0, None), (1, county(3), 2019, 9.0, None)])
    changed, replaced = changed_figures(before, newest), replace_figures(before, newest)
    for df in (changed, replaced):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, changed.collect()), key=str) == [(county(1), None), (county(3), 20191231)]
    assert sorted(r["value"] for r in replaced.collect()) == [5.0, 7.0, 8.0, 9.0]
