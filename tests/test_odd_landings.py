"""Landings without values, unknown statuses, unreadable years and lookups with more columns, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from metraz.plans import audit, ingest, star
from metraz.sources.schemas import TABLE_SCHEMAS

DAY = dt.date(2025, 3, 1)


def pages(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["landing_docs"])


def test_a_landing_without_values_is_logged_with_no_rows(spark):
    unit = ("020101000000", "A", [("2020", 1.0, 1), ("2021", 2.0, 1)])
    got = audit.landing_entries(pages(spark, [(1, DAY, 5, 0, [unit]), (2, DAY, 6, 0, None)])).collect()
    assert {(r["variable_id"], r["row_count"]) for r in got} == {(5, 2), (6, 0)}


def test_every_unknown_status_is_named(spark):
    landed = pages(spark, [(1, DAY, 5, 0, [("020101000000", "A", [("2020", 1.0, i) for i in range(100, 160)])])])
    known = spark.createDataFrame([(1,)], "attribute_id int")
    with pytest.raises(ingest.UnknownStatusError) as error:
        ingest.assert_known_statuses(landed, known)
    assert all(str(i) in str(error.value) for i in range(100, 160))


def test_a_year_too_large_for_a_date_key_gives_none(spark):
    from metraz.functions.expressions import date_sk_of_year
    years = spark.createDataFrame([(2020,), (999999,), (None,)], "year int")
    assert [r[0] for r in years.select(date_sk_of_year("year")).collect()] == [20201231, None, None]


def test_lookups_keep_added_columns_and_parameters_are_copied_alone(spark, tmp_path):
    rows = spark.sql("SELECT 'bank_margin' parameter_name, CAST(2 AS DECIMAL(10,4)) parameter_value, 'x' description, 1 extra")
    for name in ingest.LOOKUP_TABLES:
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    ingest.load_lookup_tables(spark, str(tmp_path), str(tmp_path / "out"))
    assert "extra" in spark.read.parquet(str(tmp_path / "out/credit_parameter")).columns
    assert star.load_param_credit_job(spark, str(tmp_path)).count() == 1
