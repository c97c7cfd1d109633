"""Small source tables built in the tests, written as Parquet under a fresh root.

All names, codes and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from metraz.sources.schemas import TABLE_SCHEMAS
from metraz.sources.tables import table_path

D = dt.date
TS = dt.datetime(2025, 6, 1, 12, 0, 0)

STATUSES = [
    (0, "no data", " ", "no figure", False),
    (1, "value", " ", "published figure", True),
    (3, "estimate", "k", "estimated", True),
    (4, "suppressed", "x", "hidden", False),
    (94, "true zero", "z", "exactly zero", True),
    (98, "rounded zero", "Z", "rounds to zero", True),
]

# variable id -> (category, measure, market, size)
VARIABLES = {
    731111: ("prices", "median_price_sqm", "total", "total"),
    731112: ("prices", "median_price_sqm", "total", "up to 40 m2"),
    731121: ("prices", "median_price_sqm", "primary", "total"),
    731131: ("prices", "median_price_sqm", "secondary", "total"),
    732111: ("prices", "avg_price_sqm", "total", "total"),
    734111: ("transactions", "dwellings_sold", "total", "total"),
    734112: ("transactions", "dwellings_sold", "total", "up to 40 m2"),
    734121: ("transactions", "dwellings_sold", "primary", "total"),
    735111: ("transactions", "floor_area_sold", "total", "total"),
    845101: ("income", "avg_gross_salary", None, None),
    845102: ("demography", "population", None, None),
}

CREDIT = [
    ("net_to_gross", Decimal("0.7200"), "net share"),
    ("bank_margin", Decimal("0.0200"), "margin"),
    ("min_down_payment", Decimal("0.2000"), "own share"),
    ("loan_years", Decimal("30.0000"), "term"),
    ("base_floor_area", Decimal("55.0000"), "area"),
]

VOIVODESHIP = "000200000000"
SUBREGION = "000210100000"


def county(n: int, digits: str | None = None) -> str:
    """Code of made-up county number ``n`` in the test subregion."""
    return f"0002101{digits or f'{n:02d}'}000"


def variable_rows(extra: dict | None = None):
    rows = []
    for vid, (cat, measure, d1, d2) in {**VARIABLES, **(extra or {})}.items():
        rows.append((vid, f"variable {vid}", "K0000", cat, measure, "unit", 5, d1, d2, True, TS))
    return rows


def config_rows(variables):
    return [(i + 1, v[0], 5, 2010, 2024, True, None) for i, v in enumerate(variables)]


def units_rows(counties: dict[str, str], fetched_on=D(2019, 1, 10)):
    rows = [(VOIVODESHIP, "TESTOWE", 2, fetched_on), (SUBREGION, "PODREGION A", 4, fetched_on)]
    rows += [(code, name, 5, fetched_on) for code, name in counties.items()]
    return rows


def page(doc_id, day, variable_id, units, page_no=0):
    """A landed page: ``units`` is a list of (code, name, [(year, val, status), ...])."""
    results = None if units is None else [
        (code, name, None if vals is None else [(str(y), v, a) for y, v, a in vals]) for code, name, vals in units]
    return (doc_id, day, variable_id, page_no, results)


def write_tables(spark: SparkSession, tables: dict[str, list]) -> str:
    """Write the given tables (plus defaults for lookups left out) and return their root."""
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    variables = tables.get("variable_catalog", variable_rows())
    defaults = {
        "quality_attribute": STATUSES,
        "variable_catalog": variables,
        "ingestion_config": config_rows(variables),
        "credit_parameter": CREDIT,
        "admin_units": units_rows({county(1): "Alfa"}),
        "landing_docs": [],
        "ingestion_log": [],
        "api_subjects": [],
        "api_variables": [],
        "api_attributes": [],
    }
    for name, default in defaults.items():
        rows = tables.get(name, default)
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))
    return root
