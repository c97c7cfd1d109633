"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from metraz.sources.tables import table_path

def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


SOURCE_TABLES = ["landing_docs", "variable_catalog", "ingestion_config", "quality_attribute", "credit_parameter",
                 "admin_units", "ingestion_log", "api_subjects", "api_variables", "api_attributes",
                 "subregion_docs", "loan_scenarios"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_cols, spark_rows, oracle_cols, oracle_rows, ordered: bool = False) -> None:
    assert list(spark_cols) == list(oracle_cols), (spark_cols, oracle_cols)
    left = [tuple(_norm(x) for x in r) for r in spark_rows] if ordered else normalized(spark_rows)
    right = [tuple(_norm(x) for x in r) for r in oracle_rows] if ordered else normalized(oracle_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(spark_cols, a, b):
            assert same_value(x, y), f"row {i} column {c}: spark {x!r} vs oracle {y!r}\n{a}\n{b}"
