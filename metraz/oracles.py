"""Reference SQL of the queries, for DuckDB over the source tables registered as views.

Each query's SQL lives in ``plans/sql/<query>.sql``; the steps that many
queries share (flattening, newest-wins, territory history, facts and the
county-year panel) live in ``plans/sql/_base.sql`` and are put in front
of every query as common table expressions. The approximate medians have
no exact result and so no SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _compose(base: str, body: str) -> str:
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {base},\n{stripped[4:].lstrip()}"
    return f"WITH {base}\n{stripped}"


def load_oracle_sql() -> dict[str, str]:
    base = "\n".join(line for line in (SQL_DIR / "_base.sql").read_text().splitlines()
                     if not line.startswith("--")).strip()
    return {p.stem: _compose(base, p.read_text())
            for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
