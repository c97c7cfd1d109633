"""An updated star equals a full refresh, and facts that can't have changed aren't computed again."""

from __future__ import annotations

import pytest

from builders import D, county, page, units_rows, write_tables
from helpers import data_dir
from metraz.plans import incremental, star
from metraz.plans.ingest import UnknownStatusError
from metraz.sources.tables import exists, new_run_dir


def tables(of: star.Star) -> dict[str, list]:
    return {name: sorted(map(tuple, getattr(of, name).collect()), key=str) for name in star.TABLES}


@pytest.mark.parametrize("scale,day", [("sf0.001", "2024-12-31"), ("sf0.001", "2000-01-01"), ("odd", "2021-06-30")])
def test_update_equals_a_full_refresh(spark, scale, day):
    root = data_dir(scale)
    changes = {r["table_name"]: r for r in incremental.incremental_refresh_job(spark, root, day).collect()}
    full = star.open_star(spark, root)
    run = new_run_dir(spark, "test")
    star.refresh_star(spark, root, f"{run}/before", star.read_landing_docs(spark, root).filter(f"ingestion_date <= '{day}'"),
                      star.read_table(spark, root, "admin_units").filter(f"fetched_on <= '{day}'"))
    before = star.Star.load(spark, f"{run}/before")
    after = incremental.update_star(spark, root, f"{run}/before", f"{run}/after", day)
    assert tables(after) == tables(full)
    for name, (key, ignored) in incremental.CHANGING_TABLES.items():
        was, now = ({tuple(r[k] for k in key): {c: v for c, v in r.asDict().items() if c not in ignored}
                     for r in getattr(s, name).collect()} for s in (before, after))
        r = changes[name]
        assert (r["inserted_rows"], r["deleted_rows"]) == (len(now.keys() - was.keys()), len(was.keys() - now.keys()))
        assert r["unchanged_rows"] == sum(was[k] == now[k] for k in was.keys() & now.keys())
        assert r["updated_rows"] == len(was.keys() & now.keys()) - r["unchanged_rows"]
    again = incremental.update_star(spark, root, f"{run}/after", f"{run}/again", "2100-01-01")
    assert all(r["inserted_rows"] == r["updated_rows"] == r["deleted_rows"] == 0
               for r in incremental.star_changes(after, again).collect())


def test_only_touched_facts_are_computed_again(spark, monkeypatch):
    """Made-up pages: a new figure, one landed again unaltered, a renamed county and one that had no place."""
    a, b, c, d = map(county, (1, 2, 3, 4))
    old = [page(1, D(2020, 1, 6), 731111, [(a, "A", [(2018, 1.0, 1), (2017, 2.0, 1)]), (b, "B", [(2018, 3.0, 1)]),
                                           (c, "C", [(2018, 4.0, 1), ("n/a", 5.0, 1)]), (d, "D", [(2018, 6.0, 1)])])]
    new = [page(2, D(2025, 1, 6), 731111, [(a, "A", [(2018, 9.0, 1), (2017, 2.0, 1)]), (b, "B", [(2018, 3.0, 1)])])]
    units = units_rows({a: "A", b: "B", c: "C"}) + units_rows({a: "A", b: "B", c: "C2", d: "D"}, D(2025, 1, 14))
    root = write_tables(spark, {"landing_docs": old + new, "admin_units": units})
    read = []
    monkeypatch.setattr(incremental, "load_fact_market", lambda figures, *rest: (
        read.extend((r["teryt_code"], r["year"]) for r in figures.collect()), star.load_fact_market(figures, *rest))[1])
    got = {r["table_name"]: tuple(r)[1:] for r in incremental.incremental_refresh_job(spark, root).collect()}
    assert sorted(read) == [(a, 2018), (d, 2018)]
    assert got["observations"] == (0, 1, 0, 5)
    assert got["dim_territory"] == (2, 1, 0, 2)
    assert got["fact_market"] == (3, 1, 2, 2)


def test_unknown_status_leaves_everything_as_it_was(spark):
    pages = [page(1, D(2020, 1, 6), 731111, [(county(1), "A", [(2018, 1.0, 1)])]),
             page(2, D(2025, 1, 6), 731111, [(county(1), "A", [(2018, 1.0, 77)])])]
    root, run = write_tables(spark, {"landing_docs": pages}), new_run_dir(spark, "test")
    star.refresh_star(spark, root, f"{run}/before", star.read_landing_docs(spark, root).filter("doc_id = 1"))
    with pytest.raises(UnknownStatusError, match="77"):
        incremental.update_star(spark, root, f"{run}/before", f"{run}/after", "2024-12-31")
    assert not exists(spark, f"{run}/after")
