"""Unit metadata that arrives late or bit by bit gives the history of all fetches merged in order."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from builders import D, county, units_rows, write_tables
from helpers import data_dir
from metraz.plans import territory
from metraz.sources.schemas import TABLE_SCHEMAS
from metraz.sources.tables import read_table

DATES = [D(2019, 1, 10), D(2021, 1, 12), D(2023, 1, 10), D(2025, 1, 14)]


def versions(history) -> list[tuple]:
    return sorted((tuple(r)[1:] for r in history.collect()), key=str)


def check_laws(rows: list) -> None:
    assert len({r["territory_sk"] for r in rows}) == len(rows)
    for _, of_code in itertools.groupby(sorted(rows, key=lambda r: (r["teryt_code"], r["valid_from"])), lambda r: r["teryt_code"]):
        of_code = list(of_code)
        assert [r["is_current"] for r in of_code] == [False] * (len(of_code) - 1) + [True]
        assert all(a["valid_to"] == b["valid_from"] > a["valid_from"] for a, b in zip(of_code, of_code[1:]))


@pytest.fixture(scope="module")
def units(spark):
    """Made-up fetches in which counties appear, vanish, change their name, and change it back."""
    rng = random.Random(5)
    rows = []
    for day in DATES:
        names = {county(i): rng.choice(["Alfa", "Beta", "Beta "]) for i in range(1, 40) if rng.random() < 0.8}
        rows += units_rows(names, day) + units_rows({county(60): "Stale"}, day)
    return spark.createDataFrame(rows, TABLE_SCHEMAS["admin_units"])


@pytest.mark.parametrize("late", DATES)
def test_late_fetch_takes_its_place(units, late):
    before = territory.territory_history(units.filter(units["fetched_on"] != late)).checkpoint()
    after = territory.insert_fetch(before, units, late).checkpoint()
    assert versions(after) == versions(territory.territory_history(units))
    rows = after.collect()
    check_laws(rows)
    was = {r["teryt_code"]: r for r in before.collect() if r["is_current"]}
    for r in rows:
        old = was.get(r["teryt_code"])
        if r["is_current"] and old:
            same = all((old[c] or "").rstrip(" ") == (r[c] or "").rstrip(" ") for c in territory.TRACKED)
            assert (r["territory_sk"] == old["territory_sk"]) == same
    assert sorted(territory.insert_fetch(after, units, late).collect()) == sorted(rows)


def test_newer_fetches_extend_the_history(spark, units):
    whole = sorted(territory.territory_history(units).collect())
    for known in (0, 1, 3, 4):
        day = DATES[known - 1] if known else dt.date(2000, 1, 1)
        before = territory.territory_history(units.filter(units["fetched_on"] <= day)).checkpoint()
        assert sorted(territory.extend_history(before, units.filter(units["fetched_on"] > day)).collect()) == whole


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_fetch_of_the_tables(spark, scale):
    root = data_dir(scale)
    after = territory.merge_late_fetch_job(spark, root)
    assert versions(after) == versions(territory.territory_history(read_table(spark, root, "admin_units")))
    check_laws(after.collect())


def test_late_fetch_without_others(spark):
    assert territory.merge_late_fetch_job(spark, write_tables(spark, {"admin_units": []})).count() == 0
    only = territory.merge_late_fetch_job(spark, write_tables(spark, {})).collect()
    assert [(r["territory_sk"], r["valid_from"], r["is_current"]) for r in only] == [(1, D(2010, 1, 1), True)]
