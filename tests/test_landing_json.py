"""Raw landed JSON pages: partition columns from folders, whole-document parsing, loud failures."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from builders import STATUSES, county
from metraz.operators.nested import flatten_pages
from metraz.sources.landing import read_landing_json
from metraz.sources.schemas import QUALITY_ATTRIBUTE
from metraz.plans.ingest import observation_panel


def _write(root: str, day: str, variable: int, doc: str, name: str = "data.json") -> None:
    folder = os.path.join(root, f"ingestion_date={day}", f"variable_id={variable}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(doc)


def _doc(unit: str, values, extra: bool = False, indent=None) -> str:
    body = {"results": [{"id": unit, "name": "Łąka", "values": [
        {"year": str(y), "val": v, "attrId": a} for y, v, a in values]}]}
    if extra:
        body["totalRecords"] = 1  # a field the reader ignores
    return json.dumps(body, ensure_ascii=False, indent=indent)


def test_pretty_printed_pages_load_with_partition_columns(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _write(root, "2020-01-06", 731111, _doc(county(1), [(2018, 4000.0, 1)], extra=True, indent=2))
    _write(root, "2020-02-03", 731111, _doc(county(1), [(2018, 0.0, 4), (2019, 4100.0, 1)]))
    pages = read_landing_json(spark, root)
    rows = sorted(flatten_pages(pages).select("ingestion_date", "variable_id", "teryt_code", "unit_name", "year",
                                              "val", "attribute_id").collect())
    assert [(str(r[0]), r[1], r[4], r[5], r[6]) for r in rows] == [
        ("2020-01-06", 731111, 2018, 4000.0, 1), ("2020-02-03", 731111, 2018, 0.0, 4),
        ("2020-02-03", 731111, 2019, 4100.0, 1)]
    assert rows[0]["unit_name"] == "Łąka"
    statuses = spark.createDataFrame(STATUSES, QUALITY_ATTRIBUTE)
    config = spark.createDataFrame([(1, 731111, 5, 2010, 2024, True, None)],
                                   "config_id int, variable_id int, unit_level int, year_from int, year_to int, "
                                   "is_active boolean, last_loaded_at timestamp")
    panel = {r["year"]: r for r in observation_panel(pages, statuses, config).collect()}
    assert panel[2018]["value"] is None and panel[2019]["value"] == 4100.0


def test_truncated_page_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _write(root, "2020-01-06", 731111, _doc(county(1), [(2018, 4000.0, 1)]))
    _write(root, "2020-02-03", 731111, _doc(county(1), [(2019, 1.0, 1)])[:-7])  # deliberately cut short
    with pytest.raises((PySparkException, Py4JJavaError)):
        flatten_pages(read_landing_json(spark, root)).collect()


def test_page_and_document_come_from_the_file_name(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _write(root, "2020-01-06", 731111, _doc(county(1), [(2018, 4000.0, 1)]), "page-0_doc-71.json")
    _write(root, "2020-01-06", 731111, _doc(county(2), [(2018, 5000.0, 1)]), "page-1_doc-72.json")
    assert sorted((r["doc_id"], r["page"]) for r in read_landing_json(spark, root).collect()) == [(71, 0), (72, 1)]
