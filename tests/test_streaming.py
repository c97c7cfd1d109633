"""Streams give the batch results, survive a restart and stop on unknown statuses."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from builders import D, county, page, write_tables
from helpers import assert_same_rows, data_dir
from metraz.plans import audit, dimensions, facts, ingest, territory
from metraz.sources.landing import read_landing_docs
from metraz.sources.schemas import LANDING_DOCS
from metraz.sources.tables import read_table
from metraz.streaming.batch_summary import stream_batch_summary
from metraz.streaming.landing import read_panel, stream_landing_observations
from metraz.streaming import state
from metraz.streaming.market_fact import stream_market_fact


def _split_into_files(df, folder: str, key: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` folders of one file each, rows assigned by a hash of ``key``."""
    staged = df.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts))).checkpoint(eager=True)
    written = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}"
        staged.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        written.append(path)
    return written


def _stage(spark, rows_df, parts):
    folder = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    return folder, _split_into_files(rows_df, folder, "doc_id", parts)


def _source_with(parts_dirs: list[str]) -> str:
    """A stream source folder holding links to the given part folders' files, in order."""
    src = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    for i, d in enumerate(parts_dirs):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(d, f), os.path.join(src, f"{i:03d}-{f}"))
    return src


def _add_to_source(src: str, parts_dirs: list[str], start: int) -> None:
    for i, d in enumerate(parts_dirs, start=start):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(d, f), os.path.join(src, f"{i:03d}-{f}"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_stream_equals_batch_after_restart(spark, scale):
    root = data_dir(scale)
    pages = read_landing_docs(spark, root)
    statuses = read_table(spark, root, "quality_attribute")
    config = read_table(spark, root, "ingestion_config")
    _, parts = _stage(spark, pages, 6)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = _source_with(parts[:3])
    stream_landing_observations(spark, src, statuses, config, f"{run}/panel", f"{run}/ck", files_per_trigger=1)
    # Stop, then more files land (older dates among them) and the stream resumes.
    _add_to_source(src, parts[3:], start=3)
    got = stream_landing_observations(spark, src, statuses, config, f"{run}/panel", f"{run}/ck",
                                      files_per_trigger=2)
    expected = ingest.observation_panel(pages, statuses, config)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect())


def test_market_stream_equals_batch_fact(spark):
    root = data_dir("sf0.01")
    pages = read_landing_docs(spark, root)
    statuses = read_table(spark, root, "quality_attribute")
    config = read_table(spark, root, "ingestion_config")
    variables = read_table(spark, root, "variable_catalog")
    history = territory.territory_history(read_table(spark, root, "admin_units")).checkpoint(eager=True)
    _, parts = _stage(spark, pages, 4)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = _source_with(parts)
    got = stream_market_fact(spark, src, statuses, config, variables, history,
                             f"{run}/panel", f"{run}/fact", f"{run}/ck", files_per_trigger=1)
    panel = ingest.observation_panel(pages, statuses, config)
    expected = facts.load_fact_market(panel, variables, territory.current_territory(history),
                                      dimensions.dim_market_type(variables), dimensions.dim_size_range(variables))
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect())


def test_batch_summary_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    log = read_table(spark, root, "ingestion_log")
    folder = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    parts = _split_into_files(log, folder, "log_id", 5)
    src = _source_with(parts[:2])
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_batch_summary(spark, src, f"{run}/summary", f"{run}/ck")
    _add_to_source(src, parts[2:], start=2)
    got = stream_batch_summary(spark, src, f"{run}/summary", f"{run}/ck")
    expected = audit.batch_summary(log)
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect())


def test_batch_summary_stream_takes_waiting_files_together(spark):
    """Each micro-batch updates the whole state, so many small files must not make many of them."""
    log = read_table(spark, data_dir("sf0.01"), "ingestion_log")
    parts = _split_into_files(log, tempfile.mkdtemp(prefix="stage-", dir="/tmp"), "log_id", 4)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_batch_summary(spark, _source_with(parts), f"{run}/summary", f"{run}/ck")
    assert [f for f in os.listdir(f"{run}/ck/commits") if f.isdigit()] == ["0"]


def test_unknown_status_stops_the_stream_before_its_batch(spark):
    good = [page(1, D(2020, 1, 6), 731111, [(county(1), "Alfa", [(2018, 5000.0, 1)])])]
    bad = [page(2, D(2020, 2, 3), 731111, [(county(1), "Alfa", [(2018, 7000.0, 999)])])]
    root = write_tables(spark, {"landing_docs": good})
    statuses = read_table(spark, root, "quality_attribute")
    config = read_table(spark, root, "ingestion_config")
    src = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    spark.createDataFrame(good, LANDING_DOCS).coalesce(1).write.parquet(f"{src}/a")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_landing_observations(spark, f"{src}/a", statuses, config, f"{run}/panel", f"{run}/ck")
    spark.createDataFrame(bad, LANDING_DOCS).coalesce(1).write.mode("append").parquet(f"{src}/a")
    with pytest.raises(StreamingQueryException, match="999"):
        stream_landing_observations(spark, f"{src}/a", statuses, config, f"{run}/panel", f"{run}/ck")
    kept = read_panel(spark, f"{run}/panel").collect()
    assert [r["val"] for r in kept] == [5000.0]


@pytest.mark.parametrize("stopped_at", ["panel/batch=0", "fact/batch=0", "fact/batch=2", "fact/snapshots/batch=1"])
def test_market_stream_goes_on_after_an_interrupted_write(spark, monkeypatch, stopped_at):
    """A stop while a batch is being written leaves a folder without success marker; a restart writes it again."""
    monkeypatch.setattr(state, "SNAPSHOT_EVERY", 2)
    pages = [page(i, D(2020, 1, 6 + i), variable, [(county(1), "Alfa", [(2018, value, 1), ("999999", 1.0, 1), ("n/a", 2.0, 1)])])
             for i, (variable, value) in enumerate([(731111, 5000.0), (734111, 70.0), (731111, 5100.0), (732111, 4900.0)])]
    root = write_tables(spark, {"landing_docs": pages})
    tables = [read_table(spark, root, t) for t in ("quality_attribute", "ingestion_config", "variable_catalog")]
    history = territory.territory_history(read_table(spark, root, "admin_units")).checkpoint(eager=True)
    _, parts = _stage(spark, read_landing_docs(spark, root), 4)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    parquet = DataFrameWriter.parquet

    def stops(self, path, *args, **kwargs):
        if path == f"{run}/{stopped_at}":
            parquet(self, path, *args, **kwargs)
            os.remove(f"{path}/_SUCCESS")
            raise RuntimeError("stopped")
        return parquet(self, path, *args, **kwargs)

    def consume():
        return stream_market_fact(spark, _source, *tables, history, f"{run}/panel", f"{run}/fact", f"{run}/ck", files_per_trigger=1)

    _source = _source_with(parts)
    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    with pytest.raises(StreamingQueryException, match="stopped"):
        consume()
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    got = consume()
    panel = ingest.observation_panel(read_landing_docs(spark, root), *tables[:2])
    expected = facts.load_fact_market(panel, tables[2], territory.current_territory(history),
                                      dimensions.dim_market_type(tables[2]), dimensions.dim_size_range(tables[2]))
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect())


def test_new_checkpoint_cannot_take_over_a_table(spark):
    root = write_tables(spark, {"landing_docs": [page(1, D(2020, 1, 6), 731111, [(county(1), "Alfa", [(2018, 5000.0, 1)])])]})
    lookups = read_table(spark, root, "quality_attribute"), read_table(spark, root, "ingestion_config")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream_landing_observations(spark, f"{root}/landing_docs.parquet", *lookups, f"{run}/panel", f"{run}/ck")
    with pytest.raises(ValueError, match="another checkpoint"):
        stream_landing_observations(spark, f"{root}/landing_docs.parquet", *lookups, f"{run}/panel", f"{run}/other")
