"""Incremental observation refresh: landed pages stream in, the panel stays current.

Each micro-batch is reduced to its newest landing per key and stored (see
:mod:`metraz.streaming.state`); readers apply the same newest-wins rule to
all batches. It doesn't depend on their order, so replays after a failure and
late files give the panel of the batch refresh. There is no watermark: any
past year can still be revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.operators.revision import latest_revision
from metraz.plans.ingest import OBSERVATION_COLUMNS, assert_known_statuses, observation_panel
from metraz.sources.schemas import LANDING_DOCS
from metraz.sources.tables import new_run_dir, read_table, stream_path
from metraz.streaming.state import check_owner, stored_rows, write_batch

KEY = ["teryt_code", "year", "variable_id"]


def stored_newest_first() -> list:
    """Newest-wins order over the stored panel's columns.

    Rows still tied after these columns are identical in every column.
    """
    return [F.col("ingestion_date").desc_nulls_last(), F.col("unit_level").desc_nulls_last(),
            F.col("attribute_id").desc_nulls_last(), F.col("val").desc_nulls_last(),
            F.col("unit_name").desc_nulls_last()]


def newest_observations(stored: DataFrame) -> DataFrame:
    """The newest landing of each key among stored rows."""
    return latest_revision(stored, KEY, stored_newest_first())


def read_pages_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream; a micro-batch takes all new files, or at most ``files_per_trigger``."""
    reader = spark.readStream.schema(LANDING_DOCS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The current observation panel of the stream that writes to ``panel_path``."""
    return newest_observations(stored_rows(spark, panel_path)).select(*OBSERVATION_COLUMNS)


def apply_landing_batch(pages: DataFrame, statuses: DataFrame, config: DataFrame, panel_path: str, batch: int) -> None:
    """Check one micro-batch of pages and store it; stops (raises) on an unknown status."""
    assert_known_statuses(pages, statuses)
    write_batch(observation_panel(pages, statuses, config), panel_path, batch, newest_observations)


def start_landing_observations(spark: SparkSession, source: str, statuses: DataFrame, config: DataFrame,
                               panel_path: str, checkpoint: str, files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Start the stream that keeps the observation panel at ``panel_path`` current."""
    check_owner(spark, panel_path, checkpoint)

    def step(pages: DataFrame, batch: int) -> None:
        apply_landing_batch(pages, statuses, config, panel_path, batch)

    writer = (read_pages_stream(spark, source, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(step))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_landing_observations(spark: SparkSession, source: str, statuses: DataFrame, config: DataFrame,
                                panel_path: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed file available now and return the maintained panel."""
    query = start_landing_observations(spark, source, statuses, config, panel_path, checkpoint, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_panel(spark, panel_path)


def stream_landing_observations_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-observations")
    return stream_landing_observations(
        spark, stream_path(root, "landing_docs"),
        read_table(spark, root, "quality_attribute"), read_table(spark, root, "ingestion_config"),
        f"{run}/observations", f"{run}/checkpoint")
