"""Per-batch audit counts kept current while log entries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metraz.plans.audit import batch_summary
from metraz.sources.schemas import INGESTION_LOG
from metraz.sources.tables import new_run_dir, stream_path


def start_batch_summary(spark: SparkSession, log_source: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream: read log files in storage order and keep the summary table current.

    The aggregation state holds one row per batch id and has no watermark,
    so an entry for any batch is counted whenever it arrives. Progress and
    state live in ``checkpoint``; a restart resumes after the last
    committed micro-batch, neither losing nor double counting entries.
    After each micro-batch the whole summary (one row per batch id) is
    written to ``target``. A micro-batch takes all new files, or at most
    ``files_per_trigger``: each one updates every partition of the state and
    reports on it to the driver, so few large ones cost far less than many small ones.
    """
    reader = spark.readStream.schema(INGESTION_LOG)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    entries = reader.parquet(log_source)

    def write(summary: DataFrame, _batch_id: int) -> None:
        summary.write.mode("overwrite").parquet(target)

    writer = (batch_summary(entries).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_batch_summary(spark: SparkSession, log_source: str, target: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Consume every log file available now and return the maintained summary."""
    query = start_batch_summary(spark, log_source, target, checkpoint, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target)


def stream_batch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-batch-summary")
    return stream_batch_summary(spark, stream_path(root, "ingestion_log"), f"{run}/summary", f"{run}/checkpoint")
