"""The ingestion audit log: batch summaries, failures, freshness and load stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.functions.constants import DEFAULT_NOW
from metraz.operators.keys import extend_keys
from metraz.operators.nested import count_once_per_file, flatten_pages
from metraz.plans.dimensions import dim_date
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import append_table, new_run_dir, read_table

LOG_COLUMNS = ["log_id", "batch_id", "variable_id", "status", "row_count", "started_at", "finished_at", "message"]


def batch_summary(log: DataFrame) -> DataFrame:
    """Per batch: rows with status exactly 'ERROR' and 'OK', and the sum of row counts (null as 0)."""
    return log.groupBy("batch_id").agg(
        F.sum(F.when(F.col("status") == "ERROR", 1).otherwise(0)).cast("long").alias("error_count"),
        F.sum(F.when(F.col("status") == "OK", 1).otherwise(0)).cast("long").alias("ok_count"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).cast("long").alias("total_rows"))


def batch_summary_of(log: DataFrame, batch_id: str) -> DataFrame:
    """The summary of one batch; a batch the log lacks gives one row of three nulls."""
    one = log.filter(F.col("batch_id") == batch_id)
    return one.agg(
        F.sum(F.when(F.col("status") == "ERROR", 1).otherwise(0)).cast("long").alias("error_count"),
        F.sum(F.when(F.col("status") == "OK", 1).otherwise(0)).cast("long").alias("ok_count"),
        F.sum(F.coalesce(F.col("row_count"), F.lit(0))).cast("long").alias("total_rows"))


def failed_loads(log: DataFrame) -> DataFrame:
    """Per variable with 'ERROR' rows: count, first and last error, last message and recovery."""
    errors = log.filter((F.col("status") == "ERROR") & F.col("variable_id").isNotNull())
    per = errors.groupBy("variable_id").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.min("started_at").alias("first_error_at"),
        F.max("started_at").alias("last_error_at"),
        F.max_by("message", F.struct("started_at", "log_id")).alias("last_message"))
    oks = (log.filter((F.col("status") == "OK") & F.col("variable_id").isNotNull())
           .groupBy("variable_id").agg(F.max("started_at").alias("__last_ok")))
    return (per.join(oks, "variable_id", "left")
            .select("variable_id", "error_count", "first_error_at", "last_error_at", "last_message",
                    F.coalesce(F.col("__last_ok") > F.col("last_error_at"), F.lit(False)).alias("recovered")))


def last_ok_loads(log: DataFrame) -> DataFrame:
    """Per variable: latest finish (start when unfinished) among its 'OK' rows."""
    return (log.filter((F.col("status") == "OK") & F.col("variable_id").isNotNull())
            .groupBy("variable_id")
            .agg(F.max(F.coalesce(F.col("finished_at"), F.col("started_at"))).alias("last_ok_at")))


def mark_loaded(config: DataFrame, log: DataFrame) -> DataFrame:
    """Stamp every level of a variable with its latest successful load; others keep theirs."""
    ok = last_ok_loads(log)
    return (config.join(ok, "variable_id", "left")
            .select("config_id", "variable_id", "unit_level", "year_from", "year_to", "is_active",
                    F.coalesce(F.col("last_ok_at"), F.col("last_loaded_at")).alias("last_loaded_at")))


def config_freshness(config: DataFrame, pages: DataFrame, log: DataFrame) -> DataFrame:
    """Per config row: last landing date and last successful load against the stored stamp."""
    landed = pages.groupBy("variable_id").agg(F.max("ingestion_date").alias("last_landed_date"))
    out = (config.join(landed, "variable_id", "left")
           .join(last_ok_loads(log), "variable_id", "left"))
    # The calendar date of the stamp in UTC, whatever the session time zone.
    loaded_day = F.to_date(F.to_utc_timestamp(F.col("last_loaded_at"), F.current_timezone()))
    stale = (F.when(F.col("last_landed_date").isNull(), F.lit(False))
             .when(F.col("last_loaded_at").isNull(), F.lit(True))
             .otherwise(F.col("last_landed_date") > loaded_day))
    return out.select("config_id", "variable_id", "unit_level", "last_landed_date", "last_ok_at",
                      "last_loaded_at", stale.alias("stale"))


def variable_freshness(config: DataFrame, pages: DataFrame) -> DataFrame:
    """Per config row: the data years and newest landing of its variable against the configured range.

    ``behind`` is true when nothing was landed for the variable, or when its
    newest data year is before the configured ``year_to``.
    """
    values = flatten_pages(pages)
    years = values.groupBy("variable_id").agg(
        F.min("year").alias("first_data_year"),
        F.max("year").alias("last_data_year"))
    # From the pages, since the newest landing may hold no values.
    landed = pages.groupBy("variable_id").agg(F.max("ingestion_date").alias("last_landed_date"))
    out = config.join(years, "variable_id", "left").join(landed, "variable_id", "left")
    behind = (F.col("last_data_year").isNull()
              | (F.col("year_to").isNotNull() & (F.col("last_data_year") < F.col("year_to"))))
    return out.select("config_id", "variable_id", "unit_level", "year_from", "year_to", "first_data_year",
                      "last_data_year", "last_landed_date", behind.alias("behind"))


def backfill_plan(config: DataFrame, pages: DataFrame, units: DataFrame, years: DataFrame) -> DataFrame:
    """Per active config row and calendar year in its range, how many expected units were never landed.

    Expected are the units of the config row's level in the latest metadata
    fetch. A landed cell counts whatever its value or status. Years without
    missing units give no row.
    """
    newest = units.agg(F.max("fetched_on").alias("fetched_on"))
    expected = (units.join(F.broadcast(newest), "fetched_on").filter(F.col("unit_id").isNotNull())
                .select(F.col("unit_id").alias("teryt_code"), F.col("level").alias("unit_level")).distinct())
    landed = (flatten_pages(pages).select("variable_id", "year", "teryt_code").distinct()
              .join(expected, "teryt_code").groupBy("variable_id", "unit_level", "year")
              .agg(F.count(F.lit(1)).alias("__landed")))
    wanted = (config.filter("is_active").crossJoin(F.broadcast(years.select("year").distinct()))
              .filter(F.coalesce(F.col("year") >= F.col("year_from"), F.lit(True))
                      & F.coalesce(F.col("year") <= F.col("year_to"), F.lit(True)))
              .join(expected.groupBy("unit_level").agg(F.count(F.lit(1)).alias("expected_units")), "unit_level"))
    return (wanted.join(landed, ["variable_id", "unit_level", "year"], "left")
            .withColumn("missing_units", F.col("expected_units") - F.coalesce("__landed", F.lit(0)))
            .filter(F.col("missing_units") > 0)
            .select("config_id", "variable_id", "unit_level", "year", "expected_units", "missing_units"))


def landing_entries(pages: DataFrame) -> DataFrame:
    """One audit entry per landing of a variable: batch is the date, status 'OK', rows its values.

    A landing without any value has an entry with 0 rows.
    """
    values = flatten_pages(pages)
    counts = count_once_per_file(values, pages, ["ingestion_date", "variable_id"], "row_count")
    landings = pages.select("ingestion_date", "variable_id").distinct()
    return landings.join(counts, ["ingestion_date", "variable_id"], "left") \
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("int")) \
        .select(F.date_format("ingestion_date", "yyyy-MM-dd").alias("batch_id"), "variable_id",
                F.lit("OK").alias("status"), "row_count",
                F.lit(None).cast("timestamp").alias("started_at"),
                F.lit(None).cast("string").alias("message"))


def new_log_rows(log: DataFrame, entries: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Entries as log rows: ids after the largest existing one, start defaulting to now, finish now."""
    stamp = F.lit(now).cast("timestamp")
    stamped = (entries.withColumn("started_at", F.coalesce(F.col("started_at"), stamp))
               .withColumn("finished_at", stamp))
    keyed = extend_keys(stamped, log, [F.col("batch_id"), F.col("variable_id")], "log_id")
    return keyed.select(*LOG_COLUMNS)


def append_ingestion_log(spark: SparkSession, log_path: str, entries: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Append entries to the log table at ``log_path``; earlier rows are never rewritten.

    The new rows are materialised before the append so that their ids are
    computed against the log as it was.
    """
    log = spark.read.parquet(log_path)
    rows = new_log_rows(log, entries, now).checkpoint(eager=True)
    append_table(rows, log_path)
    return spark.read.parquet(log_path)


def latest_batch_summary(log: DataFrame) -> DataFrame:
    """The summary of the batch that was started last; of batches started together, the largest id."""
    last = log.agg(F.max(F.struct("started_at", "batch_id"))["batch_id"]).first()[0]
    return batch_summary_of(log, last)


# Jobs over the source tables.

def summarize_batch_job(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """The check after a load: errors, successes and reported rows of one batch, by default the latest."""
    log = read_table(spark, root, "ingestion_log")
    return latest_batch_summary(log) if batch_id is None else batch_summary_of(log, batch_id)


def batch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_summary(read_table(spark, root, "ingestion_log"))


def failed_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_loads(read_table(spark, root, "ingestion_log"))


def mark_loaded_config_job(spark: SparkSession, root: str) -> DataFrame:
    return mark_loaded(read_table(spark, root, "ingestion_config"), read_table(spark, root, "ingestion_log"))


def config_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return config_freshness(read_table(spark, root, "ingestion_config"), read_landing_docs(spark, root),
                            read_table(spark, root, "ingestion_log"))


def variable_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return variable_freshness(read_table(spark, root, "ingestion_config"), read_landing_docs(spark, root))


def backfill_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """What the next ingestion must fetch."""
    return backfill_plan(read_table(spark, root, "ingestion_config"), read_landing_docs(spark, root),
                         read_table(spark, root, "admin_units"), dim_date(spark))


def append_ingestion_log_job(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Copy the log to a new table in the workspace, then append one entry per landing."""
    log_path = new_run_dir(spark, "ingestion_log")
    read_table(spark, root, "ingestion_log").write.parquet(log_path)
    return append_ingestion_log(spark, log_path, landing_entries(read_landing_docs(spark, root)), now)
