"""Incremental market fact: re-pivot only the cells whose observations changed.

Each micro-batch of landed pages is added to the observation panel (see
:mod:`metraz.streaming.landing`). The fact cells (territory, year, market,
size) that the batch's keys map to are then computed again from the updated
panel and stored; of each cell the latest batch counts. Territory history and member
dimensions are static inputs of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metraz.functions.expressions import date_sk_of_year
from metraz.operators.quantiles import null_safe_join
from metraz.functions.constants import MARKET_CATEGORIES
from metraz.operators.sizing import broadcast_if_small
from metraz.plans.dimensions import dim_market_type, dim_size_range
from metraz.plans.facts import FACT_MARKET_COLUMNS, load_fact_market
from metraz.plans.ingest import OBSERVATION_COLUMNS, assert_known_statuses, observation_panel
from metraz.plans.territory import current_territory, territory_history
from metraz.sources.tables import new_run_dir, overwrite_table, read_table, stream_path, workspace_dir
from metraz.streaming.landing import newest_observations, read_pages_stream
from metraz.streaming.state import check_owner, stored_rows, write_batch

FACT_KEY = ["territory_sk", "date_sk", "market_type_sk", "size_range_sk"]


def newest_cells(stored: DataFrame) -> DataFrame:
    """The cells as last computed. Unreadable years share a key without date, so a key can have several rows."""
    last = F.max("batch").over(Window.partitionBy(*FACT_KEY))
    return stored.withColumn("__last", last).filter(F.col("batch") == F.col("__last")).drop("__last")


def changed_cell_keys(batch_panel: DataFrame, variables: DataFrame) -> DataFrame:
    """(teryt_code, date key, market label, size label) of the market observations a batch touched."""
    v = broadcast_if_small(variables.filter(F.col("category").isin(*MARKET_CATEGORIES))
                           .select("variable_id", "dimension_1", "dimension_2"))
    return (batch_panel.select("teryt_code", date_sk_of_year("year").alias("date_sk"), "variable_id").join(v, "variable_id")
            .select("teryt_code", "date_sk", "dimension_1", "dimension_2").distinct())


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The current market fact of the stream that writes to ``fact_path``."""
    return newest_cells(stored_rows(spark, fact_path)).select(*FACT_MARKET_COLUMNS)


def apply_market_batch(spark: SparkSession, pages: DataFrame, statuses: DataFrame, config: DataFrame,
                       variables: DataFrame, territory: DataFrame, markets: DataFrame, sizes: DataFrame,
                       panel_path: str, fact_path: str, batch: int) -> None:
    """Add one micro-batch to the panel, then re-pivot and store the cells it changed."""
    assert_known_statuses(pages, statuses)
    batch_panel = observation_panel(pages, statuses, config).checkpoint(eager=True)
    write_batch(batch_panel, panel_path, batch, newest_observations)
    changed = changed_cell_keys(batch_panel, variables)
    v = variables.filter(F.col("category").isin(*MARKET_CATEGORIES)).select("variable_id", "dimension_1",
                                                                            "dimension_2")
    stored = (stored_rows(spark, panel_path).withColumn("date_sk", date_sk_of_year("year"))
              .join(broadcast_if_small(v), "variable_id"))
    affected = null_safe_join(stored, changed, ["teryt_code", "date_sk", "dimension_1", "dimension_2"], "left_semi")
    affected = newest_observations(affected).select(*OBSERVATION_COLUMNS)
    cells = load_fact_market(affected, variables, current_territory(territory), markets, sizes)
    write_batch(cells, fact_path, batch, newest_cells)


def start_market_fact(spark: SparkSession, source: str, statuses: DataFrame, config: DataFrame,
                      variables: DataFrame, territory: DataFrame, panel_path: str, fact_path: str,
                      checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the market fact at ``fact_path`` current."""
    check_owner(spark, panel_path, checkpoint)
    check_owner(spark, fact_path, checkpoint)
    base = new_run_dir(spark, "stream-fact-dims")
    markets = overwrite_table(dim_market_type(variables), f"{base}/dim_market_type")
    sizes = overwrite_table(dim_size_range(variables), f"{base}/dim_size_range")
    workspace_dir(spark)

    def step(pages: DataFrame, batch: int) -> None:
        apply_market_batch(spark, pages, statuses, config, variables, territory, markets, sizes,
                           panel_path, fact_path, batch)

    writer = (read_pages_stream(spark, source, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(step))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_market_fact(spark: SparkSession, source: str, statuses: DataFrame, config: DataFrame,
                       variables: DataFrame, territory: DataFrame, panel_path: str, fact_path: str,
                       checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed file available now and return the maintained market fact."""
    query = start_market_fact(spark, source, statuses, config, variables, territory, panel_path, fact_path,
                              checkpoint, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_fact(spark, fact_path)


def stream_market_fact_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-market-fact")
    territory = overwrite_table(territory_history(read_table(spark, root, "admin_units")), f"{run}/dim_territory")
    return stream_market_fact(
        spark, stream_path(root, "landing_docs"),
        read_table(spark, root, "quality_attribute"), read_table(spark, root, "ingestion_config"),
        read_table(spark, root, "variable_catalog"), territory,
        f"{run}/observations", f"{run}/fact_market", f"{run}/checkpoint")
