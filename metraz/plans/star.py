"""The star schema: observation panel, dimensions and facts, refreshed as one job.

:func:`refresh_star` writes every table; analytics read a :class:`Star`,
either opened from written tables or refreshed on demand by
:func:`open_star`, which reuses a refresh while its sources are unchanged.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.plans.dimensions import dim_date, dim_market_type, dim_reliability, dim_size_range
from metraz.plans.facts import load_fact_context, load_fact_market, load_param_credit
from metraz.plans.ingest import checked_observation_panel, write_observations
from metraz.plans.territory import current_territory, territory_history
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import exists, new_run_dir, overwrite_table, read_table, row_counts, source_fingerprint

TABLES = ("observations", "dim_territory", "dim_date", "dim_market_type", "dim_size_range", "dim_reliability",
          "fact_market", "fact_context", "param_credit")
STAR_SOURCES = ("landing_docs", "quality_attribute", "ingestion_config", "variable_catalog",
                "admin_units", "credit_parameter")
_DONE_MARKER = "_STAR_COMPLETE"


@dataclass
class Star:
    observations: DataFrame
    dim_territory: DataFrame
    dim_date: DataFrame
    dim_market_type: DataFrame
    dim_size_range: DataFrame
    dim_reliability: DataFrame
    fact_market: DataFrame
    fact_context: DataFrame
    param_credit: DataFrame
    # The county-year panel shared by many measures, once materialised (see with_panel).
    panel: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Star":
        """Open the tables written by :func:`refresh_star` at ``location``."""
        return cls(**{name: spark.read.parquet(f"{location}/{name}") for name in TABLES})

    def with_panel(self, panel: DataFrame) -> "Star":
        """A copy whose measures reuse ``panel`` instead of rebuilding it."""
        return replace(self, panel=panel)


def refresh_star(spark: SparkSession, root: str, target: str | None = None, pages: DataFrame | None = None,
                 units: DataFrame | None = None) -> DataFrame:
    """Run the whole refresh and write every table under ``target``.

    Order: observations (only after the status check passes, so a failed
    check writes nothing), then the territory history, the member
    dimensions and calendar, both facts and the credit parameters. Facts
    are computed from the written observations and dimensions, which cuts
    the lineage between stages. ``pages`` replaces the landed pages table,
    for example by :func:`metraz.sources.landing.read_landing_json`, and
    ``units`` the unit metadata. Returns one row per written table with its row
    count. :func:`metraz.plans.incremental.update_star` brings the result up to
    date later.
    """
    base = target or new_run_dir(spark, "star")
    paths = {name: f"{base}/{name}" for name in TABLES}
    variables = read_table(spark, root, "variable_catalog")

    panel = checked_observation_panel(pages if pages is not None else read_landing_docs(spark, root),
                                      read_table(spark, root, "quality_attribute"),
                                      read_table(spark, root, "ingestion_config"))
    observations = write_observations(panel, paths["observations"])
    territory = overwrite_table(territory_history(units if units is not None else read_table(spark, root, "admin_units")),
                                paths["dim_territory"])
    markets, sizes = write_members(spark, variables, paths)
    current = current_territory(territory)
    overwrite_table(load_fact_market(observations, variables, current, markets, sizes), paths["fact_market"])
    overwrite_table(load_fact_context(observations, variables, current), paths["fact_context"])
    overwrite_table(load_param_credit(read_table(spark, root, "credit_parameter")), paths["param_credit"])
    mark_complete(spark, base)
    return row_counts(spark, paths)


def write_members(spark: SparkSession, variables: DataFrame, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Write the calendar, the bands and the member dimensions; returns the markets and sizes."""
    overwrite_table(dim_date(spark), paths["dim_date"])
    markets = overwrite_table(dim_market_type(variables), paths["dim_market_type"])
    sizes = overwrite_table(dim_size_range(variables), paths["dim_size_range"])
    overwrite_table(dim_reliability(spark), paths["dim_reliability"])
    return markets, sizes


def mark_complete(spark: SparkSession, location: str) -> None:
    """Note that every table of the star at ``location`` is written."""
    spark.createDataFrame([("complete",)], "state string").write.mode("overwrite").parquet(f"{location}/{_DONE_MARKER}")


_OPENED: dict[tuple, str] = {}
_LOCK = threading.Lock()


def open_star(spark: SparkSession, root: str) -> Star:
    """A star over the sources in ``root``, refreshed only when they changed.

    The first call in a session refreshes the star into a new folder of
    the shared workspace; later calls reuse it while the source files keep
    their sizes and modification times.
    """
    key = (root, source_fingerprint(spark, root, STAR_SOURCES), spark.sparkContext.applicationId)
    with _LOCK:
        location = _OPENED.get(key)
        if location is None or not exists(spark, f"{location}/{_DONE_MARKER}"):
            location = new_run_dir(spark, "star")
            refresh_star(spark, root, location).collect()
            _OPENED[key] = location
    return Star.load(spark, location)


def star_integrity(star: Star) -> DataFrame:
    """Per link from a fact to a dimension: rows of the fact, and those whose key is null or absent there.

    Reports join facts to dimensions, so they never show such rows.
    """
    links = [("fact_market", "date_sk", star.dim_date), ("fact_market", "territory_sk", star.dim_territory),
             ("fact_market", "market_type_sk", star.dim_market_type), ("fact_market", "size_range_sk", star.dim_size_range),
             ("fact_market", "reliability_sk", star.dim_reliability), ("fact_context", "date_sk", star.dim_date),
             ("fact_context", "territory_sk", star.dim_territory)]
    counted = []
    for fact, key, dimension in links:
        # Counting per key first keeps the join small and a frequent key harmless.
        cells = getattr(star, fact).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = dimension.select(F.col(key).alias("__known")).distinct()
        counted.append(cells.join(known, cells[key] == known["__known"], "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("__known").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"))
            .select(F.lit(fact).alias("fact_table"), F.lit(key).alias("column_name"), "fact_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, counted)


def star_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned fact rows of a refresh of ``root``."""
    return star_integrity(open_star(spark, root))


def refresh_star_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_star(spark, root)


def load_fact_market_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the market fact from the current observations and dimensions and write it in full."""
    star = open_star(spark, root)
    fact = load_fact_market(star.observations, read_table(spark, root, "variable_catalog"),
                            current_territory(star.dim_territory), star.dim_market_type, star.dim_size_range)
    return overwrite_table(fact, new_run_dir(spark, "fact-market"))


def load_fact_context_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the context fact from the current observations and dimensions and write it in full."""
    star = open_star(spark, root)
    fact = load_fact_context(star.observations, read_table(spark, root, "variable_catalog"),
                             current_territory(star.dim_territory))
    return overwrite_table(fact, new_run_dir(spark, "fact-context"))


def load_param_credit_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the credit parameters in full; nothing else is read."""
    return overwrite_table(load_param_credit(read_table(spark, root, "credit_parameter")), new_run_dir(spark, "param-credit"))
