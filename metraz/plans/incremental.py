"""Bringing a written star up to date with what arrived since, in place of a full refresh."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.functions.expressions import date_sk_of_year
from metraz.operators.quantiles import null_safe_join
from metraz.operators.sizing import broadcast_if_small
from metraz.plans.facts import FACT_CONTEXT_COLUMNS, FACT_MARKET_COLUMNS, load_fact_context, load_fact_market, load_param_credit
from metraz.plans.ingest import OBSERVATION_COLUMNS, checked_observation_panel, write_observations
from metraz.plans.star import TABLES, Star, mark_complete, refresh_star, write_members
from metraz.plans.territory import current_territory, extend_history
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import new_run_dir, overwrite_table, read_table

OBSERVATION_KEY = ["teryt_code", "year", "variable_id"]
#: Key of each table that an update changes, and columns whose change alone doesn't count.
CHANGING_TABLES = {
    "observations": (OBSERVATION_KEY, ["unit_name", "ingestion_date"]),
    "dim_territory": (["territory_sk"], []),
    "fact_market": (["territory_sk", "date_sk", "market_type_sk", "size_range_sk"], []),
    "fact_context": (["territory_sk", "date_sk"], []),
}
DEFAULT_KNOWN_UNTIL = "2024-12-31"


def changed_figures(before: DataFrame, newest: DataFrame) -> DataFrame:
    """Keys (``teryt_code``, ``date_sk``) of facts that newer observations can alter.

    A figure landed again with the same value and flag alters nothing. Stored
    observations take far less space in files than in memory, so Spark would take
    a large table for a small one and send all of it to every executor; the hint
    has both sides shuffled instead.
    """
    was = before.select(*OBSERVATION_KEY, F.struct("value", "quality_flag").alias("__was")).hint("merge")
    both = null_safe_join(newest.select(*OBSERVATION_KEY, F.struct("value", "quality_flag").alias("__is")), was, OBSERVATION_KEY, "left")
    return both.filter(~F.col("__is").eqNullSafe(F.col("__was"))).select("teryt_code", date_sk_of_year("year").alias("date_sk"))


def replace_figures(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored observations, those with a newer landing replaced by it, whatever it holds.

    Both sides are shuffled, for the reason given in :func:`changed_figures`.
    """
    kept = null_safe_join(stored, newest.select(*OBSERVATION_KEY).hint("merge"), OBSERVATION_KEY, "left_anti")
    return kept.select(*OBSERVATION_COLUMNS).unionByName(newest)


def update_fact(stored: DataFrame, recomputed: DataFrame, moved: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored fact rows under their counties' current keys, with the ``touched`` cells replaced by ``recomputed``.

    ``moved`` maps the former to the current key of counties that got a new
    version; their figures stay the same.
    """
    keyed = (stored.join(broadcast_if_small(moved), stored["territory_sk"] == F.col("__old_sk"), "left")
             .withColumn("territory_sk", F.coalesce("__new_sk", "territory_sk")).drop("__old_sk", "__new_sk"))
    return null_safe_join(keyed, touched, ["territory_sk", "date_sk"], "left_anti").unionByName(recomputed)


def update_star(spark: SparkSession, root: str, previous: str, target: str, known_until: dt.date | str) -> Star:
    """Write the star at ``previous`` to ``target``, brought up to date with everything in ``root`` after ``known_until``.

    All tables equal those of a full refresh, keys included. Only pages and unit
    metadata of later dates are read. Facts are computed anew only for counties
    and years with a changed figure and for counties that had no place before;
    those of a county with a new version move to its new key, and all others are
    taken as stored. An unknown status in a new page stops the update before
    anything is written, and ``previous`` is never written to.
    """
    day = F.lit(known_until).cast("date")
    before = Star.load(spark, previous)
    paths = {name: f"{target}/{name}" for name in TABLES}
    variables = read_table(spark, root, "variable_catalog")
    newest = checked_observation_panel(read_landing_docs(spark, root).filter(F.col("ingestion_date") > day),
                                       read_table(spark, root, "quality_attribute"),
                                       read_table(spark, root, "ingestion_config")).checkpoint()

    observations = write_observations(replace_figures(before.observations, newest), paths["observations"])
    territory = overwrite_table(extend_history(before.dim_territory, read_table(spark, root, "admin_units").filter(F.col("fetched_on") > day)),
                                paths["dim_territory"])
    markets, sizes = write_members(spark, variables, paths)

    current = current_territory(territory)
    former = current_territory(before.dim_territory).select("teryt_code", F.col("territory_sk").alias("__old_sk"))
    places = current.select("teryt_code", F.col("territory_sk").alias("__new_sk")).join(former, "teryt_code", "left")
    moved = places.filter("__old_sk != __new_sk").select("__old_sk", "__new_sk")
    placed = places.filter("__old_sk is null").select("teryt_code")
    dated = observations.withColumn("date_sk", date_sk_of_year("year"))
    cells = (changed_figures(before.observations, newest)
             .unionByName(dated.join(broadcast_if_small(placed), "teryt_code", "left_semi").select("teryt_code", "date_sk"))
             .distinct().checkpoint())
    figures = null_safe_join(dated, cells, ["teryt_code", "date_sk"], "left_semi").select(*OBSERVATION_COLUMNS)
    touched = cells.join(current.select("teryt_code", "territory_sk"), "teryt_code").select("territory_sk", "date_sk")

    market = load_fact_market(figures, variables, current, markets, sizes)
    overwrite_table(update_fact(before.fact_market, market, moved, touched).select(*FACT_MARKET_COLUMNS), paths["fact_market"])
    context = load_fact_context(figures, variables, current)
    overwrite_table(update_fact(before.fact_context, context, moved, touched).select(*FACT_CONTEXT_COLUMNS), paths["fact_context"])
    overwrite_table(load_param_credit(read_table(spark, root, "credit_parameter")), paths["param_credit"])
    mark_complete(spark, target)
    return Star.load(spark, target)


def table_changes(before: DataFrame, after: DataFrame, key: list[str], ignored: list[str]) -> DataFrame:
    """One row: how many keys were inserted, updated, deleted and left unchanged; null keys are keys like any other.

    Both states are dealt out by key before they are grouped: then a task sorts the
    rows of one partition only, not everything that it reads of large files.
    """
    rest = F.struct(*[c for c in before.columns if c not in (*key, *ignored)])
    both = (before.select(*key, rest.alias("was"), F.lit(None).cast(before.select(rest.alias("x")).schema["x"].dataType).alias("now"))
            .unionByName(after.select(*key, F.lit(None).cast(after.select(rest.alias("x")).schema["x"].dataType).alias("was"), rest.alias("now"))))
    each = both.repartition(*key).groupBy(*key).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    was, now = F.col("was"), F.col("now")
    return each.agg(
        F.count_if(was.isNull()).alias("inserted_rows"),
        F.count_if(was.isNotNull() & now.isNotNull() & (~was.eqNullSafe(now))).alias("updated_rows"),
        F.count_if(now.isNull()).alias("deleted_rows"),
        F.count_if(was.eqNullSafe(now)).alias("unchanged_rows"))


def star_changes(before: Star, after: Star) -> DataFrame:
    """Per table that an update can change: rows inserted, updated, deleted and unchanged."""
    rows = [table_changes(getattr(before, name), getattr(after, name), key, ignored).select(F.lit(name).alias("table_name"), "*")
            for name, (key, ignored) in CHANGING_TABLES.items()]
    return reduce(DataFrame.unionByName, rows)


def incremental_refresh_job(spark: SparkSession, root: str, known_until: dt.date | str = DEFAULT_KNOWN_UNTIL) -> DataFrame:
    """Refresh with what had arrived by ``known_until``, then update that star with the rest; returns the changes."""
    day, run = F.lit(known_until).cast("date"), new_run_dir(spark, "star-update")
    refresh_star(spark, root, f"{run}/before", read_landing_docs(spark, root).filter(F.col("ingestion_date") <= day),
                 read_table(spark, root, "admin_units").filter(F.col("fetched_on") <= day))
    after = update_star(spark, root, f"{run}/before", f"{run}/after", known_until)
    return star_changes(Star.load(spark, f"{run}/before"), after)
