"""From landed API pages to the quality-checked observation panel.

The panel holds one current figure per territory, year and variable: the
newest landing wins, even when it suppresses a figure published before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.functions.expressions import level_name, subregion_code, trimmed_or_null, voivodeship_code
from metraz.operators.nested import newest_values
from metraz.operators.revision import latest_revision
from metraz.operators.sizing import broadcast_if_small
from metraz.sources.landing import read_landing_docs
from metraz.sources.tables import LOOKUP_TABLES, new_run_dir, overwrite_table, read_table, row_counts, table_path

OBSERVATION_COLUMNS = [
    "variable_id", "teryt_code", "unit_name", "year", "value", "val", "quality_flag",
    "attribute_id", "unit_level", "level_name", "voivodeship_code", "subregion_code",
    "ingestion_date",
]

def newest_first() -> list:
    """Order that decides the kept landing of a key: newest date, then higher
    level, status and raw value (null lowest); the rest only makes ties exact."""
    return [
        F.col("ingestion_date").desc_nulls_last(),
        F.col("unit_level").desc_nulls_last(),
        F.col("attribute_id").desc_nulls_last(),
        F.col("val").desc_nulls_last(),
        F.col("unit_name").desc_nulls_last(),
        F.col("doc_id").desc_nulls_last(),
    ]


class UnknownStatusError(ValueError):
    """Landed values carry status ids that the status lookup does not know."""


def unknown_statuses(pages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct landed status ids (null included) missing from the status lookup.

    Every value of every page counts, superseded and repeated files too.
    """
    ids = (pages.select(F.explode(F.col("results")).alias("u"))
           .select(F.explode(F.array_distinct("u.values.attrId")).alias("attribute_id")))
    known = broadcast_if_small(statuses.select("attribute_id").distinct())
    return ids.join(known, "attribute_id", "left_anti").distinct()


def assert_known_statuses(pages: DataFrame, statuses: DataFrame) -> None:
    """Fail, naming every id, when any landed status id is unknown.

    Ids are status codes, of which there are few however many rows have them.
    """
    found = [r["attribute_id"] for r in unknown_statuses(pages, statuses).collect()]
    if found:
        shown = ", ".join("null" if i is None else str(i) for i in sorted(found, key=lambda i: (i is not None, i)))
        raise UnknownStatusError(f"unknown status ids in landed pages: {shown}")


def variable_levels(config: DataFrame) -> DataFrame:
    """Largest configured territorial level per variable, active or not."""
    return config.groupBy("variable_id").agg(F.max("unit_level").alias("unit_level"))


def enrich(values: DataFrame, statuses: DataFrame, config: DataFrame) -> DataFrame:
    """Add status flags and the configured level to landed values."""
    status = broadcast_if_small(statuses.select("attribute_id", "is_value", "symbol"))
    levels = broadcast_if_small(variable_levels(config))
    return (values
            .join(status, "attribute_id", "left")
            .join(levels, "variable_id", "left"))


def observation_panel(pages: DataFrame, statuses: DataFrame, config: DataFrame) -> DataFrame:
    """The observation panel, without the status check (see :func:`refresh_observations`).

    Repeated deliveries of a file need no separate dedup here: their rows
    are identical, tie in the newest-first order and collapse into one.
    Values that a later landing replaces are dropped before values are sorted.
    """
    enriched = enrich(newest_values(pages), statuses, config)
    newest = latest_revision(enriched, ["teryt_code", "year", "variable_id"], newest_first())
    return newest.select(
        "variable_id", "teryt_code", "unit_name", "year",
        F.when(F.col("is_value"), F.col("val")).alias("value"),
        "val",
        trimmed_or_null("symbol").alias("quality_flag"),
        "attribute_id", "unit_level",
        level_name("unit_level").alias("level_name"),
        voivodeship_code("teryt_code").alias("voivodeship_code"),
        subregion_code("teryt_code").alias("subregion_code"),
        "ingestion_date")


def checked_observation_panel(pages: DataFrame, statuses: DataFrame, config: DataFrame) -> DataFrame:
    """The observation panel after the status check has passed."""
    assert_known_statuses(pages, statuses)
    return observation_panel(pages, statuses, config)


def write_observations(panel: DataFrame, target: str) -> DataFrame:
    """Replace the observation table at ``target`` and return a reader of it.

    Each file is sorted by variable, code and year (a local sort, no
    shuffle), so Parquet row-group statistics let readers that filter on
    a variable skip the rest. Rows keep the key partitioning of the
    dedup, so a hot variable is spread over many writer tasks.
    """
    ordered = panel.sortWithinPartitions("variable_id", "teryt_code", "year")
    return overwrite_table(ordered, target).select(*OBSERVATION_COLUMNS)


def refresh_observations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check statuses, build the observation panel and write it to ``target``."""
    return refresh_from_pages(spark, read_landing_docs(spark, root), root, target)


def refresh_from_pages(spark: SparkSession, pages: DataFrame, root: str, target: str | None = None) -> DataFrame:
    """The refresh from landed pages of any source, such as raw JSON files, with the lookups in ``root``."""
    panel = checked_observation_panel(pages, read_table(spark, root, "quality_attribute"),
                                      read_table(spark, root, "ingestion_config"))
    return write_observations(panel, target or new_run_dir(spark, "observations"))


def check_unknown_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Status ids landed but unknown to the lookup; any row must stop a refresh."""
    return unknown_statuses(read_landing_docs(spark, root), read_table(spark, root, "quality_attribute"))


def load_lookup_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the lookups the refresh reads into tables with all their columns, replacing data and schema.

    Returns one row per copied table with its row count.
    """
    base = target or new_run_dir(spark, "lookups")
    written = {}
    for name in LOOKUP_TABLES:
        path = f"{base}/{name}"
        spark.read.parquet(table_path(root, name)).write.mode("overwrite").parquet(path)
        written[name] = path
    return row_counts(spark, written)
