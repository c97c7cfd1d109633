"""Metadata seeding: classify raw API metadata and upsert it into the lookups.

The raw subjects, variables and statuses of the newest metadata fetch are
tagged by fixed rules and merged into the lookup tables; no lookup row is
ever deleted, and repeating a run with the same clock changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metraz.functions.constants import (
    CATALOG_NAME_MAX,
    CATALOG_UNIT_LEVEL,
    DEFAULT_NOW,
    FIRST_DATA_YEAR,
    SUBJECT_RULES,
    TRUE_ZERO_STATUSES,
    VALUE_STATUS_NAME,
    VARIABLE_RULES,
)
from metraz.operators.keys import extend_keys
from metraz.operators.merge import upsert
from metraz.plans.territory import CLASSIFICATION_COLUMNS, classify_counties
from metraz.sources.tables import new_run_dir, overwrite_table, read_table, row_counts

CATALOG_COLUMNS = ["variable_id", "name", "subject_id", "category", "measure", "unit_of_measure",
                   "unit_level", "dimension_1", "dimension_2"]
RULE_SCHEMA = "key string, category string, measure string"


def _rules(spark: SparkSession, rules, key_type: str) -> DataFrame:
    rows = [(str(k), c, m) for k, c, m in rules]
    return spark.createDataFrame(rows, RULE_SCHEMA).withColumn("key", F.col("key").cast(key_type))


def build_variable_catalog(variables: DataFrame, subjects: DataFrame) -> DataFrame:
    """Raw variables matched by a subject rule or a variable rule, with display names.

    A variable matched by both keeps the subject rule, so each raw
    variable gives at most one row.

    The name joins the subject name, n1 and n2 with ' - ', skipping null or
    empty parts, and keeps the first 400 characters.
    """
    spark = variables.sparkSession
    by_subject = variables.join(F.broadcast(_rules(spark, SUBJECT_RULES, "string")),
                                F.col("subjectId") == F.col("key"))
    by_variable = variables.join(F.broadcast(_rules(spark, VARIABLE_RULES, "int")),
                                 F.col("id") == F.col("key"))
    # A variable matched by both kinds of rule keeps its subject rule.
    by_variable = by_variable.join(by_subject.select("id"), "id", "left_anti")
    tagged = by_subject.unionByName(by_variable).drop("key")
    names = subjects.select(F.col("id").alias("subjectId"), F.col("name").alias("__subject_name"))
    named = tagged.join(names, "subjectId", "left")
    parts = [F.nullif(F.col(c), F.lit("")) for c in ("__subject_name", "n1", "n2")]
    return named.select(
        F.col("id").alias("variable_id"),
        F.substring(F.concat_ws(" - ", *parts), 1, CATALOG_NAME_MAX).alias("name"),
        F.col("subjectId").alias("subject_id"),
        "category", "measure",
        F.col("measureUnitName").alias("unit_of_measure"),
        F.lit(CATALOG_UNIT_LEVEL).alias("unit_level"),
        F.col("n1").alias("dimension_1"),
        F.col("n2").alias("dimension_2"))


def derive_year_ranges(catalog: DataFrame, subjects: DataFrame) -> DataFrame:
    """Year range per catalogued variable: from max(2010, first year) to the last year.

    Variables whose subject is missing or publishes no year give no row.
    """
    years = subjects.select(F.col("id").alias("subject_id"),
                            F.filter(F.col("years"), lambda y: y.isNotNull()).alias("__years"))
    joined = catalog.join(years, "subject_id").filter(F.size("__years") > 0)
    return joined.select(
        "variable_id", F.lit(CATALOG_UNIT_LEVEL).alias("unit_level"),
        F.greatest(F.lit(FIRST_DATA_YEAR), F.array_min("__years")).alias("year_from"),
        F.array_max("__years").alias("year_to"))


def classify_statuses(attributes: DataFrame) -> DataFrame:
    """Raw statuses with ``is_value``: name exactly 'value', or a genuine-zero id."""
    is_value = F.coalesce(F.col("name") == VALUE_STATUS_NAME, F.lit(False)) | F.col("id").isin(*TRUE_ZERO_STATUSES)
    return attributes.select(F.col("id").alias("attribute_id"), "name", "symbol", "description",
                             F.coalesce(is_value, F.lit(False)).alias("is_value"))


def upsert_variables(target: DataFrame, catalog: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Variable lookup next state: matched rows take every source column and get ``modified_at = now``."""
    stamp = F.lit(now).cast(T.TimestampType())
    return upsert(target, catalog, ["variable_id"], CATALOG_COLUMNS[1:],
                  insert={"is_active": F.lit(True), "modified_at": stamp},
                  matched={"modified_at": stamp})


def upsert_ingestion_config(target: DataFrame, ranges: DataFrame) -> DataFrame:
    """Config next state: matched rows take the year range; new rows get ids above the largest."""
    keys = ["variable_id", "unit_level"]
    new = ranges.join(target.select(*keys), keys, "left_anti")
    new_ids = extend_keys(new, target, [F.col("variable_id"), F.col("unit_level")], "config_id")
    source = ranges.join(new_ids.select(*keys, "config_id"), keys, "left")
    return upsert(target, source, keys, ["year_from", "year_to"],
                  insert={"config_id": F.col("s__config_id"), "is_active": F.lit(True),
                          "last_loaded_at": F.lit(None)})


def upsert_statuses(target: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status lookup next state: matched rows take name, symbol, description and is_value."""
    return upsert(target, statuses, ["attribute_id"], ["name", "symbol", "description", "is_value"])


def upsert_counties(target: DataFrame, source: DataFrame) -> DataFrame:
    """County lookup next state: matched rows take all classified columns; none is deleted."""
    return upsert(target, source, ["teryt_code"], CLASSIFICATION_COLUMNS[1:])


def seed_metadata(spark: SparkSession, root: str, now: str = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Classify raw metadata and write the next state of the four lookups.

    Returns one row per written lookup with its row count.
    """
    base = target or new_run_dir(spark, "seed")
    subjects = read_table(spark, root, "api_subjects")
    catalog = build_variable_catalog(read_table(spark, root, "api_variables"), subjects)
    units = read_table(spark, root, "admin_units")
    earliest = units.agg(F.min("fetched_on")).first()[0]
    states = {
        "variable_catalog": upsert_variables(read_table(spark, root, "variable_catalog"), catalog, now),
        "ingestion_config": upsert_ingestion_config(read_table(spark, root, "ingestion_config"),
                                                    derive_year_ranges(catalog, subjects)),
        "quality_attribute": upsert_statuses(read_table(spark, root, "quality_attribute"),
                                             classify_statuses(read_table(spark, root, "api_attributes"))),
        "county_classification": upsert_counties(classify_counties(units, earliest), classify_counties(units)),
    }
    paths = {}
    for name, df in states.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return row_counts(spark, paths)


# Jobs over the source tables.

def build_variable_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return build_variable_catalog(read_table(spark, root, "api_variables"), read_table(spark, root, "api_subjects"))


def derive_year_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    subjects = read_table(spark, root, "api_subjects")
    return derive_year_ranges(build_variable_catalog(read_table(spark, root, "api_variables"), subjects), subjects)


def classify_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_statuses(read_table(spark, root, "api_attributes"))


def upsert_variables_job(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    following = upsert_variables(read_table(spark, root, "variable_catalog"), build_variable_catalog_job(spark, root), now)
    return overwrite_table(following, new_run_dir(spark, "variables"))


def upsert_ingestion_config_job(spark: SparkSession, root: str) -> DataFrame:
    following = upsert_ingestion_config(read_table(spark, root, "ingestion_config"), derive_year_ranges_job(spark, root))
    return overwrite_table(following, new_run_dir(spark, "ingestion-config"))


def upsert_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    following = upsert_statuses(read_table(spark, root, "quality_attribute"), classify_statuses_job(spark, root))
    return overwrite_table(following, new_run_dir(spark, "statuses"))


def upsert_counties_job(spark: SparkSession, root: str) -> DataFrame:
    units = read_table(spark, root, "admin_units")
    earliest = units.agg(F.min("fetched_on")).first()[0]
    following = upsert_counties(classify_counties(units, earliest), classify_counties(units))
    return overwrite_table(following, new_run_dir(spark, "counties"))


def seed_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return seed_metadata(spark, root)
