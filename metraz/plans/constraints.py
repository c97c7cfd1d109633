"""Declared keys, references, not-null columns and lengths of the lookups, checked as data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metraz.sources.tables import read_table

PRIMARY_KEYS = {
    "variable_catalog": ["variable_id"],
    "ingestion_config": ["config_id"],
    "quality_attribute": ["attribute_id"],
    "credit_parameter": ["parameter_name"],
}
UNIQUE_KEYS = {"ingestion_config": [["variable_id", "unit_level"]]}
FOREIGN_KEYS = [("ingestion_config", "variable_id", "variable_catalog", "variable_id")]
NOT_NULL = {
    "variable_catalog": ["name", "subject_id", "unit_level", "is_active", "modified_at"],
    "ingestion_config": ["variable_id", "unit_level", "is_active"],
    "quality_attribute": ["is_value"],
    "credit_parameter": ["parameter_value"],
}
MAX_LENGTH = {
    "variable_catalog": {"name": 400, "subject_id": 20, "category": 50, "measure": 50,
                         "unit_of_measure": 50, "dimension_1": 200, "dimension_2": 200},
    "quality_attribute": {"name": 50, "symbol": 10, "description": 500},
    "credit_parameter": {"parameter_name": 50, "description": 200},
}


def _rule(table: str, rule: str, column: str, count: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(count.cast("long").alias("violating_rows")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        "violating_rows")


def _key_violations(df: DataFrame, table: str, rule: str, cols: list[str], require_not_null: bool) -> DataFrame:
    """Rows sharing a repeated key value, plus (for primary keys) rows with a null key part."""
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    repeated = F.when(~has_null & (F.col("__n") > 1), F.col("__n")).otherwise(F.lit(0))
    nulls = F.when(has_null, F.col("__n")).otherwise(F.lit(0)) if require_not_null else F.lit(0)
    return _rule(table, rule, ",".join(cols), F.coalesce(F.sum(repeated + nulls), F.lit(0)), groups)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column) that at least one row breaks, with the number of such rows."""
    checks = []
    for table, cols in PRIMARY_KEYS.items():
        checks.append(_key_violations(tables[table], table, "primary_key", cols, require_not_null=True))
    for table, keys in UNIQUE_KEYS.items():
        for cols in keys:
            checks.append(_key_violations(tables[table], table, "unique", cols, require_not_null=False))
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = (tables[child].filter(F.col(col).isNotNull())
                   .join(tables[parent].select(F.col(pcol).alias(col)).distinct(), col, "left_anti"))
        checks.append(_rule(child, "foreign_key", col, F.count(F.lit(1)), orphans))
    for table, cols in NOT_NULL.items():
        for c in cols:
            checks.append(_rule(table, "not_null", c, F.count(F.when(F.col(c).isNull(), 1)), tables[table]))
    for table, limits in MAX_LENGTH.items():
        for c, limit in limits.items():
            checks.append(_rule(table, "max_length", c,
                                F.count(F.when(F.char_length(F.col(c)) > limit, 1)), tables[table]))
    return reduce(DataFrame.unionByName, checks).filter(F.col("violating_rows") > 0)


def constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    names = ["variable_catalog", "ingestion_config", "quality_attribute", "credit_parameter"]
    return constraint_violations({n: read_table(spark, root, n) for n in names})
