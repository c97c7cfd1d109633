"""Declared schemas of the source tables and of the landed JSON pages."""

from __future__ import annotations

from pyspark.sql import types as T

VALUE_STRUCT = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("attrId", T.IntegerType()),
])

UNIT_STRUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("values", T.ArrayType(VALUE_STRUCT)),
])

# One landed API page as JSON: only ``results`` is read, other fields are ignored.
PAGE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(UNIT_STRUCT))])

LANDING_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("results", T.ArrayType(UNIT_STRUCT)),
])

VARIABLE_CATALOG = T.StructType([
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("unit_of_measure", T.StringType()),
    T.StructField("unit_level", T.IntegerType()),
    T.StructField("dimension_1", T.StringType()),
    T.StructField("dimension_2", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("modified_at", T.TimestampType()),
])

INGESTION_CONFIG = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("unit_level", T.IntegerType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])

QUALITY_ATTRIBUTE = T.StructType([
    T.StructField("attribute_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("is_value", T.BooleanType()),
])

CREDIT_PARAMETER = T.StructType([
    T.StructField("parameter_name", T.StringType()),
    T.StructField("parameter_value", T.DecimalType(10, 4)),
    T.StructField("description", T.StringType()),
])

ADMIN_UNITS = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("fetched_on", T.DateType()),
])

INGESTION_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

API_SUBJECTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("years", T.ArrayType(T.IntegerType())),
])

API_VARIABLES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("subjectId", T.StringType()),
    T.StructField("n1", T.StringType()),
    T.StructField("n2", T.StringType()),
    T.StructField("measureUnitName", T.StringType()),
])

API_ATTRIBUTES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("description", T.StringType()),
])

TABLE_SCHEMAS = {
    "landing_docs": LANDING_DOCS,
    "variable_catalog": VARIABLE_CATALOG,
    "ingestion_config": INGESTION_CONFIG,
    "quality_attribute": QUALITY_ATTRIBUTE,
    "credit_parameter": CREDIT_PARAMETER,
    "admin_units": ADMIN_UNITS,
    "ingestion_log": INGESTION_LOG,
    "api_subjects": API_SUBJECTS,
    "api_variables": API_VARIABLES,
    "api_attributes": API_ATTRIBUTES,
}

OBSERVATIONS = T.StructType([
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("teryt_code", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("val", T.DoubleType()),
    T.StructField("quality_flag", T.StringType()),
    T.StructField("attribute_id", T.IntegerType()),
    T.StructField("unit_level", T.IntegerType()),
    T.StructField("level_name", T.StringType()),
    T.StructField("voivodeship_code", T.StringType()),
    T.StructField("subregion_code", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
])
