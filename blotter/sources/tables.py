"""Readers for the landed incident tables and the code lists.

Each table lives in ``{tables_dir}/{name}.parquet`` and is read with its
declared schema, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema (inferred for other names)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*schema.names) if schema is not None else df


def incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_reports")


def placed_incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the file and the row number that hold them (``file_name``, ``row_index``)."""
    rows = spark.read.schema(TABLE_SCHEMAS["incident_reports"]).parquet(table_path(tables_dir, "incident_reports"))
    return rows.select("*", "_metadata.file_name", "_metadata.row_index")


def fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_pages")


def portal_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portal_responses")


def police_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "police_areas")


def offense_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offense_codes")


def mo_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mo_codes")
