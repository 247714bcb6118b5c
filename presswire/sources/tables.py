"""Readers for the Parquet tables a deployment keeps in one folder.

Each table lives at ``<folder>/<name>.parquet``. Reads are lazy: column
pruning and filters reach the Parquet scan once an operator selects or
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "event_records",
    "event_lines",
    "ingest_commits",
    "domain_lines",
    "country_codes",
    "event_codes",
    "store_documents",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def event_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_records")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_lines")


def ingest_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_commits")


def domain_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "domain_lines")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_codes")


def event_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_codes")


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_documents")
