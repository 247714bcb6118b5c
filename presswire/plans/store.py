"""Reports over the document store's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswire.operators import store
from presswire.session import use_utc
from presswire.sources import tables


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.store_documents(spark, folder)


def store_document_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Live, deleted and legacy-id documents per collection and date, with the top revision."""
    return store.store_document_audit(_docs(spark, folder))


def dedupe_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving live document per collection and date among legacy copies."""
    return store.dedupe_store_documents(_docs(spark, folder))


def repair_document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies saved as UTF-8 misread as Windows-1252, with the repaired text."""
    return store.repair_document_encoding(_docs(spark, folder))
