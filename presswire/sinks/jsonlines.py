"""Documents as UTF-8 JSON-lines text files, one folder per collection."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``collection, document`` rows as ``<path>/collection=<name>/part-*.txt``.

    Each line is one compact JSON document; non-ASCII text is written as is.
    """
    docs.select("collection", "document").write.mode(mode).partitionBy("collection").text(path)


def read_json_lines(spark, path: str) -> DataFrame:
    """Read documents written by :func:`write_json_lines` back as ``collection, document``."""
    return spark.read.text(path).withColumnRenamed("value", "document").select("collection", "document")
