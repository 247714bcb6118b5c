"""Outlet-domain to country file: headerless ``domain,alpha2`` lines.

The file is read as numbered lines so that, when a domain repeats, the line
read last wins (even when its country is the text ``None``). Values are kept
verbatim: no trimming, no case change, ``www.`` kept. Lines with fewer than two
fields or an empty second field are skipped; further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.functions.fields import strip_one_cr


def read_domain_file(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines (``line_no, line``) of the domain file at ``path``.

    A missing file fails the job. The file is read whole, which keeps the
    line order that decides which duplicate wins; it is a dimension file of
    one line per outlet.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split("value", "\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def domain_entries(domain_lines: DataFrame) -> DataFrame:
    """``line_no, domain, alpha2`` of every line that has both fields."""
    fields = F.split(strip_one_cr(F.col("line")), ",", -1)
    return (
        domain_lines.select("line_no", fields.alias("f"))
        .where((F.size("f") >= 2) & (F.get("f", 1) != F.lit("")))
        .select("line_no", F.get("f", 0).alias("domain"), F.get("f", 1).alias("alpha2"))
    )


def load_domain_countries(domain_lines: DataFrame) -> DataFrame:
    """One row per domain (``domain, alpha2``); the largest ``line_no`` wins."""
    return domain_entries(domain_lines).groupBy("domain").agg(F.max_by("alpha2", "line_no").alias("alpha2"))


def write_domain_file(domain_lines: DataFrame, added: DataFrame, path: str) -> None:
    """Write the old lines as they are, then a line for each ``domain, alpha2`` of ``added``.

    The result is a new folder with one file, as the order of lines counts; the
    domain file has a line per outlet. ``read_domain_file`` reads it back.
    """
    last = F.col("line_no") == domain_lines.agg(F.max("line_no")).scalar()
    old = domain_lines.where(~(last & (F.col("line") == "")))  # what follows the last line break is no line
    new = added.select(F.lit(None).cast("bigint").alias("line_no"), F.concat_ws(",", "domain", "alpha2").alias("line"))
    ordered = old.select("line_no", "line").unionByName(new).coalesce(1)
    ordered.sortWithinPartitions(F.col("line_no").asc_nulls_last(), "line").select("line").write.text(path)
