"""Tables replaced atomically: each write is a new version, made current by a commit marker.

A table root holds version folders ``v=<n>`` and commit markers
``_commits/<n>``. A version is written in full first; only then is its
marker written, and readers always read the highest committed version. A job
that dies mid-write leaves an uncommitted folder that no reader sees, and
re-running the same version number overwrites it, so retries are
idempotent. Older versions stay readable until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("compact", T.BooleanType()),
        T.StructField("merged_files", T.ArrayType(T.StringType())),
    ]
)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def _marker_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_commits/{version:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers, ascending (a handful of marker rows)."""
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/_commits/*")
        return sorted(r.version for r in markers.select("version").collect())
    except AnalysisException:
        return []


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return version in committed_versions(spark, root)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The highest committed version, or None when nothing is committed yet."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))


def is_compact(spark: SparkSession, root: str) -> bool:
    """Whether the current version was committed as holding one row per key."""
    version = current_version(spark, root)
    if version is None:
        return False
    return bool(spark.read.schema(_MARKER_SCHEMA).json(_marker_path(root, version)).first().compact)


def merged_files(spark: SparkSession, root: str) -> set[str]:
    """The files of updates that committed versions took in."""
    if current_version(spark, root) is None:
        return set()
    markers = spark.read.schema(_MARKER_SCHEMA).json(f"{root.rstrip('/')}/_commits/*")
    return {file for marker in markers.select("merged_files").collect() for file in marker.merged_files or ()}


def commit_version(
    df: DataFrame,
    root: str,
    version: int,
    partition_by: tuple[str, ...] = (),
    compact: bool = False,
    merged: list[str] | None = None,
) -> None:
    """Write ``df`` as ``version`` and then mark it committed, and ``compact`` if it has one row per key.

    The marker also names the files of updates that this version ``merged``.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    marker = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), compact, merged or [])], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(_marker_path(root, version))


def replace_table(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...] = (),
    compact: bool = False,
    merged: list[str] | None = None,
) -> int:
    """Make ``df`` the table's new current contents; returns the version written.

    ``df`` may read the current version: the new version goes to a new folder,
    so its input stays intact while it is computed.
    """
    version = (current_version(df.sparkSession, root) or 0) + 1
    commit_version(df, root, version, partition_by, compact, merged)
    return version
