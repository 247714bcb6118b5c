"""Export files as a stream, one file per micro-batch in arrival order.

A landing folder receives export files over time. The file source picks up
new files in modification-time order; with one file per trigger every
micro-batch is exactly one export file, so event-time watermarks advance
file by file. The checkpoint records which files were read, so a restarted
query neither re-reads nor skips a file.

Two landing formats are supported:

* raw export files (TAB-separated text); ``file_name`` is the file's path and
  ``arrived_at`` its modification time;
* line records (``file_name, arrived_at, line_no, line``) in Parquet, one
  Parquet file per export file, as written by an upstream collector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.schema import LINE_SCHEMA


def _step_size(files_per_trigger: int | None) -> dict[str, int]:
    return {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming line records from Parquet files landing under ``landing``.

    With ``files_per_trigger=None`` a step reads every file that has landed.
    """
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .options(**_step_size(files_per_trigger))
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def read_export_file_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = 1, numbered: bool = True
) -> DataFrame:
    """Streaming line records from raw export files landing under ``landing``.

    To give lines their 1-based numbers, each file is read whole, by one task, which
    limits files to 2 GB. Jobs that don't use the numbers take ``numbered=False``:
    large files are then read by several tasks, and ``line_no`` is null.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", numbered)
        .option("lineSep", "\n")
        .options(**_step_size(files_per_trigger))
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            "value",
        )
    )
    if not numbered:
        return files.select("file_name", "arrived_at", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return files.select(
        "file_name", "arrived_at", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", "arrived_at", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
