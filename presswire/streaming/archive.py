"""Continuous upserts into the event archive, merged on read and compacted in batch.

Each micro-batch (one export file) appends its accepted, id-bearing rows to
an update log through the exactly-once file sink; that append is the step's
atomic commit. The archive's current state is the base version merged with
every committed update (:func:`current_archive`), which is exactly what a
row-by-row upsert would have produced, whatever the step boundaries or
restarts. A periodic :func:`compact` folds the log into a new base version,
so a step costs only its own rows rather than a rewrite of the archive.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators.archive import dedupe_event_archive, merge_event_updates
from presswire.schema import EVENT_COLUMNS
from presswire.sinks import versioned
from presswire.streaming import jobs
from presswire.streaming import windows as W

UPDATE_COLUMNS = ["arrived_at", "file_name", "line_no", *EVENT_COLUMNS]


def update_rows(lines: DataFrame) -> DataFrame:
    """Streamed accepted rows with an id, carrying their file position."""
    parsed = W.parse_stream(lines)
    return parsed.where(F.col("global_event_id").isNotNull()).select(*UPDATE_COLUMNS)


def log_updates(lines: DataFrame, log_path: str, checkpoint: str) -> None:
    """Append every available file's updates to the log, one file per committed step."""
    jobs.run_until_caught_up(update_rows(lines), log_path, checkpoint)


def current_archive(spark: SparkSession, base: DataFrame, log_path: str) -> DataFrame:
    """The archive as of the last committed step: base upserted with the whole log."""
    return merge_event_updates(base, spark.read.parquet(log_path).select(*UPDATE_COLUMNS))


def pending_files(spark: SparkSession, log_path: str, archive_root: str) -> list[str]:
    """The log's files that no committed archive version includes yet."""
    files = {unquote(file) for file in spark.read.parquet(log_path).inputFiles()}  # given as encoded URIs
    return sorted(files - versioned.merged_files(spark, archive_root))


def _merge_files(spark: SparkSession, archive_root: str, files: list[str]) -> DataFrame:
    archive = versioned.read_current(spark, archive_root)
    if archive is None:
        raise FileNotFoundError(f"no committed archive version under {archive_root}")
    is_compact = versioned.is_compact(spark, archive_root)
    if not files:
        return archive if is_compact else dedupe_event_archive(archive)
    return merge_event_updates(archive, spark.read.parquet(*files).select(*UPDATE_COLUMNS), is_compact)


def read_archive(spark: SparkSession, log_path: str, archive_root: str) -> DataFrame:
    """The archive as of the last committed step: its current version upserted with newer updates only."""
    return _merge_files(spark, archive_root, pending_files(spark, log_path, archive_root))


def compact(spark: SparkSession, log_path: str, archive_root: str) -> int:
    """Fold the log's newer updates into a new archive version; returns its number.

    One commit marker makes the version current and records the updates it
    includes, so a run stopped before it changes nothing.
    """
    files = pending_files(spark, log_path, archive_root)
    return versioned.replace_table(_merge_files(spark, archive_root, files), archive_root, compact=True, merged=files)
