"""Raw export-file ingestion: scan, parse, validate, report and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.operators import archive, quality
from presswire.schema import EVENT_COLUMNS
from presswire.session import materialize, use_utc
from presswire.sources import export_files, tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_lines(spark, folder)


def scan_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with one trailing CR removed."""
    return export_files.scan_event_files(_lines(spark, folder))


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 58-column rows for the well-formed export lines."""
    return export_files.parse_events(_lines(spark, folder))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not 58 fields wide, with their width."""
    return export_files.validate_records(_lines(spark, folder))


def ingest_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of an ingest of every export line (rejects: :func:`validate_records`)."""
    return export_files.parse_events(_lines(spark, folder))


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file validation summary."""
    lines = _lines(spark, folder)
    parsed = export_files.parse_events(lines, keep=("file_name", "arrived_at"))
    return quality.ingest_file_report(lines, parsed)


def pending_lines(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Lines of files that no commit-log entry lists, under any batch id."""
    return lines.join(commits.select("file_name").distinct(), "file_name", "left_anti")


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the export files an earlier, stopped run did not commit."""
    lines = pending_lines(_lines(spark, folder), tables.ingest_commits(spark, folder))
    return export_files.parse_events(lines)


def merge_event_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with every accepted export line upserted, one row per id."""
    lines = _lines(spark, folder)
    parsed = export_files.parse_events(lines, keep=("arrived_at", "file_name", "line_no"))
    return archive.merge_event_updates(tables.event_records(spark, folder), parsed)


def event_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each event in the archive and the export lines, with the dates it was current."""
    parsed = accepted_with_arrival(_lines(spark, folder))
    return archive.event_version_history(tables.event_records(spark, folder), parsed)


def export_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's rows as lines of the feed's own format."""
    use_utc(spark)
    return export_files.export_lines(tables.event_records(spark, folder))


def accepted_with_arrival(lines: DataFrame) -> DataFrame:
    """Accepted typed rows carrying ``arrived_at, file_name, line_no``."""
    return export_files.parse_events(lines, keep=("arrived_at", "file_name", "line_no"))


def counted_trending_rows(lines: DataFrame) -> DataFrame:
    """Accepted lines with a code and a date added, as trending occurrences."""
    parsed = export_files.parse_events(lines, keep=())
    return parsed.where(F.col("event_code").isNotNull() & F.col("date_added").isNotNull())


def resume_ingest(
    spark: SparkSession,
    lines: DataFrame,
    commit_log: str,
    table: str,
    quarantine: str,
) -> DataFrame:
    """Load the files the commit log does not list, each exactly once; returns their accepted rows.

    Each pending file first gets a batch id of its own, in (arrived_at,
    file_name) order, which is saved beside the log (``<commit_log>-batches``).
    Accepted rows then go to ``table`` and rejects to ``quarantine``, both
    partitioned by ``batch_id`` (accepted rows also by ``date_added``) and written
    with dynamic partition overwrite, and only then is one commit entry per
    file appended to the log. A run that follows a stopped one reuses the saved
    ids, whatever files have arrived since, and so overwrites the partial
    output: no file is ever loaded twice and none is skipped.
    """
    use_utc(spark)
    commits = spark.read.parquet(commit_log)
    pending = pending_lines(lines, commits)
    batches = f"{commit_log.rstrip('/')}-batches"
    schema = "file_name string, batch_id bigint"
    spark.createDataFrame([], schema).write.mode("append").parquet(batches)
    saved = spark.read.schema(schema).parquet(batches)
    last = commits.select("batch_id").union(saved.select("batch_id")).agg(F.max("batch_id")).first()[0] or 0
    # One row per pending file: the numbering window holds files, not lines.
    files = pending.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    order = Window.orderBy("arrived_at", "file_name")
    files.join(saved, "file_name", "left_anti").select(
        "file_name", (F.lit(last) + F.row_number().over(order)).cast("bigint").alias("batch_id")
    ).write.mode("append").parquet(batches)
    saved = spark.read.schema(schema).parquet(batches)
    numbered = materialize(saved.join(files.select("file_name"), "file_name", "left_semi"))
    tagged = pending.join(numbered, "file_name")
    accepted = export_files.parse_events(tagged, keep=("batch_id", "file_name", "line_no"))
    accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id", "date_added"
    ).parquet(table)
    rejected = export_files.validate_records(tagged, keep=("batch_id",))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        quarantine
    )
    entries = numbered.select("batch_id", "file_name", F.current_timestamp().alias("committed_at"))
    entries.write.mode("append").parquet(commit_log)
    done = numbered.select("batch_id")
    return (
        spark.read.parquet(table)
        .join(done, "batch_id", "left_semi")
        .select("file_name", "line_no", *EVENT_COLUMNS)
    )
