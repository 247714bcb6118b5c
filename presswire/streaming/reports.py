"""Reports on what a streaming job dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.sources import export_files


def late_row_report(lines: DataFrame, kept: DataFrame, delay_days: int = 0) -> DataFrame:
    """Per export file: counted rows, rows dropped as late, and the watermark applied.

    ``lines`` are the line records the stream read (as a batch) and ``kept``
    the rows the trending stream let through (``file_name, line_no``). A row
    is counted when it parses and has a code and a date added; ``late`` is the
    counted rows the stream did not keep. ``watermark`` is the date the
    stream compared against for that file: the latest date added among the
    files two or more places earlier in arrival order, minus the delay.

    The file order is a window over one row per file, so its single partition
    holds as many rows as there are export files, not events.
    """
    parsed = export_files.parse_events(lines, keep=("file_name", "line_no"))
    counted = parsed.where(F.col("event_code").isNotNull() & F.col("date_added").isNotNull())
    per_file = counted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("counted"), F.max("date_added").alias("_max_added")
    )
    kept_per_file = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("_kept"))
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    joined = files.join(per_file, "file_name", "left").join(kept_per_file, "file_name", "left")
    order = Window.orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -2)
    mark = F.max("_max_added").over(order)
    counted_n = F.coalesce(F.col("counted"), F.lit(0).cast("bigint"))
    return joined.select(
        "file_name",
        "arrived_at",
        counted_n.alias("counted"),
        (counted_n - F.coalesce(F.col("_kept"), F.lit(0).cast("bigint"))).alias("late"),
        F.date_sub(mark, delay_days).alias("watermark"),
    )
