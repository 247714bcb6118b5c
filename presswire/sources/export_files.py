"""Raw export files: scanning, parsing and validation of TAB-separated lines.

An export file holds one event per line as 58 TAB-separated fields with no
header or quoting. Lines may end in CR LF, be blank, be cut short or carry an
extra field. Parsing never fails the job on a bad value: a line of the right
width becomes a typed row with nulls where values are malformed, and a line of
any other width goes to a quarantine with its width.

Line tables have the columns ``file_name, arrived_at, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.functions.fields import CONVERTERS, strip_one_cr
from presswire.schema import EVENT_LAYOUT, EVENT_WIDTH

_TOKENS = "_tokens"
_WIDTH = "_width"


#: Tables of file blocks are broadcast up to this many rows, a path and a few numbers each.
MAX_BROADCAST_BLOCKS = 200_000


def _most_blocks(lines: DataFrame) -> int:
    """At least as many as the blocks that files are read in: one that doesn't end its file takes a task of its own."""
    return lines.rdd.getNumPartitions() + len(lines.inputFiles())


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files under ``path`` into a line table.

    Large files are read by several tasks. Each counts lines from the start of
    its block of the file; the lines of the blocks before it, one row per block,
    are then added to give 1-based numbers within the file. Up to
    ``MAX_BROADCAST_BLOCKS`` blocks, lines stay where they are read. The planner leaves
    the numbers out where nothing uses ``line_no``, and numbers only the lines that pass
    a filter. ``arrived_at`` is the file's modification time. A final LF does
    not start an extra line.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if _most_blocks(lines) <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    line_no = F.col("_id") - F.col("_first") + F.col("_before") + 1
    # a left join, as the planner can drop one whose right side is not used
    return lines.join(blocks, ["file_name", "_block"], "left").select(
        "file_name", "arrived_at", line_no.cast("bigint").alias("line_no"), "line"
    )


def scan_event_files(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed; every line is kept, blanks included."""
    return lines.select("file_name", "line_no", strip_one_cr(F.col("line")).alias("line"))


def _with_tokens(lines: DataFrame) -> DataFrame:
    clean = strip_one_cr(F.col("line"))
    return lines.withColumn(_TOKENS, F.split(clean, "\t", -1)).withColumn(_WIDTH, F.size(_TOKENS))


def _typed_fields(tokens: Column, columns: tuple[str, ...] | None = None) -> list[Column]:
    return [
        CONVERTERS[kind](F.get(tokens, i)).alias(name)
        for i, (name, kind) in enumerate(EVENT_LAYOUT)
        if columns is None or name in columns
    ]


def parse_events(
    lines: DataFrame,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Typed 58-column rows for the lines of exactly 58 fields.

    ``keep`` names line-table columns carried in front of the event columns.
    ``columns`` restricts the event columns built, in layout order; a job
    that needs a few fields (every micro-batch is planned afresh) then never
    carries the other conversions through analysis and optimisation.
    """
    tokenized = _with_tokens(lines).where(F.col(_WIDTH) == EVENT_WIDTH)
    return tokenized.select(*keep, *_typed_fields(F.col(_TOKENS), columns))


def validate_records(lines: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose field count is not 58, with ``width`` and the CR-stripped line.

    ``keep`` names further line-table columns carried in front. With
    ``strict=True`` the first rejected line fails the job instead.
    """
    tokenized = _with_tokens(lines)
    rejected = tokenized.where(F.col(_WIDTH) != EVENT_WIDTH).select(
        *keep,
        "file_name",
        "line_no",
        F.col(_WIDTH).cast("int").alias("width"),
        strip_one_cr(F.col("line")).alias("line"),
    )
    if strict:
        failure = F.raise_error(
            F.format_string("rejected export line %s:%d has %d fields", "file_name", "line_no", "width")
        )
        rejected = rejected.withColumn("width", F.coalesce(failure.cast("int"), F.col("width")))
    return rejected


def split_accepted_rejected(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines); together they cover every input line once."""
    return parse_events(lines, keep), validate_records(lines)


def _field_text(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "date":
        text = F.date_format(c, "yyyyMMdd")
    elif kind == "boolean":
        text = c.cast("int").cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def has_line() -> Column:
    """Whether an export line can carry a row so that parsing returns the same values."""
    fits = ~F.coalesce(F.col(EVENT_LAYOUT[-1][0]).endswith("\r"), F.lit(False))
    for name, kind in EVENT_LAYOUT:
        if kind == "string":
            fits = fits & F.coalesce((F.col(name) != "") & ~F.col(name).rlike(r"[\t\n]"), F.lit(True))
        elif kind == "date":
            fits = fits & F.coalesce(F.year(name).between(1, 9999), F.lit(True))
    return fits


def export_lines(events: DataFrame) -> DataFrame:
    """``global_event_id, line``: typed rows as export lines without line ends.

    Rows that no line can carry (see :func:`has_line`) are left out.
    """
    line = F.concat_ws("\t", *[_field_text(name, kind) for name, kind in EVENT_LAYOUT])
    return events.where(has_line()).select("global_event_id", line.alias("line"))


def write_export_files(events: DataFrame, path: str, quarantine: str) -> None:
    """Write typed rows as export files (UTF-8, LF, no header), and those that no line can carry as Parquet."""
    export_lines(events).select("line").write.option("lineSep", "\n").text(path)
    events.where(~has_line()).write.parquet(quarantine)
