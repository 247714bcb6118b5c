"""The event archive: one current row per event id.

The feed re-exports events with a later ``date_added`` and larger counts, and
files repeat lines. Choosing the current row is a max-aggregation over a
struct whose leading fields are the preference order and whose last field is
the whole row: ``max`` compares structs field by field with nulls smallest,
supports map-side partial aggregation (so an id repeated millions of times is
reduced before the shuffle), and breaks remaining ties deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.schema import EVENT_COLUMNS

_ROW = "_row"
_KEY = "_key"


def _pick_latest(candidates: DataFrame, key_fields: list, per: tuple[str, ...] = ("global_event_id",)) -> DataFrame:
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS]).alias(_ROW)
    ranked = candidates.select(*per, F.struct(*key_fields, row).alias(_KEY))
    best = ranked.groupBy(*per).agg(F.max(_KEY).alias(_KEY))
    return best.select(*[F.col(f"{_KEY}.{_ROW}.{c}").alias(c) for c in EVENT_COLUMNS])


def dedupe_event_archive(archive: DataFrame) -> DataFrame:
    """One row per id: latest ``date_added``, then most mentions, then most articles.

    The rows are shuffled once, after each task has reduced its own copies.
    """
    keys = [F.col("date_added").alias("k1"), F.col("num_mentions").alias("k2"), F.col("num_articles").alias("k3")]
    return _pick_latest(archive, keys)


def _repeated_ids(archive: DataFrame) -> DataFrame:
    copies = archive.groupBy("global_event_id").agg(F.count(F.lit(1)).alias("_copies"))
    return copies.where(F.col("_copies") > 1).select("global_event_id")


def merge_event_updates(archive: DataFrame, parsed_lines: DataFrame, archive_is_compact: bool = False) -> DataFrame:
    """Upsert parsed export lines into the archive; one current row per id.

    ``parsed_lines`` carries ``arrived_at, file_name, line_no`` and the 58 event
    columns. The latest ``date_added`` wins; on a tie a line beats an archive
    row, the latest line (arrived_at, file_name, line_no) beats other lines and
    the archive row with most mentions, then articles, beats other archive rows.
    Merging the output again with the same lines changes nothing.

    With ``archive_is_compact`` (already one row per id, as every committed
    compaction is), archive rows whose id no line carries pass through an
    anti-join untouched, and only the ids the lines touch are re-decided, so
    an incremental merge shuffles the new lines' ids rather than re-ranking
    the whole archive.
    """
    if archive_is_compact:
        touched = parsed_lines.where(F.col("global_event_id").isNotNull()).select("global_event_id").distinct()
        untouched = archive.join(touched, "global_event_id", "left_anti").select(*EVENT_COLUMNS)
        affected = archive.join(touched, "global_event_id", "left_semi")
        return untouched.unionByName(merge_event_updates(affected, parsed_lines))
    return _pick_latest(*_candidates(archive, parsed_lines))


def event_version_history(archive: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Every version of each event, numbered, with the date on which the next one replaced it.

    An event has one version per ``date_added``; a missing date comes first. Rows
    that share id and date are resolved as in :func:`merge_event_updates`. A
    version holds from its ``date_added`` until the day before ``valid_to``,
    which is null for the current one.
    """
    versions = _pick_latest(*_candidates(archive, parsed_lines), per=("global_event_id", "date_added"))
    order = Window.partitionBy("global_event_id").orderBy(F.col("date_added").asc_nulls_first())
    return versions.select(
        *EVENT_COLUMNS,
        F.row_number().over(order).alias("version"),
        F.lead("date_added").over(order).alias("valid_to"),
    )


def _candidates(archive: DataFrame, parsed_lines: DataFrame) -> tuple[DataFrame, list]:
    """Archive rows and lines with an id in one table, and the fields that say which is preferred."""
    null_ts = F.lit(None).cast("timestamp")
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")
    null_int = F.lit(None).cast("int")
    from_archive = archive.select(
        *EVENT_COLUMNS,
        F.lit(0).alias("_is_line"),
        null_ts.alias("_arrived"),
        null_str.alias("_file"),
        null_long.alias("_line"),
        F.col("num_mentions").alias("_mentions"),
        F.col("num_articles").alias("_articles"),
    )
    from_lines = parsed_lines.where(F.col("global_event_id").isNotNull()).select(
        *EVENT_COLUMNS,
        F.lit(1).alias("_is_line"),
        F.col("arrived_at").alias("_arrived"),
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
        null_int.alias("_mentions"),
        null_int.alias("_articles"),
    )
    keys = [
        F.col("date_added").alias("k1"),
        F.col("_is_line").alias("k2"),
        F.col("_arrived").alias("k3"),
        F.col("_file").alias("k4"),
        F.col("_line").alias("k5"),
        F.col("_mentions").alias("k6"),
        F.col("_articles").alias("k7"),
    ]
    return from_archive.unionByName(from_lines), keys


def duplicate_event_report(archive: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct versions and first/last ``date_added``.

    Versions compare all 58 columns, nulls equal to nulls. Ids stored once are
    found from the id column alone and excluded with a semi-join first, so only
    the repeated ids' full rows are shuffled for the version count.
    """
    dups = archive.join(_repeated_ids(archive), "global_event_id", "left_semi")
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    per_version = dups.groupBy("global_event_id", row.alias("_row")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("date_added").alias("_first"),
        F.max("date_added").alias("_last"),
    )
    return per_version.groupBy("global_event_id").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_added"),
        F.max("_last").alias("last_added"),
    )
