"""Event time, watermarks and daily tumbling windows on streamed events.

Event time is the record's date at 00:00 UTC. The watermark trails the
latest event date by ``delay_days``. Daily windows are emitted once, in
append mode, when the watermark passes the end of the day; rows of a day the
watermark has already closed are dropped as late. With one export file per
micro-batch the watermark used for a file is the latest date seen up to two
files earlier, because Spark computes it at the end of each batch and
applies it from the batch after the next one is planned.

Two windowed stages can be chained: the closed daily counts feed a second
daily window that ranks or nests them, and that stage closes on the same
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.operators import enrich
from presswire.sources import export_files

DAY = "1 day"


TRENDING_FIELDS = ("global_event_id", "event_code", "date_added")
TONE_FIELDS = ("global_event_id", "day", "event_code", "avg_tone", "source_url")


def parse_stream(lines: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted typed rows of streamed lines, with ``file_name, arrived_at, line_no``.

    ``columns`` limits the event fields converted (all 58 by default).
    """
    return export_files.parse_events(lines, keep=("file_name", "arrived_at", "line_no"), columns=columns)


def with_event_time(
    events: DataFrame,
    time_column: str = "date_added",
    delay_days: int = 0,
    required: tuple[str, ...] = ("event_code",),
) -> DataFrame:
    """Counted rows with ``event_time`` (the date at 00:00 UTC) and a watermark.

    Rows missing the time column or any ``required`` column are not counted.
    The watermark trails the latest event time by ``delay_days``. A daily window ends a
    day after its date, so one behind this watermark drops exactly the rows dated before
    the watermark's day.
    """
    keep = F.col(time_column).isNotNull()
    for name in required:
        keep = keep & F.col(name).isNotNull()
    stamped = events.where(keep).withColumn("event_time", F.col(time_column).cast("timestamp"))
    return stamped.withWatermark("event_time", f"{delay_days} days")


def file_watermarks(lines: DataFrame, counted: DataFrame, previous=None, latest=None) -> DataFrame:
    """Each file's watermark as if files were read one by one: the latest event time two or more files earlier.

    Returns ``arrived_at, file_name, watermark, previous, latest``, the last two being the latest event times
    up to the file before and up to this one. The arguments ``previous`` and ``latest`` are those of the last file
    read before ``lines``. The order is a window over one row per file.
    """
    key = ["arrived_at", "file_name"]
    times = counted.select(*key, "event_time").unionByName(lines.select(*key), allowMissingColumns=True)
    files = times.groupBy(*key).agg(F.max("event_time").alias("_latest"))
    order = Window.orderBy(*key)
    previous, latest = F.lit(previous).cast("timestamp"), F.lit(latest).cast("timestamp")

    def until(back: int):
        return F.max("_latest").over(order.rowsBetween(Window.unboundedPreceding, -back))

    is_first = F.row_number().over(order) == 1
    return files.select(
        *key,
        F.greatest(until(2), F.when(is_first, previous).otherwise(latest)).alias("watermark"),
        F.greatest(until(1), latest).alias("previous"),
        F.greatest(until(0), latest).alias("latest"),
    )


def first_sightings(rows: DataFrame, earlier: DataFrame | None, key: str, delay_days: int = 0) -> DataFrame:
    """``rows`` without repeats of a ``key`` that come before the watermark passes its last counted row.

    ``rows`` carry their file's ``watermark``; ``earlier`` are the rows counted before them. Of the rows with
    the same key and watermark only the first in file order can count, so a key has at most one
    candidate for each day, however often it is repeated.
    """
    place = ["arrived_at", "file_name", "line_no"]
    others = [c for c in rows.columns if c not in (key, *place)]
    row = F.struct(*place, *others)
    candidates = rows.where(F.col(key).isNotNull()).groupBy(key, "watermark").agg(F.min(row).alias("_row"))
    candidates = candidates.select(key, "_row", F.lit(None).cast("timestamp").alias("_counted"))
    if earlier is not None:
        counted = earlier.groupBy(key).agg(F.max("event_time").alias("_counted"))
        candidates = candidates.drop("_counted").join(counted, key, "left")
    found = candidates.groupBy(key).agg(F.sort_array(F.collect_list("_row")).alias("_rows"), F.max("_counted").alias("_counted"))
    delay = F.expr(f"interval {delay_days} days")

    def count(state, row):
        is_open = F.coalesce(row["watermark"] - delay <= state["last"] + delay, state["last"].isNotNull())
        counted = F.struct(row["event_time"].alias("last"), F.concat(state["kept"], F.array(row)).alias("kept"))
        return F.when(is_open, state).otherwise(counted)

    start = F.struct(F.col("_counted").alias("last"), F.slice("_rows", 1, 0).alias("kept"))
    kept = found.select(key, F.explode(F.aggregate("_rows", start, count)["kept"]).alias("_row"))
    return kept.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


def with_noon_event_time(events: DataFrame, time_column: str, delay_days: int = 0) -> DataFrame:
    """As ``with_event_time``, with noon as the event time and an hour more delay.

    For a per-row operator in front of a daily window: the watermark then stands
    at 11:00 of the latest day, which leaves that day's rows in time and
    yet closes the day before.
    """
    keep = F.col(time_column).isNotNull() & F.col("event_code").isNotNull()
    noon = F.col(time_column).cast("timestamp") + F.expr("interval 12 hours")
    return events.where(keep).withColumn("event_time", noon).withWatermark("event_time", f"{delay_days} days 1 hour")


def daily_counts(stamped: DataFrame) -> DataFrame:
    """Closed daily counts per event code: ``window, event_code, event_count``."""
    return stamped.groupBy(F.window("event_time", DAY).alias("window"), "event_code").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def daily_top_codes(counts: DataFrame, k: int = 5, with_label: bool = False) -> DataFrame:
    """Second stage: each closed day's ``k`` top codes as a ranked list.

    Ranking functions are unavailable on streams, so the day's (count, code)
    pairs are collected - one per distinct code, bounded by the codebook -
    and sorted with the largest count first, then the smallest code.
    """
    fields = [(-F.col("event_count")).alias("neg"), F.col("event_code"), F.col("event_count")]
    if with_label:
        fields.append(F.col("label"))
    entry = F.struct(*fields)
    second = counts.groupBy(F.window(F.window_time("window"), DAY).alias("day_window")).agg(
        F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("top")
    )
    return second.select(F.col("day_window.start").cast("date").alias("date"), "top")


def ranked_rows(top: DataFrame) -> DataFrame:
    """``date, rank, event_code, event_count`` from ranked lists."""
    return top.select("date", F.posexplode("top").alias("pos", "t")).select(
        "date",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.event_code").alias("event_code"),
        F.col("t.event_count").alias("event_count"),
    )


def topic_lists(top: DataFrame) -> DataFrame:
    """``date, topics`` (value ``code - label``, score) from labelled ranked lists."""
    topics = F.transform(
        "top",
        lambda t: F.struct(
            F.concat(t["event_code"], F.lit(" - "), F.coalesce(t["label"], F.lit("null"))).alias("value"),
            t["event_count"].cast("bigint").alias("score"),
        ),
    )
    return top.select("date", topics.alias("topics"))


def label_counts(counts: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Closed daily counts with the code's label (a stream-static broadcast join)."""
    return enrich.label_event_codes(counts, event_codes)


def daily_country_tone(stamped: DataFrame) -> DataFrame:
    """Closed daily mean tone and count per code and outlet country."""
    return stamped.groupBy(F.window("event_time", DAY).alias("window"), "event_code", "media_country").agg(
        F.avg("avg_tone").alias("avg_tone"), F.count(F.lit(1)).alias("event_count")
    )


def nested_country_tones(tone: DataFrame) -> DataFrame:
    """Second stage: per closed day and code, the countries' means sorted by country."""
    entry = F.struct(F.col("media_country").alias("countryCode"), F.col("avg_tone").alias("value"))
    second = tone.groupBy(F.window(F.window_time("window"), DAY).alias("day_window"), "event_code").agg(
        F.sort_array(F.collect_list(entry)).alias("countries")
    )
    return second.select(F.col("day_window.start").cast("date").alias("date"), "event_code", "countries")
