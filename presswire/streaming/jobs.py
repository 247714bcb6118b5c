"""Streaming jobs over export files as they land.

Every job takes a streaming DataFrame of line records (see
:mod:`presswire.streaming.sources`), an output folder and a checkpoint
folder. Results go to Spark's file sink in append mode, which commits each
micro-batch exactly once through its metadata log, so a stopped job restarted
on the same checkpoint neither repeats nor skips a file and its output equals
an uninterrupted run. ``run_until_caught_up`` processes everything available
and returns, which suits scheduled runs; ``start`` keeps a job running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from presswire.operators import documents, enrich
from presswire.schema import EVENT_COLUMNS
from presswire.sources import export_files
from presswire.streaming import windows as W


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _started(
    writer: DataStreamWriter,
    spark: SparkSession,
    available_now: bool,
    state_partitions: int | None = None,
    rocksdb_state: bool = True,
    ends_feed: bool = False,
) -> StreamingQuery:
    """Start ``writer`` with the settings that every stream here needs; see :func:`start`."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": str(ends_feed).lower()}
    if state_partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb_state:
        overrides["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait until ``query`` ends, and fail if it did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start(
    df: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    available_now: bool = True,
    name: str | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = True,
    ends_feed: bool = False,
) -> StreamingQuery:
    """Append ``df`` to Parquet files under ``output`` with exactly-once commits.

    ``state_partitions`` sizes the shuffle (and so the state store) of a new
    query; it is fixed in the checkpoint on the first run, so size it to the
    state a day's windows hold rather than to the input. ``rocksdb_state``
    keeps window state in RocksDB (off the JVM heap, incremental commits)
    instead of the default in-memory map; it too is fixed by the first run.

    ``ends_feed`` says that no file will follow this run, which then also emits
    the days that its last file closes. Otherwise they wait for the next file:
    a batch without data would move the watermark ahead of where an uninterrupted
    run has it, and rows of the next file could be dropped that were in time.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _started(writer, df.sparkSession, available_now, state_partitions, rocksdb_state, ends_feed)


def run_until_caught_up(
    df: DataFrame,
    output: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    state_partitions: int | None = None,
    ends_feed: bool = False,
) -> StreamingQuery:
    """Process every file available now, one per micro-batch, then stop (see ``start`` for ``ends_feed``)."""
    return finish(start(df, output, checkpoint, partition_by, state_partitions=state_partitions, ends_feed=ends_feed))


class LateRowCounter(StreamingQueryListener):
    """Counts rows each query's stateful operators dropped as late, over all its micro-batches.

    Register it with ``spark.streams.addListener`` before starting the query;
    ``dropped(query_id)`` is the running total from the progress reports.
    """

    def __init__(self):
        self._dropped: dict[str, int] = {}
        self._batches: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self._dropped.setdefault(str(event.id), 0)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        key = str(progress.id)
        late = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        self._dropped[key] = self._dropped.get(key, 0) + late
        self._batches[key] = self._batches.get(key, 0) + 1

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def dropped(self, query_id) -> int:
        return self._dropped.get(str(query_id), 0)

    def batches(self, query_id) -> int:
        return self._batches.get(str(query_id), 0)


def publish_closed_documents(
    documents_stream: DataFrame,
    output: str,
    checkpoint: str,
    endpoint: str,
    transport_factory=None,
    available_now: bool = True,
    state_partitions: int | None = None,
    ends_feed: bool = False,
) -> StreamingQuery:
    """Upsert each closed day's documents into the store as its micro-batch commits.

    ``documents_stream`` has ``collection, doc_id, document``. Each batch is
    also written to ``output/batch_id=<n>`` (overwritten on a replay), then
    upserted; upserts by date-keyed id make a replayed batch harmless, so the
    store ends with one document per collection and date. The other arguments
    are those of :func:`start`; wherever the stream stops, the documents are the same.
    """
    from presswire.sinks import docstore

    factory = transport_factory or docstore.HttpTransport

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        docstore.publish_documents(batch, endpoint, factory)

    writer = documents_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _started(writer, documents_stream.sparkSession, available_now, state_partitions, ends_feed=ends_feed)


def event_file_lines(lines: DataFrame) -> DataFrame:
    """Streamed lines with one trailing CR removed (``file_name, line_no, line``)."""
    return export_files.scan_event_files(lines)


def accepted_events(lines: DataFrame) -> DataFrame:
    """Streamed accepted rows: ``file_name, line_no`` and the 58 typed columns."""
    return export_files.parse_events(lines)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Streamed rejected lines with their width."""
    return export_files.validate_records(lines)


def keep_on_time(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    counted: Callable[[DataFrame], DataFrame],
    delay_days: int = 0,
    available_now: bool = True,
    once_per: str | None = None,
) -> StreamingQuery:
    """Write the counted rows of ``lines`` that aren't late, whatever the number of files a step reads.

    ``counted`` turns lines into counted rows with their ``file_name``, ``arrived_at`` and
    ``event_time`` (see :func:`counted_topics`). Each row is compared with its own file's watermark (see
    :func:`presswire.streaming.windows.file_watermarks`), so a backlog of many small files
    takes a few steps and keeps the rows that one file per step would keep. ``once_per`` names an id whose
    repeats are dropped too (see :func:`presswire.streaming.windows.first_sightings`).

    Each step stores the latest times for the next one, and its number of late rows. Steps replace their own folders
    when repeated; read the rows with :func:`read_on_time`, the late rows' number with :func:`late_rows`.
    """

    def write_step(batch: DataFrame, step: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(_STEP_SCHEMA).json(f"{output}/latest/{step - 1}").first() if step else None
        rows = counted(batch).persist()
        try:
            files = W.file_watermarks(batch, rows, *((before.previous, before.latest) if before else (None, None))).persist()
            late = F.col("event_time") < F.col("watermark") - F.expr(f"interval {delay_days} days")
            seen = Observation()
            marked = rows.join(F.broadcast(files.select("arrived_at", "file_name", "watermark")), ["arrived_at", "file_name"])
            on_time = marked.observe(seen, F.count_if(late).alias("late")).where(~F.coalesce(late, F.lit(False)))
            if once_per:
                earlier = read_on_time(spark, output).where((F.col("step") < step) & F.col("file_name").isNotNull()) if step else None
                on_time = W.first_sightings(on_time, earlier, once_per, delay_days)
                # Dropped repeats close days too: one row without a file carries the latest time.
                on_time = on_time.unionByName(files.agg(F.max("latest").alias("event_time")), allowMissingColumns=True)
            on_time.write.mode("overwrite").parquet(f"{output}/rows/step={step}")
            latest = files.agg(F.max("previous").alias("previous"), F.max("latest").alias("latest"))
            latest = latest.withColumn("late", F.lit(seen.get["late"]).cast("bigint"))
            latest.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{output}/latest/{step}")
            files.unpersist()
        finally:
            rows.unpersist()

    writer = lines.writeStream.foreachBatch(write_step).option("checkpointLocation", checkpoint)
    return _started(writer, lines.sparkSession, available_now, rocksdb_state=False)


_STEP_SCHEMA = "previous timestamp, latest timestamp, late bigint"


def read_on_time(spark: SparkSession, output: str) -> DataFrame:
    """The rows that :func:`keep_on_time` has written so far, with the ``step`` that wrote them."""
    return spark.read.parquet(f"{output}/rows")


def late_rows(spark: SparkSession, output: str) -> int:
    """How many counted rows :func:`keep_on_time` has dropped as late so far."""
    return spark.read.schema(_STEP_SCHEMA).json(f"{output}/latest/*").agg(F.sum("late")).first()[0] or 0


def keep_events_on_time(
    lines: DataFrame, output: str, checkpoint: str, delay_days: int = 0, available_now: bool = True
) -> StreamingQuery:
    """Write the counted trending rows that aren't late (see :func:`keep_on_time`)."""
    return keep_on_time(lines, output, checkpoint, counted_topics, delay_days, available_now)


def read_events_on_time(spark: SparkSession, output: str) -> DataFrame:
    """The rows of :func:`keep_events_on_time`: ``file_name, line_no, event_code, event_time``."""
    return read_on_time(spark, output).select("file_name", "line_no", "event_code", "event_time")


def close_days(
    lines: DataFrame,
    counted: Callable[[DataFrame], DataFrame],
    closed: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    delay_days: int = 0,
    state_partitions: int | None = None,
    ends_feed: bool = False,
    once_per: str | None = None,
) -> StreamingQuery:
    """Process every file available now, many per step, and append the days that they close to ``output/closed``.

    Late rows are dropped first, file by file (see :func:`keep_on_time`, which gets ``counted`` and
    ``once_per``); the daily windows of ``closed``, such as :func:`closed_event_counts`, then
    stream over the rows left, all new ones in one step. The result is that of one file per
    step. The other arguments are those of :func:`start`.
    """
    spark = lines.sparkSession
    on_time = f"{output}/on_time"
    finish(keep_on_time(lines, on_time, f"{checkpoint}/on_time", counted, delay_days, once_per=once_per))
    # Only this run's finished steps are read: a stopped one has been repeated by now.
    rows = spark.readStream.schema(read_on_time(spark, on_time).schema).parquet(f"{on_time}/rows")
    stamped = rows.withWatermark("event_time", f"{delay_days} days")
    # A filter that doesn't name the event time would be applied before the watermark is taken.
    stamped = stamped.where(F.when(F.col("event_time").isNotNull(), F.col("file_name").isNotNull()))
    days = closed(stamped)
    return run_until_caught_up(
        days, f"{output}/closed", f"{checkpoint}/closed", state_partitions=state_partitions, ends_feed=ends_feed
    )


def counted_topics(lines: DataFrame, delay_days: int = 0) -> DataFrame:
    """The rows that trending counts, by the day added."""
    return W.with_event_time(W.parse_stream(lines, W.TRENDING_FIELDS), "date_added", delay_days)


def closed_event_counts(counted: DataFrame) -> DataFrame:
    """Closed daily counts per code (``date, event_code, event_count``) of counted rows."""
    return W.daily_counts(counted).select(F.col("window.start").cast("date").alias("date"), "event_code", "event_count")


def closed_top_topics(counted: DataFrame, k: int = 5) -> DataFrame:
    """Closed days' top ``k`` codes (``date, rank, event_code, event_count``) of counted rows."""
    return W.ranked_rows(W.daily_top_codes(W.daily_counts(counted), k))


def closed_topic_lists(counted: DataFrame, event_codes: DataFrame, k: int = 5) -> DataFrame:
    """Closed days' trending lists (``date, topics``) with labels, of counted rows."""
    labelled = W.label_counts(W.daily_counts(counted), static_dimension(event_codes.select("event_code", "label")))
    return W.topic_lists(W.daily_top_codes(labelled, k, with_label=True))


def closed_country_tone(counted: DataFrame) -> DataFrame:
    """Closed days' mean tone per code and outlet country, of counted rows."""
    return W.daily_country_tone(counted).select(
        F.col("window.start").cast("date").alias("date"), "event_code", "media_country", "avg_tone", "event_count"
    )


def closed_tone_lists(counted: DataFrame) -> DataFrame:
    """Closed days' tone lists per code (``date, event_code, countries``, values as text) of counted rows."""
    return documents.tone_lists(W.nested_country_tones(W.daily_country_tone(counted)))


def daily_event_counts(lines: DataFrame, delay_days: int = 0) -> DataFrame:
    """Closed daily counts per code (``date, event_code, event_count``)."""
    return closed_event_counts(counted_topics(lines, delay_days))


def daily_top_topics(lines: DataFrame, k: int = 5, delay_days: int = 0) -> DataFrame:
    """Closed days' top ``k`` codes (``date, rank, event_code, event_count``)."""
    return closed_top_topics(counted_topics(lines, delay_days), k)


def static_dimension(df: DataFrame) -> DataFrame:
    """Keep a bounded lookup table in memory for a long-running stream.

    A stream-static join re-runs the static side's plan in every micro-batch;
    caching reads the table (and derives it, for the outlet lookup) once. The
    cached copy is what the stream uses until it is restarted.
    """
    return df.cache()


def trending_topics(lines: DataFrame, event_codes: DataFrame, k: int = 5, delay_days: int = 0) -> DataFrame:
    """Closed days' trending lists (``date, topics``) with labels."""
    return closed_topic_lists(counted_topics(lines, delay_days), event_codes, k)


def counted_tones(lines: DataFrame, outlets: DataFrame, country_codes: DataFrame, delay_days: int = 0) -> DataFrame:
    """The rows that country tone counts, by the day of the event."""
    parsed = W.parse_stream(lines, W.TONE_FIELDS)
    known = static_dimension(enrich.outlet_countries(outlets, country_codes))
    enriched = enrich.attach_media_country(parsed, known).drop("source_url")
    return W.with_event_time(enriched, "day", delay_days, required=("event_code", "avg_tone", "media_country"))


def daily_country_tone(
    lines: DataFrame, outlets: DataFrame, country_codes: DataFrame, delay_days: int = 0
) -> DataFrame:
    """Closed days' mean tone per code and outlet country."""
    return closed_country_tone(counted_tones(lines, outlets, country_codes, delay_days))


def country_tone(lines: DataFrame, outlets: DataFrame, country_codes: DataFrame, delay_days: int = 0) -> DataFrame:
    """Closed days' tone lists per code (``date, event_code, countries``, values as text)."""
    return closed_tone_lists(counted_tones(lines, outlets, country_codes, delay_days))


def deduplicated_daily_counts(lines: DataFrame, delay_days: int = 0) -> DataFrame:
    """Closed daily counts per code after dropping repeated event ids.

    An id seen again before the watermark passes its first sighting (a
    re-export or a copied line) is not counted again. The dedup state is
    bounded by the watermark, so it does not grow with the feed.
    """
    stamped = W.with_noon_event_time(W.parse_stream(lines, W.TRENDING_FIELDS), "date_added", delay_days)
    first_seen = stamped.where(F.col("global_event_id").isNotNull()).dropDuplicatesWithinWatermark(
        ["global_event_id"]
    )
    counts = W.daily_counts(first_seen)
    return counts.select(F.col("window.start").cast("date").alias("date"), "event_code", "event_count")


def ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
) -> None:
    """Land accepted rows in ``table`` (partitioned by date added) and rejects in ``quarantine``.

    Two queries read the same landing folder, each with its own checkpoint,
    so each output commits every file exactly once whatever stops occur.
    """
    run_until_caught_up(accepted_events(lines), table, f"{checkpoint}/accepted", ("date_added",))
    run_until_caught_up(rejected_lines(lines), quarantine, f"{checkpoint}/rejected")


def read_output(spark: SparkSession, output: str, columns: list[str] | None = None) -> DataFrame:
    """Read a streaming job's committed output as a batch DataFrame."""
    df = spark.read.parquet(output)
    return df.select(*columns) if columns else df


ACCEPTED_COLUMNS = ["file_name", "line_no", *EVENT_COLUMNS]
