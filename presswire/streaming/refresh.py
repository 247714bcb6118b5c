"""Published documents kept right while export files keep landing, late ones included.

The daily windows of :mod:`presswire.streaming.jobs` emit a day once and drop what
comes later. Here every new file instead names the documents that it touches, and
those are computed again over all events, old and new, and published over their
earlier versions. Each step writes its own folder of accepted rows, rejected lines and
documents, which a repeated step replaces, so stops, the order of files and how many are read at
once don't change the final documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presswire.operators import documents, enrich
from presswire.operators import tone as TN
from presswire.plans import jobs as batch_jobs
from presswire.schema import EVENT_COLUMNS
from presswire.sinks import docstore
from presswire.sources import export_files

_USED = ("day", "date_added", "event_code", "avg_tone", "source_url")


def counted_days(events: DataFrame) -> DataFrame:
    """``date_added``: the days whose trending document counts one of the ``events``."""
    return events.where(F.col("event_code").isNotNull() & F.col("date_added").isNotNull()).select("date_added").distinct()


def counted_topic_days(events: DataFrame, countries: DataFrame) -> DataFrame:
    """``day, event_code`` of the tone documents in which one of the ``events`` counts.

    ``countries`` is the result of ``outlet_countries``.
    """
    touched = TN.country_tone_of_outlets(TN.outlet_tone_sums(events), countries)
    return touched.select(F.col("date").alias("day"), "event_code").distinct()


def due_documents(
    new: DataFrame, events: DataFrame, event_codes: DataFrame, outlets: DataFrame, country_codes: DataFrame, k: int = 5
) -> DataFrame:
    """``collection, doc_id, document`` of every document in which a ``new`` event counts, over all ``events``.

    ``outlets`` is the domain file's table ``domain, alpha2``. Only the days, or
    days and codes, of the new events are read from ``events``.
    """
    topics = batch_jobs.topic_lists_of_events(events.join(counted_days(new), "date_added", "left_semi"), event_codes, k)
    touched = counted_topic_days(new, enrich.outlet_countries(outlets, country_codes))
    tones = batch_jobs.tone_lists_of_events(events.join(touched, ["day", "event_code"], "left_semi"), outlets, country_codes)
    return documents.trending_store_documents(topics).unionByName(documents.tone_store_documents(tones))


def refresh_documents(
    lines: DataFrame,
    archive: DataFrame,
    event_codes: DataFrame,
    outlets: DataFrame,
    country_codes: DataFrame,
    folder: str,
    checkpoint: str,
    endpoint: str | None = None,
    transport_factory: Callable[[], object] | None = None,
    available_now: bool = True,
    k: int = 5,
) -> StreamingQuery:
    """Load streamed ``lines`` and publish every trending and tone document that they touch.

    Documents cover ``archive`` (typed events from before the stream) and all lines
    loaded so far; repeated lines and ids count each time. Accepted rows, rejected
    lines and documents go to ``accepted``, ``rejected`` and ``documents`` under
    ``folder``, which belongs to this ``checkpoint``. With an ``endpoint`` the
    documents are upserted by date, and a store error fails the step, which
    is then repeated. Each step reads the used columns of all events, so ``lines`` should
    take all landed files at once (``files_per_trigger=None``).
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted, rejected, published = (f"{folder}/{kind}/batch_id={batch_id}" for kind in ("accepted", "rejected", "documents"))
        export_files.parse_events(batch, keep=("file_name", "line_no")).write.mode("overwrite").parquet(accepted)
        export_files.validate_records(batch).write.mode("overwrite").parquet(rejected)
        loaded = spark.read.parquet(f"{folder}/accepted").where(F.col("batch_id") <= batch_id)
        events = archive.select(*_USED).unionByName(loaded.select(*_USED))
        due = due_documents(spark.read.parquet(accepted), events, event_codes, outlets, country_codes, k)
        due.write.mode("overwrite").parquet(published)
        if endpoint:
            docstore.publish_documents(spark.read.parquet(published), endpoint, transport_factory or docstore.HttpTransport)

    writer = lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``collection, doc_id, document``: the last version of each document published from ``folder``."""
    versions = spark.read.parquet(f"{folder}/documents")
    return versions.groupBy("collection", "doc_id").agg(F.max_by("document", "batch_id").alias("document"))


def loaded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed events loaded so far, with their file and line."""
    return spark.read.parquet(f"{folder}/accepted").select("file_name", "line_no", *EVENT_COLUMNS)
