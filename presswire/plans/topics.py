"""Trending-topic reports over the event archive.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators import documents, drivers, enrich
from presswire.operators import topics as T
from presswire.session import materialize, use_utc
from presswire.sources import tables

#: Example topic keyword for the keyword reports.
DEFAULT_KEYWORD = "truce"


def _occurrences(spark: SparkSession, folder: str, date_column: str = "date_added") -> DataFrame:
    use_utc(spark)
    return T.topic_occurrences(tables.event_records(spark, folder), date_column)


def topic_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One (event_code, date added) per event with both present."""
    return _occurrences(spark, folder)


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day added and event code."""
    return T.daily_event_counts(_occurrences(spark, folder))


def daily_top_topics(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` most recorded event codes, ranked and labelled."""
    counts = T.daily_event_counts(_occurrences(spark, folder))
    return T.daily_top_topics(counts, tables.event_codes(spark, folder), k)


def trending_documents(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The trending JSON document of each day."""
    ranked = daily_top_topics(spark, folder, k)
    return documents.trending_documents(documents.trending_topics_lists(ranked))


def daily_root_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per two-digit root code with root labels and day shares."""
    return T.daily_root_counts(_occurrences(spark, folder), tables.event_codes(spark, folder))


def daily_mention_weighted_topics(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` codes with the most press mentions."""
    use_utc(spark)
    return T.daily_mention_weighted_topics(tables.event_records(spark, folder), k)


def weekly_trending_topics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most recorded codes per Monday-started week of the day added."""
    return T.weekly_trending_topics(_occurrences(spark, folder), k)


def trending_topics_by_event_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` codes per day the events happened."""
    return T.ranked_daily_codes(_occurrences(spark, folder, "day"), k)


def new_topics_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """First day each code appeared and its count that day."""
    return T.new_topics_per_day(_occurrences(spark, folder))


def topic_burst_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Daily code counts far above the code's 28-day baseline."""
    return T.topic_burst_detection(T.daily_event_counts(_occurrences(spark, folder)))


def topic_burst_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which actor countries, places and outlets account for each topic burst."""
    bursts = materialize(topic_burst_detection(spark, folder).select("date", "event_code"))
    return drivers.topic_burst_drivers(tables.event_records(spark, folder), bursts)


def filter_by_topic_keyword(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Events whose code's label contains ``keyword``, ignoring case."""
    use_utc(spark)
    events = tables.event_records(spark, folder)
    return enrich.filter_by_topic_keyword(events, tables.event_codes(spark, folder), keyword)


def keyword_topic_daily_counts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Daily events on the keyword's topic and how many of its codes were seen."""
    matched = filter_by_topic_keyword(spark, folder, keyword).where(F.col("date_added").isNotNull())
    return matched.groupBy(F.col("date_added").alias("date")).agg(
        F.lit(keyword).alias("keyword"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("event_code").alias("codes"),
    )


def label_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's id and code with the code's label."""
    use_utc(spark)
    events = tables.event_records(spark, folder).select("global_event_id", "event_code")
    return enrich.label_event_codes(events, tables.event_codes(spark, folder)).select(
        "global_event_id", "event_code", "label"
    )
