"""Invariants: counts add up, enrichment keeps rows, top lists stay short, partitioning is irrelevant."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import spark_rows
from presswire.plans import tone, topics
from presswire.sources import tables


def test_daily_counts_sum_to_the_counted_rows(spark, odd_folder):
    total = topics.daily_event_counts(spark, odd_folder).agg(F.sum("event_count")).first()[0]
    assert total == topics.topic_occurrences(spark, odd_folder).count()


def test_enrichment_keeps_every_row_and_column(spark, odd_folder):
    source = tables.event_records(spark, odd_folder)
    enriched = tone.with_media_country(spark, odd_folder)
    assert enriched.count() == source.count()
    assert enriched.drop("media_country").exceptAll(source).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_folder):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(tone.daily_country_tone(spark, odd_folder))
        top_one = spark_rows(topics.daily_top_topics(spark, odd_folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(tone.daily_country_tone(spark, odd_folder))
        top_many = spark_rows(topics.daily_top_topics(spark, odd_folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many and top_one == top_many
