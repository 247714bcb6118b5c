"""Approximate reports within their bounds, and the physical plans the reports get."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswire.functions.urls import outlet_domain, source_host
from presswire.plans import profiles, tone, topics
from presswire.sources import tables


def test_distinct_estimates_within_five_percent(spark, odd_folder):
    events = tables.event_records(spark, odd_folder).where("date_added is not null")
    exact = events.groupBy(F.col("date_added").alias("date")).agg(
        F.count_distinct(outlet_domain(source_host(F.col("source_url")))).alias("exact")
    )
    est = tone.approx_distinct_outlets_daily(spark, odd_folder)
    joined = exact.join(est, "date").collect()
    assert len(joined) == exact.count()
    assert all(abs(r["outlets_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_heavy_topics_bounds(spark, odd_folder):
    occ = topics.topic_occurrences(spark, odd_folder)
    counts = occ.groupBy("date", "event_code").agg(F.count(F.lit(1)).alias("c"))
    totals = occ.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    exact = counts.join(totals, "date")
    got = profiles.approx_daily_heavy_topics(spark, odd_folder)
    merged = exact.join(got, ["date", "event_code"], "left").collect()
    for r in merged:
        if r["c"] >= 0.05 * r["n"]:
            assert r["est_count"] is not None and abs(r["est_count"] - r["c"]) <= 0.01 * r["n"]
        if r["c"] < 0.04 * r["n"]:
            assert r["est_count"] is None


def test_quantiles_are_ordered_group_values(spark, odd_folder):
    rows = profiles.approx_tone_quantiles(spark, odd_folder).collect()
    assert rows and all(r["p10"] <= r["p50"] <= r["p90"] for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_lookups_are_broadcast_and_scans_pruned(spark, small_folder):
    plan = _plan(topics.daily_top_topics(spark, small_folder))
    assert "BroadcastHashJoin" in plan
    formatted = tone.daily_country_tone(spark, small_folder)
    text = formatted._jdf.queryExecution().simpleString()
    assert "ReadSchema: struct<day:date,event_code:string,avg_tone:double,source_url:string>" in text.replace(" ", " ")


def test_counts_are_partially_aggregated(spark, small_folder):
    plan = _plan(topics.daily_event_counts(spark, small_folder))
    assert "partial_count" in plan


def test_url_estimates_within_five_percent(spark, odd_folder):
    events = tables.event_records(spark, odd_folder).where("date_added is not null and event_code is not null")
    exact = events.groupBy(F.col("date_added").alias("date"), "event_code").agg(F.count_distinct("source_url").alias("exact"))
    joined = exact.join(tone.approx_distinct_urls_daily(spark, odd_folder), ["date", "event_code"]).collect()
    assert len(joined) == exact.count()
    assert all(abs(r["urls_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
