"""Trending ranks and documents, and country tone, on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from presswire.operators import enrich
from presswire.operators import topics as T
from presswire.sources.domains import load_domain_countries

DAY1, DAY2 = dt.date(2017, 3, 1), dt.date(2017, 3, 2)


def events_from_counts(spark, spec):
    rows = []
    n = 0
    for added, counts in spec.items():
        for item in counts.split():
            code, times = item.split(":")
            for _ in range(int(times)):
                n += 1
                # every row happened on a different day than it was added, to catch the wrong date column
                rows.append((n, dt.date(2017, 2, 1), added, code))
    return spark.createDataFrame(rows, "global_event_id long, day date, date_added date, event_code string")


def codes(spark):
    # Made-up codebook rows for the test; 051 has no label.
    return spark.createDataFrame(
        [("010", "Make statement"), ("020", "Appeal"), ("042", "Make a visit"), ("043", "Host"), ("190", "Fight"), ("200", "Use mass violence"), ("051", None)],
        "event_code string, label string",
    )


def test_top_five_ranks_break_ties_by_code(spark):
    events = events_from_counts(
        spark, {DAY1: "190:2 010:5 043:2 020:4 042:3 051:3 200:1", DAY2: "010:1 051:2"}
    )
    counts = T.daily_event_counts(T.topic_occurrences(events))
    ranked = T.daily_top_topics(counts, codes(spark), 5).orderBy("date", "rank").collect()
    day1 = [r["event_code"] for r in ranked if r["date"] == DAY1]
    day2 = [r["event_code"] for r in ranked if r["date"] == DAY2]
    assert day1 == ["010", "020", "042", "051", "043"]
    assert day2 == ["051", "010"]


DOMAINS = ["a.example,CA", "b.example,CN", "c.example,BR", "dup.example,DE", "dup.example,FR", "gone.example,US", "gone.example,None"]
TONE_ROWS = [
    ("https://www.a.example/1", 1.0),
    ("https://a.example/2", 3.0),
    ("https://a.example/3", None),
    ("https://b.example/4", -7.0),
    ("https://dup.example/5", 0.5),
    ("https://gone.example/6", 9.0),
    ("https://c.example/7", 9.0),
    ("https://m.a.example/8", 9.0),
    ("wire report", 9.0),
]


def test_legacy_daily_tone_pools_into_legacy_codes(spark, small_folder):
    from presswire.plans import tone as tone_plans
    from presswire.sources import tables
    from presswire.sources.dimensions import LEGACY_COUNTRY_PAIRS

    pairs = dict(p.split(":") for p in LEGACY_COUNTRY_PAIRS.split())
    legacy = tone_plans.daily_country_tone_legacy(spark, small_folder)
    codes = {r["media_country"] for r in legacy.select("media_country").distinct().collect()}
    assert codes <= set(pairs.values())
    events = tables.event_records(spark, small_folder).where("day is not null and event_code is not null and avg_tone is not null")
    with_alpha2 = enrich.join_domain_country(events, tone_plans.load_domain_countries(spark, small_folder))
    expected = with_alpha2.where(F.col("alpha2").isin(list(pairs))).count()
    assert legacy.agg(F.sum("event_count")).first()[0] == expected
