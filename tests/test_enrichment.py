"""Outlet host, domain, country lookups and code labels on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presswire.operators import enrich
from presswire.sources.domains import load_domain_countries

URLS = [
    ("https://www.a.example/x", "www.a.example", "a.example"),
    ("http://a.example:8080/x?y=1", "a.example", "a.example"),
    ("http://user@a.example/", "a.example", "a.example"),
    ("http://a.example/a b", "a.example", "a.example"),
    ("http://my_site.example/", "my_site.example", "my_site.example"),
    ("HTTP://WWW.A.example/", "WWW.A.example", "WWW.A.example"),
    ("http://awww.b.example/", "awww.b.example", "ab.example"),
    ("http://m.a.example/", "m.a.example", "m.a.example"),
    ("ftp://files.example", "files.example", "files.example"),
    ("  https://a.example  ", "a.example", "a.example"),
    ("foo://a.example/", None, None),
    ("http://a.example:port/", None, None),
    ("a.example/x", None, None),
    ("wire report", None, None),
    ("http:///x", None, None),
    (None, None, None),
]


def test_hosts_and_domains(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URLS], "source_url string")
    got = [(r["source_url"], r["host"], r["domain"]) for r in enrich.normalize_domains(df).collect()]
    assert got == URLS


DOMAIN_LINES = [
    "a.example,CA",
    "b.example,CN",
    "c.example,BR",
    "dup.example,DE",
    "dup.example,FR",
    "gone.example,US",
    "gone.example,None",
    "",
    "short.example",
    "empty.example,",
    "extra.example,GB,regional\r",
    "Upper.example, de",
]


@pytest.fixture
def domain_lines(spark):
    return spark.createDataFrame(list(enumerate(DOMAIN_LINES, start=1)), "line_no bigint, line string")


def test_last_line_wins_and_values_are_verbatim(spark, domain_lines):
    got = {r["domain"]: r["alpha2"] for r in load_domain_countries(domain_lines).collect()}
    assert got == {
        "a.example": "CA",
        "b.example": "CN",
        "c.example": "BR",
        "dup.example": "FR",
        "gone.example": "None",
        "extra.example": "GB",
        "Upper.example": " de",
    }


def test_tone_observation_countries(spark, domain_lines):
    countries = spark.createDataFrame(
        [("CA", "CAN"), ("CN", "CHN"), ("FR", "FRA"), ("US", "USA"), ("DE", "DEU")], "alpha2 string, alpha3 string"
    )
    events = spark.createDataFrame(
        [
            (1, "https://www.a.example/1"),
            (2, "https://b.example/4"),
            (3, "https://dup.example/5"),
            (4, "https://gone.example/6"),
            (5, "https://c.example/7"),
            (6, "https://m.a.example/8"),
            (7, "wire report"),
            (8, "https://Upper.example/9"),
        ],
        "global_event_id long, source_url string",
    )
    got = {
        r["global_event_id"]: r["media_country"]
        for r in enrich.with_media_country(events, load_domain_countries(domain_lines), countries).collect()
    }
    assert got == {1: "CAN", 2: "CHN", 3: "FRA", 4: None, 5: None, 6: None, 7: None, 8: None}


@pytest.fixture
def codes(spark):
    # Made-up codebook rows for the test.
    return spark.createDataFrame(
        [
            ("20", "USE UNCONVENTIONAL MASS VIOLENCE"),
            ("200", "Use unconventional mass violence"),
            ("202", "Engage in mass killings"),
            ("204", "Use weapons of mass destruction"),
            ("010", "Make statement"),
            ("10", "DEMAND"),
            ("051", None),
            ("100", "Demand 100% of it"),
        ],
        "event_code string, label string",
    )


@pytest.mark.parametrize("keyword", ["mass", "MASS", "Mass"])
def test_keyword_matches_roots_and_children(codes, keyword):
    got = sorted(r["event_code"] for r in enrich.codes_matching_keyword(codes, keyword).collect())
    assert got == ["20", "200", "202", "204"]


def test_keyword_percent_is_literal(codes):
    got = sorted(r["event_code"] for r in enrich.codes_matching_keyword(codes, "%").collect())
    assert got == ["100"]


def test_empty_keyword_selects_labelled_codes(codes):
    got = sorted(r["event_code"] for r in enrich.codes_matching_keyword(codes, "").collect())
    assert "051" not in got and len(got) == 7


def test_labels_are_exact_by_code(spark, codes):
    events = spark.createDataFrame([("010",), ("10",), ("051",), ("999",), (None,)], "event_code string")
    got = [(r["event_code"], r["label"]) for r in enrich.label_event_codes(events, codes).collect()]
    assert sorted(got, key=str) == sorted(
        [("010", "Make statement"), ("10", "DEMAND"), ("051", None), ("999", None), (None, None)], key=str
    )


def test_filter_keeps_columns_and_repeats(spark, codes):
    events = spark.createDataFrame([(1, "200"), (1, "200"), (2, "010"), (3, "20")], "global_event_id long, event_code string")
    got = enrich.filter_by_topic_keyword(events, codes, "mass")
    assert got.columns == ["global_event_id", "event_code"]
    assert sorted(r["global_event_id"] for r in got.collect()) == [1, 1, 3]
    assert got.where(F.col("event_code") == "010").count() == 0


def test_a_large_outlet_is_joined_by_several_tasks(spark):
    events = spark.range(400).selectExpr("id AS global_event_id", "if(id % 4 = 0, null, 'http://hot.example/a') AS source_url")
    outlets = spark.createDataFrame([("hot.example", "FRA"), ("other.example", None)], "domain string, media_country string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = enrich.attach_media_country(events, outlets)
        tasks = joined.groupBy("media_country", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for country, rows in (("FRA", 300), (None, 100)):
        counts = [r["count"] for r in tasks if r["media_country"] == country]
        assert sum(counts) == rows and max(counts) < 0.6 * rows
