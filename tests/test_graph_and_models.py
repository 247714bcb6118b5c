"""Graph ranks and components against direct computations; models against baselines."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from presswire.operators import graph, learn
from presswire.operators.topics import topic_occurrences
from presswire.sources import tables


def direct_pagerank(pairs, damping=0.85):
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        spread = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 0.0)
        new = (1 - damping) / n + damping * (rank @ spread + dangling / n)
        if np.abs(new - rank).max() < 1e-15:
            break
        rank = new
    return dict(zip(nodes, new))


def test_pagerank_dangling_and_self_pairs(spark):
    df = spark.createDataFrame([("A", "B", 2.0), ("B", "C", 1.0), ("C", "C", 5.0), ("D", "A", 1.0)], "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df).collect()}
    want = direct_pagerank([("A", "B"), ("A", "B"), ("B", "C"), ("C", "C"), ("D", "A")])
    for node, value in want.items():
        assert abs(got[node] - value) <= 1e-6 * value


def direct_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_components_on_a_long_path(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")]
    df = spark.createDataFrame(chain, "actor1_code string, actor2_code string")
    got = {r["node"]: r["component"] for r in graph.connected_components(graph.actor_links(df)).collect()}
    assert got == direct_components(chain)


def test_outlet_classifier_beats_majority(spark, small_folder):
    from pyspark.sql import functions as F

    from presswire.operators import enrich
    from presswire.sources.domains import load_domain_countries

    folder = small_folder.replace("sf0.001", "sf0.01")
    known = load_domain_countries(tables.domain_lines(spark, folder))
    labelled = enrich.recode_countries(known, tables.country_codes(spark, folder)).where(F.col("alpha3").isNotNull())
    targets = spark.createDataFrame([("news.gb.example",), ("x",)], "domain string")
    result = learn.outlet_country_classifier(labelled, targets)
    assert result.holdout_accuracy > result.majority_baseline
    rows = result.predictions.collect()
    assert len(rows) == 2 and all(0 < r["probability"] <= 1 for r in rows)


def test_tone_regression_beats_mean(spark, small_folder):
    folder = small_folder.replace("sf0.001", "sf0.01")
    result = learn.tone_regression(tables.event_records(spark, folder))
    assert result.holdout_rmse < result.mean_baseline_rmse
    assert result.predictions.where("global_event_id % 5 != 0").count() == 0


def test_models_without_rows_to_learn_from(spark, small_folder):
    events = tables.event_records(spark, small_folder)
    none = events.limit(0)
    targets = spark.createDataFrame([("news.gb.example",)], "domain string")
    labelled = spark.createDataFrame([], "domain string, alpha3 string")
    guess = learn.outlet_country_classifier(labelled, targets)
    assert [tuple(r) for r in guess.predictions.collect()] == [("news.gb.example", None, None)]
    assert learn.tone_regression(none).predictions.count() == 0
    assert learn.event_location_clusters(none).count() == 0
    assert learn.event_location_clusters(none).dtypes == learn.event_location_clusters(events).dtypes
    assert learn.daily_volume_forecast(topic_occurrences(none)).count() == 0
