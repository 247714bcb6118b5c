"""Hard negatives against a comparison of all pairs. All vectors are made up for these tests."""

import random

import numpy as np
import pytest
from presswire.llm import hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_negatives(rows, anchors, n_positives=5, n_negatives=10):
    usable = [
        (i, label, np.floor(256 * np.array(v, np.float32).astype(float)))
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    result = set()
    for anchor, own, vector in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, label, v in usable if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scored if s[2] == own][:n_positives]:
            hard = [s for s in scored if s[2] != own and -30 * positive <= -100 * s[0] <= -90 * positive]
            for rank, (score, j, _) in enumerate(hard[:n_negatives], 1):
                result.add((anchor, i, rank, j, -positive, -score))
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [c + draw.gauss(0, 0.7) for c in centres[i % 3]], draw.randint(0, 3)) for i in range(400)]
    rows += [(400 + i, [0.5] * 6, i % 2) for i in range(60)]  # ties
    rows += [(500, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (501, None, 1), (502, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    return rows + [(503, [float("nan")] * 6, 1), (504, [0.0] * 6, 1), (505, [2.0, 2.0], 1), (510, [3.0, 1.0], 1), (506, [1.0, 0.5], 2), (520, [], 1)]


def test_negatives_match_all_pairs(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' as score", "0 as length")
    got = hard_negatives.mine_hard_negatives(embeddings, F.col("id") % 10 == 0).collect()
    want = plain_negatives(rows, {i for i, _, _ in rows if i is not None and i % 10 == 0})
    assert len(got) == len(want) > 500
    assert {tuple(r) for r in got} == want


def test_anchors_in_blocks_give_the_same(spark, rows, monkeypatch):
    embeddings = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    got = hard_negatives.mine_hard_negatives(embeddings, F.col("id").isin(0, 10, 20, 420, 430)).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, {0, 10, 20, 420, 430})


def test_no_rows_or_anchors(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_hard_negatives(embeddings.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(embeddings, F.lit(False)).count() == 0


def test_coordinate_ranges_miss_no_row():
    draw = np.random.default_rng(4)
    narrowed = 0
    for _ in range(200):
        vectors = np.floor(100 * (draw.normal(size=(200, 4)) * [3, 1, 1, 0.3]))
        bucket = hard_negatives.Bucket(np.arange(200), vectors)
        anchor = np.floor(100 * draw.normal(size=4) * [3, 1, 1, 0.3])
        least = np.quantile(vectors @ anchor, 0.95)
        rows = np.arange(200)[bucket.candidates(anchor, least)]
        assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows)
        narrowed += len(rows) < 200
    assert narrowed > 100
