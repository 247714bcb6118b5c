"""Periodic runs against a plain search over all periods. All texts are made up for these tests."""

import hashlib
import random

import numpy as np
from presswire.llm import periodic_runs


def plain_runs(words, least_words, least_periods):
    """Start, length and smallest period of each run, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            at = start
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > start:
                found.setdefault((start, at + period), period)
            start = at + 1
    wanted = [(s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_words, least_periods * p, 2 * p)]
    return sorted(wanted, key=lambda run: (run[0], run[2]))


def babble(draw):
    words = []
    for _ in range(draw.randint(0, 8)):
        words += [draw.choice("aab" if draw.random() < 0.7 else "abcdef") for _ in range(draw.randint(1, 7))] * draw.randint(1, 6)
    return words


def test_runs_match_a_plain_search():
    draw = random.Random(5)
    for _ in range(400):
        texts = [babble(draw) for _ in range(draw.randint(1, 4))]
        least_words, least_periods = draw.choice([1, 6]), draw.choice([2, 3, 4])
        got = periodic_runs.runs_of_texts([[w.encode() for w in t] for t in texts], least_words, least_periods)
        assert [[tuple(r) for r in runs.tolist()] for runs in got] == [plain_runs(t, least_words, least_periods) for t in texts]


def test_words_may_arrive_in_any_portions():
    draw = random.Random(6)
    for _ in range(200):
        words = babble(draw)
        catchers, at = periodic_runs.SquareCatchers(max(1, len(words) // 2)), 0
        while at < len(words):
            size = draw.choice([1, 1, 2, 9])
            catchers.append(np.array([ord(w) for w in words[at : at + size]]))
            at += size
            runs = sorted((s, e - s, p) for s, e, p in catchers.runs().tolist())
            assert runs == sorted(plain_runs(words[:at], 1, 2))


def test_documents_and_their_summary(spark):
    rows = [
        (1, "go " * 9 + "home"),
        (2, "x a b c\na b c a\tb c a b c a y"),
        (3, None),
        (4, " \n"),
        (4, "no repeats here"),
        (None, "la la la la la la"),
        (5, "la " * 300_000),  # one very long text
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' as runs", "1 as found")
    found = periodic_runs.find_periodic_runs(documents)
    got = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in found.collect()}
    assert got == {
        (1, "go home"): [(0, 9, 1)],
        (2, "x a b c y"): [(1, 13, 3)],
        (3, ""): [],
        (4, ""): [],
        (4, "no repeats here"): [],
        (None, "la"): [(0, 6, 1)],
        (5, "la"): [(0, 300_000, 1)],
    }
    summary = {r.doc_id: r for r in periodic_runs.summarize(found).where("doc_id < 4").collect()}
    assert tuple(summary[2])[:6] == (2, 1, 1, 13, 3, 4333)
    assert summary[2].runs_sha256 == hashlib.sha256(b"1,13,3\n").hexdigest()
    assert summary[2].collapsed_sha256 == hashlib.sha256(b"x a b c y").hexdigest()
    assert tuple(summary[3])[1:6] == (0, None, None, None, None)
    assert summary[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_periodic_runs(documents.limit(0)).count() == 0
