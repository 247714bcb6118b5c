"""Classifiers, quality rules and mixing. All texts and labels are made up for these tests."""

import random

import numpy as np
import pytest
from presswire.llm import language_id, mixing, quality_classifier, quality_rules, text_statistics, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def sentence(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def test_counts_of_a_text():
    text = "a b c d e f g h\nx\na b c d e f g h\nx\n #*é"
    got = dict(zip(text_statistics.COUNTS, text_statistics.count_text(text)))
    assert got["n_words"] == 19
    assert got["word_chars"] == 21
    assert got["n_symbols"] == 2
    assert got["n_dup_lines"] == 2
    assert got["n_repeat_words"] == 18  # "... h x" recurs, which makes the window one word later recur too
    assert set(text_statistics.count_text(None)) == {0} == set(text_statistics.count_text(" \n\t"))


def test_repeated_windows_match_a_plain_count():
    draw = random.Random(3)
    for _ in range(50):
        codes = [draw.randint(0, 2) for _ in range(draw.randint(0, 60))]
        windows = [tuple(codes[i : i + 8]) for i in range(len(codes) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert text_statistics.repeated_window_words(np.array(codes, dtype=np.int64)) == len(covered)


def test_rules_reject_junk_and_keep_prose(spark):
    draw = random.Random(1)
    prose = [sentence(draw, 60) for _ in range(60)]
    symbols = [" ".join(w + "###" for w in sentence(draw, 60).split()) for _ in range(8)]
    shouting = [sentence(draw, 60).upper().replace(" ", "!! ") for _ in range(8)]
    rows = corpus(spark, prose + symbols + shouting + [None, "", "too short"])
    got = {r.doc_id: r for r in quality_rules.judge_ids(rows).collect()}
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in range(60, 79))
    assert [got[i].base_failed for i in (60, 76, 77, 78)] == [False, True, True, True]
    whole = quality_rules.judge(rows.withColumn("probability", F.lit("clash")))
    assert {r.doc_id for r in whole.where("kept").collect()} == set(range(60))
    assert quality_rules.judge(rows.limit(0)).count() == 0


def test_quality_classifier_learns_symbols(spark):
    draw = random.Random(2)
    texts = [sentence(draw, 40) if i % 2 else sentence(draw, 40).replace(" ", "$$ ") for i in range(300)]
    rows = corpus(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None)], "doc_id bigint, quality int")
    got = dict(quality_classifier.score_quality(rows, labels, F.col("doc_id") < 200).collect())
    assert all((got[i] >= 0.7) == bool(i % 2) for i in range(200, 300))
    assert got[300] == pytest.approx(got[301]) and all(0 <= s <= 1 for s in got.values())
    unlabelled = quality_classifier.score_quality(rows, labels.limit(0), F.lit(True))
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_toxicity_learns_word_stems(spark):
    draw = random.Random(4)
    # "zorg..." stands for an insult that is inflected
    texts = [
        sentence(draw, 30) + (f" zorg{sentence(draw, 1)} you zorg{sentence(draw, 1)}" if i % 4 == 0 else "")
        for i in range(400)
    ]
    rows = corpus(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    got = dict(toxicity.score_toxicity(rows, labels, F.col("doc_id") < 300).collect())
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.3


def test_disguised_insults_count():
    plain, disguised, clean = toxicity.text_features(["you idiot", "you id1ot", "you there"], {})
    listed = toxicity.FEATURES.index("listed_any")
    assert plain[listed] == disguised[listed] == 1 and clean[listed] == 0


def test_language_of_held_out_texts(spark):
    draw = random.Random(5)
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "éèàçùœ"}
    rows = [
        (i, sentence(draw, 20, alphabets[lang]), lang, None, 0)
        for i, lang in enumerate(draw.choices(list(alphabets), k=240))
    ]
    odd = [(240, None, "aa", None, 0), (241, "12 !? 3", "aa", None, 0), (242, "", None, None, 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = {r.doc_id: r for r in language_id.identify(table, F.col("doc_id") % 2 == 0, steps=3000).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows if r[0] % 2)
    assert {(got[i].lang_pred, got[i].score) for i in (240, 241, 242)} == {("und", 0.0)}
    nothing = language_id.identify(table, F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_subwords_of_long_texts_are_all_counted(monkeypatch):
    text = sentence(random.Random(6), 400)
    whole = language_id.subword_counts(text)
    monkeypatch.setattr(language_id, "_CHUNK", 64)
    assert (language_id.subword_counts(text) == whole).all()


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame(
        [("a", "x", 50), ("a", "y", 10), ("b", "x", 30), ("b", "y", 5), (None, "x", 5)], "source string, lang string, tokens bigint"
    )
    targets = {
        "source": spark.createDataFrame([("a", 0.3), ("b", 0.5), (None, 0.2)], "source string, target double"),
        "lang": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "lang string, target double"),
    }
    raked = mixing.rake(cells, targets, tolerance=1e-6).toPandas()
    assert raked.groupby("source", dropna=False)["share"].sum().to_dict()["a"] == pytest.approx(0.3, abs=1e-4)
    assert raked.groupby("lang")["share"].sum().to_dict() == pytest.approx({"x": 0.6, "y": 0.4}, abs=1e-4)


def test_sample_is_flatter_than_the_corpus(spark):
    draw = random.Random(7)
    rows = [(i, sentence(draw, 20), "en", "big" if i % 10 else "small", 0) for i in range(2000)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "big", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    rates = mixing.sampling_rates(table, power=0.0)
    chance = {r.source: r.probability for r in rates.where("tokens > 0").collect()}
    assert chance["small"] == pytest.approx(1.0) and chance["big"] == pytest.approx(1 / 9, rel=0.05)
    assert {r.probability for r in rates.where("doc_id >= 2000").collect()} == {0.0}
    sample = mixing.mix(table, power=0.0)
    assert sample.columns == table.columns
    assert 120 < sample.where("source = 'big'").count() < 280
    assert mixing.mix(table.limit(0)).count() == 0


def test_a_rare_combination_does_not_shrink_the_sample(spark):
    draw = random.Random(8)
    rows = [(i, sentence(draw, 20), "en", "big" if i % 10 else "small", 0) for i in range(1000)]
    table = spark.createDataFrame(rows, SCHEMA)
    rare = spark.createDataFrame([(1000, "single", "xx", "new", 0)], SCHEMA)
    for documents in (table, table.union(rare)):
        rates = mixing.sampling_rates(documents, power=0.5, keep=0.5).where("tokens > 0").toPandas()
        kept = (rates["tokens"] * rates["probability"]).sum() / rates["tokens"].sum()
        assert kept == pytest.approx(0.5, abs=1e-6)
        chance = rates.groupby("source")["probability"].first()
        assert chance["small"] == pytest.approx(1.0) and chance["big"] == pytest.approx(4 / 9, abs=1e-3)
    assert chance["new"] == pytest.approx(1.0)
    assert min(r.probability for r in mixing.sampling_rates(table, keep=1.0).collect()) == pytest.approx(1.0)
    assert mixing.mix(table.limit(0), keep=0.5).count() == 0


def test_lexicon_takes_the_most_significant_forms(spark):
    # "common" is in more toxic texts, but "rare" is in toxic texts only
    rows = [("common", 1)] * 60 + [("rare", 1)] * 40 + [("common", 0)] * 15 + [("plain", 0)] * 185
    labelled = spark.createDataFrame(rows, "text string, label int")
    every = toxicity.learn_lexicon(labelled, least_significance=5.0, least_share=0.5)
    assert set(every) == {"common ", "rare "}
    # every beginning of "common" is in more toxic texts than "rare"
    assert set(toxicity.learn_lexicon(labelled, least_significance=5.0, least_share=0.5, max_entries=1)) == {"rare "}


def test_sample_follows_given_targets(spark):
    draw = random.Random(11)
    rows = [(i, sentence(draw, 20), "en", "abc"[i % 3], 0) for i in range(300)]
    targets = {"source": spark.createDataFrame([("a", 3.0), ("b", 1.0), ("absent", 4.0)], "source string, target double")}
    table = spark.createDataFrame(rows, SCHEMA)
    rates = mixing.sampling_rates(table, targets=targets).toPandas().groupby("source")["probability"].first()
    assert rates.to_dict() == pytest.approx({"a": 1.0, "b": 1 / 3, "c": 0.0})
    assert {r.source for r in mixing.mix(table, targets=targets).collect()} == {"a", "b"}
    nowhere = {"source": targets["source"].where("source = 'absent'")}
    assert mixing.mix(table, targets=nowhere).count() == mixing.mix(table, targets=nowhere, keep=0.5).count() == 0
