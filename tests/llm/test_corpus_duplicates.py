"""Near-duplicates, repeated lines, benchmark items, secrets, archives and the pipeline.

All texts, credentials and pages are made up for these tests.
"""

import random
import re

import corpus_pipeline
import pytest
import xxhash
from presswire.llm import decontamination, line_dedup, secret_scan, simhash, warc
from presswire.llm.common import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n))


def plain_fingerprint(text, k=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    draw = random.Random(1)
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(40):
        words = sentence(draw, 120).split()
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(120)] = "edit"
            texts.append(" ".join(words))
    bits = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(bits):
            group[i] = min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(corpus(spark, texts)).collect()}
    assert [got[i].bits % (1 << 64) for i in range(len(texts))] == bits
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 10


def test_one_of_each_group_stays(spark):
    table = corpus(spark, ["a b c d", "a b c d", "e f g h"])
    table = table.union(table.where("doc_id = 0")).union(spark.createDataFrame([(None, "a b c d", None, None, None)], SCHEMA))
    kept = simhash.keep_one_of_each(table)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (True, 0)]
    assert simhash.keep_one_of_each(table.limit(0)).count() == 0


def test_keys_of_lines_are_made_without_lambdas(spark, capsys):
    """Spark interprets lambdas; there are dozens of keys for each line."""
    sets = line_dedup.line_sets(corpus(spark, ["one two three four five six"]), 0.8, 5, 1).localCheckpoint()
    keys = line_dedup._meeting_keys(sets, 0.8)
    assert keys.count() == 4
    keys.explain()
    assert "lambda" not in capsys.readouterr().out


@pytest.mark.parametrize("similarity", [0.8, 0.7, 0.55])
def test_repeated_lines_match_all_pairs(spark, similarity):
    draw = random.Random(2)
    pool = [sentence(draw, draw.randint(3, 25)) for _ in range(40)]

    def edited(line):
        words = line.split()
        while draw.random() < 0.6:
            words[draw.randrange(len(words))] = draw.choice(["new", "word\t", "", "more words"])
        return " ".join(words)

    texts = ["\n".join(edited(draw.choice(pool)) for _ in range(draw.randint(1, 8))) for _ in range(60)] + [None, "", "\n\n"]
    earlier, expected = [], []
    for text in texts:
        stay = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if len(line.split()) < 5:
                stay.append(line)
                continue
            if not any(len(words & o) >= similarity * len(words | o) - 1e-9 for o in earlier):
                stay.append(line)
            earlier.append(words)
        expected.append(None if text is None else "\n".join(stay))
    table = corpus(spark, texts)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table, similarity).collect()}
    assert [got[i].text for i in range(len(texts))] == expected
    assert all(r.n_chars == len(r.text or "") for r in got.values())
    assert line_dedup.remove_repeated_lines(table.limit(0)).count() == 0


def test_lines_of_unlike_sizes_with_a_common_passage_are_no_pair(spark):
    draw = random.Random(4)
    common = [f"common{i}" for i in range(60)]
    texts = [" ".join([f"{part}{i // 2}" for part in "abc"] + draw.sample(common, 10 + i % 2 * 10)) for i in range(60)]
    texts += ["a99 b99 c99 " + " ".join(common[:n]) for n in (16, 20)]  # 19 of 23 words
    sets = line_dedup.line_sets(corpus(spark, texts), 0.8, 5, 1)
    met = line_dedup.meetings(line_dedup._meeting_keys(sets, 0.8), 0.8).where("n = 2")
    pairs = {(r.a >> 1, r.b >> 1) for r in met.collect()}
    assert (60, 61) in pairs
    assert not pairs & {(i, i + 1) for i in range(0, 60, 2)}


def test_lines_of_exactly_the_similarity_match(spark):
    line = [f"w{i}" for i in range(31)]
    texts = [" ".join(line[:20]), " ".join(line[:11]), " ".join(line[20:] + ["a"])]  # 11 of 20 words
    got = line_dedup.remove_repeated_lines(corpus(spark, texts), 0.55).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "", texts[2]]


def test_lines_of_documents_with_any_ids_and_columns(spark):
    line = "one two three four five six"
    rows = [(2**62, line), (-(2**62), "x\n" + line), (None, line), (5, line + " seven"), (2**62, line), (7, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as gone", "2 as _gone", "3 as at", "4 as _doc")
    got = line_dedup.remove_repeated_lines(table)
    assert got.columns == table.columns
    assert {tuple(r) for r in got.collect()} == {
        (2**62, "", 1, 2, 3, 4), (-(2**62), "x\n" + line, 1, 2, 3, 4), (None, line, 1, 2, 3, 4), (5, "", 1, 2, 3, 4), (7, None, 1, 2, 3, 4)
    }


def test_long_lines_of_few_different_words_are_removed(spark):
    texts = ["The " * 119, "other\n" + "The " * 119, "The", "a b a b a", "a b a b a", "a b", "a b"]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(corpus(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [texts[0], "other", "The", "a b a b a", "", "a b", "a b"]


def test_benchmark_items_are_found_whole_only(spark):
    draw = random.Random(3)
    items = [sentence(draw, 20) + ".\n" + sentence(draw, 8) for _ in range(30)] + [None, ""]
    texts = [f"{sentence(draw, 200)} {items[i].upper()} {sentence(draw, 90)}" for i in range(10)]
    texts += [sentence(draw, 60) + " " + items[i].split("\n")[0] for i in range(10)]  # without the answer
    texts += [items[3] + " " + items[4], None, "", sentence(draw, 300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    expected = {(i, i) for i in range(10)} | {(20, 3), (20, 4)}
    for at_once in (50_000, 7):
        found = decontamination.find_benchmark_items(corpus(spark, texts), benchmark, items_at_once=at_once)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    kept = decontamination.without_benchmark_items(corpus(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(10, 24)) - {20}
    assert decontamination.find_benchmark_items(corpus(spark, texts), benchmark.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_items_are_indexed_at_once(spark):
    draw = random.Random(10)
    items = [sentence(draw, draw.randint(10, 30)) + " common words.\n" + sentence(draw, 8) for _ in range(20)]
    partly = [" ".join(w for k, w in enumerate(item.split(" ")) if k) for item in items]
    benchmark = spark.createDataFrame([*enumerate(items), (20, None)], "item_id bigint, text string")
    scores = []
    for at_once in (50_000, 7):
        found = decontamination.find_benchmark_items(corpus(spark, partly), benchmark, overlap=0.5, items_at_once=at_once)
        scores.append({(r.doc_id, r.item_id): round(r.score, 9) for r in found.collect()})
    assert len(scores[0]) == 20 and scores[0] == scores[1]


def test_search_returns_every_item_above_the_threshold():
    draw = random.Random(4)
    items = [" ".join(draw.choices([f"w{i}" for i in range(60)], k=12)) for _ in range(200)]
    index = decontamination.ItemIndex(items, 0.4)
    for _ in range(50):
        passage = set(draw.choices([f"w{i}" for i in range(60)], k=25))
        scores = {}
        for word in passage & index.postings.keys():
            for item, score in zip(index.postings[word].items, index.postings[word].scores):
                scores[item] = scores.get(item, 0) + score
        expected = {item for item, score in scores.items() if score >= 0.4}
        assert {item for item, _ in index.search(passage)} == expected
        assert not expected or index.may_find(list(passage))


def test_weak_secrets_need_a_complement(spark):
    token = "Zx9" + "kQ7w" * 6
    texts = [
        'password: "hunter2hunter2" and é token=short',
        "AKIA" + "A1" * 8 + " deadbeefdeadbeef",
        f"user_name=alice {token}",
        f"just {token} alone",
        f"{token} " + "far " * 100 + "user_name=alice",
        None,
        "",
    ]
    found = {r.doc_id: r for r in secret_scan.find_secrets(corpus(spark, texts)).collect()}
    kinds = {i: [(s.kind, s.start) for s in r.spans] for i, r in found.items()}
    assert kinds == {
        0: [("assign", 0)],
        1: [("access", 0), ("hex", 21)],
        2: [("account", 0), ("key", 16)],
        3: [],
        4: [],
        5: [],
        6: [],
    }
    summary = {r.doc_id: r for r in secret_scan.summarize(secret_scan.find_secrets(corpus(spark, texts))).collect()}
    assert (summary[1].n_access, summary[1].n_hex, summary[1].spans) == (1, 1, "access:0:20,hex:21:37")


def test_linked_parts_match_all_pairs(spark):
    draw = random.Random(9)
    texts = []
    for offset in range(200):
        for length in (30, 190, 450):
            for gap in (0, 199, 200, 201):
                end = offset + length
                texts.append([("key", offset, end), ("endpoint", end + gap, end + gap + draw.choice([20, 700]))])
    for _ in range(200):
        starts = [draw.randrange(3000) for _ in range(8)]
        texts.append([(draw.choice(list(secret_scan.KINDS)), s, s + draw.choice([20, 150, 900])) for s in sorted(set(starts))])

    def apart(a, b):
        return max(a[1] - b[2], b[1] - a[2])

    expected = set()
    for row, spans in enumerate(texts):
        certain = [s for s in spans if s[0] in secret_scan.BASE]
        for span in spans:
            others = [s for s in spans if s[0] in secret_scan.COMPLEMENTS.get(span[0], ())]
            alone = all(apart(span, s) >= 0 for s in certain)
            if span in certain or alone and any(0 <= apart(span, s) <= 200 for s in others):
                expected.add((row, *span))
    table = [(row, *span) for row, spans in enumerate(texts) for span in spans]
    linked = secret_scan.link_parts(spark.createDataFrame(table, "row bigint, kind string, start bigint, end bigint"))
    got = [tuple(r) for r in linked.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_archives_round_trip(spark, scratch_dir):
    big, small = "<p>é</p>" * 300, "<p>tiny</p>"
    rows = [(1, "http://a.example", big), (7, None, big), (3, "x\r\ny", big), (4, "u", small), (5, "u", small), (6, "u", None)]
    rows += [(10 + i, "u", f"<html><body>page {i} {'text ' * (i % 40)}</body></html>") for i in range(300)]
    pages = spark.createDataFrame(rows + [rows[0], (None, "u", small)], "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, scratch_dir + "/warc", archive_bytes=4000)
    got = [tuple(r) for r in warc.read_archives(archives).collect()]
    by_id = {r[0]: r for r in got}
    assert len(got) == len(rows) + 2 and archives.count() > 1
    assert by_id[7][3:] == ("response", None) and by_id[1][3:] == by_id[3][3:] == ("revisit", 7)
    assert by_id[1][1:3] == by_id[7][1:3] and by_id[7][1] == len(big.encode())
    assert by_id[4][3] == by_id[5][3] == by_id[None][3] == "response" and by_id[6][1] == 0
    none = warc.write_archives(pages.limit(0), scratch_dir + "/empty")
    assert warc.read_archives(none).count() == 0


def test_pipeline_keeps_the_columns_and_drops_duplicates(spark, scratch_dir):
    draw = random.Random(5)
    prose = [sentence(draw, 50) for _ in range(60)]
    item = sentence(draw, 25) + ".\n" + sentence(draw, 8)
    table = corpus(spark, prose + prose[:10] + [prose[11] + "\n" + item, None, "", "short"])
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = table, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir), "stage-under-test")
        assert docs.columns == table.columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(range(71)), set(range(60)) | {70}, set(range(60)) | {70}, set(range(60))]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} <= set(range(60))


def test_stages_pass_other_columns_on_whatever_their_names(spark, scratch_dir):
    draw = random.Random(6)
    line = sentence(draw, 12)
    texts = [f"{sentence(draw, 60)}\n{line}" for _ in range(30)]
    spark.createDataFrame([(1, sentence(draw, 30))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    names = ("tokens", "topic", "counts", "probability", "kept", "_source", "_rate", "_doc", "_gone", "gone", "document")
    table = corpus(spark, texts).selectExpr("*", *[f"concat('{name}', doc_id) as {name}" for name in names])
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, table, scratch_dir)
        assert rows.columns == table.columns
        rows = rows.collect()
        assert rows and all(r[column] == f"{column}{r.doc_id}" for r in rows for column in names), name
