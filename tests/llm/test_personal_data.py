"""Personal data. All names, addresses and numbers are made up for these tests."""

import random
import re

from presswire.llm import personal_data

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def passes(kind, match):
    digits = [int(d) for d in re.findall("[0-9]", match)]
    if kind == 1:
        return all(int(part) <= 255 for part in match.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(k, m.group())]
    return sorted(found)


def test_well_formed_spans_match_plain_patterns():
    draw = random.Random(3)
    pieces = ["@", ".", "a.b", "x_y", "é", " ", "-", "+", "(", ")", "1", "25", "256", "4111 1111 1111 1111", "192.168.0.1", "+1 (555) 010-9999", "0", "00000000000000000000"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        assert personal_data.well_formed(text) == plain_spans(text), text


def test_long_tokens_take_little_time():
    for token in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 150_000, "(" * 300_000, "1 at " * 60_000 + " dot "):
        personal_data._examined(token)


def test_trees_add_spans_like_the_well_formed_ones(spark):
    draw = random.Random(4)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    texts = []
    for i in range(1200):
        filler = " ".join(draw.choices("lorem ipsum dolor sit amet".split(), k=12))
        texts.append(
            [
                f"{filler} call +1 ({number(3)}) 555-{number(4)} {filler}",
                f"{filler} order {number(8)} of part {number(7)}, {filler}",
                f"{filler} mail ann.{number(2)}@host{number(1)}.example {filler}",
                f"{filler}",
            ][i % 4]
        )
    spoken = ["please call 1 (212) 555-0147 today", "mail to ann.12 (at) host3 (dot) example now", "order 12345678 of part 7654321, thanks"]
    rows = list(enumerate(texts + spoken + [None, ""]))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' as certain", "1 as row")
    found = personal_data.find_personal_data(documents).cache()
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert [(a.start, a.kind, a.end) for a in got[1200].added] == [(12, 3, 28)]
    assert [(a.start, a.kind, a.end) for a in got[1201].added] == [(8, 0, 39)]
    assert not got[1202].added and not got[1203].added and not got[1204].certain
    assert not any(got[i].added for i in range(1, 1200, 2))
    joined = documents.select("doc_id", "text").join(found, "doc_id").where("doc_id in (1200, 1201, 1203)")
    clean = joined.select("doc_id", personal_data.redact(joined["text"], joined["added"]).alias("text")).collect()
    assert dict(clean) == {1200: "please call [phone] today", 1201: "mail to [email] now", 1203: None}
    summary = {r.doc_id: r for r in personal_data.summarize(found).collect()}
    assert summary[1200].spans == "phone:12:28" and summary[1200].n_phone == 0 and summary[0].n_phone == 1


def test_without_anything_to_learn(spark):
    documents = spark.createDataFrame([(1, "call +1 555 010 9999"), (1, None), (None, "a@b.example")], "doc_id bigint, text string")
    summary = personal_data.summarize(personal_data.find_personal_data(documents))
    assert {(r.doc_id, r.spans) for r in summary.collect()} == {(1, "phone:5:20"), (1, ""), (None, "email:0:11")}
    assert personal_data.find_personal_data(documents.limit(0)).count() == 0
