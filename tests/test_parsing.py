"""Export-line parsing and validation on hand-built lines, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from presswire.schema import EVENT_COLUMNS
from presswire.sources import export_files

BASE = {0: "1", 1: "20170301", 25: "1", 26: "010", 34: "-2.5", 56: "20170302", 57: "https://www.a.example/x"}


def line(changes: dict | None = None, width: int = 58, ending: str = "") -> str:
    fields = [BASE.get(i, "") for i in range(58)]
    for i, v in (changes or {}).items():
        fields[i] = v
    if width < 58:
        fields = fields[:width]
    elif width > 58:
        fields = fields + ["x"] * (width - 58)
    return "\t".join(fields) + ending


def lines_df(spark, texts):
    rows = [("f1", dt.datetime(2017, 3, 2), i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line_no bigint, line string")


def parse_one(spark, text):
    rows = export_files.parse_events(lines_df(spark, [text])).collect()
    assert len(rows) == 1
    return rows[0]


def test_base_row_has_seven_values(spark):
    for ending in ("", "\r"):
        row = parse_one(spark, line(ending=ending))
        values = {c: row[c] for c in EVENT_COLUMNS if row[c] is not None}
        assert values == {
            "global_event_id": 1,
            "day": dt.date(2017, 3, 1),
            "is_root": True,
            "event_code": "010",
            "avg_tone": -2.5,
            "date_added": dt.date(2017, 3, 2),
            "source_url": "https://www.a.example/x",
        }


@pytest.mark.parametrize("text,expected", [("0", False), ("true", False), ("yes", False), ("", None), ("1", True)])
def test_is_root_only_one_is_true(spark, text, expected):
    assert parse_one(spark, line({25: text}))["is_root"] is expected


@pytest.mark.parametrize(
    "pos,text",
    [(31, "1.5"), (31, "2147483648"), (41, "US"), (31, " 12"), (31, "1e3"), (0, "9223372036854775808")],
)
def test_bad_integers_are_null(spark, pos, text):
    assert parse_one(spark, line({pos: text}))[EVENT_COLUMNS[pos]] is None


@pytest.mark.parametrize(
    "text,expected",
    [("3.5", 3.5), (" -1e2 ", -100.0), ("+4", 4.0), (".5", 0.5), ("Infinity", float("inf")), ("-Infinity", float("-inf"))],
)
def test_doubles(spark, text, expected):
    assert parse_one(spark, line({34: text}))["avg_tone"] == expected


def test_nan_tone_kept(spark):
    value = parse_one(spark, line({34: "NaN"}))["avg_tone"]
    assert value != value


@pytest.mark.parametrize("text", ["inf", "n/a", "3,5", "1.2.3", "--1"])
def test_bad_doubles_are_null(spark, text):
    assert parse_one(spark, line({34: text}))["avg_tone"] is None


@pytest.mark.parametrize("text", ["20170231", "2017031", "201703011", "2017-03-01", "abcdefgh"])
def test_bad_dates_are_null(spark, text):
    assert parse_one(spark, line({1: text}))["day"] is None


def test_strings_are_verbatim(spark):
    row = parse_one(spark, line({6: '"Quoted name ', 57: ""}))
    assert row["actor1_name"] == '"Quoted name '
    assert row["source_url"] is None


def test_code_keeps_leading_zeros(spark):
    assert parse_one(spark, line({26: "0101"}))["event_code"] == "0101"


def test_rejects_carry_width_and_cover_every_line(spark):
    texts = [line(), "", line(width=10), line(width=59), line(ending="\r"), line({57: "x\r"}, ending="\r")]
    df = lines_df(spark, texts)
    accepted = export_files.parse_events(df).collect()
    rejected = {r["line_no"]: r["width"] for r in export_files.validate_records(df).collect()}
    assert rejected == {2: 1, 3: 10, 4: 59}
    assert len(accepted) + len(rejected) == len(texts)
    by_no = {r["line_no"]: r for r in accepted}
    assert by_no[6]["source_url"] == "x\r"


def test_strict_mode_fails_on_a_rejected_line(spark):
    df = lines_df(spark, [line(), line(width=3)])
    with pytest.raises(Exception, match="fields"):
        export_files.validate_records(df, strict=True).collect()


def test_scan_strips_one_carriage_return(spark):
    df = lines_df(spark, ["a\r\r", "b\r", "", " c "])
    got = [r["line"] for r in export_files.scan_event_files(df).orderBy("line_no").collect()]
    assert got == ["a\r", "b", "", " c "]


def test_raw_files_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/export"
    import os

    os.makedirs(path)
    with open(f"{path}/one.tsv", "w", newline="") as fh:
        fh.write(line() + "\r\n" + "\n" + line({0: "2"}) + "\n")
    lines = export_files.read_export_files(spark, path)
    got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert got == [(1, line() + "\r"), (2, ""), (3, line({0: "2"}))]
    ids = sorted(r["global_event_id"] for r in export_files.parse_events(lines).collect())
    assert ids == [1, 2]
