"""Daily windows on a hand-built feed of six export files with late rows."""

from __future__ import annotations

import datetime as dt
import os

from presswire.streaming import jobs
from presswire.streaming.sources import read_line_stream


def event_line(code: str, added: str) -> str:
    fields = [""] * 58
    fields[0], fields[26], fields[56], fields[1] = "1", code, added, added
    return "\t".join(fields)


# Made-up export files: (date added, event code) rows per file, in arrival order.
FILES = [
    [("20170301", "a"), ("20170301", "a"), ("20170301", "b")],
    [("20170302", "a")],
    [("20170301", "late1"), ("20170302", "b")],
    [("20170301", "late2"), ("20170303", "a")],
    [("20170303", "b")],
    [("20170309", "sentinel")],
]


def stage(spark, landing: str, only: int | None = None) -> None:
    for n, rows in enumerate(FILES):
        if only not in (None, n):
            continue
        arrived = dt.datetime(2017, 3, 10) + dt.timedelta(minutes=n)
        data = [(f"file{n}", arrived, i + 1, event_line(code, added)) for i, (added, code) in enumerate(rows)]
        folder = f"{landing}/seq={n}"
        spark.createDataFrame(data, "file_name string, arrived_at timestamp, line_no bigint, line string").coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.utime(f"{folder}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))


def test_late_rows_and_closing_days(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    stage(spark, landing)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    jobs.run_until_caught_up(jobs.daily_event_counts(read_line_stream(spark, landing)), out, ck, state_partitions=2, ends_feed=True)
    got = {(r["date"].isoformat(), r["event_code"]): r["event_count"] for r in spark.read.parquet(out).collect()}
    assert got == {
        ("2017-03-01", "a"): 2,
        ("2017-03-01", "b"): 1,
        ("2017-03-01", "late1"): 1,
        ("2017-03-02", "a"): 1,
        ("2017-03-02", "b"): 1,
        ("2017-03-03", "a"): 1,
        ("2017-03-03", "b"): 1,
    }


def rows_on_time(spark, landing, out, ck) -> list[tuple[str, str]]:
    jobs.finish(jobs.keep_events_on_time(read_line_stream(spark, landing), out, ck))
    return sorted((r["file_name"], r["event_code"]) for r in jobs.read_events_on_time(spark, out).collect())


def test_rows_on_time_keep_the_same_rule_wherever_the_stream_stops(spark, scratch_dir):
    all_rows = sorted((f"file{n}", code) for n, rows in enumerate(FILES) for _, code in rows)
    on_time = [row for row in all_rows if row != ("file3", "late2")]
    landing = f"{scratch_dir}/landing"
    stage(spark, landing)
    assert rows_on_time(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ck") == on_time
    for n in range(len(FILES)):
        stage(spark, f"{scratch_dir}/stopped", only=n)
        got = rows_on_time(spark, f"{scratch_dir}/stopped", f"{scratch_dir}/out2", f"{scratch_dir}/ck2")
        assert got == [row for row in on_time if row[0] <= f"file{n}"]


def closed_days(spark, landing, run, files_per_step, closed=jobs.closed_event_counts, ends_feed=True, **options):
    lines = read_line_stream(spark, landing, files_per_step)
    jobs.close_days(lines, jobs.counted_topics, closed, f"{run}/out", f"{run}/ck", state_partitions=2, ends_feed=ends_feed, **options)
    return sorted((str(r["date"])[8:], r["event_code"], r["event_count"]) for r in spark.read.parquet(f"{run}/out/closed").collect())


def test_steps_of_many_files_close_the_same_days_and_drop_the_same_rows(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    stage(spark, landing)
    want = [("01", "a", 2), ("01", "b", 1), ("01", "late1", 1), ("02", "a", 1), ("02", "b", 1), ("03", "a", 1), ("03", "b", 1)]
    for files_per_step in (1, 4, 100):
        run = f"{scratch_dir}/by{files_per_step}"
        assert closed_days(spark, landing, run, files_per_step) == want
        assert jobs.late_rows(spark, f"{run}/out/on_time") == 1
        steps = [name for name in os.listdir(f"{run}/out/on_time/rows") if name.startswith("step=")]
        assert len(steps) == -(-len(FILES) // files_per_step)


def test_days_close_once_when_files_land_between_runs(spark, scratch_dir):
    landing, run = f"{scratch_dir}/landing", f"{scratch_dir}/run"
    for new in ([0], [1, 2], [3], [4, 5]):
        for n in new:
            stage(spark, landing, only=n)
        got = closed_days(spark, landing, run, 100, ends_feed=5 in new)
    assert got == [("01", "a", 2), ("01", "b", 1), ("01", "late1", 1), ("02", "a", 1), ("02", "b", 1), ("03", "a", 1), ("03", "b", 1)]


def test_repeated_ids_count_again_only_after_their_day_has_closed(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    stage(spark, landing)  # all rows have the same id
    for files_per_step in (3, 100):
        got = closed_days(spark, landing, f"{scratch_dir}/by{files_per_step}", files_per_step, once_per="global_event_id")
        assert got == [("01", "a", 1), ("03", "a", 1)]


def test_stream_ingest_lands_accepted_rows_and_rejects(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    stage(spark, landing)
    broken = f"{landing}/seq=9"
    # A made-up short line lands in its own file after the others.
    spark.createDataFrame(
        [("file9", dt.datetime(2017, 3, 11), 1, "1\t20170301")], "file_name string, arrived_at timestamp, line_no bigint, line string"
    ).coalesce(1).write.parquet(broken)
    table, quarantine = f"{scratch_dir}/typed", f"{scratch_dir}/quarantine"
    jobs.ingest(spark, read_line_stream(spark, landing), table, quarantine, f"{scratch_dir}/ck")
    typed = spark.read.parquet(table)
    assert typed.count() == sum(len(rows) for rows in FILES)
    assert "date_added" in typed.columns
    rejects = [(r["file_name"], r["width"]) for r in spark.read.parquet(quarantine).collect()]
    assert rejects == [("file9", 2)]
