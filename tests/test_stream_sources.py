"""Raw export files streamed one per micro-batch, each read once across restarts."""

from __future__ import annotations

import os

from presswire.streaming import jobs
from presswire.streaming.sources import read_export_file_stream


def write_export(path: str, lines: list[str], mtime: int) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_raw_files_stream_in_arrival_order_and_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    write_export(f"{landing}/b.tsv", ["b1\r", "", "b3"], 1_700_000_000)
    write_export(f"{landing}/a.tsv", ["a1"], 1_700_000_100)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    jobs.run_until_caught_up(jobs.event_file_lines(read_export_file_stream(spark, landing)), out, ck)
    write_export(f"{landing}/c.tsv", ["c1\r\r"], 1_700_000_200)
    jobs.run_until_caught_up(jobs.event_file_lines(read_export_file_stream(spark, landing)), out, ck)
    rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in spark.read.parquet(out).collect())
    assert rows == [("a.tsv", 1, "a1"), ("b.tsv", 1, "b1"), ("b.tsv", 2, ""), ("b.tsv", 3, "b3"), ("c.tsv", 1, "c1\r")]
