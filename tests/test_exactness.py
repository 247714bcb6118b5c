"""No row lost or repeated: large files, restarts, stopped ingests and merges. All export lines are made up."""

import datetime as dt
import functools
import json
import os

import pytest
from presswire.operators import archive, topics
from presswire.plans import ingest, run
from presswire.schema import EVENT_COLUMNS, LINE_SCHEMA
from presswire.sinks import versioned
from presswire.sources import export_files, tables
from presswire.streaming import jobs
from presswire.streaming.sources import read_export_file_stream, read_line_stream
from pyspark.sql import functions as F


def export_line(event_id, date, code="010", **more):
    fields = dict.fromkeys(EVENT_COLUMNS, "")
    fields |= {"global_event_id": str(event_id), "date_added": date, "event_code": code, **more}
    return "\t".join(fields[c] for c in EVENT_COLUMNS)


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, scratch_dir, monkeypatch):
    expected = {}
    for name, n in (("large", 5000), ("small", 3), ("empty", 0)):
        expected |= {(name, i + 1): f"{name} {i} " + "x" * (i % 50) for i in range(n)}
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.writelines(f"{line}\n" for (of, _), line in expected.items() if of == name)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = export_files.read_export_files(spark, scratch_dir)
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
        assert spark.read.text(f"{scratch_dir}/large").rdd.getNumPartitions() > 3
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(export_files, "MAX_BROADCAST_BLOCKS", 0)
        assert sorted(export_files.read_export_files(spark, scratch_dir).collect()) == sorted(lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == expected


def test_an_integer_ends_with_its_last_digit(spark):
    line = export_line("12\r", "20260302")
    table = spark.createDataFrame([("f", dt.datetime(2026, 3, 2), 1, line)], LINE_SCHEMA)
    assert export_files.parse_events(table).first().global_event_id is None


def test_merging_into_an_archive_with_repeated_ids_leaves_one_row_each(spark, small_folder, scratch_dir):
    root = f"{scratch_dir}/archive"
    versioned.replace_table(tables.event_records(spark, small_folder), root)
    run.run_merge_updates(spark, root, tables.event_lines(spark, small_folder))
    merged = versioned.read_current(spark, root)
    assert merged.count() == merged.select("global_event_id").distinct().count()
    assert archive.dedupe_event_archive(merged).count() == merged.count()


def test_a_burst_in_very_large_counts(spark):
    days = [(i, 200_000_000 + i % 2) for i in range(40)] + [(40, 3_000_000_000)]
    counts = spark.createDataFrame(days, "d int, event_count bigint").select(
        F.date_add(F.lit("2026-01-01").cast("date"), F.col("d")).alias("date"), F.lit("010").alias("event_code"), "event_count"
    )
    assert [r.event_count for r in topics.topic_burst_detection(counts).collect()] == [3_000_000_000]


def test_a_stopped_ingest_resumes_although_an_earlier_file_arrived(spark, scratch_dir, monkeypatch):
    log, table, rejects = (f"{scratch_dir}/{name}" for name in ("log", "typed", "rejects"))
    spark.createDataFrame([], "batch_id bigint, file_name string, committed_at timestamp").write.parquet(log)
    rows = [(f"f{i}", i, export_line(i, "20260302")) for i in (2, 3, 1)]

    def lines(n):
        return spark.createDataFrame(rows[:n], "file_name string, hour int, line string").select(
            "file_name", F.timestamp_seconds(F.col("hour") * 3600).alias("arrived_at"), F.lit(1).cast("bigint").alias("line_no"), "line"
        )

    def stop():
        raise RuntimeError("stopped before the commit entries")

    with monkeypatch.context() as patch:
        patch.setattr(ingest.F, "current_timestamp", stop)
        try:
            ingest.resume_ingest(spark, lines(2), log, table, rejects)
        except RuntimeError:
            pass
    ingest.resume_ingest(spark, lines(3), log, table, rejects)
    assert sorted(r.global_event_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def _land(spark, folder, files):
    """Land the files one by one; after each, gives the landing folder and whether it was the last."""
    landing = f"{folder}/landing"
    os.makedirs(landing)
    for i, rows in enumerate(files):
        staged = f"{folder}/staged-{i}"
        table = [(f"f{i}", dt.datetime(2026, 3, 2, i), k + 1, line) for k, line in enumerate(rows)]
        spark.createDataFrame(table, LINE_SCHEMA).coalesce(1).write.parquet(staged)
        part = next(p for p in os.listdir(staged) if p.endswith(".parquet"))
        os.utime(f"{staged}/{part}", (1_700_000_000 + i,) * 2)
        os.rename(f"{staged}/{part}", f"{landing}/{i}.parquet")
        yield landing, i == len(files) - 1


def _feed(spark, folder, files, stop_after_each, build):
    """Run the stream after each file or only at the end."""
    out, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    for landing, last in _land(spark, folder, files):
        if stop_after_each or last:
            jobs.run_until_caught_up(build(read_line_stream(spark, landing)), out, checkpoint, state_partitions=1, ends_feed=last)
    return sorted(map(tuple, spark.read.parquet(out).collect()))


def test_daily_counts_do_not_depend_on_stops(spark, scratch_dir):
    dates = [["20260302"], ["20260303"], ["20260302", "20260303"], ["20260305"], ["20260304"], ["20260307"]]
    files = [[export_line(10 * i + k, d) for k, d in enumerate(ds)] for i, ds in enumerate(dates)]
    whole = _feed(spark, f"{scratch_dir}/whole", files, False, jobs.daily_event_counts)
    stopped = _feed(spark, f"{scratch_dir}/stopped", files, True, jobs.daily_event_counts)
    assert whole == stopped and whole


def test_only_repeated_ids_are_dropped(spark, scratch_dir):
    files = [[export_line(i, "20260302"), export_line(0, "20260302")] for i in range(5)] + [[export_line(9, "20260304")]]
    counts = _feed(spark, scratch_dir, files, False, jobs.deduplicated_daily_counts)
    assert [(str(date), n) for date, _, n in counts] == [("2026-03-02", 5)]


DATES = (["20260302"], ["20260303"], ["20260302", "20260303"], ["20260305"], ["20260304"], ["20260307"])


def _tone_files():
    urls = ("http://a.example/1", "http://b.example/2", "http://c.example/3")
    return [
        [export_line(10 * i + k, d, day=d, avg_tone=str(i + k / 2), source_url=urls[(i + k) % 3]) for k, d in enumerate(ds)]
        for i, ds in enumerate(DATES)
    ]


def _lookups(spark):
    outlets = spark.createDataFrame([("a.example", "AA"), ("b.example", "BB")], "domain string, alpha2 string")
    countries = spark.createDataFrame([("AA", "AAA"), ("BB", "BBB")], "alpha2 string, alpha3 string")
    codes = spark.createDataFrame([("010", "Statement")], "event_code string, label string")
    return codes, outlets, countries


def test_tone_lists_do_not_depend_on_stops(spark, scratch_dir):
    _, outlets, countries = _lookups(spark)
    build = lambda lines: jobs.country_tone(lines, outlets, countries)
    whole = _feed(spark, f"{scratch_dir}/whole", _tone_files(), False, build)
    assert whole == _feed(spark, f"{scratch_dir}/stopped", _tone_files(), True, build) and whole


def test_a_large_streamed_file_is_read_by_several_tasks(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/landing")
    with open(f"{scratch_dir}/landing/large", "w") as file:
        file.writelines(export_line(i, "20260302") + "\r\n" for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = jobs.event_file_lines(read_export_file_stream(spark, f"{scratch_dir}/landing", numbered=False))
        tasks = lines.withColumn("task", F.spark_partition_id())
        jobs.run_until_caught_up(tasks, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert got.count() == 3000 and got.select("task").distinct().count() > 1
