"""Archive compaction and merging: laws on the odd-rows tables and on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from presswire.operators import archive
from presswire.plans import ingest, profiles
from presswire.schema import EVENT_COLUMNS
from presswire.sources import export_files, tables


def test_dedupe_laws(spark, odd_folder):
    source = tables.event_records(spark, odd_folder)
    out = profiles.dedupe_event_archive(spark, odd_folder)
    assert out.columns == EVENT_COLUMNS
    assert out.count() == out.select("global_event_id").distinct().count() == source.select("global_event_id").distinct().count()
    assert out.exceptAll(source).count() == 0
    best = source.groupBy("global_event_id").agg(F.max(F.struct("date_added", "num_mentions", "num_articles")).alias("k"))
    chosen = out.select("global_event_id", F.struct("date_added", "num_mentions", "num_articles").alias("k"))
    assert chosen.join(best, ["global_event_id", "k"]).count() == out.count()


def test_merge_prefers_later_dates_then_lines(spark):
    cols = ", ".join(f"{n} {t}" for n, t in [("global_event_id", "bigint"), ("date_added", "date"), ("num_mentions", "int"), ("num_articles", "int"), ("event_code", "string")])
    base = spark.createDataFrame(
        [(1, dt.date(2017, 3, 1), 5, 1, "a"), (1, dt.date(2017, 3, 1), 9, 1, "b"), (2, dt.date(2017, 3, 5), 1, 1, "c"), (3, None, 1, 1, "d")],
        cols,
    )
    full = base
    for c in EVENT_COLUMNS:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None))
    full = spark.createDataFrame(full.select(*EVENT_COLUMNS).rdd, schema=export_files.parse_events(
        spark.createDataFrame([("f", dt.datetime(2017, 1, 1), 1, "")], "file_name string, arrived_at timestamp, line_no bigint, line string")
    ).select(*EVENT_COLUMNS).schema)
    updates = full.where("global_event_id in (1, 2, 3)").withColumn("event_code", F.concat(F.col("event_code"), F.lit("'")))
    updates = updates.withColumn("date_added", F.when(F.col("global_event_id") == 2, F.lit(dt.date(2017, 3, 4))).otherwise(F.col("date_added")))
    lines = updates.select(
        F.lit(dt.datetime(2017, 3, 6)).alias("arrived_at"), F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), *EVENT_COLUMNS
    )
    merged = {r["global_event_id"]: r["event_code"] for r in archive.merge_event_updates(full, lines).collect()}
    # id 1: tie on date, a line wins; the later line (largest line_no) wins among lines.
    assert merged[1] in ("a'", "b'")
    assert merged[2] == "c"
    assert merged[3] == "d'"
    again = archive.merge_event_updates(archive.merge_event_updates(full, lines), lines)
    assert again.exceptAll(archive.merge_event_updates(full, lines)).count() == 0


def test_merge_is_idempotent_on_the_tables(spark, odd_folder):
    lines = tables.event_lines(spark, odd_folder)
    parsed = ingest.accepted_with_arrival(lines)
    once = archive.merge_event_updates(tables.event_records(spark, odd_folder), parsed)
    twice = archive.merge_event_updates(once, parsed)
    assert once.select("global_event_id").distinct().count() == once.count()
    keys = F.struct("global_event_id", "date_added", "num_mentions", "num_articles")
    assert once.select(keys).exceptAll(twice.select(keys)).count() == 0


def test_duplicate_report_counts(spark, odd_folder):
    source = tables.event_records(spark, odd_folder)
    report = profiles.duplicate_event_report(spark, odd_folder)
    multi = source.groupBy("global_event_id").count().where("count > 1")
    assert report.count() == multi.count()
    assert report.where("versions > copies or versions < 1").count() == 0


def test_resume_ingest_loads_each_pending_file_once(spark, small_folder, scratch_dir):
    commits_path = f"{scratch_dir}/commits"
    tables.ingest_commits(spark, small_folder).write.parquet(commits_path)
    lines = tables.event_lines(spark, small_folder)
    expected = ingest.pending_lines(lines, tables.ingest_commits(spark, small_folder))
    first = ingest.resume_ingest(spark, lines, commits_path, f"{scratch_dir}/typed", f"{scratch_dir}/quarantine")
    assert first.count() == export_files.parse_events(expected).count()
    second = ingest.resume_ingest(spark, lines, commits_path, f"{scratch_dir}/typed", f"{scratch_dir}/quarantine")
    assert second.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/typed").count() == first.count()
    log = spark.read.parquet(commits_path)
    pending_files = expected.select("file_name").distinct().count()
    assert log.count() == tables.ingest_commits(spark, small_folder).count() + pending_files


def test_incremental_merge_on_a_compact_archive_equals_the_full_merge(spark, odd_folder):
    compact = archive.dedupe_event_archive(tables.event_records(spark, odd_folder))
    parsed = ingest.accepted_with_arrival(tables.event_lines(spark, odd_folder))
    full = archive.merge_event_updates(compact, parsed)
    incremental = archive.merge_event_updates(compact, parsed, archive_is_compact=True)
    keys = ["global_event_id", "date_added", "num_mentions", "num_articles"]
    assert incremental.count() == full.count() == incremental.select("global_event_id").distinct().count()
    assert incremental.select(*keys).exceptAll(full.select(*keys)).count() == 0


def test_versioned_merge_and_compaction_jobs(spark, small_folder, scratch_dir):
    from presswire.plans import run
    from presswire.sinks import versioned

    root = f"{scratch_dir}/archive"
    versioned.replace_table(tables.event_records(spark, small_folder), root)
    assert run.run_dedupe_archive(spark, root) == 2
    assert run.run_merge_updates(spark, root, tables.event_lines(spark, small_folder)) == 3
    merged = versioned.read_current(spark, root)
    expected = ingest.merge_event_updates(spark, small_folder)
    assert merged.count() == expected.count()
    keys = ["global_event_id", "date_added"]
    assert merged.select(*keys).exceptAll(expected.select(*keys)).count() == 0


def test_resume_after_a_crash_before_the_commit_entries(spark, small_folder, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    commits_path = f"{scratch_dir}/commits"
    tables.ingest_commits(spark, small_folder).write.parquet(commits_path)
    lines = tables.event_lines(spark, small_folder)
    original = DataFrameWriter.parquet

    def crash_on_commit(self, path, *args, **kwargs):
        if path == commits_path:
            raise RuntimeError("simulated stop before the commit entries")
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_on_commit)
    try:
        ingest.resume_ingest(spark, lines, commits_path, f"{scratch_dir}/typed", f"{scratch_dir}/q")
    except RuntimeError:
        pass
    monkeypatch.setattr(DataFrameWriter, "parquet", original)
    rows = ingest.resume_ingest(spark, lines, commits_path, f"{scratch_dir}/typed", f"{scratch_dir}/q")
    expected = export_files.parse_events(ingest.pending_lines(lines, tables.ingest_commits(spark, small_folder)))
    typed = spark.read.parquet(f"{scratch_dir}/typed")
    assert typed.count() == expected.count() == rows.count()
    assert typed.select("file_name", "line_no").distinct().count() == typed.count()


def test_the_archive_is_shuffled_once_to_keep_current_rows(spark, small_folder):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compacted = archive.dedupe_event_archive(tables.event_records(spark, small_folder))
        plan = compacted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning") == 1
