"""Event versions, compaction of the update log, export files, conflict reports. Hand-built rows are made up."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from presswire.operators import conflict, graph
from presswire.plans import ingest, run
from presswire.schema import EVENT_COLUMNS
from presswire.sinks import versioned
from presswire.sources import export_files, tables
from presswire.streaming import archive as update_log

KEY = ["global_event_id", "date_added"]


def test_versions_follow_each_other_and_end_with_the_current_row(spark, odd_folder):
    history = ingest.event_version_history(spark, odd_folder).cache()
    dates = {}
    for r in history.select("global_event_id", "version", "date_added", "valid_to").collect():
        dates.setdefault(r.global_event_id, {})[r.version] = (r.date_added, r.valid_to)
    for versions in dates.values():
        assert sorted(versions) == list(range(1, len(versions) + 1))
        added = [versions[i + 1][0] for i in range(len(versions))]
        assert [versions[i + 1][1] for i in range(len(versions))] == added[1:] + [None]
        assert None not in added[1:] and added[1:] == sorted(set(added[1:]))
    current = history.where("valid_to is null").select(EVENT_COLUMNS)
    merged = ingest.merge_event_updates(spark, odd_folder)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_compaction_keeps_the_archive_and_shortens_the_log(spark, odd_folder, scratch_dir):
    log, root = f"{scratch_dir}/update log", f"{scratch_dir}/archive"
    updates = update_log.update_rows(tables.event_lines(spark, odd_folder))
    first, last = updates.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    middle = first + (last - first) / 2
    versioned.replace_table(tables.event_records(spark, odd_folder), root)
    for part in (F.col("arrived_at") <= middle, F.col("arrived_at") > middle):
        updates.where(part).write.mode("append").parquet(log)
        assert update_log.pending_files(spark, log, root)
        before = update_log.read_archive(spark, log, root).select(KEY)
        wanted = before.collect()
        update_log.compact(spark, log, root)
        assert not update_log.pending_files(spark, log, root)
        assert sorted(map(str, update_log.read_archive(spark, log, root).select(KEY).collect())) == sorted(map(str, wanted))
    in_one_run = ingest.merge_event_updates(spark, odd_folder)
    folded = update_log.read_archive(spark, log, root)
    assert folded.exceptAll(in_one_run).count() == in_one_run.exceptAll(folded).count() == 0


def test_export_lines_read_back_as_the_same_rows(spark, odd_folder, scratch_dir):
    events = tables.event_records(spark, odd_folder).select(EVENT_COLUMNS)
    odd = events.limit(4).withColumn("n", F.row_number().over(Window.orderBy("global_event_id")))
    odd = odd.withColumn("actor1_name", F.element_at(F.array(*map(F.lit, ["tab\there", "", "é\r漢 ", "plain"])), F.col("n")))
    odd = odd.withColumn("source_url", F.when(F.col("n") == 4, "http://a.example/\r").otherwise("http://a.example/"))
    events = events.unionByName(odd.drop("n"))
    export_files.write_export_files(events, f"{scratch_dir}/files", f"{scratch_dir}/rejects")
    read = export_files.parse_events(export_files.read_export_files(spark, f"{scratch_dir}/files"), keep=())
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert rejects.count() >= 3
    together = read.unionByName(rejects)
    assert together.exceptAll(events).count() == events.exceptAll(together).count() == 0


def test_spells_end_at_a_day_without_conflict(spark):
    rows = [("A", "B", 1, 1), ("B", "A", 2, 2), ("B", "A", 2, 2), ("A", "B", 4, 3), ("A", "A", 3, 4), (None, "B", 3, 5)]
    events = spark.createDataFrame(
        [(a, b, dt.date(2026, 3, day), i, 4) for a, b, day, i in rows] + [("A", "B", dt.date(2026, 3, 3), 6, 3)],
        "actor1_country_code string, actor2_country_code string, day date, global_event_id bigint, quad_class int",
    )
    spells = conflict.country_conflict_spells(events).orderBy("start_day").collect()
    assert [(r.country_a, r.country_b, r.start_day.day, r.end_day.day, r.event_count) for r in spells] == [
        ("A", "B", 1, 2, 2),
        ("A", "B", 4, 4, 1),
    ]


def test_escalation_forecast_beats_the_constant_share(spark, small_folder):
    events = tables.event_records(spark, small_folder)
    result = conflict.escalation_forecast(events)
    assert result.holdout_error < result.baseline_error
    rows = result.forecasts.collect()
    latest = events.agg(F.max("date_added")).first()[0]
    assert {r.period_end for r in rows} == {latest - dt.timedelta(days=7 * i) for i in range(7)}
    assert all(0 <= r.probability <= 1 and (r.escalated is None) == (r.period_end == latest) for r in rows)
    assert conflict.escalation_forecast(events.limit(0)).forecasts.count() == 0


def test_pagerank_with_little_teleporting(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "B"), ("D", "A")]
    got = {r.node: r["rank"] for r in graph.pagerank(spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src string, dst string, w double"), damping=0.99).collect()}
    ranks = dict.fromkeys("ABCD", 0.25)
    for _ in range(5000):
        following = dict.fromkeys("ABCD", 0.0025)
        for a, b in edges:
            following[b] += 0.99 * ranks[a] / sum(src == a for src, _ in edges)
        ranks = following
    assert all(abs(got[n] - ranks[n]) < 1e-8 for n in ranks)


def test_export_command_needs_no_input(spark, small_folder, scratch_dir):
    run.main(["export", "--table", f"{small_folder}/event_records.parquet", "--output", f"{scratch_dir}/out", "--quarantine", f"{scratch_dir}/rejects"])
    assert spark.read.text(f"{scratch_dir}/out").count() + spark.read.parquet(f"{scratch_dir}/rejects").count() == tables.event_records(spark, small_folder).count()
