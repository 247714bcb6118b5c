"""Runnable batch jobs: raw export files in, documents published.

Usage::

    python -m presswire.plans.run trending --input <export files> --endpoint <store URL> \
        [--k 5] [--json-out <folder>] [--quarantine <folder>]
    python -m presswire.plans.run tone --input <export files> --domains <domain file> \
        --countries <country table> --endpoint <store URL> [--json-out ...] [--quarantine ...]
    python -m presswire.plans.run ingest --input <export files> --table <folder> --quarantine <folder>
    python -m presswire.plans.run refresh --input <landing folder> --table <typed archive> --event-codes <table> \
        --domains <domain file> --countries <country table> --endpoint <store URL> --output <folder> --checkpoint <folder>
    python -m presswire.plans.run export --table <typed Parquet table> --output <folder> --quarantine <folder>
    python -m presswire.plans.run repair-store --input <export files> --event-codes <table> \
        --domains <domain file> --countries <country table> --endpoint <store URL>
    python -m presswire.plans.run withdraw-outlet --outlet <host> --table <versioned archive> --event-codes <table> \
        --domains <domain file> --countries <country table> --endpoint <store URL>
    python -m presswire.plans.run extend-domains --table <typed archive> --domains <domain file> \
        --countries <country table> --output <folder for the new domain file>

Large export files are read by several tasks; rejected lines go
to the quarantine with file, line number and width. Documents are written as
JSON lines and published to the store from one materialised result, so the
published set and the files agree and the aggregation runs once. A missing
input or domain file, or any store error, fails the job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from presswire.operators import documents, quality
from presswire.plans import jobs, repair
from presswire.session import RECOMMENDED_CONF, materialize, use_utc
from presswire.sinks import docstore, jsonlines
from presswire.sources import export_files
from presswire.sources.domains import domain_entries, load_domain_countries, read_domain_file, write_domain_file
from presswire.streaming import jobs as stream_jobs
from presswire.streaming import refresh
from presswire.streaming.sources import read_export_file_stream


def _publish(spark: SparkSession, docs: DataFrame, endpoint: str | None, json_out: str | None, transport) -> None:
    if json_out and endpoint:
        docs = materialize(docs)
    if json_out:
        jsonlines.write_json_lines(docs, json_out)
    if endpoint:
        docstore.publish_documents(docs, endpoint, transport or docstore.HttpTransport)


def quarantine(lines: DataFrame, path: str | None) -> None:
    if path:
        export_files.validate_records(lines).write.mode("overwrite").parquet(path)


def run_trending_topics(
    spark: SparkSession,
    lines: DataFrame,
    event_codes: DataFrame,
    endpoint: str | None = None,
    k: int = 5,
    json_out: str | None = None,
    quarantine_path: str | None = None,
    transport=None,
) -> DataFrame:
    """Trending job over ``lines``; returns the published ``collection, doc_id, document`` rows."""
    use_utc(spark)
    quarantine(lines, quarantine_path)
    docs = documents.trending_store_documents(jobs.trending_topic_lists(lines, event_codes, k))
    _publish(spark, docs, endpoint, json_out, transport)
    return docs


def run_country_tone(
    spark: SparkSession,
    lines: DataFrame,
    domain_lines: DataFrame,
    country_codes: DataFrame,
    endpoint: str | None = None,
    json_out: str | None = None,
    quarantine_path: str | None = None,
    transport=None,
) -> DataFrame:
    """Country-tone job over ``lines``; returns the published documents."""
    use_utc(spark)
    quarantine(lines, quarantine_path)
    outlets = load_domain_countries(domain_lines)
    docs = documents.tone_store_documents(jobs.country_tone_lists(lines, outlets, country_codes))
    _publish(spark, docs, endpoint, json_out, transport)
    return docs


def run_ingest(spark: SparkSession, lines: DataFrame, table: str, quarantine_path: str) -> None:
    """Typed table partitioned by date added, plus the quarantine of rejected lines."""
    use_utc(spark)
    accepted = export_files.parse_events(lines)
    accepted.write.mode("overwrite").partitionBy("date_added").parquet(table)
    quarantine(lines, quarantine_path)


def run_stream(spark: SparkSession, args: argparse.Namespace, transport=None) -> None:
    """Follow the export files that land in a folder.

    The trending and tone streams append each day's result once the day closes, and
    publish its documents instead if there is an endpoint. ``refresh`` publishes every
    document that new files touch.
    """
    use_utc(spark)
    if args.job == "refresh":
        query = refresh.refresh_documents(
            read_export_file_stream(spark, args.input, files_per_trigger=None),
            spark.read.parquet(args.table),
            spark.read.parquet(args.event_codes),
            load_domain_countries(read_domain_file(spark, args.domains)),
            spark.read.parquet(args.countries),
            args.output,
            args.checkpoint,
            args.endpoint,
            transport,
            args.once,
            args.k,
        )
        stream_jobs.finish(query)
        return
    lines = read_export_file_stream(spark, args.input, numbered=False)
    if args.job == "trending-stream":
        closed_days = stream_jobs.trending_topics(lines, spark.read.parquet(args.event_codes), args.k)
        to_documents = documents.trending_store_documents
    else:
        outlets = load_domain_countries(read_domain_file(spark, args.domains))
        closed_days = stream_jobs.country_tone(lines, outlets, spark.read.parquet(args.countries))
        to_documents = documents.tone_store_documents
    if args.endpoint:
        query = stream_jobs.publish_closed_documents(
            to_documents(closed_days), args.output, args.checkpoint, args.endpoint, transport, args.once
        )
    else:
        query = stream_jobs.start(closed_days, args.output, args.checkpoint, available_now=args.once)
    stream_jobs.finish(query)


def run_extend_domains(spark: SparkSession, events: DataFrame, domain_lines: DataFrame, country_codes: DataFrame, path: str) -> None:
    """Write a domain file that also has the outlets of ``events`` it missed only by spelling or subdomain."""
    unmapped = quality.unmapped_domain_report(events, load_domain_countries(domain_lines), country_codes)
    write_domain_file(domain_lines, quality.recoverable_domains(unmapped, domain_entries(domain_lines), country_codes), path)


def run_repair(spark: SparkSession, args: argparse.Namespace, transport=None) -> None:
    """The jobs that mend the store, the archive or the domain file."""
    use_utc(spark)
    domains, countries = read_domain_file(spark, args.domains), spark.read.parquet(args.countries)
    if args.job == "extend-domains":
        run_extend_domains(spark, spark.read.parquet(args.table), domains, countries, args.output)
        return
    codes = spark.read.parquet(args.event_codes)
    if args.job == "withdraw-outlet":
        repair.run_withdraw_outlet(spark, args.table, args.outlet, codes, domains, countries, args.endpoint, transport)
    else:
        lines = export_files.read_export_files(spark, args.input)
        repair.run_store_repair(spark, lines, codes, domains, countries, args.endpoint, transport)


#: The command-line jobs of ``run_repair``, with the options that each can't do without.
REPAIRS = {
    "repair-store": ("input", "event_codes", "domains", "countries", "endpoint"),
    "withdraw-outlet": ("outlet", "table", "event_codes", "domains", "countries", "endpoint"),
    "extend-domains": ("table", "domains", "countries", "output"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="presswire.plans.run")
    parser.add_argument("job", choices=["trending", "tone", "ingest", "export", "trending-stream", "tone-stream", "refresh", *REPAIRS])
    parser.add_argument("--input", help="export files (folder or glob)")
    parser.add_argument("--endpoint", help="document store base URL")
    parser.add_argument("--k", type=int, default=5)
    parser.add_argument("--event-codes", help="Parquet table of event_code, label")
    parser.add_argument("--domains", help="outlet-domain to country file")
    parser.add_argument("--countries", help="Parquet table of alpha2, alpha3")
    parser.add_argument("--json-out")
    parser.add_argument("--quarantine")
    parser.add_argument("--table")
    parser.add_argument("--outlet", help="host of the outlet to withdraw; its subdomains go too")
    parser.add_argument("--output", help="folder for export files, or the one that a stream appends its closed days to")
    parser.add_argument("--checkpoint", help="folder that keeps a stream's progress")
    parser.add_argument("--once", action="store_true", help="end a stream once it has read the files that are there")
    args = parser.parse_args(argv)
    needed = REPAIRS.get(args.job, () if args.job == "export" else ("input",))
    missing = [f"--{name.replace('_', '-')}" for name in needed if not getattr(args, name)]
    if missing:
        parser.error(f"{args.job} needs {', '.join(missing)}")

    builder = SparkSession.builder.appName(f"presswire-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.job.endswith("-stream") or args.job == "refresh":
        run_stream(spark, args)
        return
    if args.job in REPAIRS:
        run_repair(spark, args)
        return
    if args.job == "export":
        use_utc(spark)
        export_files.write_export_files(spark.read.parquet(args.table), args.output, args.quarantine)
        return
    lines = export_files.read_export_files(spark, args.input)
    if args.job == "trending":
        codes = spark.read.parquet(args.event_codes)
        run_trending_topics(spark, lines, codes, args.endpoint, args.k, args.json_out, args.quarantine)
    elif args.job == "tone":
        domains = read_domain_file(spark, args.domains)
        countries = spark.read.parquet(args.countries)
        run_country_tone(spark, lines, domains, countries, args.endpoint, args.json_out, args.quarantine)
    else:
        run_ingest(spark, lines, args.table, args.quarantine)


def run_dedupe_archive(spark: SparkSession, archive_root: str) -> int:
    """Compact the archive's current version to one row per id; returns the new version."""
    from presswire.operators.archive import dedupe_event_archive
    from presswire.sinks import versioned

    use_utc(spark)
    current = versioned.read_current(spark, archive_root)
    if current is None:
        raise FileNotFoundError(f"no committed archive version under {archive_root}")
    return versioned.replace_table(dedupe_event_archive(current), archive_root, compact=True)


def run_merge_updates(spark: SparkSession, archive_root: str, lines: DataFrame) -> int:
    """Upsert the accepted ``lines`` into the archive as a new committed version.

    If the current version was committed as compact (one row per id), only the
    ids that the lines carry are re-decided; otherwise all are.
    """
    from presswire.operators.archive import merge_event_updates
    from presswire.sinks import versioned

    use_utc(spark)
    current = versioned.read_current(spark, archive_root)
    if current is None:
        raise FileNotFoundError(f"no committed archive version under {archive_root}")
    parsed = export_files.parse_events(lines, keep=("arrived_at", "file_name", "line_no"))
    merged = merge_event_updates(current, parsed, archive_is_compact=versioned.is_compact(spark, archive_root))
    return versioned.replace_table(merged, archive_root, compact=True)


def run_store_migration(spark: SparkSession, store_documents: DataFrame, endpoint: str, transport=None) -> DataFrame:
    """Move every (collection, date) to its date-keyed document and delete legacy copies."""
    from presswire.operators.store import dedupe_store_documents

    survivors = materialize(dedupe_store_documents(store_documents))
    docstore.migrate_to_dated_ids(survivors, store_documents, endpoint, transport or docstore.HttpTransport)
    return survivors


if __name__ == "__main__":
    main()
