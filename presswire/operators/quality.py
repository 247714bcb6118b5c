"""Data-quality reports: unknown codes, unmapped outlets, malformed URLs, file checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.functions.urls import outlet_domain, source_host
from presswire.schema import EVENT_COLUMNS


def code_consistency_report(events: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Rows per (issue, event_code) for unknown codes and base/root codes that disagree.

    A row may carry several issues; each is counted. The known-code lookup is
    a broadcast of the bounded codebook.
    """
    known = event_codes.select("event_code", F.lit(True).alias("_known"))
    rows = events.where(F.col("event_code").isNotNull()).select("event_code", "event_base_code", "event_root_code")
    flagged = rows.join(known, "event_code", "left").select(
        "event_code",
        F.filter(
            F.array(
                F.when(F.col("_known").isNull(), F.lit("unknown_code")),
                F.when(
                    ~F.coalesce(F.col("event_base_code") == F.substring("event_code", 1, 3), F.lit(False)),
                    F.lit("base_mismatch"),
                ),
                F.when(
                    ~F.coalesce(F.col("event_root_code") == F.substring("event_code", 1, 2), F.lit(False)),
                    F.lit("root_mismatch"),
                ),
            ),
            lambda x: x.isNotNull(),
        ).alias("_issues"),
    )
    return (
        flagged.select(F.explode("_issues").alias("issue"), "event_code")
        .groupBy("issue", "event_code")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def malformed_url_report(events: DataFrame) -> DataFrame:
    """Source values with no readable host, and how many events carry each."""
    bad = events.select("source_url").where(source_host(F.col("source_url")).isNull())
    return bad.groupBy("source_url").agg(F.count(F.lit(1)).alias("event_count"))


def unmapped_domain_report(
    events: DataFrame, domain_countries: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Outlet domains whose events get no country, with the reason and volume.

    Events are counted per domain first (map-side combined), so the lookups
    join one row per domain rather than one per event.
    """
    per_domain = (
        events.select(outlet_domain(source_host(F.col("source_url"))).alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    countries = country_codes.select("alpha2", "alpha3")
    looked_up = per_domain.join(domain_countries.select("domain", "alpha2"), "domain", "left").join(
        countries, "alpha2", "left"
    )
    return looked_up.where(F.col("alpha3").isNull()).select(
        "domain",
        F.when(F.col("alpha2").isNull(), F.lit("no_entry")).otherwise(F.lit("unknown_country")).alias("reason"),
        "alpha2",
        "event_count",
    )


def _folded_domain(domain: Column) -> Column:
    """Without surrounding white space, capitals and every 'www.'."""
    return outlet_domain(F.lower(F.regexp_replace(domain, r"^\s+|\s+$", "")))


def recoverable_domains(unmapped: DataFrame, entries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Outlet domains without a country that the domain file knows in another spelling or by a parent domain.

    ``unmapped`` is the result of :func:`unmapped_domain_report`, ``entries`` that of
    ``domain_entries``. The longest entry decides, the last line among equal ones; if
    its country is unknown, the domain isn't recovered. Domains with a comma or line break
    can't stand in the file and are left out.
    """
    country = F.upper(F.regexp_replace("alpha2", r"^\s+|\s+$", ""))
    known = entries.groupBy(_folded_domain(F.col("domain")).alias("matched_domain")).agg(
        F.max_by(country, "line_no").alias("alpha2")
    )
    labels = F.split("_folded", r"\.", -1)
    dropped = F.sequence(F.lit(0), F.greatest(F.size("_labels") - 2, F.lit(0)))
    names = (
        unmapped.where(~F.col("domain").rlike("[,\r\n]"))
        .select("domain", "event_count", _folded_domain(F.col("domain")).alias("_folded"))
        .select("domain", "event_count", labels.alias("_labels"))
        .select("domain", "event_count", "_labels", F.explode(dropped).alias("_dropped"))
    )
    parent = F.array_join(F.slice("_labels", F.col("_dropped") + 1, F.size("_labels")), ".")
    found = names.withColumn("matched_domain", parent).join(known, "matched_domain")
    longest = found.groupBy("domain", "event_count").agg(
        F.min_by(F.struct("matched_domain", "alpha2"), "_dropped").alias("_match")
    )
    matches = longest.select("domain", "_match.matched_domain", "_match.alpha2", "event_count")
    return matches.join(country_codes.select("alpha2"), "alpha2", "left_semi").select(
        "domain", "matched_domain", "alpha2", "event_count"
    )


def ingest_file_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per export file: lines, accepted, rejected, added-date range, late lines and null fields.

    ``parsed`` is the accepted typed rows with ``file_name`` and ``arrived_at``.
    A line is late when its ``date_added`` is more than a day before the
    file's arrival date (UTC).
    """
    totals = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines")
    )
    nulls = sum((F.col(c).isNull().cast("int") for c in EVENT_COLUMNS), F.lit(0))
    late = F.col("date_added") < F.date_sub(F.to_date(F.col("arrived_at")), 1)
    accepted = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.min("date_added").alias("min_added"),
        F.max("date_added").alias("max_added"),
        F.count(F.when(late, True)).alias("late_lines"),
        F.sum(nulls.cast("bigint")).alias("null_fields"),
    )
    report = totals.join(accepted, "file_name", "left")
    accepted_n = F.coalesce(F.col("accepted"), F.lit(0).cast("bigint"))
    return report.select(
        "file_name",
        "arrived_at",
        "lines",
        accepted_n.alias("accepted"),
        (F.col("lines") - accepted_n).alias("rejected"),
        "min_added",
        "max_added",
        F.coalesce(F.col("late_lines"), F.lit(0).cast("bigint")).alias("late_lines"),
        F.coalesce(F.col("null_fields"), F.lit(0).cast("bigint")).alias("null_fields"),
    )
