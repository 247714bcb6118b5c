"""Enrichment of events with outlet host, domain, country and code labels.

Lookups are joins to dimension tables. The country and event-code tables are
bounded by their code sets (ISO 3166 has under 300 countries, the event
codebook a few hundred codes), so they are broadcast explicitly. The outlet
domain table has no such bound; its join is left to the planner, which
broadcasts it when its measured size is under the broadcast threshold
(adaptive execution re-checks this at run time) and otherwise sort-merge
joins, with each outlet's events dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.functions.urls import outlet_domain, source_host

#: One outlet can carry a tenth of all events; a join by domain deals each outlet's events over this many tasks.
OUTLET_SHARES = 16


def extract_source_hosts(events: DataFrame) -> DataFrame:
    """Add ``host``: the source URL's host, null when the URL is unreadable."""
    return events.withColumn("host", source_host(F.col("source_url")))


def normalize_domains(events: DataFrame) -> DataFrame:
    """Add ``host`` and ``domain`` (host with every 'www.' removed)."""
    return extract_source_hosts(events).withColumn("domain", outlet_domain(F.col("host")))


def recode_countries(domain_countries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``domain, alpha2, alpha3``: three-letter code by exact two-letter match, else null."""
    countries = country_codes.select("alpha2", "alpha3")
    return domain_countries.join(countries, "alpha2", "left").select(
        "domain", "alpha2", "alpha3"
    )


def join_domain_country(events: DataFrame, domain_countries: DataFrame) -> DataFrame:
    """Add ``domain`` and the domain file's ``alpha2`` by exact domain match."""
    with_domain = normalize_domains(events)
    return with_domain.join(domain_countries.select("domain", "alpha2"), "domain", "left")


def outlet_countries(domain_countries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``domain, media_country``: each mapped outlet's three-letter country (null if unknown)."""
    return recode_countries(domain_countries, country_codes).select(
        "domain", F.col("alpha3").alias("media_country")
    )


def attach_media_country(events: DataFrame, outlets: DataFrame) -> DataFrame:
    """All input columns plus ``media_country`` from an ``outlet_countries`` table.

    The row count is kept; the helper columns are dropped again. The lookup has each
    outlet ``OUTLET_SHARES`` times, so that no task gets all events of a large outlet, or all without one.
    """
    cols = events.columns
    shares = F.explode(F.sequence(F.lit(0), F.lit(OUTLET_SHARES - 1)))
    lookup = outlets.select(F.col("domain").alias("_domain"), "media_country", shares.alias("_share"))
    varied = [c for c in ("source_url", "global_event_id") if c in cols]
    keyed = events.withColumn("_domain", outlet_domain(source_host(F.col("source_url")))).withColumn(
        "_share", F.pmod(F.xxhash64(*varied), F.lit(OUTLET_SHARES)).cast("int")
    )
    return keyed.join(lookup, ["_domain", "_share"], "left").select(*cols, "media_country")


def with_media_country(
    events: DataFrame, domain_countries: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """All input columns plus ``media_country``, the outlet's three-letter country."""
    return attach_media_country(events, outlet_countries(domain_countries, country_codes))


def label_event_codes(events: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Add ``label`` by exact event-code match ('010' and '10' differ)."""
    return events.join(event_codes.select("event_code", "label"), "event_code", "left")


def codes_matching_keyword(event_codes: DataFrame, keyword: str) -> DataFrame:
    """Codes whose label contains ``keyword`` as a literal, case-insensitive substring."""
    return event_codes.where(F.lower("label").contains(F.lower(F.lit(keyword)))).select("event_code")


def filter_by_topic_keyword(events: DataFrame, event_codes: DataFrame, keyword: str) -> DataFrame:
    """Events whose code's label contains ``keyword``; repeats are kept."""
    matching = codes_matching_keyword(event_codes, keyword)
    return events.join(matching, "event_code", "left_semi").select(*events.columns)
