"""Outlet-country enrichment and coverage-tone reports over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators import documents, drivers, enrich, outlets, quality
from presswire.operators import tone as TN
from presswire.operators.topics import rank_codes
from presswire.session import use_utc
from presswire.sources import tables
from presswire.sources.domains import domain_entries
from presswire.sources.domains import load_domain_countries as _load_domains


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_records(spark, folder)


def load_domain_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet domain to two-letter country; the last line for a domain wins."""
    use_utc(spark)
    return _load_domains(tables.domain_lines(spark, folder))


def recode_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet domains with two- and three-letter countries (null when unknown)."""
    return enrich.recode_countries(load_domain_countries(spark, folder), tables.country_codes(spark, folder))


def events_with_media_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with ``media_country``, the outlet's three-letter country."""
    events = _events(spark, folder)
    return enrich.with_media_country(
        events, load_domain_countries(spark, folder), tables.country_codes(spark, folder)
    )


def with_media_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with all its columns plus the outlet's three-letter country."""
    return events_with_media_country(spark, folder)


def extract_source_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Event id, source URL and the URL's host."""
    events = _events(spark, folder).select("global_event_id", "source_url")
    return enrich.extract_source_hosts(events)


def normalize_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Event id, host and lookup domain."""
    events = _events(spark, folder).select("global_event_id", "source_url")
    return enrich.normalize_domains(events).select("global_event_id", "host", "domain")


def join_domain_country(spark: SparkSession, folder: str) -> DataFrame:
    """Event id, domain and the domain file's two-letter country."""
    events = _events(spark, folder).select("global_event_id", "source_url")
    joined = enrich.join_domain_country(events, load_domain_countries(spark, folder))
    return joined.select("global_event_id", "domain", "alpha2")


def tone_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One tone observation per event with a known outlet country, dated by its day."""
    return TN.tone_observations(events_with_media_country(spark, folder))


def daily_country_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tone and events per event day, code and outlet country."""
    outlets_known = enrich.outlet_countries(load_domain_countries(spark, folder), tables.country_codes(spark, folder))
    return TN.country_tone_of_outlets(TN.outlet_tone_sums(_events(spark, folder)), outlets_known)


def press_tone_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much milder each country's press is than other countries' on the same topics and days."""
    return TN.press_tone_gap(daily_country_tone(spark, folder))


def collect_country_tones(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and code, the country means as one list sorted by country."""
    return TN.collect_country_tones(daily_country_tone(spark, folder))


def tone_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tone JSON document of each day and code."""
    return documents.tone_documents(documents.tone_lists(collect_country_tones(spark, folder)))


def country_tone_trailing_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean tone per outlet country and event day."""
    return TN.country_tone_trailing(tone_observations(spark, folder), 7)


def monthly_country_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean tone per outlet country, by the month of the event day."""
    return TN.monthly_country_tone(tone_observations(spark, folder))


def tone_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in a country's press tone, split into other topics and other wording."""
    return drivers.tone_change_drivers(tone_observations(spark, folder))


def tone_by_root_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean tone per two-digit code family and outlet country."""
    return TN.tone_by_root_and_country(tone_observations(spark, folder))


def media_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet country's share of a day's events with a known outlet country."""
    return TN.media_country_share(events_with_media_country(spark, folder))


def cross_border_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of outlet country by event-location country."""
    return TN.cross_border_coverage(events_with_media_country(spark, folder))


def daily_top_topics_by_media_country(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` most recorded codes per outlet country."""
    rows = events_with_media_country(spark, folder).where(
        F.col("event_code").isNotNull() & F.col("date_added").isNotNull() & F.col("media_country").isNotNull()
    )
    counts = rows.groupBy(F.col("date_added").alias("date"), "media_country", "event_code").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return rank_codes(counts, ["date", "media_country"], k).select(
        "date", "media_country", F.col("rank").cast("int").alias("rank"), "event_code", "event_count"
    )


def unmapped_domain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet domains whose events get no country, with the reason and volume."""
    return quality.unmapped_domain_report(
        _events(spark, folder), load_domain_countries(spark, folder), tables.country_codes(spark, folder)
    )


def extend_domain_file(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet domains that the domain file misses only by spelling or subdomain, with the country to add."""
    entries = domain_entries(tables.domain_lines(spark, folder))
    return quality.recoverable_domains(unmapped_domain_report(spark, folder), entries, tables.country_codes(spark, folder))


def outlet_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet domain and day added: events, mentions and mean tone."""
    return outlets.outlet_daily_volume(_events(spark, folder))


def source_diversity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day added and code: events and distinct outlet domains."""
    return outlets.source_diversity_daily(_events(spark, folder))


def approx_distinct_outlets_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct outlet domains per day added (HLL sketch)."""
    return outlets.approx_distinct_outlets_daily(_events(spark, folder))


def approx_distinct_urls_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source URLs per day added and code (HLL sketch)."""
    return outlets.approx_distinct_urls_daily(_events(spark, folder))


def daily_country_tone_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily country tone with the original fixed two-to-three-letter recoding.

    For comparing with documents produced before the country table became a
    parameter: several outlet countries land on non-ISO codes and some pairs
    pool (for example CN and CA both become CAN).
    """
    from presswire.sources.dimensions import legacy_country_codes

    events = _events(spark, folder)
    enriched = enrich.with_media_country(events, load_domain_countries(spark, folder), legacy_country_codes(spark))
    return TN.daily_country_tone(TN.tone_observations(enriched))
