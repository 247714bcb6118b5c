"""Per-day event profiles and data-quality reports over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswire.operators import archive, conflict, drivers, outlets, quality
from presswire.operators import tone as TN
from presswire.operators.topics import topic_occurrences
from presswire.session import use_utc
from presswire.sources import tables


def _events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_records(spark, folder)


def actor_country_pair_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Directed daily interactions between actor countries, with mean cooperation score and tone."""
    return TN.actor_country_pair_daily(_events(spark, folder))


def goldstein_country_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cooperation-conflict score (mean, min, max) of events each actor country initiated."""
    return TN.goldstein_country_daily(_events(spark, folder))


def quad_class_daily_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts and shares of the four broad event classes."""
    return TN.quad_class_daily_mix(_events(spark, folder))


def event_geo_grid_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event counts and mean tone on a one-degree grid of event locations."""
    return TN.event_geo_grid_daily(_events(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events by the lag in days between the event and the day the feed added it."""
    return TN.late_arrival_profile(_events(spark, folder))


def top_actors_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's most active initiating actors, name variants folded by trim and case."""
    return TN.top_actors_daily(_events(spark, folder), k)


def code_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per event code with an unknown code or a base/root code that disagrees."""
    return quality.code_consistency_report(_events(spark, folder), tables.event_codes(spark, folder))


def malformed_url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source values with no readable host, with how many events carry each."""
    return quality.malformed_url_report(_events(spark, folder))


def approx_daily_heavy_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's event codes holding at least 5% of its events, with their counts."""
    return outlets.approx_daily_heavy_topics(topic_occurrences(_events(spark, folder)))


def approx_tone_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per two-digit code family."""
    return outlets.approx_tone_quantiles(_events(spark, folder))


def dedupe_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per event id (see :func:`presswire.operators.archive.dedupe_event_archive`)."""
    return archive.dedupe_event_archive(_events(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids stored more than once, with copies, versions and first/last date added."""
    return archive.duplicate_event_report(_events(spark, folder))


def country_conflict_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of days with material conflict between two countries' actors."""
    return conflict.country_conflict_spells(_events(spark, folder))


def event_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of events follow which between two countries within a week, more often than usual."""
    return drivers.event_follow_ups(_events(spark, folder))
