"""Coverage tone by outlet country, and the other per-day event profiles.

Means are plain averages of the rows in a group: partial (sum, count) pairs
are combined map-side, so each event weighs one and skewed groups are merged
before the shuffle. Outlet countries are recoded to three-letter codes before
grouping, so two two-letter codes sharing a three-letter code pool their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.functions.urls import outlet_domain, source_host


def tone_observations(events_with_country: DataFrame) -> DataFrame:
    """``event_code, media_country, avg_tone, date``: events whose outlet country is known.

    Dated by the event's own ``day``; rows missing day, code, tone or country
    are left out. NaN tones are kept.
    """
    keep = (
        F.col("day").isNotNull()
        & F.col("event_code").isNotNull()
        & F.col("avg_tone").isNotNull()
        & F.col("media_country").isNotNull()
    )
    return events_with_country.where(keep).select(
        "event_code", "media_country", "avg_tone", F.col("day").alias("date")
    )


def daily_country_tone(observations: DataFrame) -> DataFrame:
    """``date, event_code, media_country, avg_tone, event_count``."""
    return observations.groupBy("date", "event_code", "media_country").agg(
        F.avg("avg_tone").alias("avg_tone"), F.count(F.lit(1)).alias("event_count")
    )


def outlet_tone_sums(events: DataFrame, keys: tuple[str, ...] = ("day", "event_code")) -> DataFrame:
    """``domain``, ``keys``, ``tone_sum``, ``tone_count``, ``event_count``: events summed by their outlet's domain.

    Far fewer rows than events meet the outlet table afterwards, and one outlet's
    many events are combined before any shuffle.
    """
    domain = outlet_domain(source_host(F.col("source_url")))
    return events.groupBy(domain.alias("domain"), *keys).agg(
        F.sum("avg_tone").alias("tone_sum"), F.count("avg_tone").alias("tone_count"), F.count(F.lit(1)).alias("event_count")
    )


def country_tone_of_outlets(sums: DataFrame, outlets: DataFrame) -> DataFrame:
    """As :func:`daily_country_tone`, from :func:`outlet_tone_sums` and an ``outlet_countries`` table."""
    counted = F.col("day").isNotNull() & F.col("event_code").isNotNull() & (F.col("tone_count") > 0)
    known = sums.where(counted).join(outlets.where(F.col("media_country").isNotNull()), "domain")
    return known.groupBy(F.col("day").alias("date"), "event_code", "media_country").agg(
        (F.sum("tone_sum") / F.sum("tone_count")).alias("avg_tone"), F.sum("tone_count").alias("event_count")
    )


def press_tone_gap(country_tone: DataFrame) -> DataFrame:
    """How much milder each country's press is than other countries' on the same day and code, on average.

    ``country_tone`` is the result of :func:`daily_country_tone`. Each country
    weighs the same in a topic-day, and topic-days that only one covers don't
    count. Tones that are not finite are left out.
    """
    finite = country_tone.where(F.abs("avg_tone") < float("inf"))
    topic_day = Window.partitionBy("date", "event_code")
    n = F.count(F.lit(1)).over(topic_day)
    # tone less the mean of the others, in terms of the mean of all
    gap = (F.col("avg_tone") - F.avg("avg_tone").over(topic_day)) * n / (n - 1)
    gaps = finite.select("media_country", n.alias("_n"), F.when(n > 1, gap).alias("_gap")).where("_n > 1")
    return gaps.groupBy("media_country").agg(F.count(F.lit(1)).alias("topic_days"), F.avg("_gap").alias("tone_gap"))


def collect_country_tones(country_tone: DataFrame) -> DataFrame:
    """Per (date, code), the country means as one list sorted by country code.

    A list holds at most one entry per country code, so it stays small.
    """
    entry = F.struct(F.col("media_country").alias("countryCode"), F.col("avg_tone").alias("value"))
    return country_tone.groupBy("date", "event_code").agg(F.sort_array(F.collect_list(entry)).alias("countries"))


def country_tone_trailing(observations: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean tone per outlet country, for days it has observations.

    Daily (sum, count) partials are built first, so the window runs over at
    most one row per country and day.
    """
    daily = observations.groupBy("date", "media_country").agg(
        F.sum("avg_tone").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("media_country").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "date",
        "media_country",
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias(f"avg_tone_{days}d"),
        F.sum("_n").over(w).alias(f"event_count_{days}d"),
    )


def monthly_country_tone(observations: DataFrame) -> DataFrame:
    """Mean tone and observations per month of the event day and outlet country."""
    return observations.groupBy(
        F.trunc("date", "month").alias("month"), "media_country"
    ).agg(F.avg("avg_tone").alias("avg_tone"), F.count(F.lit(1)).alias("event_count"))


def tone_by_root_and_country(observations: DataFrame) -> DataFrame:
    """Mean tone per day, two-digit root code and outlet country."""
    return observations.groupBy(
        "date", F.substring("event_code", 1, 2).alias("root_code"), "media_country"
    ).agg(F.avg("avg_tone").alias("avg_tone"), F.count(F.lit(1)).alias("event_count"))


def media_country_share(events_with_country: DataFrame) -> DataFrame:
    """Each outlet country's share of a day's events with a known outlet country."""
    known = events_with_country.where(F.col("date_added").isNotNull() & F.col("media_country").isNotNull())
    counts = known.groupBy(F.col("date_added").alias("date"), "media_country").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(Window.partitionBy("date")))


def cross_border_coverage(events_with_country: DataFrame) -> DataFrame:
    """Monthly counts of outlet country by event-location country."""
    known = events_with_country.where(
        F.col("date_added").isNotNull()
        & F.col("event_geo_country_code").isNotNull()
        & F.col("media_country").isNotNull()
    )
    return known.groupBy(
        F.trunc("date_added", "month").alias("month"), "media_country", "event_geo_country_code"
    ).agg(F.count(F.lit(1)).alias("event_count"))


def actor_country_pair_daily(events: DataFrame) -> DataFrame:
    """Directed daily interactions between actor countries, with mean score and tone."""
    rows = events.where(
        F.col("day").isNotNull()
        & F.col("actor1_country_code").isNotNull()
        & F.col("actor2_country_code").isNotNull()
    )
    return rows.groupBy(F.col("day").alias("date"), "actor1_country_code", "actor2_country_code").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("goldstein").alias("avg_goldstein"),
        F.avg("avg_tone").alias("avg_tone"),
    )


def goldstein_country_daily(events: DataFrame) -> DataFrame:
    """Daily cooperation-conflict score of events initiated by each actor country."""
    rows = events.where(F.col("day").isNotNull() & F.col("actor1_country_code").isNotNull())
    return rows.groupBy(F.col("day").alias("date"), "actor1_country_code").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("goldstein").alias("avg_goldstein"),
        F.min("goldstein").alias("min_goldstein"),
        F.max("goldstein").alias("max_goldstein"),
    )


def quad_class_daily_mix(events: DataFrame) -> DataFrame:
    """Daily counts and shares of the four broad event classes."""
    rows = events.where(F.col("date_added").isNotNull() & F.col("quad_class").isNotNull())
    counts = rows.groupBy(F.col("date_added").alias("date"), "quad_class").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(Window.partitionBy("date")))


def event_geo_grid_daily(events: DataFrame) -> DataFrame:
    """Daily counts and mean tone on a one-degree grid of event locations."""
    rows = events.where(
        F.col("date_added").isNotNull() & F.col("event_geo_lat").isNotNull() & F.col("event_geo_long").isNotNull()
    )
    return rows.groupBy(
        F.col("date_added").alias("date"),
        F.floor("event_geo_lat").cast("int").alias("lat_cell"),
        F.floor("event_geo_long").cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("event_count"), F.avg("avg_tone").alias("avg_tone"))


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Events by lag in days between the event date and the day the feed added it."""
    rows = events.where(F.col("day").isNotNull() & F.col("date_added").isNotNull())
    counts = rows.groupBy(F.datediff("date_added", "day").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    # One row per distinct lag: a few thousand at most, so one window partition is cheap.
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(Window.partitionBy()))


def top_actors_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most active initiating actors, name variants folded by trim and case."""
    name = F.upper(F.regexp_replace("actor1_name", r"^\s+|\s+$", ""))
    rows = events.where(F.col("date_added").isNotNull() & F.col("actor1_name").isNotNull()).select(
        F.col("date_added").alias("date"), name.alias("actor_name")
    ).where(F.col("actor_name") != "")
    counts = rows.groupBy("date", "actor_name").agg(F.count(F.lit(1)).alias("event_count"))
    w = Window.partitionBy("date").orderBy(F.col("event_count").desc(), F.col("actor_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "actor_name", "event_count")
    )
