"""What lies behind a change: bursts by actor, place and outlet, tone by topic and wording, and what tends to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswire.functions.urls import outlet_domain, source_host


def topic_burst_drivers(events: DataFrame, bursts: DataFrame, baseline_days: int = 28) -> DataFrame:
    """How much each actor country, place and outlet adds to a burst above its own usual level.

    ``bursts`` has ``date, event_code`` (see ``topic_burst_detection``). Only events
    of a burst's code, on its date and the ``baseline_days`` before, are counted;
    null is a value like any other. ``excess`` is negative for values that fell.
    """
    ages = F.sequence(F.lit(0), F.lit(baseline_days))
    days = bursts.select("date", "event_code", F.explode(ages).alias("_age")).withColumn(
        "date_added", F.date_sub("date", F.col("_age"))
    )
    values = {
        "actor": F.col("actor1_country_code"),
        "place": F.col("event_geo_country_code"),
        "outlet": outlet_domain(source_host(F.col("source_url"))),
    }
    dimensions = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()])
    in_bursts = events.join(days.select("event_code", "date_added").distinct(), ["event_code", "date_added"], "left_semi")
    counts = (
        in_bursts.select("event_code", "date_added", F.explode(dimensions).alias("_of"))
        .groupBy("event_code", "date_added", "_of.dimension", "_of.value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_burst = counts.join(days, ["event_code", "date_added"]).groupBy("date", "event_code", "dimension", "value")
    on_date = F.sum(F.when(F.col("_age") == 0, F.col("_n")).otherwise(0))
    before = F.sum(F.when(F.col("_age") > 0, F.col("_n")).otherwise(0)) / F.lit(baseline_days)
    return per_burst.agg(
        on_date.alias("event_count"), before.alias("baseline_mean"), (on_date - before).alias("excess")
    )


def tone_change_drivers(observations: DataFrame) -> DataFrame:
    """Each month's change in a country's mean tone, split into other topics and other wording.

    ``observations`` is the result of ``tone_observations``; tones that are not finite
    are left out. ``topic_effect`` is what the new mix of event codes would have
    changed at even tones, ``wording_effect`` what the new tones would have
    changed at an even mix. They add up to the change. Months without an earlier
    neighbour have no row.
    """
    monthly = (
        observations.where(F.abs("avg_tone") < float("inf"))
        .groupBy(F.trunc("date", "month").alias("month"), "media_country", "event_code")
        .agg(F.sum("avg_tone").alias("tone"), F.count(F.lit(1)).alias("n"))
    )
    # a month's sums count for itself and, as the earlier ones, for the month after it
    tone, n, none = F.col("tone"), F.col("n"), F.lit(0)
    roles = F.array(
        F.struct(F.col("month"), tone.alias("tone1"), n.alias("n1"), none.cast("double").alias("tone0"), none.cast("bigint").alias("n0")),
        F.struct(
            F.add_months("month", 1).alias("month"), none.cast("double").alias("tone1"), none.cast("bigint").alias("n1"), tone.alias("tone0"), n.alias("n0")
        ),
    )
    codes = (
        monthly.select("media_country", "event_code", F.explode(roles).alias("_r"))
        .groupBy("_r.month", "media_country", "event_code")
        .agg(*[F.sum(f"_r.{name}").alias(name) for name in ("tone1", "n1", "tone0", "n0")])
    )
    country = Window.partitionBy("month", "media_country")
    totals = {f"all_{name}": F.sum(name).over(country) for name in ("tone1", "n1", "tone0", "n0")}
    compared = codes.withColumns(totals).where("all_n1 > 0 AND all_n0 > 0")
    share1, share0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    mean1, mean0 = (F.when(F.col(f"n{i}") > 0, F.col(f"tone{i}") / F.col(f"n{i}")) for i in (1, 0))
    mean1, mean0 = F.coalesce(mean1, mean0), F.coalesce(mean0, mean1)
    return compared.groupBy("month", "media_country").agg(
        F.first(F.col("all_tone1") / F.col("all_n1")).alias("avg_tone"),
        F.first(F.col("all_tone0") / F.col("all_n0")).alias("previous_tone"),
        F.sum((share1 - share0) * (mean1 + mean0) / 2).alias("topic_effect"),
        F.sum((mean1 - mean0) * (share1 + share0) / 2).alias("wording_effect"),
    )


def event_follow_ups(events: DataFrame, days: int = 7) -> DataFrame:
    """Which kinds of events follow which between two countries within ``days`` days, and how much more often than usual.

    Kinds are two-digit root codes. Who acted on whom, and how many events a pair has on a day, doesn't
    matter. The last ``days`` days can't be judged and only count as what follows.
    A ``lift`` of 2 means that the next code follows twice as often as after any contact.
    """
    one, other = F.col("actor1_country_code"), F.col("actor2_country_code")
    counted = events.where(F.col("day").isNotNull() & F.col("event_root_code").isNotNull() & (one != other))
    contacts = counted.groupBy(F.least(one, other).alias("_a"), F.greatest(one, other).alias("_b"), "day").agg(
        F.collect_set("event_root_code").alias("_codes")
    )
    following = Window.partitionBy("_a", "_b").orderBy(F.unix_date("day")).rangeBetween(1, days)
    last_day = counted.agg(F.max("day")).scalar()
    judged = contacts.select(
        "day", "_codes", F.array_distinct(F.flatten(F.collect_list("_codes").over(following))).alias("_next")
    ).where(F.col("day") <= F.date_sub(last_day, days))
    # null stands for any code, so that one count yields the single, joint and total numbers of contacts
    any_code = F.array(F.lit(None).cast("string"))
    counts = (
        judged.select(F.explode(F.concat("_codes", any_code)).alias("event_root_code"), "_next")
        .select("event_root_code", F.explode(F.concat("_next", any_code)).alias("next_root_code"))
        .groupBy("event_root_code", "next_root_code")
        .agg(F.count(F.lit(1)).alias("followed_days"))
    )
    after, before = F.col("next_root_code"), F.col("event_root_code")
    n = F.col("followed_days")
    with_totals = counts.select(
        "*",
        F.max(F.when(after.isNull(), n)).over(Window.partitionBy("event_root_code")).alias("days"),
        F.max(F.when(before.isNull(), n)).over(Window.partitionBy("next_root_code")).alias("_usual"),
        # one row for each two codes, so a single partition stays small
        F.max(F.when(before.isNull() & after.isNull(), n)).over(Window.partitionBy()).alias("_all"),
    )
    lift = (n / F.col("days")) / (F.col("_usual") / F.col("_all"))
    return with_totals.where(before.isNotNull() & after.isNotNull()).select(
        "event_root_code", "next_root_code", "days", "followed_days", lift.alias("lift")
    )
