"""Topic counting and ranking: which event codes the feed recorded most.

Counts are aggregations with map-side partial aggregation, so a hot code or
day is combined before the shuffle. Rankings run over the already-aggregated
counts, whose size per group is bounded by the codebook, and use a
``row_number`` filter that Spark plans as a per-partition group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.operators.enrich import label_event_codes


def topic_occurrences(events: DataFrame, date_column: str = "date_added") -> DataFrame:
    """``event_code, date`` per event with both present; no dedup, no root filter."""
    return events.where(F.col("event_code").isNotNull() & F.col(date_column).isNotNull()).select(
        "event_code", F.col(date_column).alias("date")
    )


def daily_event_counts(occurrences: DataFrame) -> DataFrame:
    """``date, event_code, event_count``: rows per day and code."""
    return occurrences.groupBy("date", "event_code").agg(F.count(F.lit(1)).alias("event_count"))


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order_by`` order, numbered 1..k.

    Ties are broken by the order columns only, so callers pass a total order.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)


def rank_codes(counts: DataFrame, partition_by: Sequence[str], k: int, measure: str = "event_count") -> DataFrame:
    """Top ``k`` codes per partition by ``measure`` descending, then code ascending."""
    return top_k(counts, partition_by, [F.col(measure).desc(), F.col("event_code").asc()], k)


def daily_top_topics(counts: DataFrame, event_codes: DataFrame, k: int = 5) -> DataFrame:
    """``date, rank, event_code, label, event_count``: each day's ``k`` most recorded codes.

    Only the winners are labelled, after ranking.
    """
    ranked = rank_codes(counts, ["date"], k)
    return label_event_codes(ranked, event_codes).select(
        "date", F.col("rank").cast("int").alias("rank"), "event_code", "label", "event_count"
    )


def daily_root_counts(occurrences: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Counts per day and two-digit root code, with the root's label and day share."""
    roots = occurrences.groupBy("date", F.substring("event_code", 1, 2).alias("root_code")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    day_total = F.sum("event_count").over(Window.partitionBy("date"))
    labels = event_codes.select(F.col("event_code").alias("root_code"), "label")
    return (
        roots.withColumn("share", F.col("event_count") / day_total)
        .join(labels, "root_code", "left")
        .select("date", "root_code", "label", "event_count", "share")
    )


def daily_mention_weighted_topics(events: DataFrame, k: int = 5) -> DataFrame:
    """Each day's ``k`` codes with the most press mentions (nulls count 0)."""
    counted = events.where(F.col("event_code").isNotNull() & F.col("date_added").isNotNull())
    per_code = counted.groupBy(F.col("date_added").alias("date"), "event_code").agg(
        F.coalesce(F.sum(F.col("num_mentions").cast("bigint")), F.lit(0)).alias("mentions"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return rank_codes(per_code, ["date"], k, measure="mentions").select(
        "date", F.col("rank").cast("int").alias("rank"), "event_code", "mentions", "event_count"
    )


def weekly_trending_topics(occurrences: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` codes per calendar week (weeks start on Monday)."""
    weekly = occurrences.groupBy(
        F.date_trunc("week", F.col("date")).cast("date").alias("week_start"), "event_code"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    return rank_codes(weekly, ["week_start"], k).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "event_code", "event_count"
    )


def ranked_daily_codes(occurrences: DataFrame, k: int = 5) -> DataFrame:
    """``date, rank, event_code, event_count`` for the top ``k`` codes per date."""
    return rank_codes(daily_event_counts(occurrences), ["date"], k).select(
        "date", F.col("rank").cast("int").alias("rank"), "event_code", "event_count"
    )


def new_topics_per_day(occurrences: DataFrame) -> DataFrame:
    """First date each code appeared, and its count that day.

    One aggregation: the minimum of (date, count) pairs per code picks the
    earliest day together with that day's count.
    """
    counts = daily_event_counts(occurrences)
    first = counts.groupBy("event_code").agg(F.min(F.struct("date", "event_count")).alias("m"))
    return first.select(
        "event_code", F.col("m.date").alias("first_date"), F.col("m.event_count").alias("first_day_count")
    )


def topic_burst_detection(
    counts: DataFrame,
    baseline_days: int = 28,
    min_count: int = 20,
    min_z: float = 4.0,
    flat_margin: float = 20.0,
) -> DataFrame:
    """Flag (date, code) counts far above the code's own trailing baseline.

    The baseline is the mean and population standard deviation of the code's
    counts on the ``baseline_days`` preceding dates, with missing dates as 0.
    Only dates at least ``baseline_days`` after the first date are judged.

    Missing days are handled without densifying the (date, code) grid: sums of
    counts and squared counts over the trailing range of the sparse rows give
    the zero-filled moments directly. Only present (date, code) rows can be
    flagged, since a burst needs ``event_count >= min_count`` or a count above
    a non-negative baseline.
    """
    first_date = counts.agg(F.min("date")).scalar()
    c = F.col("event_count").cast("decimal(19,0)")
    day_no = F.unix_date(F.col("date"))
    w = Window.partitionBy("event_code").orderBy(day_no).rangeBetween(-baseline_days, -1)
    moments = counts.select(
        "date",
        "event_code",
        "event_count",
        F.coalesce(F.sum(c).over(w), F.lit(0)).cast("decimal(19,0)").alias("_s1"),
        F.coalesce(F.sum(c * c).over(w), F.lit(0)).cast("decimal(36,0)").alias("_s2"),
    ).where(F.col("date") >= F.date_add(first_date, baseline_days))
    # n * sum(x^2) - sum(x)^2 is exact in integers, so a flat baseline has std exactly 0.
    n = baseline_days
    spread = F.lit(n) * F.col("_s2") - F.col("_s1") * F.col("_s1")
    judged = moments.select(
        "date",
        "event_code",
        "event_count",
        (F.col("_s1").cast("double") / F.lit(float(n))).alias("baseline_mean"),
        (F.sqrt(spread.cast("double")) / F.lit(float(n))).alias("baseline_std"),
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("event_count") - F.col("baseline_mean")) / F.col("baseline_std"))
    flagged = judged.withColumn("z", z).where(
        ((F.col("event_count") >= min_count) & (F.col("z") >= min_z))
        | ((F.col("baseline_std") == 0) & (F.col("event_count") > F.col("baseline_mean") + flat_margin))
    )
    return flagged.select("date", "event_code", "event_count", "baseline_mean", "baseline_std", "z")
