"""Material conflict between and within countries: how long it lasts, and whether it will grow."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MATERIAL_CONFLICT = 4  # the event class of fights, assaults and the like
HOLDOUT_WEEKS = 6


def country_conflict_spells(events: DataFrame) -> DataFrame:
    """Longest runs of consecutive days with material conflict between two countries' actors.

    Who acted on whom doesn't matter. Runs are found on one row per pair and
    day, so a pair with very many events is no burden.
    """
    one, other = F.col("actor1_country_code"), F.col("actor2_country_code")
    pair = ["country_a", "country_b"]
    rows = (
        events.where((F.col("quad_class") == MATERIAL_CONFLICT) & F.col("day").isNotNull() & (one != other))
        .select(F.least(one, other).alias("country_a"), F.greatest(one, other).alias("country_b"), "day", "global_event_id")
        .distinct()
    )
    in_order = Window.partitionBy(*pair).orderBy("day")
    days = rows.select(*pair, "day").distinct()
    # the days of a run are equally far from their place in order
    runs = days.withColumn("_run", F.unix_date("day") - F.row_number().over(in_order))
    return (
        rows.join(runs, [*pair, "day"])
        .groupBy(*pair, "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count_distinct("global_event_id").alias("event_count"),
        )
        .drop("_run")
    )


@dataclass
class EscalationForecast:
    forecasts: DataFrame
    holdout_error: float | None
    baseline_error: float | None


def weekly_conflict(events: DataFrame) -> DataFrame:
    """``country_code, age, period_end, event_count``: material conflict events per country and week.

    Weeks are counted back from the latest ``date_added`` (``age`` 0); an
    incomplete earliest one is left out. Weeks without an event count 0.
    """
    latest, earliest = events.agg(F.max("date_added"), F.min("date_added")).first()
    weeks = ((latest - earliest).days + 1) // 7 if latest else 0
    last_day = F.lit(latest).cast("date")
    counted = events.where(
        (F.col("quad_class") == MATERIAL_CONFLICT)
        & F.col("date_added").isNotNull()
        & F.col("event_geo_country_code").isNotNull()
    ).select(F.col("event_geo_country_code").alias("country_code"), "date_added", "global_event_id")
    counts = (
        counted.groupBy("country_code", F.floor(F.date_diff(last_day, "date_added") / 7).cast("int").alias("age"))
        .agg(F.count_distinct("global_event_id").alias("event_count"))
    )
    ages = F.filter(F.sequence(F.lit(0), F.lit(weeks)), lambda age: age < weeks)
    grid = counts.select("country_code").distinct().select("country_code", F.explode(ages).alias("age"))
    return grid.join(counts, ["country_code", "age"], "left").select(
        "country_code",
        "age",
        F.date_sub(last_day, F.col("age") * 7).alias("period_end"),
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
    )


def escalation_forecast(events: DataFrame) -> EscalationForecast:
    """Probability that a country has more material conflict events next week than this week.

    Forecasts cover the latest week and the six before it, whose outcomes are
    known and measure the error. A logistic regression compares the week with
    the country's earlier ones; it learns only from outcomes known when the
    first of these forecasts is made. Without two kinds of outcome to
    learn from, every forecast is their share, or a half.
    """
    by_week = Window.partitionBy("country_code").orderBy(F.desc("age"))
    count = F.col("event_count")
    usual = F.avg("event_count").over(by_week)
    recent = F.avg("event_count").over(by_week.rowsBetween(-3, 0))
    weeks = weekly_conflict(events).select(
        "*",
        (F.lead("event_count").over(by_week) > count).alias("escalated"),
        F.log1p(count).alias("level"),
        (count == 0).cast("double").alias("quiet"),
        F.log1p(usual).alias("usual_level"),
        ((count - usual) / F.sqrt(usual + 1)).alias("above_usual"),
        ((count - recent) / F.sqrt(recent + 1)).alias("above_recent"),
    )
    inputs = ["level", "quiet", "usual_level", "above_usual", "above_recent"]
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(weeks)
    train = data.where(F.col("age") > HOLDOUT_WEEKS).withColumn("label", F.col("escalated").cast("double"))
    share = train.agg(F.avg("label")).first()[0]
    current = data.where(F.col("age") <= HOLDOUT_WEEKS)
    if share is None or share in (0.0, 1.0):
        scored = current.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        model = LogisticRegression(regParam=0.01).fit(train)
        scored = model.transform(current).withColumn("probability", vector_to_array("probability")[1])
    forecasts = scored.select("country_code", "period_end", "event_count", "escalated", "probability")
    outcome = F.col("escalated").cast("double")
    constant = F.lit(0.5 if share is None else share)
    errors = forecasts.agg(F.avg((F.col("probability") - outcome) ** 2), F.avg((constant - outcome) ** 2)).first()
    log.info("conflict escalation: holdout error %s, constant share %s", *errors)
    return EscalationForecast(forecasts, *errors)
