"""Models over the feed: outlet country from domain names, tone, hotspots and volume forecasts.

Training and scoring use Spark ML estimators, so features are built and
models fitted on the executors; only model coefficients and a few quality
figures reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def utf8_byte_sum(text: Column) -> Column:
    """Sum of the UTF-8 bytes of ``text`` (each byte as 0..255)."""
    hexed = F.hex(F.encode(text, "UTF-8"))
    return F.aggregate(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.length(hexed) / 2 - 1, F.lit(-1)).cast("int")),
            lambda i: F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("int"),
        ),
        F.lit(0).cast("bigint"),
        lambda acc, b: acc + b,
    )


def domain_holdout(domain: Column) -> Column:
    """Deterministic 1-in-5 holdout: lower-case UTF-8 byte sum divisible by 5."""
    return (utf8_byte_sum(F.lower(domain)) % 5) == 0


@dataclass
class ClassifierResult:
    predictions: DataFrame
    holdout_accuracy: float
    majority_baseline: float
    model: object


def _featurise(domains: DataFrame) -> DataFrame:
    """Hashed domain parts (split on dots and dashes) as the feature vector.

    Parts such as a country subdomain carry most of the signal; a domain
    with no telling part falls back to the label mix.
    """
    tokens = domains.withColumn("tokens", F.split(F.lower("domain"), r"[.\-]"))
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14).transform(tokens)


def outlet_country_classifier(labelled: DataFrame, targets: DataFrame) -> ClassifierResult:
    """Learn ``alpha3`` from domain text; predict it for ``targets`` (``domain``).

    ``labelled`` has ``domain, alpha3``. Training excludes the 1-in-5 holdout;
    the holdout accuracy and the share of the most common training label are
    reported alongside the predictions. The model is a multinomial logistic
    regression, so ``probability`` is the predicted class's probability. With
    nothing to learn from, all predictions are null and there is no model.
    """
    data = _featurise(labelled.select("domain", "alpha3")).withColumn("_holdout", domain_holdout(F.col("domain")))
    train = data.where(~F.col("_holdout"))
    holdout = data.where(F.col("_holdout"))
    most, total = train.groupBy("alpha3").count().agg(F.max("count"), F.sum("count")).first()
    if not total:
        unknown = [F.lit(None).cast("string").alias("predicted_country"), F.lit(None).cast("double").alias("probability")]
        return ClassifierResult(targets.select("domain", *unknown), 0.0, 0.0, None)
    baseline = most / total
    indexer = StringIndexer(inputCol="alpha3", outputCol="label").fit(train)
    classifier = LogisticRegression(family="multinomial", regParam=0.02, maxIter=60).fit(indexer.transform(train))
    names = F.array(*[F.lit(x) for x in indexer.labels])

    def decode(features: DataFrame) -> DataFrame:
        scored = classifier.transform(features)
        return scored.withColumn("predicted_country", F.element_at(names, (F.col("prediction") + 1).cast("int"))).withColumn(
            "confidence", F.array_max(vector_to_array("probability"))
        )

    checked = decode(holdout)
    totals = checked.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted_country") == F.col("alpha3")).cast("int")).alias("ok")
    ).first()
    accuracy = (totals["ok"] or 0) / totals["n"] if totals["n"] else 0.0
    log.info("outlet country classifier: holdout accuracy %.4f, majority baseline %.4f", accuracy, baseline)
    scored = decode(_featurise(targets.select("domain")))
    predictions = scored.select("domain", "predicted_country", F.col("confidence").alias("probability"))
    return ClassifierResult(predictions, accuracy, baseline, classifier)


@dataclass
class RegressionResult:
    predictions: DataFrame
    holdout_rmse: float | None
    mean_baseline_rmse: float | None
    model: PipelineModel | None


def tone_regression(events: DataFrame) -> RegressionResult:
    """Predict ``avg_tone`` from code family, class, score and coverage counts.

    Rows with a finite tone are used; ids divisible by 5 are held out. Missing
    numeric inputs become 0 with an indicator feature. With nothing to learn
    from, predictions are null and there is no model; with nothing held
    out, there are no errors to report.
    """
    tone = F.col("avg_tone")
    finite = tone.isNotNull() & ~F.isnan(tone) & (F.abs(tone) != F.lit(float("inf")))
    numeric = ["goldstein", "num_mentions", "num_sources", "num_articles", "quad_class"]
    rows = events.where(finite).select(
        "global_event_id",
        "avg_tone",
        F.coalesce(F.substring("event_code", 1, 2), F.lit("none")).alias("root"),
        F.coalesce(F.col("quad_class").cast("string"), F.lit("none")).alias("quad"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}") for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"m_{c}") for c in numeric],
        F.log1p(F.greatest(F.coalesce(F.col("num_mentions").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("x_logm"),
    )
    holdout_flag = (F.col("global_event_id") % 5) == 0
    train = rows.where(~holdout_flag)
    holdout = rows.where(holdout_flag)
    mean_tone = train.agg(F.avg("avg_tone")).first()[0]
    if mean_tone is None:
        unknown = F.lit(None).cast("double").alias("predicted_tone")
        return RegressionResult(holdout.select("global_event_id", "avg_tone", unknown), None, None, None)
    stages = [
        StringIndexer(inputCols=["root", "quad"], outputCols=["root_i", "quad_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["root_i", "quad_i"], outputCols=["root_v", "quad_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["root_v", "quad_v", "x_logm", *[f"x_{c}" for c in numeric], *[f"m_{c}" for c in numeric]],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="avg_tone", regParam=0.01, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(holdout).select("global_event_id", "avg_tone", F.col("prediction").alias("predicted_tone"))
    err = scored.agg(
        F.sqrt(F.avg((F.col("predicted_tone") - F.col("avg_tone")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_tone) - F.col("avg_tone")) ** 2)).alias("base"),
    ).first()
    log.info("tone regression: holdout rmse %s, mean baseline %s", err["rmse"], err["base"])
    return RegressionResult(scored, err["rmse"], err["base"], model)


def event_location_clusters(events: DataFrame, k: int = 25, seed: int = 7) -> DataFrame:
    """Hotspots: k-means over event latitude/longitude; every located event gets its cluster.

    Points are placed on the unit sphere so distances respect longitude wrap
    and convergence near the poles. Output: id, location, cluster and the
    cluster centre (as latitude/longitude) with its size. Without located
    events there are no rows.
    """
    located = events.where(F.col("event_geo_lat").isNotNull() & F.col("event_geo_long").isNotNull()).where(
        F.col("event_geo_lat").between(-90, 90) & F.col("event_geo_long").between(-180, 180)
    )
    lat = F.radians("event_geo_lat")
    lon = F.radians("event_geo_long")
    points = located.select(
        "global_event_id",
        "event_geo_lat",
        "event_geo_long",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    if located.isEmpty():
        return located.selectExpr(
            "global_event_id",
            "event_geo_lat",
            "event_geo_long",
            "int(null) as cluster",
            "double(null) as centre_lat",
            "double(null) as centre_long",
            "bigint(null) as cluster_size",
        )
    model = KMeans(k=k, seed=seed, maxIter=30).fit(assembled)
    labelled = model.transform(assembled).withColumnRenamed("prediction", "cluster")
    centres = labelled.groupBy("cluster").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"), F.count(F.lit(1)).alias("cluster_size")
    )
    centres = centres.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_lat"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("centre_long"),
        "cluster_size",
    )
    return labelled.join(F.broadcast(centres), "cluster").select(
        "global_event_id", "event_geo_lat", "event_geo_long", "cluster", "centre_lat", "centre_long", "cluster_size"
    )


def daily_volume_forecast(occurrences: DataFrame, horizon_days: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon_days`` of daily events per two-digit code family.

    Seasonal-naive with a trend-free weekday profile: the forecast for a
    future date is the family's mean count on the same weekday over the last
    ``weeks`` weeks before the last observed date (missing days count 0). The
    band is that mean plus or minus two standard deviations of those counts,
    so days outside it are unusual.
    """
    daily = occurrences.groupBy(F.substring("event_code", 1, 2).alias("root_code"), "date").agg(
        F.count(F.lit(1)).alias("n")
    )
    last = F.lit(occurrences.agg(F.max("date")).first()[0]).cast("date")
    span = weeks * 7
    history = (
        daily.select("root_code")
        .distinct()
        .select(
            "root_code",
            F.explode(F.sequence(F.date_sub(last, span - 1), last)).alias("date"),
        )
        .join(daily, ["root_code", "date"], "left")
        .select("root_code", "date", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n"))
    )
    profile = history.groupBy("root_code", F.dayofweek("date").alias("dow")).agg(
        F.avg("n").alias("expected_events"), F.stddev_pop("n").alias("_sd")
    )
    future = (
        daily.select("root_code")
        .distinct()
        .select("root_code", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("date"))
        .withColumn("dow", F.dayofweek("date"))
    )
    forecast = future.join(profile, ["root_code", "dow"])
    return forecast.select(
        "root_code",
        F.col("date").alias("forecast_date"),
        "expected_events",
        F.greatest(F.col("expected_events") - 2 * F.col("_sd"), F.lit(0.0)).alias("low"),
        (F.col("expected_events") + 2 * F.col("_sd")).alias("high"),
    )

