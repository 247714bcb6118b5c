"""Text quality score: kernel ridge regression on statistics of a text.

Random Fourier features approximate a Gaussian kernel over the statistics.
Every partition adds up its share of the normal equations, so training reads
all labelled rows and only sums leave the executors. Isotonic regression on
rows kept out of the fit turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import fit_isotonic, fold, limit_text_batches, stored
from presswire.llm.text_statistics import N_SHAPE_FEATURES, shape_features, text_counts


class KernelRidge:
    """Ridge regression on random Fourier features of standardised inputs."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, n_waves: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.waves = draw.normal(size=(len(mean), n_waves)) / width
        self.shifts = draw.uniform(0, 2 * np.pi, n_waves)
        self.weights = np.zeros(n_waves + 1)

    def expand(self, inputs: np.ndarray) -> np.ndarray:
        """Cosine features with a constant in front."""
        standard = np.clip((inputs - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([np.ones((len(inputs), 1)), waves])

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return self.expand(inputs) @ self.weights


def normal_equations(train: DataFrame, model: KernelRidge) -> np.ndarray:
    """``[Z'Z | Z'y]`` over all rows of ``train`` (``features``, ``label``), Z the expanded inputs.

    A partition sends one row for each row of the matrix; Spark adds them up
    before and after the shuffle.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                z = model.expand(np.vstack(batch["features"].to_numpy()))
                total = total + z.T @ np.hstack([z, batch[["label"]].to_numpy(float)])
        if not np.isscalar(total):
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    sums = (
        train.select("features", "label")
        .mapInPandas(partial, "row int, sums array<double>")
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        .orderBy("row")
        .collect()
    )
    size = len(model.weights)
    return np.array([r["sums"].toArray() for r in sums]) if sums else np.zeros((size, size + 1))


def fit(train: DataFrame, n_waves: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> KernelRidge:
    """Fit on ``train`` (``features`` array, 0/1 ``label``). Without rows every score is 0."""
    moments = train.agg(
        F.count(F.lit(1)),
        *[F.avg(F.col("features")[i]) for i in range(N_SHAPE_FEATURES)],
        *[F.stddev_pop(F.col("features")[i]) for i in range(N_SHAPE_FEATURES)],
    ).first()
    n = moments[0]
    if not n:
        return KernelRidge(np.zeros(N_SHAPE_FEATURES), np.ones(N_SHAPE_FEATURES), n_waves, width, seed)
    mean = np.array(moments[1 : 1 + N_SHAPE_FEATURES], float)
    scale = np.maximum(np.array(moments[1 + N_SHAPE_FEATURES :], float), 1e-3)
    model = KernelRidge(mean, scale, n_waves, width, seed)
    sums = normal_equations(train, model)
    penalty = np.eye(n_waves + 1) * ridge * n
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    return model


def _scorer(model: KernelRidge, points: tuple[np.ndarray, np.ndarray] | None = None):
    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype=float)
        raw = model.score(np.vstack(features.to_numpy()))
        return pd.Series(raw if points is None else np.interp(raw, *points))

    return score


def score_quality(documents: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """``doc_id, score`` for each document: the probability that its quality label is 1.

    ``labels`` has ``doc_id, quality``; only rows of documents for which
    ``may_learn`` (over ``doc_id``) holds are used. Four fifths of them fit the
    ridge scores, the rest the calibration. Null labels are skipped. Null and
    empty texts are scored alike, from counts of zero; repeated rows are scored
    one by one. Other columns of either table play no part.
    """
    limit_text_batches(documents.sparkSession)
    described = stored(
        documents.select("doc_id", text_counts(F.col("text")).alias("counts")).select(
            "doc_id", shape_features(F.col("counts")).alias("features")
        ),
        "quality-features",
    )
    known = described.where(may_learn).join(
        labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label")),
        "doc_id",
    )
    calibrates = fold(F.concat(F.lit("calibrate"), F.col("doc_id")), 5) == 0
    model = fit(known.where(~calibrates))
    ranked = known.where(calibrates).select("label", _scorer(model)("features").alias("raw"))
    points = fit_isotonic(ranked, "raw", "label")
    return described.select("doc_id", _scorer(model, points)("features").alias("score"))
