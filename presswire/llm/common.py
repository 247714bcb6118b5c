"""What the corpus operators share: tables, intermediate results, calibration."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.session import has_checkpoint_dir, new_work_dir
from presswire.sources.tables import read_table

#: Columns of the documents table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Texts sent to a Python worker at once; whole texts can be long.
TEXTS_PER_BATCH = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder that driver and executors share.

    It lies under ``spark.checkpoint.dir``. Only a session that runs in one
    process may leave that unset; it then gets a temporary folder.
    """
    master = spark.sparkContext.master
    if not has_checkpoint_dir(spark) and (master == "local" or master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presswire-"))
    return new_work_dir(spark, purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and written to the shared folder, for several readers."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, counted, and marked for broadcast if it has ``max_rows`` at most.

    For narrow rows (ids and short lists) that meet whole texts in a join.
    Above the bound the planner shuffles both sides instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def packed(documents: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all columns together as ``document``, safe from names that an operator adds.

    ``select("document.*")`` gives the rows back as they were.
    """
    return documents.select(*needed, F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))


def limit_text_batches(spark: SparkSession) -> None:
    """Keep the texts that a Python worker holds at once to a few megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def fit_isotonic(scored: DataFrame, score: str, label: str, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of 0/1 ``label`` on ``score`` as points to interpolate between.

    Scores are pooled in ``steps`` steps per unit and cut to [-1, 2], so the
    driver gets at most ``3 * steps + 1`` sums whatever the number of rows.
    With no rows the result is the identity on [0, 1].
    """
    step = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), F.col(score))) * steps)
    pooled = (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(step.alias("step"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("positive"))
        .toPandas()
        .sort_values("step")
    )
    if pooled.empty:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return pool_adjacent_violators(
        pooled["step"].to_numpy(float) / steps, pooled["n"].to_numpy(float), pooled["positive"].to_numpy(float)
    )


def pool_adjacent_violators(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function closest to ``positive / n``, as the ends of its steps."""
    blocks: list[list[float]] = []  # first x, last x, rows, positives
    for at, rows, hits in zip(x, n, positive):
        blocks.append([at, at, rows, hits])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, rows_, hits_ = blocks.pop()
            blocks[-1][1] = last
            blocks[-1][2] += rows_
            blocks[-1][3] += hits_
    ends = [(edge, hits / rows) for first, last, rows, hits in blocks for edge in sorted({first, last})]
    return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])
