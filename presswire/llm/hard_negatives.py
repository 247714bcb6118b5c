"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

A score is the inner product of two vectors. Rows lie in buckets of one label
and similar length, and each bucket holds a sorted list for every coordinate.
Whoever scores high with an anchor lies at a small angle to it, which confines
each of its coordinates to a range around the anchor's own. The ranges of the
anchor's largest coordinates, looked up in the sorted lists, are intersected, and
the rows that are left are scored exactly. The score to beat rises with what a
task has found, and longer rows come first.

Spark deals rows to tasks by label and length; anchors are sent to them in
blocks of ``ANCHORS_AT_ONCE``, so all anchors meet all rows, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswire.llm.common import stored

ANCHORS_AT_ONCE = 20_000
FOCUS = 3  # coordinates looked up for each anchor and bucket


class Bucket:
    """Rows of one label, with a sorted list of their directions' values in every coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """The rows that may score ``least`` or more with the anchor, as an index; never misses one."""
        everything = slice(None)
        length = np.sqrt(anchor @ anchor)
        if least <= 0:
            return everything
        if length * self.longest * (1 + 1e-9) < least:
            return slice(0)
        widest = np.arccos(min(1.0, least / (length * self.longest)))  # angle to the anchor
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        ranges = []
        for at in focus:
            own = np.arccos(np.clip(anchor[at] / length, -1, 1))  # the anchor's angle to this axis
            low, high = np.cos(min(np.pi, own + widest)) - 1e-9, np.cos(max(0.0, own - widest)) + 1e-9
            first, last = np.searchsorted(self.values[:, at], [low, high], side="left")
            if last - first < len(self.ids) * 0.8:  # wider ranges cost more than they save
                ranges.append(self.order[first:last, at])
        if not ranges:
            return everything
        inside = np.zeros(len(self.ids), np.int8)
        for rows in ranges:
            inside[rows] += 1
        return np.flatnonzero(inside == len(ranges))

    def scores(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all rows that score ``least`` or more."""
        rows = self.candidates(anchor, least)
        scores = self.vectors[rows] @ anchor
        enough = scores >= least
        return self.ids[rows][enough], scores[enough]


def first_by_score(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by smaller id."""
    if len(ids) > k:
        enough = scores >= np.partition(scores, len(ids) - k)[len(ids) - k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, int, Bucket]]:
    """Label, dimensions and bucket of the rows of each batch."""
    for batch in batches:
        for (label, size), rows in batch.groupby(["label", batch["vector"].str.len()]):
            yield label, size, Bucket(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float))


def _search(rows: DataFrame, anchors: pd.DataFrame, same_label: bool, limits: Callable, k: int) -> DataFrame:
    """``anchor_id, upto, id, score``: for each anchor and each of its limits the ``k`` best rows under it.

    ``limits`` gives for an anchor's place in ``anchors`` a list of the least and
    the highest score allowed; the highest is returned as ``upto``.
    """
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = [np.asarray(vector, float) for vector in anchors["vector"]]

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, float, float], tuple[np.ndarray, np.ndarray]] = {}
        for label, size, bucket in _buckets(batches):
            for at in np.flatnonzero((labels == label) == same_label):
                if len(vectors[at]) != size or not (wanted := limits(at)):
                    continue
                least = []
                for low, high in wanted:
                    own = found.get((at, low, high))
                    least.append(own[1][-1] if own and len(own[1]) == k else low)
                near, scores = bucket.scores(vectors[at], min(least))
                other = near != ids[at]
                near, scores = near[other], scores[other]
                for low, high in wanted:
                    fits = (scores >= low) & (scores <= high)
                    own = found.get((at, low, high), (near[:0], scores[:0]))
                    merged = np.concatenate([own[0], near[fits]]), np.concatenate([own[1], scores[fits]])
                    found[at, low, high] = first_by_score(*merged, k)
        for (at, _, high), (near, scores) in found.items():
            yield pd.DataFrame({"anchor_id": ids[at], "upto": high, "id": near, "score": scores})

    partial = rows.select("id", "label", "vector").mapInPandas(best, "anchor_id bigint, upto double, id bigint, score double")
    order = Window.partitionBy("anchor_id", "upto").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``id, label, vector``: the rows that can take part, with whole numbers ``floor(scale * x)`` as components."""
    value = F.col("embedding")
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & value.isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    vector = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(usable).select(F.col("vec_id").alias("id"), "label", vector.alias("vector"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``; anchors are its rows for
    which ``is_anchor`` (over ``id``) holds. A score is the inner product of two
    vectors with components ``floor(scale * x)``; high scores come first, ties by
    smaller id. An anchor's positives are its ``n_positives`` best other rows of
    its label. For each of them the ``n_negatives`` best rows of other labels are
    returned whose score is from ``least_percent`` to ``most_percent`` of the
    positive's. A positive with a negative score has none.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part. Vectors meet only those with as many components. Rows
    with an anchor's own id are never its partners; other repeated rows count
    each time. Scores are exact up to 2**53. Further columns play no part.
    """
    spark = embeddings.sparkSession
    rows = scaled_vectors(embeddings, scale)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(
        rows.withColumn("length", length).repartitionByRange("label", F.desc("length"), "id").sortWithinPartitions("label", F.desc("length"), "id"),
        "vectors-by-length",
    )
    anchors = rows.where(is_anchor)
    blocks = max(1, ceil(anchors.count() / ANCHORS_AT_ONCE))
    results = []
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "vector").toPandas()
        positives = stored(
            _search(rows, some, True, lambda at: [(-np.inf, np.inf)], n_positives).select(
                "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
            ),
            "positives",
        )
        wanted: dict[int, list[tuple[float, float]]] = {}
        for anchor, score in positives.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().toPandas().itertuples(index=False):
            wanted.setdefault(anchor, []).append((least_percent * score / 100, most_percent * score / 100))
        bounds = [wanted.get(anchor, []) for anchor in some["id"]]
        negatives = _search(rows, some, False, bounds.__getitem__, n_negatives)
        matching = (F.col("near.anchor_id") == F.col("own.anchor_id")) & (F.col("upto") == F.col("positive_score") * most_percent / 100)
        results.append(
            stored(
                positives.alias("own").join(negatives.alias("near"), matching).select(
                    "own.anchor_id",
                    "positive_id",
                    F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"),
                    F.col("positive_score").cast("bigint").alias("positive_score"),
                    F.col("score").cast("bigint").alias("negative_score"),
                ),
                "hard-negatives",
            )
        )
    return reduce(DataFrame.unionByName, results)
