"""Mixing documents to target shares of tokens by source, language and topic.

Iterative proportional fitting rakes the corpus's token counts until their
totals by source, by language and by topic all match the targets. What is
raked is one row for each combination that occurs, not the documents. A
document's chance to be sampled follows from the weight of its combination.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import packed, stored

#: Topics in order of precedence, by a pattern in the text; other texts are "general".
TOPICS = {
    "licensing": r"(?i)licen[sc]ed? under|all rights reserved|copyright",
    "software": r"(?i)\b(?:api_?key|token|password|secret)\b.{0,3}[:=]|AKIA[A-Z0-9]{10}|https?://",
    "contact": r"[\w.+-]+@[\w-]+\.[\w.]+",
}

DIMENSIONS = ("source", "lang", "topic")

#: Share of the corpus's tokens that the training corpus takes.
KEEP = 0.5


def topic(text: Column) -> Column:
    """The first topic of ``TOPICS`` whose pattern occurs in the text."""
    result = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        result = F.when(text.rlike(pattern), name).otherwise(result)
    return result


def flattened_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target share of each value: its share of the tokens raised to ``power``, scaled to one in total."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("sum"))
    total = sums.agg(F.sum(F.pow("sum", F.lit(power))).alias("total"))
    return sums.select(dimension, (F.pow("sum", F.lit(power)) / total.scalar()).alias("target"))


def given_targets(cells: DataFrame, dimension: str, targets: DataFrame) -> DataFrame:
    """The ``target`` of each value that occurs, scaled to one in total; 0 for values that ``targets`` lacks.

    If it names none of them, nothing is sampled.
    """
    present = cells.select(dimension).distinct()
    given = targets.select(F.col(dimension).alias("_value"), "target")
    known = present.join(given, present[dimension].eqNullSafe(given["_value"]), "left")
    known = known.select(dimension, F.coalesce("target", F.lit(0.0)).alias("target"))
    total = known.agg(F.nullif(F.sum("target"), F.lit(0.0))).scalar()
    return known.withColumn("target", F.coalesce(F.col("target") / total, F.lit(0.0)))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, max_rounds: int = 30
) -> DataFrame:
    """``cells`` with ``share``: the token shares closest to today's that have the target totals.

    ``cells`` has ``tokens`` by combination of values; ``targets`` maps a
    column of it to a table of that column and ``target``. Each round scales the
    shares to the targets of one column after the other, until no total is off
    by more than ``tolerance`` of its target. Targets that contradict each other
    end after ``max_rounds`` with the last column's met, and a warning.
    """
    total = cells.agg(F.sum("tokens")).scalar()
    raked = cells.withColumn("share", F.col("tokens") / total)
    for name, target in targets.items():
        raked = _with(raked, target.withColumnRenamed("target", f"{name}_target"), name)
    raked = stored(raked, "mixture-shares")
    for _ in range(max_rounds):
        raked = raked.withColumn("off", F.lit(0.0))
        for name in targets:
            sums = raked.groupBy(name).agg(F.sum("share").alias("sum"))
            factor = F.when(F.col("sum") > 0, F.col(f"{name}_target") / F.col("sum")).otherwise(1.0)
            raked = (
                _with(raked, sums, name)
                .withColumns({"off": F.greatest("off", F.abs(factor - 1)), "share": F.col("share") * factor})
                .drop("sum")
            )
        raked = stored(raked, "mixture-shares")
        worst = raked.agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    else:
        warnings.warn(f"after {max_rounds} rounds a total is still off by {worst:.1%} of its target")
    return raked.select(*cells.columns, "share")


def _with(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """Join on one column, null matching null."""
    other = right.withColumnRenamed(name, "_value")
    return left.join(other, left[name].eqNullSafe(other["_value"])).drop("_value")


def sampling_rates(
    documents: DataFrame, power: float = 0.8, keep: float | None = None, targets: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Every document with ``topic``, ``tokens`` and its ``probability`` to be sampled, beside its own columns.

    The targets of each dimension flatten the corpus's own shares with
    ``power``: 1 leaves them, 0 weighs all values alike. ``targets`` replaces
    those of the dimensions it names (source, lang, topic) by tables of that column and
    ``target``, a weight; values that a table lacks are not sampled.

    ``keep`` is the share of all tokens that the expected sample has. Combinations
    too rare for their part of it are taken whole, and the others fill the sample
    in proportion to their raked shares. Without ``keep`` the sample is the largest
    that has exactly the raked shares; a single rare combination can make that
    one very small.

    Null sources and languages count as values of their own. Texts without words
    carry no weight in the mixture and get probability 0. Columns of the three
    names are replaced.
    """
    return _rated(_described(documents), power, keep, targets or {})


def sampling_rates_by_id(documents: DataFrame, power: float = 0.8, keep: float | None = None) -> DataFrame:
    """As ``sampling_rates``, for ``doc_id``, ``source`` and ``lang`` alone: texts are read once."""
    narrow = _described(documents).select("doc_id", *DIMENSIONS, "tokens")
    return _rated(stored(narrow, "mixture-documents"), power, keep, {})


def _described(documents: DataFrame) -> DataFrame:
    words = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    return documents.withColumns({"topic": topic(F.coalesce("text", F.lit(""))), "tokens": words.cast("bigint")})


def _scale(raked: DataFrame, keep: float | None) -> float | None:
    """What to multiply each combination's growth (``share`` over ``tokens``) by for its probability, at most 1.

    Starts as if no combination were too rare, and makes up for what those that
    are lack. The scale only rises, and ends at the one that gives ``keep``.
    """
    growth = F.col("share") / F.col("tokens")
    if keep is None:
        return raked.agg(1 / F.nullif(F.max(growth), F.lit(0.0))).first()[0] or 0.0
    scale = 0.0
    while True:
        whole = growth * scale >= 1
        sums = raked.agg(
            F.sum("tokens").alias("all"),
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("whole"),
            F.sum(F.when(~whole, F.col("share"))).alias("others"),
        ).first()
        if not sums["others"]:
            return scale
        higher = (keep * sums["all"] - sums["whole"]) / sums["others"]
        if higher <= scale * (1 + 1e-9):
            return scale
        scale = higher


def _rated(described: DataFrame, power: float, keep: float | None, given: dict[str, DataFrame]) -> DataFrame:
    cells = stored(
        described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mixture-cells"
    )
    targets = {
        name: given_targets(cells, name, given[name]) if name in given else flattened_targets(cells, name, power)
        for name in DIMENSIONS
    }
    raked = rake(cells, targets)
    rate = F.col("share") / F.col("tokens") * F.lit(_scale(raked, keep))
    rates = raked.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], rate.alias("_rate"))
    same = [described[d].eqNullSafe(rates[f"_{d}"]) for d in DIMENSIONS]
    rated = described.join(rates, same, "left")
    chance = F.when(F.col("tokens") > 0, F.least(F.col("_rate"), F.lit(1.0))).otherwise(0.0)
    return rated.withColumn("probability", chance).drop("_rate", *[f"_{d}" for d in DIMENSIONS])


def sampled(seed: int = 17) -> Column:
    """Whether a document is in the sample: its id's hash, as a number from 0 to 1, is below ``probability``.

    Repeated rows share a decision, and a rerun or retried task decides alike.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    return place < F.col("probability")


def mix(
    documents: DataFrame,
    power: float = 0.8,
    seed: int = 17,
    keep: float | None = None,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The sampled documents, with their own columns, whatever their names."""
    needed = packed(documents, "doc_id", "text", "source", "lang")
    return sampling_rates(needed, power, keep, targets).where(sampled(seed)).select("document.*")
