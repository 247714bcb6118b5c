"""Quality filter by weak supervision: rules vote, their reliability is estimated.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). Expectation-maximisation over the votes of the whole corpus
estimates how often each rule is right, without labels. A document stays if
the votes make good quality more probable than not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import limit_text_batches, stored
from presswire.llm.text_statistics import text_counts


def _some(count: Column) -> Column:
    return F.greatest(count, F.lit(1))


#: name: (measure, good up to, bad from). Between the two a rule abstains.
RULES = {
    "symbols": (lambda c: c["n_symbols"] / _some(c["n_words"]), 0.05, 0.25),
    "repeated_windows": (lambda c: c["n_repeat_words"] / _some(c["n_words"]), 0.1, 0.3),
    "doubled_words": (lambda c: c["n_doubled_words"] / _some(c["n_words"]), 0.05, 0.2),
    "repeated_lines": (lambda c: c["n_dup_lines"] / _some(c["n_lines"]), 0.1, 0.5),
    "capitals": (lambda c: c["n_capitals"] / _some(c["n_letters"]), 0.15, 0.5),
    "marks": (lambda c: c["n_marks"] / _some(c["word_chars"]), 0.12, 0.3),
    "top_word": (lambda c: c["top_word"] / _some(c["n_words"]), 0.15, 0.35),
}


LEAST_RATIO = 20.0


def base_failed(counts: Column) -> Column:
    """Too short (under 20 words), or over 30 % of the words in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def votes(counts: Column) -> Column:
    """The rules' votes on a text with words, as an array in the order of ``RULES``."""
    return F.array(
        *[
            F.when(measure(counts) <= good, 1).when(measure(counts) >= bad, -1).otherwise(0).cast("int")
            for measure, good, bad in RULES.values()
        ]
    )


def estimate_rules(
    patterns: np.ndarray, n: np.ndarray, rounds: int = 200, prior_rows: float = 20.0
) -> tuple[float, np.ndarray]:
    """Log odds of good quality before any vote, and for each rule those that a good and a bad vote add.

    ``patterns`` are the distinct vote vectors and ``n`` their frequencies.
    Rules vote independently given the quality. A rule looks for one fault, so
    a bad vote says much and a good one little: each rule starts out at voting
    bad on one in 200 good texts and on 30 % of the bad ones. ``prior_rows``
    imagined texts of either class hold it there, so a rule that hardly votes
    stays harmless. A good vote never counts against a text, and a bad one is
    taken to be ``LEAST_RATIO`` times likelier on a bad text at least, as a
    fault that occurs alone would otherwise pass for a trait of good texts.
    """
    cast = np.stack([patterns == 1, patterns == -1], axis=2).astype(float)
    assumed = np.array([[0.995, 0.005], [0.7, 0.3]])  # by class: good votes, bad votes
    add = np.tile(np.log(assumed[0] / assumed[1]), (patterns.shape[1], 1))
    start = np.log(4.0)
    imagined = prior_rows * assumed
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(start + (cast * add).sum((1, 2)))))
        of_class = np.stack([good * n, (1 - good) * n])
        tally = np.einsum("cp,prv->crv", of_class, cast) + imagined[:, None, :]
        rate = tally / tally.sum(2, keepdims=True)
        new = np.log(rate[0]) - np.log(rate[1])
        new = np.stack([np.maximum(new[:, 0], 0), np.minimum(new[:, 1], -np.log(LEAST_RATIO))], axis=1)
        totals = of_class.sum(1) + prior_rows * np.array([0.8, 0.2])
        moved = np.abs(new - add).max()
        add, start = new, float(np.log(totals[0] / totals[1]))
        if moved < 1e-9:
            break
    return start, add


def judge(documents: DataFrame) -> DataFrame:
    """Every document with ``counts``, ``base_failed``, ``probability`` of good quality and ``kept``.

    Other columns pass through, save that those of these four names are
    replaced. A null text counts as empty; texts under the length limit fail
    the base rules. Repeated rows get equal verdicts. Equal odds keep.
    """
    limit_text_batches(documents.sparkSession)
    counted = documents.withColumn("counts", text_counts(F.col("text")))
    return verdicts(counted, learn(counted))


def learn(counted: DataFrame) -> tuple[float, np.ndarray]:
    """Estimate the rules from all documents that pass the base rules.

    Only vote vectors and their frequencies reach the driver: at most 3 to
    the power of the number of rules.
    """
    polled = (
        counted.where(~base_failed(F.col("counts")))
        .groupBy(votes(F.col("counts")).alias("votes"))
        .count()
        .collect()
    )
    if not polled:
        return estimate_rules(np.zeros((1, len(RULES)), int), np.zeros(1))
    return estimate_rules(np.array([r["votes"] for r in polled]), np.array([r["count"] for r in polled], float))


def verdicts(counted: DataFrame, rules: tuple[float, np.ndarray]) -> DataFrame:
    start, add = rules
    cast = votes(F.col("counts"))
    odds = F.lit(start)
    for i, (good, bad) in enumerate(add.tolist()):
        odds = odds + F.when(cast[i] == 1, good).when(cast[i] == -1, bad).otherwise(0.0)
    failed = base_failed(F.col("counts"))
    return counted.withColumns(
        {
            "base_failed": failed,
            "probability": F.when(F.col("counts")["n_words"] > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0),
            "kept": ~failed & (odds >= 0),
        }
    )


def judge_ids(documents: DataFrame) -> DataFrame:
    """As ``judge``, for ``doc_id`` alone: texts are read once and only their counts are kept."""
    limit_text_batches(documents.sparkSession)
    counted = stored(documents.select("doc_id", text_counts(F.col("text")).alias("counts")), "rule-counts")
    return verdicts(counted, learn(counted))
