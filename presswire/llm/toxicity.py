"""Toxicity score: boosted trees over a few dense features of a text.

The features are densities of offensive words, how close those words stand to
the second person, and rates of capitals, punctuation and disguised spellings.
Offensive words come from a short general list and from a lexicon of words and
word beginnings that labelled toxic texts use significantly more often, which
also covers inflected forms and languages the list lacks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import fit_isotonic, fold, stored

#: Common insults that count as offensive before anything is learned.
INSULTS = frozenset(
    "asshole bastard bitch bullshit clown coward crap cretin damn disgusting dumb dumbass filth "
    "fool freak fuck fucking garbage hate idiot idiotic idiots imbecile jerk kill liar loser "
    "losers lunatic moron moronic morons pathetic pig rat scum shit shut stupid sucks trash ugly "
    "vermin worthless".split()
)

#: Forms of address, in the languages of the general list's users.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
    "tú usted ustedes vosotros tus".split()
)

#: Digits and signs that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

NEAR = 4  # words between an offensive word and a form of address

#: The score is learned from about this many labelled documents at most.
MAX_LABELLED = 100_000
#: Longer words are left out of the lexicon.
LONGEST_WORD = 40
#: A task passes its counts on when it has so many forms.
_FORMS_AT_ONCE = 1_000_000

_WORD = re.compile(r"[^\W_](?:[^\s.,;:?\"()|]*[^\W_])?")
_ODD_INSIDE = re.compile(r"[^\W\d_][\d@$!*#]+[^\W\d_]")
#: Word beginnings of these lengths can enter the lexicon; an entry for a whole word ends in a space.
_STEMS = (3, 4, 5, 6, 7, 8)

FEATURES = (
    "learned_density",
    "learned_weight",
    "learned_most",
    "listed_density",
    "listed_any",
    "near_address",
    "capitals",
    "marks",
    "disguised",
    "log_words",
)


def _forms(word: str) -> list[str]:
    return [word[:k] for k in _STEMS if len(word) >= k] + [word + " "]


def _counts(other: Counter, toxic: Counter) -> pd.DataFrame:
    forms = list(toxic.keys() | other.keys())
    return pd.DataFrame({"form": pd.Series(forms, dtype=object), "toxic": [toxic[f] for f in forms], "other": [other[f] for f in forms]})


def significance(n_toxic: int, n_other: int) -> Column:
    """Signed log-likelihood ratio of a form's frequencies ``toxic`` and ``other``; positive if toxic texts use it more."""
    toxic, other = F.col("toxic").cast("double"), F.col("other").cast("double")
    total = n_toxic + n_other
    result = F.lit(0.0)
    for seen, size in ((toxic, n_toxic), (other, n_other)):
        for observed, margin in ((seen, toxic + other), (size - seen, total - toxic - other)):
            expected = F.greatest(margin * size / total, F.lit(1e-12))
            result += 2 * F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)
    return F.when(toxic * n_other > other * n_toxic, result).otherwise(-result)


def learn_lexicon(
    labelled: DataFrame, least_significance: float = 25.0, least_share: float = 0.85, max_entries: int = 5000
) -> dict[str, float]:
    """Words and word beginnings typical of toxic texts, from ``text, label`` rows, with their log odds.

    An entry must pass the significance bound, and after weighting both
    classes alike at least ``least_share`` of the texts that use it must be
    toxic. Words of more than ``LONGEST_WORD`` letters are left out. A beginning gives way to a longer form that stands for nearly all
    its toxic texts. Of the rest the ``max_entries`` most significant ones are taken.
    """
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        return {}

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = {w.lower() for w in _WORD.findall(text or "")}
                seen[label].update({form for word in words if len(word) <= LONGEST_WORD for form in _forms(word)})
            if len(seen[0]) + len(seen[1]) > _FORMS_AT_ONCE:
                yield _counts(*seen)
                seen = Counter(), Counter()
        yield _counts(*seen)

    share = F.col("toxic") / n_toxic / (F.col("toxic") / n_toxic + F.col("other") / n_other)
    counted = stored(
        labelled.select("text", F.col("label").cast("int").alias("label"))
        .mapInPandas(tally, "form string, toxic bigint, other bigint")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= 3) & (share >= least_share)),
        "toxicity-forms",
    )
    beginnings = F.array(*[F.when(F.length("form") > k, F.substring("form", 1, k)) for k in _STEMS])
    longer = counted.select(F.explode(beginnings).alias("form"), "toxic").groupBy("form").agg(F.max("toxic").alias("longer"))
    entries = (
        counted.withColumn("weight", significance(n_toxic, n_other))
        .where(F.col("weight") >= least_significance)
        .join(longer, "form", "left")
        .where(F.col("toxic") * 0.9 > F.coalesce("longer", F.lit(0)))
        .orderBy(F.desc("weight"), F.desc("toxic"), "other", "form")
        .limit(max_entries)
        .toPandas()
    )
    odds = np.log((entries["toxic"] + 0.5) / n_toxic) - np.log((entries["other"] + 0.5) / n_other)
    return dict(zip(entries["form"], odds))


def text_features(texts: Iterable[str | None], lexicon: dict[str, float]) -> np.ndarray:
    """The values of ``FEATURES`` for each text."""
    rows = []
    for text in texts:
        text = text or ""
        words = _WORD.findall(text)
        lower = [w.lower() for w in words]
        distinct = set(lower)
        odd = {w for w in distinct if not w.isalpha() and _ODD_INSIDE.search(w)}
        plain = {w: w.translate(DISGUISE) if w in odd else w for w in distinct}
        listed = {w for w, p in plain.items() if p in INSULTS}
        learned = {}
        for w, p in plain.items():
            if found := lexicon.keys() & _forms(p):
                learned[w] = max(map(lexicon.__getitem__, found))
        bad = listed | learned.keys()
        n = max(len(words), 1)
        n_listed = weight = near = 0
        if bad:
            at = [i for i, w in enumerate(lower) if w in bad]
            n_listed = sum(lower[i] in listed for i in at)
            weight = sum(learned.get(lower[i], 0.0) for i in at)
            near = sum(not SECOND_PERSON.isdisjoint(lower[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
        rows.append(
            (
                weight / n,
                min(weight, 30),
                max(learned.values(), default=0.0),
                n_listed / n,
                min(n_listed, 5),
                near / n,
                sum(w.isupper() for w in words) / n,
                min((text.count("!") + text.count("?")) / n, 3),
                len(odd) / n,
                np.log1p(len(words)),
            )
        )
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _some_labels(known: DataFrame, max_labelled: int) -> DataFrame:
    """``known``, or a random part of about ``max_labelled`` rows by id, marked for broadcast."""
    share = max_labelled / max(known.count(), max_labelled)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(29)), 11) / float(1 << 53)
    return F.broadcast(known.where(place <= share))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, may_learn: Column, trees: int = 12, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """``doc_id, score`` for each document: the probability that its toxicity label is 1.

    ``labels`` has ``doc_id, toxic``; only rows of documents for which
    ``may_learn`` (over ``doc_id``) holds are used, four fifths for the
    lexicon and the trees, the rest for the isotonic calibration. Of more than
    ``max_labelled`` such rows a random part of about that size is used; all documents are scored. Null labels
    are skipped. Texts are read whole, whatever their length. Null and empty texts share one score; repeated rows are
    scored one by one. Without labels of both classes, all scores are the
    share of toxic labels, or 0. Other columns of either table play no part.
    """
    known = labels.where(F.col("toxic").isNotNull() & may_learn).select("doc_id", F.col("toxic").cast("int").alias("label"))
    known = _some_labels(known, max_labelled)
    calibrates = fold(F.concat(F.lit("calibrate"), F.col("doc_id")), 5) == 0
    lexicon = learn_lexicon(documents.select("doc_id", "text").join(known.where(~calibrates), "doc_id"))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts, lexicon)), dtype=object)

    described = stored(documents.select("doc_id", features("text").alias("features")), "toxicity-features").select(
        "doc_id", array_to_vector("features").alias("features")
    )
    examples = stored(
        described.join(known, "doc_id").select(
            calibrates.alias("calibrates"), vector_to_array("features").alias("features"), "label"
        ),
        "toxicity-examples",
    ).select("calibrates", array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    train = examples.where(~F.col("calibrates"))
    share = [r["label"] for r in train.select("label").distinct().collect()]
    if len(share) < 2:
        return described.select("doc_id", F.lit(share[0] if share else 0.0).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, minInstancesPerNode=8, seed=7).fit(train)
    raw = vector_to_array("probability")[1]
    points = fit_isotonic(model.transform(examples.where("calibrates")).select("label", raw.alias("raw")), "raw", "label")

    @F.pandas_udf("double")
    def calibrated(scores: pd.Series) -> pd.Series:
        return pd.Series(np.interp(scores, *points))

    return model.transform(described).select("doc_id", calibrated(raw).alias("score"))
