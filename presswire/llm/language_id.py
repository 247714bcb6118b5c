"""Language identification from averaged embeddings of hashed subwords.

A text is lower-cased and cut into subwords of two to four bytes that keep the
edges of words. Their hashed embeddings are averaged over the whole text and
a linear softmax turns the average into language probabilities. Stochastic
gradient descent trains both on a bounded sample of labelled texts; a
temperature calibrates the probabilities, and a threshold found on texts kept
out of training says which predictions to reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import limit_text_batches

BUCKETS = 1 << 14
UNDETERMINED = "und"

_CHUNK = 1 << 20  # bytes of a text hashed at once

#: Every byte as itself, but capitals in lower case and a space for other ASCII than letters.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def subword_counts(text: str | None) -> np.ndarray:
    """How often each hashed subword occurs in the whole text.

    A subword may begin or end with the space at a word's edge, but does not
    reach into another word.
    """
    data = b" " + (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN) + b" "
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), _CHUNK):
        part = np.frombuffer(data, np.uint8, min(_CHUNK + 3, len(data) - start), start)
        letter = part != 32
        two = part[:-1] * np.uint32(257) + part[1:]
        three = two[:-1] * np.uint32(257) + part[2:]
        four = three[:-1] * np.uint32(257) + part[3:]
        for codes, kept in (
            (two, letter[:-1] | letter[1:]),
            (three, letter[1:-1]),
            (four, letter[1:-2] & letter[2:-1]),
        ):
            found = codes[:_CHUNK][kept[:_CHUNK]]
            counts += np.bincount((found * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def first_words(text: str | None, n: int = 6) -> str:
    """A short excerpt, which joins the whole text in training so that short texts are learned too."""
    return " ".join((text or "").split(maxsplit=n)[:n])


class LanguageModel:
    """Averaged subword embeddings, a softmax over ``languages``, a temperature and a rejection threshold."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = np.array(languages, dtype=object)
        self.embeddings = draw.uniform(-1 / size, 1 / size, (BUCKETS, size))
        self.weights = np.zeros((size, len(languages)))
        self.temperature, self.reject_below = 1.0, 0.0

    def learn(self, bags: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, steps: int, seed: int = 7) -> None:
        """Stochastic gradient descent, one text at a time, with a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        for step in range(steps):
            if step % len(bags) == 0:
                order = draw.permutation(len(bags))
            k = order[step % len(bags)]
            at, share = bags[k]
            rate = 2.0 * (1 - step / steps)
            average = share @ self.embeddings[at]
            error = _softmax(average @ self.weights)
            error[answers[k]] -= 1
            back = self.weights @ error
            self.weights -= rate * np.outer(average, error)
            self.embeddings[at] -= rate * len(at) ** 0.5 * share[:, None] * back

    def logits(self, bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        table = self.embeddings @ self.weights
        return np.array([share @ table[at] for at, share in bags]).reshape(len(bags), len(self.languages))

    def calibrate(self, bags: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, precision: float) -> None:
        """Choose the temperature of least log loss, and the lowest threshold that reaches ``precision``."""
        raw = self.logits(bags)
        rows = np.arange(len(answers))
        self.temperature = min(
            np.geomspace(0.1, 10, 41), key=lambda t: -np.log(_softmax(raw / t)[rows, answers] + 1e-12).sum()
        )
        sure = _softmax(raw / self.temperature)
        order = np.argsort(-sure.max(1), kind="stable")
        right = np.cumsum(sure.argmax(1)[order] == answers[order]) / (rows + 1)
        enough = np.flatnonzero(right >= precision)
        self.reject_below = float(sure.max(1)[order][enough[-1]]) if len(enough) else 1.0


def _softmax(x: np.ndarray) -> np.ndarray:
    powers = np.exp(x - x.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _bag(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    return at, counts[at] / max(counts.sum(), 1)


def train(labelled: DataFrame, max_texts: int = 4000, steps: int = 30000, precision: float = 0.99) -> LanguageModel | None:
    """Learn from ``doc_id, text, lang`` rows; None if no row has a language.

    About ``max_texts`` texts are used, an equal number of each language as
    far as they go, chosen by a hash of ``doc_id``. Every fifth of them serves
    calibration only.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    wanted = max_texts / len(languages)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("lang") == language, wanted / n).otherwise(share)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                for part, piece in enumerate((text, first_words(text))):
                    at, shares = _bag(subword_counts(piece))
                    rows.append((doc, part, lang, at.astype("int32"), shares.astype("float32")))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "lang", "at", "shares"])

    sample = (
        labelled.where(place < share)
        .select("doc_id", "text", "lang")
        .mapInPandas(bags, "doc_id bigint, part int, lang string, at array<int>, shares array<float>")
        .toPandas()
        .sort_values(["doc_id", "part", "lang"], ignore_index=True)
    )
    model = LanguageModel(languages)
    examples = list(zip(sample["at"], sample["shares"].map(lambda s: np.asarray(s, float))))
    answers = sample["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    held = (sample["doc_id"].rank(method="dense") % 5 == 0).to_numpy()
    for_training = [e for e, out in zip(examples, held) if not out]
    if for_training:
        model.learn(for_training, answers[~held], steps)
    if held.any():
        model.calibrate([e for e, out in zip(examples, held) if out], answers[held], precision)
    return model


def identify(documents: DataFrame, may_learn: Column, **settings) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each document.

    The model learns from rows for which ``may_learn`` (over ``doc_id``)
    holds; ``settings`` go to ``train``. ``score`` is the calibrated
    probability of ``lang_pred`` and ``accepted`` tells whether it reaches the
    rejection threshold. Texts that are null or have no letter, and all texts
    if nothing could be learned, get ``und`` and 0. Repeated rows are judged
    one by one; ties take the first language in order.
    """
    limit_text_batches(documents.sparkSession)
    model = train(documents.where(may_learn), **settings)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    table = model.embeddings @ model.weights
    languages, temperature = model.languages, model.temperature

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        raw = np.zeros((len(texts), len(languages)))
        for i, text in enumerate(texts):
            counts = subword_counts(text)
            raw[i] = counts @ table / max(counts.sum(), 1)
        sure = _softmax(raw / temperature)
        return pd.DataFrame({"lang": languages[sure.argmax(1)], "score": sure.max(1)})

    return documents.select("doc_id", lettered.alias("lettered"), predict("text").alias("found")).select(
        "doc_id",
        F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("lettered") & (F.col("found.score") >= model.reject_below)).alias("accepted"),
    )
