"""Personal data in texts: addresses, card and phone numbers that well-formed patterns or boosted trees recognise.

Well-formed matches always count. Looser patterns propose further spans, such as
phone numbers without a country code or mail addresses written out in words,
which may overlap. Nobody has labelled those, so boosted trees learn from the
well-formed matches what personal data looks like by format and surroundings,
without the mark or check digit that makes a match well-formed; proposals that
fail the checks are the counterexamples. A proposal is added where its calibrated
probability reaches the threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import fit_isotonic, fold, stored

KINDS = ("email", "ip", "card", "phone")

#: A proposal counts from this probability on.
THRESHOLD = 0.8
#: The trees learn from about this many spans at most, whatever the number of documents.
MAX_EXAMPLES = 200_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# no address starts within a run of digits: if the whole run doesn't fit, no part of it does
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE_AT = re.compile(r"@|\x20?[\[({]\x20?at\x20?[\])}]\x20?|\x20at\x20", re.IGNORECASE)
_LOOSE_DOMAIN = re.compile(
    r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63})*", re.IGNORECASE
)
_LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,4}(?:\x20?[\[(]?\.[\])]?\x20?[0-9]{1,4}){3}")
_LOOSE_NUMBER = re.compile(r"(?<![A-Za-z0-9])[(+]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+(?![A-Za-z0-9])")

_MAY_HOLD = re.compile(r"[0-9@]|[\x20\[({]dot[\x20\])}]", re.IGNORECASE)

#: Words that announce personal data, by kind, in the languages of common web texts.
CUES = {
    "email": ("mail", "contact", "kontakt", "write to", "correo", "courriel"),
    "ip": ("address", "host", "server", "login", "from", "ip"),
    "card": ("card", "visa", "master", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "ruf", "handy", "móvil"),
}
_AROUND = 40  # characters before a span in which a cue counts

FEATURES = (
    *KINDS,
    "digits",
    "groups",
    "longest_group",
    "shortest_group",
    "letters",
    "marks",
    "distinct_digits",
    "joined_left",
    "joined_right",
    "cue",
    "digits_around",
)

Span = tuple[int, int, int]  # start, place in KINDS, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _emails(text: str) -> Iterator[Span]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, 0, end
        at = text.find("@", max(at + 1, end))


def well_formed(text: str) -> list[Span]:
    """Matches that count by themselves, by start, then kind; leftmost, without overlap within a kind."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(map(_at_most_255, match.group().split("."))):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() <= 37 and 12 <= len(digits := _digits(match.group())) <= 19 and _passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[Span]:
    """Spans that may be personal data by looser patterns; they overlap each other and well-formed ones."""
    spelled_out = re.search(r"[\x20\[({]dot[\x20\])}]", text, re.IGNORECASE)
    if spelled_out or "@" in text:
        for at in _LOOSE_AT.finditer(text):
            domain = _LOOSE_DOMAIN.match(text, at.end())
            if not domain or (at.group().lower() == " at " and " dot " not in domain.group().lower()):
                continue
            start = at.start()
            while start > max(0, at.start() - 64) and text[start - 1] in _LOCAL:
                start -= 1
            if start < at.start():
                yield start, 0, domain.end()
    for match in _LOOSE_IP.finditer(text):
        yield match.start(), 1, match.end()
    for match in _LOOSE_NUMBER.finditer(text):
        n = len(_digits(match.group()))
        if 12 <= n <= 19:
            yield match.start(), 2, match.end()
        if n <= 15:
            yield match.start(), 3, match.end()


def describe(text: str, span: Span) -> list[float]:
    """The values of ``FEATURES`` for a span. A leading plus sign and check digits play no part."""
    start, kind, end = span
    inside = text[start:end].lstrip("+")
    groups = re.findall("[0-9]+", inside)
    digits = "".join(groups)
    letters = sum(map(str.isalpha, inside))
    before, after = text[max(0, start - _AROUND) : start], text[end : end + _AROUND]
    lengths = list(map(len, groups)) or [0]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        min(len(digits), 40),
        min(len(groups), 20),
        min(max(lengths), 40),
        min(min(lengths), 40),
        min(letters, 60),
        min(len(inside) - len(digits) - letters, 40),
        len(set(digits)),
        float(before[-1:].isalnum() or before[-1:] in ("-", "/", "_", "=", ".", "$", "#") and before != ""),
        float(after[:1].isalnum() or after[:1] in ("-", "/", "_", "=", "%") and after != ""),
        float(any(cue in before.lower() for cue in CUES[KINDS[kind]])),
        sum(map(str.isdigit, before + after)),
    ]


def _overlaps(span: Span, others: list[Span]) -> bool:
    """Whether a span overlaps one of ``others``, which are sorted and don't overlap each other."""
    at = bisect_left(others, (span[2],))
    return at > 0 and others[at - 1][2] > span[0]


def _examined(text: str | None) -> tuple[list[Span], list[Span], list[list[float]], list[list[float]]]:
    """Well-formed spans and further proposals of a text, with their features."""
    if not text or not _MAY_HOLD.search(text):
        return [], [], [], []
    certain = well_formed(text)
    joined: list[Span] = []  # well-formed spans of all kinds, merged where they overlap
    for start, kind, end in certain:
        if joined and joined[-1][2] > start:
            joined[-1] = (joined[-1][0], joined[-1][1], max(joined[-1][2], end))
        else:
            joined.append((start, kind, end))
    possible = sorted({span for span in proposals(text) if not _overlaps(span, joined)})
    return certain, possible, [describe(text, s) for s in certain], [describe(text, s) for s in possible]


_SPANS = "array<struct<start:bigint,kind:bigint,end:bigint>>"


def _structs(name: str) -> Column:
    """Spans from three parallel arrays, which pass between Python and Spark faster than structs."""
    parts = [F.col(f"found.{name}_{part}").alias(part) for part in ("start", "kind", "end")]
    return F.arrays_zip(*parts).cast(_SPANS).alias(name)


def _examine(documents: DataFrame) -> DataFrame:
    """``row, doc_id, certain, possible, certain_features, possible_features``; ``row`` numbers the rows."""
    names = [f"{group}_{part}" for group in ("certain", "possible") for part in ("start", "kind", "end")]
    features = ["certain_features", "possible_features"]

    @F.pandas_udf(", ".join([*(f"{n} array<bigint>" for n in names), *(f"{n} array<double>" for n in features)]))
    def examined(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            certain, possible, *described = _examined(text)
            spans = [list(part) for group in (certain, possible) for part in (zip(*group) if group else ((), (), ()))]
            rows.append((*spans, *([x for values in d for x in values] for d in described)))
        return pd.DataFrame(rows, columns=[*names, *features])

    found = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), examined("text").alias("found"))
    return found.select("row", "doc_id", _structs("certain"), _structs("possible"), *[F.col(f"found.{n}") for n in features])


def _candidates(examined: DataFrame, group: str) -> DataFrame:
    """``row, place, features``: one row per span of a group."""
    width = len(FEATURES)
    spans = examined.where(F.size(group) > 0).select("row", f"{group}_features", F.posexplode(group).alias("place", "span"))
    return spans.select("row", "place", F.slice(f"{group}_features", F.col("place") * width + 1, width).alias("features"))


def _score(examined: DataFrame, trees: int, max_examples: int) -> DataFrame | None:
    """``row, place, score`` of the proposals; None if there is nothing to learn from or to score."""
    examples = stored(
        _candidates(examined, "certain").withColumn("label", F.lit(1.0)).unionByName(_candidates(examined, "possible").withColumn("label", F.lit(0.0))),
        "personal-data-examples",
    )
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    hashed = F.pmod(F.xxhash64("row", "place", "label"), F.lit(1 << 30)) / (1 << 30)
    some = examples.where(hashed <= max_examples / sum(sizes.values())).withColumn("features", array_to_vector("features"))
    calibrates = fold(F.col("row"), 5) == 0
    train = some.where(~calibrates)
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(train)
    raw = vector_to_array("probability")[1]
    held_out = some.where(calibrates)
    held_out = train if held_out.isEmpty() else held_out
    points = fit_isotonic(model.transform(held_out).select("label", raw.alias("raw")), "raw", "label")

    @F.pandas_udf("double")
    def calibrated(scores: pd.Series) -> pd.Series:
        return pd.Series(np.interp(scores, *points))

    possible = examples.where("label = 0").withColumn("features", array_to_vector("features"))
    return model.transform(possible).select("row", "place", calibrated(raw).alias("score"))


def _best_apart(spans: Column) -> Column:
    """Of overlapping ``score, start, kind, end`` the likeliest, then the earliest."""

    @F.pandas_udf(_SPANS)
    def chosen(rows: pd.Series) -> pd.Series:
        results = []
        for row in rows:
            taken: list[Span] = []
            for s in sorted(row, key=lambda s: (-s["score"], s["start"], s["kind"], s["end"])):
                span = (s["start"], s["kind"], s["end"])
                if not _overlaps(span, taken):
                    taken.insert(bisect_left(taken, span), span)
            results.append([{"start": start, "kind": kind, "end": end} for start, kind, end in taken])
        return pd.Series(results, dtype=object)

    return chosen(spans)


def find_personal_data(
    documents: DataFrame, threshold: float = THRESHOLD, trees: int = 12, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """``doc_id, certain, added`` for each row of ``documents``: spans of personal data.

    A span has ``start``, ``kind`` (a place in ``KINDS``) and ``end`` (exclusive),
    in code points, and spans are in that order. ``certain`` holds the
    well-formed ones, of which those of different kinds may overlap: mail addresses, IP addresses with parts up to 255,
    card numbers of 12 to 19 digits with a right check digit, and phone numbers
    with a plus sign and 9 to 15 digits. ``added`` holds the proposals from
    ``threshold`` on; they overlap neither each other nor those.

    The trees learn from about ``max_examples`` spans of all documents. Where
    all proposals are well-formed, or none is, nothing is added. Texts are searched whole,
    whatever their length; null and empty ones have no spans. Repeated rows are
    treated one by one. Only ``doc_id`` and ``text`` are read.
    """
    examined = stored(_examine(documents), "personal-data")
    scored = _score(examined, trees, max_examples)
    none = F.array().cast(_SPANS)
    if scored is None:
        return examined.select("doc_id", "certain", none.alias("added"))
    likely = scored.where(F.col("score") >= threshold)
    of_row = examined.select("row", F.posexplode("possible").alias("place", "span")).join(likely, ["row", "place"])
    added = of_row.groupBy("row").agg(F.collect_list(F.struct("score", "span.*")).alias("spans"))
    added = added.select("row", _best_apart(F.col("spans")).alias("added"))
    return examined.join(added, "row", "left").select("doc_id", "certain", F.coalesce("added", none).alias("added"))


def summarize(found: DataFrame) -> DataFrame:
    """``n_<kind>`` of the well-formed spans, a digest of them, and all spans as text, for each document.

    Spans are written ``kind:start:end``, joined by commas.
    """
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"]))
        return F.array_join(each, ",")

    certain = F.col("certain")
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(certain, "added"))).alias("spans"),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, of the first one's kind."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, rows: pd.Series) -> pd.Series:
        results = []
        for text, row in zip(texts, rows):
            if text is None or row is None:
                results.append(text)
                continue
            parts, at = [], 0
            for s in sorted(row, key=lambda s: (s["start"], s["kind"])):
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"[{KINDS[s['kind']]}]"]
                at = max(at, s["end"])
            results.append("".join(parts) + text[at:])
        return pd.Series(results, dtype=object)

    return redacted(text, spans)
