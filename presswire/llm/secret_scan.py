"""Secrets in texts: single patterns, and weak candidates that belong together.

Assignments of secrets, cloud access keys and long hexadecimal strings count by
themselves. Names of accounts, long mixed tokens and service addresses are
common in harmless text; they are reported only where complementary parts of a
credential stand close to each other.

All work is done by built-in functions. Spans count code points from 0 and
exclude their end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from presswire.llm.common import stored

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)

#: kind: (pattern, condition on a match). The first three count by themselves.
#: Where only long runs count, the pattern asks for the length, as a run has no longer one inside.
KINDS = {
    "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]{14,}", None),
    "hex": (r"[0-9a-f]{16,}", None),
    "account": (
        r"(?i:user_?name|client_?id|account_?id|login)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}",
        None,
    ),
    "key": (r"[A-Za-z0-9+/_]{24,}", lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]")),
    "endpoint": (r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", None),
}
BASE = ("assign", "access", "hex")

#: Which other parts make a weak candidate worth reporting.
COMPLEMENTS = {
    "account": ("assign", "key"),
    "key": ("access", "account", "endpoint"),
    "endpoint": ("assign", "key"),
}

SCOPE = 200  # code points between parts that belong together


def _steps(text: Column, pattern: str, condition) -> Column:
    """For each match in order: the length of the text since the match before, its own length, and whether it counts."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.struct(F.length(m).alias("length"), (condition(m) if condition else F.lit(True)).alias("counts")),
    )
    return F.when(text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), matches.alias("match")))


def locate(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows as ``row, doc_id``, and the spans of all kinds as ``row, kind, start, end``.

    ``row`` tells repeated rows apart. Texts are read once; only lengths are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            *[_steps(text, pattern, condition).alias(kind) for kind, (pattern, condition) in KINDS.items()],
        ),
        "secret-matches",
    )
    spans = None
    for kind in KINDS:
        steps = scanned.where(F.col(kind).isNotNull()).select("row", F.posexplode(kind).alias("at", "step"))
        steps = steps.where(F.col("step.match").isNotNull()).select(
            "row", F.lit(kind).alias("kind"), "at", "step.gap", "step.match.length", "step.match.counts"
        )
        spans = steps if spans is None else spans.unionByName(steps)
    end = F.sum(F.col("gap") + F.col("length")).over(W.partitionBy("row", "kind").orderBy("at"))
    spans = spans.withColumn("end", end).where("counts")
    return scanned.select("row", "doc_id"), spans.select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The spans that count by themselves, and weak ones with a complementary part within ``scope``.

    Parts meet in stretches of ``scope`` code points of one text, which hold a
    bounded number of spans; a candidate looks in all stretches from its start to its end,
    and parts are also listed in those beside their own. A weak candidate that overlaps a
    span counting by itself is part of that, and left out.
    """
    strong = F.col("kind").isin(*BASE)
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    parts = spans.select(
        F.col("row").alias("_row"), F.col("kind").alias("_kind"), F.col("start").alias("_start"), F.col("end").alias("_end"),
        F.explode(F.sequence(first - 1, last + 1)).alias("_stretch"),
    )
    weak = spans.where(~strong).withColumn("stretch", F.explode(F.sequence(first, last)))
    here = (F.col("row") == F.col("_row")) & (F.col("stretch") == F.col("_stretch"))
    overlaps = (F.col("_start") < F.col("end")) & (F.col("start") < F.col("_end"))
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits = fits | ((F.col("kind") == kind) & F.col("_kind").isin(*others))
    near = (F.col("_start") - F.col("end") <= scope) & (F.col("start") - F.col("_end") <= scope)
    covers = F.col("_kind").isin(*BASE) & overlaps
    met = weak.join(parts, here & (covers | (fits & near & ~overlaps)))
    linked = met.groupBy(*spans.columns).agg(F.bool_or(covers).alias("covered")).where("not covered").drop("covered")
    return spans.where(strong).unionByName(linked)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start, rank, end, kind`` in order, for each document.

    ``rank`` is the kind's place in ``KINDS``. Null and empty texts have no
    spans. Repeated rows are reported one by one. Only ``doc_id`` and ``text``
    are read.
    """
    rows, spans = locate(documents)
    spans = stored(spans, "secret-spans")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = (
        link_parts(spans, scope)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")
    return rows.join(found, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def summarize(found: DataFrame) -> DataFrame:
    """Counts of the spans that count by themselves, a digest of those, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id",
        *map(_count_of, BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
