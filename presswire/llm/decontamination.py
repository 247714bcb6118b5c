"""Finding benchmark items in training documents.

The test items form a BM25 inverted index, which every worker gets. Each
passage of each document is a query. Posting lists are cut into blocks with
their largest scores, so that a search (weak AND over block maxima) skips
items that cannot reach the threshold, yet returns every item that does. A
retrieved item is reported if the document repeats its question and answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import broadcast_if_small, limit_text_batches, stored

_WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
BLOCK = 16  # postings in a block


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(tokens: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    if len(tokens) <= SHINGLE:
        return {tuple(tokens)} if tokens else set()
    return set(zip(*(tokens[k:] for k in range(SHINGLE))))


def split_answer(text: str | None) -> tuple[str, str]:
    """An item's question and answer: all up to the last line or, on one line, the last sentence."""
    text = (text or "").strip()
    cut = text.rfind("\n")
    if cut < 0:
        cut = max(text.rfind(mark, 0, len(text) - 1) for mark in (". ", "? ", "! "))
    return (text[: cut + 1].strip(), text[cut + 1 :].strip()) if cut >= 0 else (text, "")


@dataclass
class Postings:
    """The items that use one word, in order, with their scores for it and each block's last item and top score."""

    items: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    block_ends: list[int] = field(default_factory=list)
    block_tops: list[float] = field(default_factory=list)
    top: float = 0.0

    def finish(self) -> None:
        for at in range(0, len(self.items), BLOCK):
            self.block_ends.append(self.items[at : at + BLOCK][-1])
            self.block_tops.append(max(self.scores[at : at + BLOCK]))
        self.top = max(self.block_tops)


@dataclass
class WordStatistics:
    """What BM25 weighs words by: the number of items, their mean length, and how many of them use each word."""

    items: int
    mean_length: float
    used: Mapping[str, int]


class ItemIndex:
    """BM25 over test items, with each item's scores divided by what its own text scores.

    A passage that holds all of an item's words scores 1 or so whatever the
    item's length, which gives one threshold a meaning for all items. An index of
    some of the items needs the ``statistics`` of all of them.
    """

    def __init__(
        self,
        texts: list[str | None],
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
        statistics: WordStatistics | None = None,
    ):
        self.threshold = threshold
        tokens = [words(t) for t in texts]
        if statistics is None:
            mean = sum(map(len, tokens)) / max(len(tokens), 1) or 1.0
            statistics = WordStatistics(len(texts), mean, Counter(w for t in tokens for w in set(t)))
        n_items, mean, used = statistics.items, statistics.mean_length, statistics.used
        self.postings: dict[str, Postings] = defaultdict(Postings)
        self.telling: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.needed: list[float] = []
        for item, own in enumerate(tokens):
            counts = Counter(own)
            weight = {
                w: math.log(1 + (n_items - used[w] + 0.5) / (used[w] + 0.5))
                * n * (k1 + 1) / (n + k1 * (1 - b + b * len(own) / mean))
                for w, n in counts.items()
            }
            total = sum(weight.values())
            for w, score in weight.items():
                self.postings[w].items.append(item)
                self.postings[w].scores.append(score / total)
            # Long words are the rarest. Those that make up most of the item's score tell it from chance:
            # the threshold is out of reach unless they score what is left once all others are present.
            told = 0.0
            for w in sorted(weight, key=lambda w: (-len(w), w)):
                self.telling[w].append((item, weight[w] / total))
                told += weight[w] / total
                if told >= threshold:
                    break
            self.needed.append(threshold - (1 - told) - 1e-9)
        for found in self.postings.values():
            found.finish()
        self.postings = dict(self.postings)
        self.longest = max(map(len, tokens), default=0)

    def may_find(self, passage: list[str]) -> bool:
        """Whether the telling words of any item suffice for it to reach the threshold."""
        scores: dict[int, float] = defaultdict(float)
        for word in self.telling.keys() & passage:
            for item, score in self.telling[word]:
                scores[item] += score
        return any(score >= self.needed[item] for item, score in scores.items())

    def search(self, passage: set[str]) -> list[tuple[int, float]]:
        """All items that reach the threshold for the passage's words, with their scores."""
        threshold = self.threshold
        cursors = [[self.postings[w], 0] for w in passage if w in self.postings]  # postings, place
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0].items[c[1]])
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c[0].top
                if bound >= threshold:
                    pivot = c[0].items[c[1]]
                    break
            if pivot is None:
                return found
            ahead = [c for c in cursors if c[0].items[c[1]] <= pivot]
            blocks = [bisect_left(c[0].block_ends, pivot) for c in ahead]
            tops = [c[0].block_tops[k] if k < len(c[0].block_tops) else 0.0 for c, k in zip(ahead, blocks)]
            if sum(tops) < threshold:
                # no item up to the end of the nearest of these blocks, or before the next cursor, can qualify
                ends = [c[0].block_ends[k] for c, k in zip(ahead, blocks) if k < len(c[0].block_ends)]
                others = [c[0].items[c[1]] for c in cursors if c[0].items[c[1]] > pivot]
                target = max(min([e + 1 for e in ends] + others), pivot + 1)
            else:
                score = 0.0
                for c in ahead:
                    c[1] = bisect_left(c[0].items, pivot)
                    if c[1] < len(c[0].items) and c[0].items[c[1]] == pivot:
                        score += c[0].scores[c[1]]
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            for c in ahead:
                c[1] = bisect_left(c[0].items, target)
            cursors = [c for c in cursors if c[1] < len(c[0].items)]
        return found


@dataclass
class Match:
    """An item found in a document: its number, BM25 score, and how much of its question and answer recurs."""

    item: int
    score: float
    question_overlap: float
    answer_overlap: float


class ItemFinder:
    """Finds items in whole texts: retrieves by passage, then verifies."""

    def __init__(
        self, texts: list[str | None], threshold: float, overlap: float, statistics: WordStatistics | None = None
    ):
        self.index = ItemIndex(texts, threshold, statistics=statistics)
        self.overlap = overlap
        parts = [tuple(map(words, split_answer(t))) for t in texts]
        self.questions = [shingles(q) for q, _ in parts]
        self.answers = [shingles(a) for _, a in parts]

    def find(self, text: str | None) -> list[Match]:
        """Items whose question and answer both recur in one passage, each with its best passage.

        Passages overlap by half and are twice as long as the longest item, so
        one of them holds any item whole.
        """
        tokens = words(text)
        step = max(self.index.longest, SHINGLE)
        best: dict[int, Match] = {}
        for start in range(0, max(len(tokens) - step, 1), step):
            passage = tokens[start : start + 2 * step]
            if not self.index.may_find(passage):
                continue
            for item, score in self.index.search(set(passage)):
                own = shingles(passage)
                question, answer = (_share(part[item], own, passage) for part in (self.questions, self.answers))
                if min(question, answer) >= self.overlap and (item not in best or best[item].score < score):
                    best[item] = Match(item, score, question, answer)
        return [best[item] for item in sorted(best)]


def _share(wanted: set[tuple[str, ...]], found: set[tuple[str, ...]], passage: list[str]) -> float:
    """Which share of ``wanted`` runs of words the passage has; 1 for none."""
    if not wanted:
        return 1.0
    if len(wanted) == 1 and len(run := next(iter(wanted))) < SHINGLE:
        return float(any(tuple(passage[i : i + len(run)]) == run for i in range(len(passage))))
    return len(wanted & found) / len(wanted)


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8, items_at_once: int = 50_000
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each item that a document contains.

    ``benchmark`` has ``item_id, text``. Items are indexed ``items_at_once`` at
    a time, each time against all documents, so an index has a bounded size;
    words are weighed by their use in all items.
    ``threshold`` is the least share of an item's own BM25 score, ``overlap``
    the least share of its five-word runs. Items without words match nothing,
    as do null and empty texts; repeated rows are reported one by one. Other
    columns play no part.
    """
    limit_text_batches(documents.sparkSession)
    n = benchmark.count()
    blocks = max(-(-n // items_at_once), 1)
    weigh = _statistics_by_block(benchmark, blocks) if blocks > 1 else lambda block: None
    found = [_find_block(documents, benchmark, k, blocks, threshold, overlap, weigh(k)) for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(blocks))


def _statistics_by_block(benchmark: DataFrame, blocks: int) -> Callable[[int], WordStatistics]:
    """For a block's number the statistics of all items, with the counts of the words that the block uses."""

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    items = stored(benchmark.select(_block(blocks).alias("block"), split("text").alias("words")), "benchmark-words")
    items = items.where(F.size("words") > 0)
    totals = items.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    each = items.select("block", F.explode(F.array_distinct("words")).alias("word"))
    used = stored(each.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks")), "benchmark-word-counts")

    def of_block(block: int) -> WordStatistics:
        own = used.where(F.array_contains("blocks", F.lit(block).cast("bigint"))).select("word", "n").collect()
        return WordStatistics(totals["n"], totals["mean"] or 1.0, {r["word"]: r["n"] for r in own})

    return of_block


def _find_block(
    documents: DataFrame,
    benchmark: DataFrame,
    block: int,
    blocks: int,
    threshold: float,
    overlap: float,
    statistics: WordStatistics | None,
) -> DataFrame:
    items = benchmark.where(_block(blocks) == block).select(F.col("item_id").cast("string"), "text").collect()
    items = [(r["item_id"], r["text"]) for r in items if words(r["text"])]
    finder = ItemFinder([text for _, text in items], threshold, overlap, statistics)
    ids = [item_id for item_id, _ in items]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, ids[m.item], m.score, m.question_overlap, m.answer_overlap)
                for doc, text in zip(batch["doc_id"], batch["text"])
                for m in finder.find(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    # ids travel as text: pandas would turn a column of numbers and nulls into floats
    found = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        search, "doc_id string, item_id string, score double, question_overlap double, answer_overlap double"
    )
    return found.withColumns({name: F.col(name).cast("bigint") for name in ("doc_id", "item_id")})


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns. Rows without a ``doc_id`` stay."""
    found = stored(find_benchmark_items(documents, benchmark, **settings).select("doc_id").distinct(), "contaminated")
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(documents.columns)
