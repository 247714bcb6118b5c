"""Periodic runs of words: passages that say the same few words over and over.

A square is a sequence of words said twice in a row. Squares are caught while
words are appended. Every completed block of ``2**k`` words has a catcher that
waits for a copy of the block ``2**(k+1) - 1`` to ``2**(k+2) - 2`` words later;
the first half of any square with a period in that range holds such a block.
From a copy on, the words around both places are compared, to the left at once
and to the right as words arrive. Where as many words agree as the copy is away,
that is a square, and squares that overlap with one period merge into a run.

Windows of ``2**k`` words are compared by 64-bit names, which tell two different
ones apart but for a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4

#: Short texts share catchers until they hold this many words together.
_WORDS_AT_ONCE = 200_000


class SquareCatchers:
    """Finds the runs of a sequence of numbered words that grows at its end.

    ``append`` takes any number of words at once; how they are split between
    calls makes no difference to the runs. Periods go up to ``longest_period``.
    """

    def __init__(self, longest_period: int):
        levels = max(1, (longest_period + 1).bit_length() - 1)
        self.n = 0
        self._names = [np.zeros(1024, np.uint64) for _ in range(levels)]
        self._open = np.zeros((0, 2), np.int64)  # start and period of repeats that reach the last word
        self._closed: list[np.ndarray] = []  # start, end and period

    def append(self, words: np.ndarray) -> None:
        """Add words, given as integers of which equal ones stand for equal words."""
        before, self.n = self.n, self.n + len(words)
        self._name(before, words)
        start, period = self._open.T
        grown = [self._repeats(start, before + self._agreeing(before - period, np.full(len(start), before)), period)]
        grown += [self._catch(level, before) for level in range(len(self._names))]
        found = np.concatenate(grown)
        reaches_end = found[:, 1] == self.n
        self._open = found[reaches_end][:, [0, 2]]
        self._closed.append(_squares(found[~reaches_end]))

    def runs(self) -> np.ndarray:
        """Start, end (exclusive) and smallest period of each run of two periods or more so far, in order."""
        start, period = self._open.T
        last = _squares(self._repeats(start, np.full(len(start), self.n), period))
        found = np.concatenate([*self._closed, last])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        # multiples of a run's period repeat over the same words
        again = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        return found[np.concatenate([[True], ~again])] if len(found) else found

    @staticmethod
    def _repeats(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        return np.stack([start, end, period], axis=1)

    def _name(self, before: int, words: np.ndarray) -> None:
        """Name all windows that the new words complete. A window's name follows from those of its halves."""
        if self.n > len(self._names[0]):
            size = max(self.n, 2 * len(self._names[0]))
            self._names = [np.concatenate([names, np.zeros(size - len(names), np.uint64)]) for names in self._names]
        self._names[0][before : self.n] = _mixed(np.asarray(words, np.int64).view(np.uint64))
        for level in range(1, len(self._names)):
            half, names = 1 << level - 1, self._names[level - 1]
            first, last = max(0, before - 2 * half + 1), self.n - 2 * half + 1
            if last > first:
                left, right = names[first:last], names[first + half : last + half]
                self._names[level][first:last] = _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)

    def _catch(self, level: int, before: int) -> np.ndarray:
        """Repeats that a block of this level catches by a copy that the new words complete."""
        size, names = 1 << level, self._names[level]
        copies = np.arange(max(before - size + 1, 2 * size - 1), self.n - size + 1)
        found = [np.zeros((0, 3), np.int64)]
        nearest = (copies - (2 * size - 1)) // size * size
        for blocks in (nearest, nearest - size):
            hit = np.flatnonzero((names[blocks] == names[copies]) & (blocks >= 0))
            block, copy = blocks[hit], copies[hit]
            # if the block to the left has its copy at the same distance, it caught this repeat before
            first = (block == 0) | (names[block - size] != names[copy - size])
            block, copy = block[first], copy[first]
            start = block - self._agreeing(block, copy, backwards=True)
            end = copy + size + self._agreeing(block + size, copy + size)
            found.append(self._repeats(start, end, copy - block))
        return np.concatenate(found)

    def _agreeing(self, left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on, or up to both places if ``backwards``."""
        agreeing = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._names))):
            size, names = 1 << level, self._names[level]
            going = np.arange(len(left))
            while len(going):
                if backwards:
                    a, b = left[going] - agreeing[going] - size, right[going] - agreeing[going] - size
                    inside = a >= 0
                else:
                    a, b = left[going] + agreeing[going], right[going] + agreeing[going]
                    inside = b + size <= self.n
                going, a, b = going[inside], a[inside], b[inside]
                going = going[names[a] == names[b]]
                agreeing[going] += size
                if level < len(self._names) - 1:
                    break  # two steps of this size would have been one of the size before
        return agreeing


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return names ^ (names >> np.uint64(27))


def _squares(repeats: np.ndarray) -> np.ndarray:
    return repeats[repeats[:, 1] - repeats[:, 0] >= 2 * repeats[:, 2]]


def _groups(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups of texts that share catchers."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if group and size + len(words) > _WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def runs_of_texts(
    texts: list[list[bytes]], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> list[np.ndarray]:
    """For each text, given as its words, the start, length and period of its runs, by start, then period."""
    catchers = SquareCatchers(max(map(len, texts), default=0) // least_periods)
    parts, starts = [], np.zeros(len(texts) + 1, np.int64)
    for i, words in enumerate(texts):
        number = {word: k for k, word in enumerate(dict.fromkeys(words))}
        parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), np.array([-1 - i])]
        starts[i + 1] = starts[i] + len(words) + 1  # a number of its own ends each text, so no run crosses it
    if texts:
        catchers.append(np.concatenate(parts))
    runs = catchers.runs()
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(least_words, least_periods * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], starts)
    return [
        np.stack([own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        for start, own in zip(starts, (runs[a:b] for a, b in zip(bounds, bounds[1:])))
    ]


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run repeats, joined by one space: of each run the first period stays."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def find_periodic_runs(
    documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``documents``.

    ``runs`` lists the longest stretches of at least ``least_words`` words and
    ``least_periods`` periods (two or more) with ``start`` (the number of the
    first word, from 0), ``length`` and smallest ``period`` in words, by start,
    then period. ``collapsed`` is the text without the words that only repeat
    a period, its words joined by one space. Words are divided by ASCII white
    space and compared exactly. Null and wordless texts have no run and
    collapse to an empty text. Texts of any length are handled whole, each by
    one task with memory in proportion to its words. Repeated rows are treated
    one by one; only ``doc_id`` and ``text`` are read.
    """
    numbers = ("start", "length", "period")

    @F.pandas_udf(", ".join(f"{name} array<bigint>" for name in numbers) + ", collapsed string")
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(texts):
            for words, runs in zip(group, runs_of_texts(group, least_words, least_periods)):
                rows.append((*runs.T, without_repeats(words, runs)))
        return pd.DataFrame(rows, columns=[*numbers, "collapsed"])

    found = documents.select("doc_id", searched("text").alias("found"))
    runs = F.arrays_zip(*[F.col(f"found.{name}").alias(name) for name in numbers])
    return found.select("doc_id", runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))


def summarize(found: DataFrame) -> DataFrame:
    """One row per document of ``find_periodic_runs``: its longest run, and digests of all runs and of the collapsed text.

    ``n_runs`` and the ``start``, ``length``, ``period`` and ``exponent_milli``
    (periods in thousandths, rounded down) of the longest run: the first of
    those, with the smallest period. They are null where there is no run.
    ``runs_sha256`` is the SHA-256 of a line ``start,length,period`` for every
    run, ``collapsed_sha256`` that of the collapsed text.
    """
    ranked = F.transform(
        "runs", lambda run: F.struct((-run["length"]).alias("size"), run["start"].alias("start"), run["period"].alias("period"))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.col("longest")
    return found.select("doc_id", "runs", "collapsed", F.array_min(ranked).alias("longest")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        longest["start"].alias("start"),
        (-longest["size"]).alias("length"),
        longest["period"].alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
