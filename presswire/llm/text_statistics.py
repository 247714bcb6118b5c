"""Counts over whole texts that quality rules and classifiers build on.

A word is a run of characters other than ASCII white space. Counts are exact
for texts of any length; a null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Length in words of the windows whose repetition counts.
WINDOW = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_distinct_words",
    "n_doubled_words",
    "top_word",
)

_BYTES = np.arange(256)


def _members(characters: str) -> np.ndarray:
    return np.isin(_BYTES, list(characters.encode()))


_SPACE = _members(" \t\n\r\x0b\x0c")
_SYMBOL = _members("#*$%&|<>")
_MARK = _members("!?;:,.'\"()[]{}-_/\\+=~^@`") | _SYMBOL
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_STARTS = (_BYTES & 0xC0) != 0x80  # every byte but those that continue a character
_LETTER = _STARTS & ((_BYTES >= 0x80) | _CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))))


def _pairs(codes: np.ndarray, gap: int) -> np.ndarray:
    """Number the distinct pairs of each code and the one ``gap`` places on."""
    joined = codes[:-gap] * (int(codes.max()) + 1) + codes[gap:]
    return np.unique(joined, return_inverse=True)[1]


def repeated_window_words(codes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more.

    ``codes`` numbers the words of one text. Windows are numbered exactly, by
    pairing windows of half the length, so ``window`` is a power of two.
    """
    if len(codes) <= window:
        return 0
    gap = 1
    while gap < window:
        codes = _pairs(codes, gap)
        gap *= 2
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    if not len(again):
        return 0
    edges = np.zeros(len(codes) + window, dtype=np.int64)
    edges[again] += 1
    edges[again + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        int(seen[_STARTS & ~_SPACE].sum()),
        int(seen[_SYMBOL].sum()),
        len(lines) - len(set(lines)),
        repeated_window_words(codes),
        len(lines),
        int(seen[_LETTER].sum()),
        int(seen[_CAPITAL].sum()),
        int(seen[_DIGIT].sum()),
        int(seen[_MARK].sum()),
        len(number),
        int((codes[1:] == codes[:-1]).sum()),
        int(np.bincount(codes).max()),
    )


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""

    @F.pandas_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(text) for text in texts], columns=list(COUNTS), dtype="int64")

    return of_texts(text)


def shape_features(counts: Column) -> Column:
    """Shares and averages of a text's counts, each within a few units of zero, as an array."""
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    lines = F.greatest(counts["n_lines"], F.lit(1))
    letters = F.greatest(counts["n_letters"], F.lit(1))
    return F.array(
        F.log1p(counts["n_words"]) / 4,
        F.least(counts["word_chars"] / words, F.lit(40)) / 10,
        F.least(counts["n_symbols"] / words, F.lit(2)),
        counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words,
        F.least(words / lines, F.lit(400)) / 100,
        counts["n_letters"] / chars,
        counts["n_capitals"] / letters,
        counts["n_digits"] / chars,
        counts["n_marks"] / chars,
        counts["n_distinct_words"] / words,
        counts["n_doubled_words"] / words,
        counts["top_word"] / words,
    )


N_SHAPE_FEATURES = 13
