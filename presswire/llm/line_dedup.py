"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Two lines match if the Jaccard similarity of
their sets reaches a threshold. Words are put in order of rarity. Sets that match
differ in few words, so near the beginning of both stand three shared words with no
other word between them, or, for lower thresholds, two or one. Those
beginnings (prefix filter) are all that is shuffled, as one number for each three
neighbouring words. Lines that have little in common hardly ever meet there. Sets that meet there must have similar sizes (length filter), similar bitmaps
and enough words left after the first shared one (positional filter) before their
words are fetched to verify the rest.

Equal sets are folded into one before the join, so a line that half the corpus
repeats costs no more than another. All work is done by built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import broadcast_if_small, free_name, stored

SIMILARITY = 0.8
LEAST_WORDS = 5

#: Word counts are kept for this many groups of words, by hash; common words dominate their group.
COUNTERS = 1 << 16

#: Sets of up to so many words may match without having three neighbouring words in common.
_FEW = 5

#: So many bits hold a set's size, on a logarithmic scale, beside its line's place.
SIZE_BITS = 8

#: Keys keep these 48 bits of their hash. The zeros cost nothing in compressed shuffle files, and hardly any keys collide.
KEY_BITS = -1 << 16


def _spaced(text: str, also: str = "") -> Column:
    """``text`` with spaces for all white space within lines, and for the characters in ``also``."""
    spaced = F.col(text)
    for other in "\t\v\f\r" + also:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return spaced


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` (from 0) of all documents with an id. All white space in a line becomes spaces."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split(_spaced("text"), "\n", -1)).alias("line_no", "line")
    )


def _words(line: Column) -> Column:
    """The words of a line from ``_lines``. A split at single spaces is much faster than one at a pattern."""
    return F.array_remove(F.split(line, " "), "")


def _table(values: Iterable[int]) -> Column:
    """A constant array to look numbers up in, which costs a lambda less than to compute them."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def rarity_classes(documents: DataFrame) -> list[int]:
    """For each group of words the power of two that its count in the corpus reaches."""
    text = _spaced("text", "\n")
    counts = (
        documents.where(F.col("doc_id").isNotNull())
        .select(F.explode(F.split(text, " ")).alias("word"))
        .where("word != ''")
        .groupBy(F.xxhash64("word").bitwiseAND(F.lit(COUNTERS - 1)).alias("at"))
        .count()
    )
    powers = [0] * COUNTERS
    for row in counts.select("at", F.floor(F.log2("count")).alias("power")).collect():
        powers[row["at"]] = row["power"]
    return powers


def neighbours(similarity: float) -> int:
    """How many neighbouring words all matching sets of more than ``_FEW`` words have in common."""
    return 3 if similarity >= 0.8 else 2 if similarity >= 0.7 else 1


def longest_beginning(size: Column, similarity: float) -> Column:
    """How many words of a set, rarest first, it takes to meet every set that matches it.

    A match lacks ``own`` of the set's words and has ``others`` instead, where
    ``own + similarity * others <= (1 - similarity) * size``. With keys of ``n``
    neighbouring words each differing word spoils ``n - 1`` keys of shared ones at
    most, so ``n * own + (n - 1) * others`` keys come before the first that both sets have.
    """
    n = neighbours(similarity)
    differing = (1 - similarity) * size + 1e-6
    own = F.floor(differing).cast("int")
    return n * own + F.when(differing - own >= 2 * similarity - 1, n - 1).otherwise(0) + n


def line_sets(documents: DataFrame, similarity: float, least_words: int, shift: int) -> DataFrame:
    """The set of each line of ``least_words`` or more as ``at, id1, id2, size, bitmap, prefix``.

    ``at`` is the document's id times two to the power of ``shift``, plus the line's number.
    ``id1`` and ``id2`` together identify the word set. ``prefix`` holds the codes
    of its rarest words, rarest first: a word's code is its rarity class in
    the top bits over its hash, cut to 31 bits. Words that share a code can only add candidates. A bit of ``bitmap``
    tells whether an odd number of words falls on it, so the bitmaps of two sets
    differ in no more bits than the sets differ in words.
    """
    classes = _table(power << 57 for power in rarity_classes(documents))
    flips = _table([1 << place for place in range(63)] + [-1 << 63])

    def code(word: Column) -> Column:
        hashed = F.xxhash64(word)
        return classes[hashed.bitwiseAND(F.lit(COUNTERS - 1))].bitwiseOR(F.shiftrightunsigned(hashed, 7))

    bitmap = F.aggregate(
        "codes", F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(flips[word.bitwiseAND(F.lit(63))])
    )
    at = F.shiftleft(F.col("doc_id").cast("bigint"), shift) + F.col("line_no")
    # The only element of an array becomes a column, so each line is split once for the filter and the codes.
    words = _lines(documents).select(at.alias("at"), F.explode(F.array(_words(F.col("line")))).alias("words"))
    sets = words.where(F.size("words") >= least_words).select(
        "at", F.sort_array(F.array_distinct(F.transform("words", code))).alias("codes")
    )
    size = F.size("codes")
    rarest = F.slice("codes", F.lit(1), longest_beginning(size, similarity))
    return sets.select(
        "at",
        F.xxhash64("codes").alias("id1"),
        F.xxhash64(F.lit("second"), "codes").alias("id2"),
        size.alias("size"),
        bitmap.alias("bitmap"),
        F.transform(rarest, lambda word: F.shiftright(word, 32).cast("int")).alias("prefix"),
    )


_SKETCH = ("size", "bitmap")


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sizes and bitmaps of two sets, in struct columns ``a`` and ``b``, allow a match."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    least_shared = (sizes[0] + sizes[1]) * (similarity / (1 + similarity)) - 1e-6
    differing = F.bit_count(F.col(f"{a}.bitmap").bitwiseXOR(F.col(f"{b}.bitmap")))
    close = F.least(*sizes) >= F.lit(similarity) * F.greatest(*sizes) - 1e-6
    return close & (sizes[0] + sizes[1] - differing >= 2 * least_shared)


def _meeting_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """``key, before, at, sketch``: a row for every few neighbouring words at the beginning of each set.

    ``before`` is the code of the word in front of them, -1 if there is none. Two sets
    that share a key and the word before it share the previous key too, so
    such a meeting adds nothing.
    """

    n = neighbours(similarity)
    length, i = F.size("prefix"), F.col("i")

    def key(start: Column, n: int) -> Column:
        hashed = F.xxhash64(*[F.get("prefix", start + k) for k in range(n)])
        return F.when(start <= length - n, hashed.bitwiseAND(F.lit(KEY_BITS)))

    # Small sets go through their words once more, for keys of two.
    twice = (F.col("size") <= _FEW) if n == 3 else F.lit(False)
    places = F.when(twice, F.concat("prefix", "prefix")).otherwise(F.col("prefix"))
    words = sets.select("at", *_SKETCH, "prefix", F.posexplode(places).alias("i", "word"))
    start = F.when(i < length, i).otherwise(i - length)
    return words.select(
        F.when(i < length, key(i, n)).otherwise(key(i - length, 2)).alias("key"),
        F.coalesce(F.get("prefix", start - 1), F.lit(-1)).alias("before"),
        "at",
        F.struct(*_SKETCH).alias("sketch"),
    ).where("key IS NOT NULL")


def meetings(keys: DataFrame, similarity: float) -> DataFrame:
    """``key, a, b, n``: the first and last of the ``n`` lines with each of the ``keys``.

    Two lines whose sizes rule a match out are left out. Most that share a few words by chance are of this
    kind, and their number grows with the square of the corpus. The size travels in the low bits of the line's place.
    """
    steps = 12  # for each doubling of the size
    size = F.least(F.floor(steps * F.log2("sketch.size")), F.lit((1 << SIZE_BITS) - 1))
    place = F.shiftleft("at", SIZE_BITS) + size
    met = keys.groupBy("key").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("n"))
    sizes = [F.col(side).bitwiseAND(F.lit((1 << SIZE_BITS) - 1)) for side in ("a", "b")]
    close = F.abs(sizes[0] - sizes[1]) <= math.ceil(-steps * math.log2(similarity))
    a, b = (F.shiftright(side, SIZE_BITS).alias(side) for side in ("a", "b"))
    return met.where((a < b) & ((F.col("n") > 2) | close)).select("key", a, b, "n")


def plausible_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` that the length, bitmap and positional filters let through.

    Sizes and bitmaps come first: few pairs are left whose longer beginnings must be fetched.
    """
    sketches = sets.select("at", F.struct(*_SKETCH).alias("sketch"))
    alike = broadcast_if_small(pairs)
    for side in ("a", "b"):
        alike = alike.join(sketches.select(F.col("at").alias(side), F.col("sketch").alias(f"{side}_set")), side)
    pairs = stored(alike.where(_alike("a_set", "b_set", similarity)).select("a", "b").distinct(), "alike-pairs")
    needed = broadcast_if_small(_both_ends(pairs))
    sets = stored(sets.join(needed, "at", "left_semi").select("at", "size", "prefix"), "candidate-sets")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("at").alias(side), F.struct("size", "prefix").alias(f"{side}_set")), side)
    sizes = F.col("a_set.size"), F.col("b_set.size")
    prefixes = F.col("a_set.prefix"), F.col("b_set.prefix")
    first = F.get(F.array_intersect(*prefixes), F.lit(0))
    left = F.least(*[size - F.array_position(prefix, first) + 1 for size, prefix in zip(sizes, prefixes)])
    least_shared = (sizes[0] + sizes[1]) * (similarity / (1 + similarity)) - 1e-6
    return pairs.where(left >= least_shared).select("a", "b")


def _both_ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("at")).distinct()


def verified_matches(documents: DataFrame, pairs: DataFrame, similarity: float, shift: int) -> DataFrame:
    """``at`` of the later line of each pair whose Jaccard similarity, counted on its words, is enough."""
    needed = stored(_both_ends(pairs), "lines-to-verify")
    of_documents = broadcast_if_small(needed.select(F.shiftright("at", shift).alias("doc_id")).distinct())
    lines = _lines(documents.select("doc_id", "text").join(of_documents, "doc_id", "left_semi"))
    lines = lines.withColumn("at", F.shiftleft(F.col("doc_id").cast("bigint"), shift) + F.col("line_no"))
    lines = lines.join(broadcast_if_small(needed), "at", "left_semi")
    words = F.array_distinct(F.transform(_words(F.col("line")), lambda word: F.xxhash64(word)))
    sets = stored(lines.select("at", words.alias("words")), "line-words")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("at").alias(side), F.col("words").alias(f"{side}_words")), side)
    shared = F.size(F.array_intersect("a_words", "b_words"))
    union = F.size("a_words") + F.size("b_words") - shared
    return pairs.where(shared >= F.lit(similarity) * union - 1e-6).select(F.col("b").alias("at")).distinct()


def later_matches(documents: DataFrame, sets: DataFrame, similarity: float, shift: int) -> DataFrame:
    """``at`` of the sets that match an earlier one; no two of ``sets`` are equal.

    Where two sets meet, they are a pair if their sizes allow. Where more do, each is first compared
    with the earliest, which finds most matches in a group of alike lines without
    pairing all of it. Only sets without a match then meet all earlier ones.
    """
    keys = _meeting_keys(sets, similarity)
    met = stored(meetings(keys, similarity), "meeting-lines")
    crowded = met.where("n > 2").select("key", F.col("a").alias("leader"))
    leaders = sets.select(F.col("at").alias("leader"), F.struct(*_SKETCH).alias("leader_sketch"))
    crowded = stored(leaders.join(broadcast_if_small(crowded, 2_000_000), "leader").distinct(), "leading-lines")
    crowd = keys.join(broadcast_if_small(crowded, 2_000_000), "key")
    crowd = crowd.withColumn("led", (F.col("leader") < F.col("at")) & _alike("leader_sketch", "sketch", similarity))
    crowd = stored(crowd.drop("leader_sketch"), "crowded-lines")

    def named(side: str) -> list[Column]:
        return [F.col("at").alias(side), F.col("before").alias(f"{side}_before"), F.col("sketch").alias(f"{side}_sketch")]

    def matches(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.distinct(), "line-pairs")
        pairs = stored(plausible_pairs(pairs, sets, similarity), "plausible-pairs")
        return stored(verified_matches(documents, pairs, similarity, shift), "matching-lines")

    led = crowd.where("led").select(F.col("leader").alias("a"), F.col("at").alias("b"))
    matched = matches(met.where("n = 2").select("a", "b").union(led))
    left = crowd.join(broadcast_if_small(matched), "at", "left_anti")
    earlier = crowd.where("leader < at").select("key", *named("a"))
    later = left.where("leader < at").select("key", *named("b"))
    first_meeting = (F.col("a_before") != F.col("b_before")) | (F.col("a_before") < 0)
    may_match = (F.col("a") < F.col("b")) & first_meeting & _alike("a_sketch", "b_sketch", similarity)
    rest = matches(earlier.join(later, "key").where(may_match).select("a", "b"))
    return matched.union(rest)


def _line_bits(documents: DataFrame) -> int | None:
    """How many low bits number a document's lines if its id takes the others; None if there are too few for both."""
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    most, *ids = documents.agg(F.max(lines), F.min("doc_id"), F.max("doc_id")).first()
    shift = (most or 1).bit_length()
    return shift if max((abs(i or 0) for i in ids)).bit_length() + shift < 63 - SIZE_BITS else None


def _renumbered(documents: DataFrame) -> DataFrame:
    """``doc_id, number``: small numbers for all ids, in their order."""
    ids = documents.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy("doc_id")
    ids = stored(ids.select("doc_id", F.monotonically_increasing_id().alias("number")), "document-numbers")
    place = F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    bits = (ids.agg(F.max(place)).first()[0] or 0).bit_length()
    return ids.select("doc_id", (F.shiftleft(F.shiftright("number", 33), bits) + place).alias("number"))


def repeated_lines(
    documents: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS
) -> DataFrame:
    """``doc_id, line_nos``: the lines (from 0) of each document that match an earlier one.

    Lines are in order of ``doc_id``, then place. It doesn't matter whether the
    earlier line is itself removed. Lines with fewer than ``least_words``
    words, repeated ones included, never match. Documents without a match have no row.
    Repeated rows of one ``doc_id`` stand at equal places, so neither removes
    the other's lines.
    """
    documents = documents.select("doc_id", "text")
    shift = _line_bits(documents)
    if shift is None:
        numbers = _renumbered(documents)
        small = documents.join(numbers, "doc_id").select(F.col("number").alias("doc_id"), "text")
        found = repeated_lines(small, similarity, least_words).withColumnRenamed("doc_id", "number")
        return found.join(numbers, "number").select("doc_id", "line_nos")
    lines = stored(line_sets(documents, similarity, least_words, shift), "line-sets")
    equal = lines.groupBy("id1", "id2").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    equal = stored(equal.select("id1", "id2", "first"), "equal-lines")
    again = lines.select("id1", "id2", "at").join(broadcast_if_small(equal), ["id1", "id2"]).where("at > first")
    again = stored(again.select("at", "first"), "lines-said-again")
    sets = lines.join(broadcast_if_small(again.select("at"), 2_000_000), "at", "left_anti").select("at", *_SKETCH, "prefix")
    matched = later_matches(documents, sets, similarity, shift)
    removed = again.select("at").union(matched).distinct()
    line_no = F.col("at").bitwiseAND(F.lit((1 << shift) - 1)).cast("int")
    return removed.groupBy(F.shiftright("at", shift).alias("doc_id")).agg(F.collect_set(line_no).alias("line_nos"))


def remove_repeated_lines(
    documents: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS
) -> DataFrame:
    """All documents with their columns; ``text`` lacks the lines that match an earlier one.

    A text may end up empty. Null texts and rows without a ``doc_id`` are left
    as they are; ids are whole numbers. ``n_chars``, if there, is counted anew where lines went.
    Texts are read whole, whatever their length. Other columns may have any name.
    """
    removed = stored(repeated_lines(documents, similarity, least_words), "repeated-lines")
    gone = F.col(free_name(documents, "gone"))
    own_id = free_name(documents, "id_of_gone")
    removed = removed.toDF(own_id, free_name(documents, "gone"))
    joined = documents.join(broadcast_if_small(removed), documents["doc_id"] == removed[own_id], "left")
    # the text is split once: as the only element of an array it becomes the lambda's variable
    remaining = F.transform(
        F.array(F.split("text", "\n", -1)),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )[0]
    changed = joined.withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(remaining))
    if "n_chars" in documents.columns:
        n_chars = F.when(gone.isNull(), F.col("n_chars")).otherwise(F.length("text"))
        changed = changed.withColumn("n_chars", n_chars.cast("bigint"))
    return changed.select(documents.columns)
