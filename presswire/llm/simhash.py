"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64-bit majority votes over the hashes of a text's word
shingles. Documents with equal fingerprints form one class; classes are linked
where their fingerprints differ in few bits.

Every fingerprint carries a table of its distances to many reference
fingerprints (pivots). By the triangle inequality two fingerprints within
``max_bits`` of each other have distances to any pivot that differ by
``max_bits`` at most, so a larger difference at any pivot rules a pair out
before it is verified. Random 64-bit fingerprints lie at much the same distance
from every pivot, so distances alone cannot say which pairs to look at: pairs
come from an exact partition of the bits instead. With the 64 bits in
``max_bits + 2`` blocks, fingerprints within ``max_bits`` agree on at least two
whole blocks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire.llm.common import broadcast_if_small, limit_text_batches, stored
from presswire.operators.graph import connected_components

N_PIVOTS = 8
HASH_SEED = 42
_CHUNK = 1 << 16  # hashes counted at once


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        part = words[start : start + _CHUNK + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of a text column, as bigint."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return of_texts(text)


def pivot_distances(bits: Column, n_pivots: int = N_PIVOTS, seed: int = 11) -> Column:
    """Distances to ``n_pivots`` random reference fingerprints, as an array."""
    pivots = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, n_pivots)
    return F.array(*[F.bit_count(bits.bitwiseXOR(F.lit(int(p)))).cast("tinyint") for p in pivots])


def block_keys(bits: Column, max_bits: int) -> Column:
    """Keys of which fingerprints within ``max_bits`` share at least one: each pair of bit blocks with its bits."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(
        *[F.struct(F.lit(i).alias("blocks"), bits.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)]
    )


def link_fingerprints(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` (a < b) between the distinct ``bits`` of ``classes`` that differ in 1 to ``max_bits`` bits."""
    keyed = classes.select(
        "bits", pivot_distances(F.col("bits")).alias("table"), F.explode(block_keys(F.col("bits"), max_bits)).alias("key")
    ).select("key.blocks", "key.value", "bits", "table")
    left = keyed.select("blocks", "value", F.col("bits").alias("a"), F.col("table").alias("from_a"))
    right = keyed.select("blocks", "value", F.col("bits").alias("b"), F.col("table").alias("from_b"))
    close = F.lit(True)
    for i in range(N_PIVOTS):
        close = close & (F.abs(F.col("from_a")[i] - F.col("from_b")[i]) <= max_bits)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, ["blocks", "value"]).where((F.col("a") < F.col("b")) & close & near).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` for each document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits. Null and wordless texts have fingerprint
    0 and are linked like others. Repeated rows fall in one component. Only
    ``doc_id`` and ``text`` are read.
    """
    limit_text_batches(documents.sparkSession)
    marked = stored(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("bits")), "fingerprints")
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = stored(link_fingerprints(classes, max_bits), "fingerprint-links")
    both = links.union(links.select("b", "a"))
    groups = connected_components(both).withColumnRenamed("node", "bits")
    linked = classes.join(groups, "bits")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    known = linked.join(smallest, "component").select("bits", "smallest_id")
    of_class = classes.join(known, "bits", "left").select(
        "bits", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return marked.join(of_class, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest ``doc_id``.

    Of repeated rows with that ``doc_id`` one stays. Rows without a ``doc_id``
    all stay. All columns are kept.
    """
    groups = stored(near_duplicates(documents, shingle, max_bits), "near-duplicates")
    removed = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = documents.join(broadcast_if_small(removed), "doc_id", "left_anti").select(documents.columns)
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)
