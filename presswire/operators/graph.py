"""Graph analytics on actors: country influence ranking and actor components.

Both algorithms iterate DataFrame joins and aggregations over edge lists;
each round's result is materialised (checkpointed when a checkpoint folder
is configured) so lineage stays short and a lost executor recomputes one
round, not the whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswire.session import materialize

DAMPING = 0.85


def country_interactions(events: DataFrame) -> DataFrame:
    """Directed weighted edges ``src, dst, w`` between actor countries, and all nodes."""
    pairs = events.where(F.col("actor1_country_code").isNotNull() & F.col("actor2_country_code").isNotNull())
    return pairs.groupBy(F.col("actor1_country_code").alias("src"), F.col("actor2_country_code").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def pagerank(weighted: DataFrame, damping: float = DAMPING, precision: float = 1e-9) -> DataFrame:
    """PageRank (``node, rank``) of a weighted directed graph with uniform teleport.

    ``weighted`` is ``src, dst, w`` aggregated per pair; self-pairs only make
    their nodes exist. A node with no outgoing weight is dangling and spreads
    its rank evenly. Writing ``A = damping * S`` for the row-normalised
    transition matrix of the non-dangling nodes, the rank solves
    ``r = alpha * 1 + r A`` with a scalar ``alpha`` (teleport plus dangling
    mass), so ``r`` is proportional to ``1 (I + A + A^2 + ...)``. That series
    is summed by doubling - ``y <- y (I + A^(2^j))``, ``A^(2^(j+1)) = (A^(2^j))^2``
    - so ``k`` rounds of sparse matrix products cover ``2^k`` terms instead of
    ``2^k`` power iterations. The terms left out weigh ``damping^(2^k)``, and
    ``k`` is the least that brings this to ``precision``. Products are joins on
    the shared node and sums per cell. The matrices have up to one cell per
    node pair, which suits graphs of countries rather than of single actors.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    doublings = max(1, math.ceil(math.log2(math.log(precision) / math.log(damping))))
    nodes = (
        weighted.select(F.col("src").alias("node"))
        .union(weighted.select(F.col("dst").alias("node")))
        .distinct()
    )
    edges = weighted.where(F.col("src") != F.col("dst"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    matrix = materialize(
        edges.join(out_weight, "src").select(
            F.col("src").alias("i"), F.col("dst").alias("j"), (F.lit(damping) * F.col("w") / F.col("_out")).alias("v")
        )
    )
    y = materialize(nodes.select(F.col("node").alias("j"), F.lit(1.0).alias("v")))
    for step in range(doublings):
        moved = (
            y.withColumnRenamed("j", "i")
            .withColumnRenamed("v", "yv")
            .join(matrix, "i")
            .groupBy("j")
            .agg(F.sum(F.col("yv") * F.col("v")).alias("mv"))
        )
        previous_y = y
        y = materialize(
            y.join(moved, "j", "left").select("j", (F.col("v") + F.coalesce(F.col("mv"), F.lit(0.0))).alias("v"))
        )
        previous_y.unpersist()
        if step + 1 < doublings:
            left = matrix.select("i", F.col("j").alias("k"), F.col("v").alias("a"))
            right = matrix.select(F.col("i").alias("k"), "j", F.col("v").alias("b"))
            previous_matrix = matrix
            matrix = materialize(
                left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("v"))
            )
            previous_matrix.unpersist()
    total = y.agg(F.sum("v")).first()[0]
    return y.select(F.col("j").alias("node"), (F.col("v") / F.lit(total)).alias("rank"))


def actor_links(events: DataFrame) -> DataFrame:
    """Undirected links between the two actor codes of each event (both directions, distinct)."""
    rows = events.where(F.col("actor1_code").isNotNull() & F.col("actor2_code").isNotNull())
    pairs = rows.select(F.col("actor1_code").alias("a"), F.col("actor2_code").alias("b")).distinct()
    return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` where the component is its smallest node.

    Each round every node takes the smallest label among its neighbours, then
    jumps to its label's own label (pointer jumping), so labels travel
    along paths at doubling speed. Labels only decrease, so the rounds stop,
    when no label changes, after a number of rounds logarithmic in the
    component diameter rather than linear in it.
    """
    labels = materialize(
        links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    )
    while True:
        from_neighbours = (
            links.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("_n"))
        )
        propagated = labels.join(from_neighbours, "node").select(
            "node", F.least(F.col("label"), F.col("_n")).alias("label")
        )
        parents = propagated.select(F.col("node").alias("label"), F.col("label").alias("_p"))
        jumped = propagated.join(parents, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_p"), F.col("label"))).alias("label")
        )
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        done = changed.isEmpty()
        labels.unpersist()
        labels = jumped
        if done:
            break
    return labels.select(F.col("node"), F.col("label").alias("component"))
