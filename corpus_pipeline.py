"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the shared folder, so a lost executor costs no more than
the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from presswire.llm.common import documents, packed, stored
from presswire.sources.tables import read_table


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(packed(docs, "doc_id", "text")).where("kept").select("document.*")


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line, and documents of which nothing else was left."""
    shortened = line_dedup.remove_repeated_lines(docs)
    return shortened.where(F.col("text").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str, keep: float = mixing.KEEP) -> DataFrame:
    """Sample the share ``keep`` of the tokens, to the target shares of sources, languages and topics."""
    return mixing.mix(docs, keep=keep)


STAGES = [
    ("quality_rules", quality_rules_stage),
    ("line_dedup", line_dedup_stage),
    ("near_dedup", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("mixing", mixing_stage),
]


def run(spark: SparkSession, sf_dir: str, keep: float = mixing.KEEP) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the training corpus.

    The last stage keeps the share ``keep`` of the tokens that reach it.
    """
    options = {"mixing": {"keep": keep}}
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir, **options.get(name, {})), f"corpus-{name}")
    return docs
