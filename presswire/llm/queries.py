"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    warc,
)
from presswire.llm.common import documents, fold, labels
from presswire.sources.tables import read_table


def _scored(scores: DataFrame, held_out: Column, cut: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality; a quarter of the documents is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = quality_classifier.score_quality(documents(spark, folder), labels(spark, folder), ~held_out)
    return _scored(scores, held_out, 0.7)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's topic, tokens, probability to be sampled at the target mixture, and whether it is."""
    return mixing.sampling_rates_by_id(documents(spark, folder), keep=mixing.KEEP).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", mixing.sampled().alias("sampled")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic; a quarter of the documents is held out from learning."""
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = toxicity.score_toxicity(documents(spark, folder), labels(spark, folder), ~held_out)
    return _scored(scores, held_out, 0.3)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, and whether the weighted votes of the quality rules keep it."""
    return quality_rules.judge_ids(documents(spark, folder)).select(
        "doc_id",
        *[f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        "kept",
        "probability",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, and list the records read back from them."""
    return warc.archive_and_read(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a third of the documents is held out from learning."""
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language_id.identify(documents(spark, folder), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by kind, a digest of the certain ones, and all spans."""
    return secret_scan.summarize(secret_scan.find_secrets(documents(spark, folder)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, one row for each document and item."""
    return decontamination.find_benchmark_items(documents(spark, folder), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return line_dedup.remove_repeated_lines(documents(spark, folder))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts by kind and a digest of the well-formed spans, and all spans."""
    return personal_data.summarize(personal_data.find_personal_data(documents(spark, folder)))
