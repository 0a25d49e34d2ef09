"""Named corpus jobs: (spark, folder) -> DataFrame with standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedpulse.llm.html_text import extract_text
from feedpulse.llm.language_id import fit_language_model, identify_language
from feedpulse.llm.license_scan import scan_licenses
from feedpulse.llm.near_duplicates import near_duplicates
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.piecewise_fingerprints import compare_with_next
from feedpulse.llm.quality_classifier import fit_quality_model, score_documents
from feedpulse.llm.quality_rules import score_quality
from feedpulse.llm.source_mixing import mix_sources
from feedpulse.llm.token_counts import count_tokens
from feedpulse.llm.url_filter import filter_urls


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates(_documents(spark, folder), shingle_words=4, percent=80)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    A document whose id has a CRC-32 of remainder 1 by 3 is held out: the model
    never sees it, so its prediction can be compared with its label.
    """
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return score_quality(_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated or thinned out until every source has the same weight."""
    return mix_sources(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed 512."""
    return count_tokens(_documents(spark, folder), limit=512)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return compare_with_next(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of 4096."""
    return pack_documents(_documents(spark, folder))


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is a good one, learned from four fifths of the labels.

    A document whose id has a CRC-32 divisible by 5 is held out, so that its
    prediction can be compared with its label.
    """
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = score_documents(docs, fit_quality_model(docs, labels, ["n_chars"]), ["n_chars"])
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
