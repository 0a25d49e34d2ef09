"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedpulse.llm.language_id import fit_language_model, keep_known_languages
from feedpulse.llm.near_duplicates import near_duplicates
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.quality_rules import keep_good_documents
from feedpulse.llm.source_mixing import mix_sources
from feedpulse.llm.storage import stored


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the languages that the table's labels name.

    Without any label to learn from, all documents stay.
    """
    return keep_known_languages(docs, fit_language_model(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return keep_good_documents(docs)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """A stored copy as (doc_id, row): each document under a number of its own, as ids can be null or shared."""
    return stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), name)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once."""
    rows = numbered(docs, "near_duplicate_rows")
    found = near_duplicates(rows.select("doc_id", "row.text")).select("doc_id", "component_id")
    ids = rows.select("doc_id", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("without_id"), "id", "doc_id")).alias("first")
    kept = found.join(ids, "doc_id").groupBy("component_id").agg(first).select("first.doc_id")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents until every source has the same weight."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
