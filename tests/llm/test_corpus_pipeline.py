"""Stages of the corpus pipeline on labelled documents and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

#: Texts in languages that no label names, and letters typed at random for the test.
FOREIGN = [
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    " ".join("".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=2 + k % 8)) for k in range(200)),
]


def test_language_stage_drops_other_languages_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1 - k, t, None) for k, t in enumerate(FOREIGN)], docs.schema)
    kept = corpus_pipeline.in_known_language(spark, docs.union(odd), sf001)
    assert kept.where("doc_id < 0").collect() == []
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id")
    lost = docs.join(good, "doc_id", "left_semi").join(kept, "doc_id", "left_anti").collect()
    print(lost, docs.count() - kept.count())
    assert len(lost) <= 0.003 * good.count()


def test_language_stage_keeps_all_without_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.in_known_language(spark, docs, sf001).count() == docs.count()


def test_documents_without_or_with_shared_ids_stay(spark, sf001):
    """Invented texts, as after merging two corpora."""
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (9, text(4)), (8, text(4)), (None, text(4)), (7, text(2))]
    docs = spark.createDataFrame([(d, t, None) for d, t in rows], "doc_id long, text string, lang string")
    assert corpus_pipeline.in_known_language(spark, docs, sf001).count() == len(rows)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == \
        sorted([(text(0), None), (text(1), None), (text(2), 7), (text(3), 7), (text(4), 8)])


def test_all_stages_with_clashing_columns_and_without_rows(spark, tmp_path):
    """Made-up documents in columns of names that stages could use themselves."""
    text = lambda k: " ".join(f"the word{k}x{i} is" for i in range(60))
    rows = [(k, text(k), "en", f"s{k % 2}") for k in range(40)] + [(50 + k, text(k) + " end", "en", "s0") for k in range(5)] \
        + [(90, None, None, None), (91, "", "en", "s1"), (None, text(77), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("row", "id", "draw", "copy", "place", "size", "words", "component_id", "of", "steps", "piece", "start"):
        docs = docs.withColumn(name, F.lit(1))
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/some")
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert packed <= {None, *range(40)} and len(packed) > 15
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
