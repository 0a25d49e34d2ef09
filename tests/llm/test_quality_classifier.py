"""The quality classifier: pair sums against all pairs, held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm.quality_classifier import (FACTORS, RANGES, WORDS, QualityModel, _log_odds, fit_quality_model,
                                              score_documents)
from tests.conftest import data_dir


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    size = WORDS + 2 * RANGES
    model = QualityModel(0.3, np.zeros((2, RANGES - 2)), rng.normal(size=size), rng.normal(size=(size, FACTORS)))
    texts = [np.array([0, 5, 9]), np.array([0]), np.array([0, 7])]
    amounts = [rng.random(len(t)) for t in texts]
    ranges = WORDS + np.array([[1, RANGES + 3], [0, RANGES], [2, RANGES + 2]])
    got, _ = _log_odds(model, np.concatenate(texts), np.concatenate(amounts), np.array([0, 3, 4]), ranges)
    for k, text in enumerate(texts):
        at, x = np.append(text, ranges[k]), np.append(amounts[k], [1, 1])
        pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
        assert got[k] == pytest.approx(0.3 + model.weights[at] @ x + pairs)


def test_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, labels.where(~held_out), ["n_chars"])
    rows = score_documents(docs, model, ["n_chars"]).join(labels.where(held_out), "doc_id").toPandas()
    assert len(rows) > 500
    assert ((rows.score >= 0.3) == (rows.quality == 1)).mean() > 0.98
    assert rows.score[rows.quality == 1].min() > 0.3
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.03  # scores are chances


def test_odd_rows(spark):
    # Made-up texts: plain sentences are labelled good, shouted ones bad.
    good = [(k, f"a plain sentence about the number {k} and the day", 1) for k in range(60)]
    bad = [(100 + k, f"BUY NOW!!! {k} CHEAP!!! CHEAP!!!", 0) for k in range(60)]
    odd = [(None, "a plain sentence", None), (500, None, None), (501, "", None), (502, " \n ", None), (0, "a copy of an id", None),
           (503, "CHEAP!!! " * 200_000, None), (505, "BUY CHEAP!!! 7 NOW!!! NOW!!!", None), (504, "a plain sentence about the day", None), (504, "a plain sentence about the day", None)]
    rows = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    docs = rows.drop("quality").withColumn("score", F.lit("mine")).withColumn("good", F.lit(1)).withColumn("row", F.lit(2)) \
        .withColumn("size", F.when(F.col("doc_id") > 3, 1.0))
    labels = rows.where("quality is not null").select("doc_id", "quality")
    labels = labels.union(labels.limit(5)).union(spark.createDataFrame([(7, None), (None, 1)], labels.schema))
    found = score_documents(docs, fit_quality_model(docs, labels, ["size"]), ["size"]).collect()
    assert len(found) == len(good + bad + odd) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[505] < 0.3 < scores[504] and min(scores[k] for k in range(1, 60)) > 0.5
    assert len({r.score for r in found if r.doc_id == 504}) == 1
    assert score_documents(docs.limit(0), fit_quality_model(docs, labels)).count() == 0


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    for labels, low, high in (([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0)], 0, 0.1), ([(1, 1), (9, 0)], 0.5, 0.5)):
        model = fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(low <= r.score <= high for r in score_documents(docs, model).collect())
