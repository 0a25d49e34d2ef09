"""Whitened vectors against a direct calculation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


def vectors(spark, rows, kind="double"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")


def test_equals_direct_calculation(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-40, 40, (3000, 6)) @ rng.integers(-3, 4, (6, 6)) + 10**9
    found, model = whiten(vectors(spark, [(k, v.tolist()) for k, v in enumerate(values)], "long"), components=4)
    rows = found.orderBy("vec_id").collect()
    centred = (len(values) * values - values.sum(axis=0)) / len(values)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(values))
    wanted = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert model.rows == 3000 and model.sums == tuple(values.sum(axis=0)) and model.identity_error < 1e-9
    assert np.allclose(model.variances, variances[::-1][:4]) and np.isclose(model.total_variance, variances.sum())


def test_unusable_rows_and_repeated_ones(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [4.0]), (None, [2.0, 5.0]), (3, None), (4, [1.0, None]), (5, [NAN, 1.0]), (6, [INF, 0.0])]
    found, model = whiten(vectors(spark, rows).withColumn("whitened", F.lit("mine")).withColumn("row", F.lit(0)))
    assert sorted((r.vec_id or 0) for r in found.collect()) == [0, 1, 1, 2]
    assert model.rows == 4 and model.sums == (6.0, 7.0)  # a missing entry counts as 0


def test_directions_without_variance_are_null(spark):
    found, model = whiten(vectors(spark, [(k, [float(k), 7.0]) for k in range(5)]))
    assert [r.whitened[1] for r in found.collect()] == [None] * 5
    assert model.identity_error == pytest.approx(0, abs=1e-12)
    same, model = whiten(vectors(spark, [(k, [1.0, 2.0]) for k in range(3)]))
    assert [r.whitened for r in same.collect()] == [[None, None]] * 3 and model.identity_error is None


def test_table_without_usable_rows(spark):
    for rows in ([], [(1, None)], [(1, [])]):
        found, model = whiten(vectors(spark, rows))
        assert all(r.whitened == [] for r in found.collect()) and model.sums == ()
