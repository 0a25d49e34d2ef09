"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of variance 1, so that distances
between them are not ruled by the few directions in which all vectors differ.
The centred vectors are the rows of a block matrix; its transpose times itself
is the scatter of the whole table. Only that small square matrix is decomposed
on the driver, and a second product projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedpulse.llm.storage import stored
from feedpulse.llm.vectors import finite

#: Rows and columns of a block, and how many blocks of rows one task multiplies.
BLOCK, BLOCKS_PER_TASK = 1024, 32


@dataclass(frozen=True)
class Whitening:
    """What the rows have in common: their number, sums and principal components.

    ``components`` holds unit eigenvectors of the covariance as columns, by
    falling ``variances``; ``total_variance`` is that of all dimensions.
    ``identity_error`` is the largest entry of the whitened rows' covariance
    minus the identity, None without a component that varies.
    """

    rows: int
    sums: tuple
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening]:
    """(vec_id, embedding, whitened) for every usable row, and the whitening itself.

    Only vec_id and embedding are read. Rows whose vector is null or has a
    null or non-finite entry are left out; a vector shorter than others counts
    as filled up with zeros. ``whitened`` has an entry for each of the first
    ``components`` principal components, null where the rows do not vary
    along it. The covariance has the number of rows as its divisor. Sums are
    exact for whole numbers, however far they lie from zero. Repeated rows
    count each time; an empty table gives an empty result.
    """
    rows, count = _numbered(vectors.where(finite(F.col("embedding"))).select("vec_id", "embedding"))
    sums = tuple(r.sum for r in rows.select(F.posexplode("embedding").alias("at", "value"))
                 .groupBy("at").agg(F.sum("value").alias("sum")).orderBy("at").collect())
    if not sums:
        none = Whitening(count, (), np.zeros((0, 0)), np.zeros(0), 0.0, None)
        return rows.select("vec_id", "embedding", F.lit([]).cast("array<double>").alias("whitened")), none

    places = rows.select("row", array_to_vector(_centred(F.col("embedding"), sums, count)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(places, "vector"), count, len(sums)) \
        .toBlockMatrix(BLOCK, BLOCK)
    covariance = _scatter(matrix, count) / count
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    varies = variances > len(sums) * np.finfo(float).eps * max(variances[0], 0)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variances, 1)), 0)

    projected = matrix.multiply(_blocks(vectors, directions * scale))
    error = np.abs(_scatter(projected, count) / count - np.eye(len(scale)))[np.ix_(varies, varies)]
    model = Whitening(count, sums, directions, variances, float(np.trace(covariance)),
                      float(error.max()) if varies.any() else None)
    values = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = F.zip_with(vector_to_array("vector"), F.lit(varies.tolist()), lambda x, v: F.when(v, x))
    return rows.join(values.select(F.col("index").alias("row"), whitened.alias("whitened")), "row") \
        .select("vec_id", "embedding", "whitened"), model


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """A stored copy whose column row counts 0, 1, 2 ..., and the number of rows."""
    held = stored(rows.withColumn("at", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("at", 33)
    sizes = held.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the copy.
    starts = stored(sizes.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))), "vector_counts")
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = held.join(F.broadcast(starts), task == F.col("task")).select("vec_id", "embedding", place.alias("row"))
    return numbered, starts.agg(F.sum("rows")).first()[0] or 0


def _centred(vector: Column, sums: tuple, count: int) -> Column:
    """The vector minus the mean. The mean's whole part goes first, which whole numbers survive exactly."""
    whole, rest = zip(*(divmod(s, count) for s in sums))
    near = F.zip_with(vector, F.lit(list(whole)), lambda x, w: F.coalesce(x, F.lit(0)) - w)
    return F.zip_with(near, F.lit([r / count for r in rest]), lambda x, r: x.cast("double") - r)


def _scatter(matrix: BlockMatrix, count: int) -> np.ndarray:
    """The matrix's transpose times itself.

    The sum over rows is dealt to many tasks, each of which returns one small
    matrix. Python's own method lacks the argument for it and would bring all
    rows into one task.
    """
    tasks = -(-count // (BLOCK * BLOCKS_PER_TASK))
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _blocks(near: DataFrame, values: np.ndarray) -> BlockMatrix:
    """A small local matrix as the right side of a product."""
    parts = [((k // BLOCK, 0), DenseMatrix(len(part), part.shape[1], part.ravel(order="F")))
             for k in range(0, len(values), BLOCK) for part in [values[k:k + BLOCK]]]
    return BlockMatrix(near.sparkSession.sparkContext.parallelize(parts, 1), BLOCK, values.shape[1],
                       *values.shape)
