"""Embedding whitening with MLlib's distributed block matrices.

Centred vectors become the rows of a BlockMatrix. The scatter matrix is the sum of every block's
transpose times itself, formed where the block lies: only one small square per task leaves it.
(BlockMatrix.multiply would send all blocks to the one task that owns the product's single block.)
The driver decomposes the covariance, whose size depends on the dimensions alone, and a
BlockMatrix multiplication by the whitening matrix projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.llm.vectors import numbered, usable
from gramfit.sources.written import saved

#: Numbers in one block: 2 MB.
BLOCK_CELLS = 1 << 18
#: Components whose variance is under this share of the largest hold rounding errors only.
NOISE = 1e-12

ADDED = ("n", "sums", "whitened", "explained", "identity_error")


def whiten(rows: DataFrame, vector: str, components: int = 8) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    `vector` names an ARRAY column of numbers. Rows with a null or empty vector, with an entry that is
    null or not finite, or with another number of entries than most are dropped; repeated rows
    count as often as they come. Other columns are kept. Added columns, which replace others of these
    names: n (rows used) and sums (of each dimension), whitened and explained (for each
    component by falling variance, the projection and its share of all variance), and
    identity_error (the largest error of the whitened rows' covariance). Constant or dependent
    dimensions give fewer components. An empty table gives an empty table.
    """
    kept = numbered(usable(rows.drop(*ADDED, "row_number"), vector), "row_number")
    cells = kept.select(F.posexplode(vector).alias("at", "value")).groupBy("at")
    totals = cells.agg(F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()  # one for each dimension
    n, size = (totals[0]["n"], len(totals)) if totals else (0, 0)
    sums = F.array(*[F.lit(row["sum"]) for row in totals])
    shares, error, found = np.zeros(0), 0.0, kept.withColumn("whitened", F.array().cast("array<double>"))
    if n:
        means = F.array(*[F.lit(row["sum"] / n) for row in totals])
        centred = blocks(kept, F.zip_with(vector, means, lambda x, mean: x.cast("double") - mean), n, size)
        variances, axes = np.linalg.eigh(scatter(centred) / n)
        order = [i for i in np.argsort(-variances)[:components] if variances[i] > NOISE * np.abs(variances).max()]
        if order:
            axes = axes[:, order] * np.sign(axes[np.abs(axes[:, order]).argmax(axis=0), order])
            projected = project(centred, axes / np.sqrt(variances[order]))
            shares, error = variances[order] / variances.sum(), np.abs(scatter(projected) / n - np.eye(len(order))).max()
            found = kept.join(by_row(projected), "row_number")
    return (
        found.drop("row_number")
        .withColumn("n", F.lit(n).cast("bigint"))
        .withColumn("sums", sums.cast(kept.schema[vector].dataType))
        .withColumn("explained", F.array(*map(F.lit, shares.tolist())).cast("array<double>"))
        .withColumn("identity_error", F.lit(float(error)))
    )


def blocks(rows: DataFrame, vector: Column, n: int, size: int) -> BlockMatrix:
    """A matrix of the n vectors, each at its row_number, in blocks of whole rows."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row_number", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, size).toBlockMatrix(max(BLOCK_CELLS // size, 1), size)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times itself; its blocks hold whole rows."""

    squares = matrix.blocks.map(lambda block: block[1].toArray()).map(lambda rows: rows.T @ rows)
    return squares.treeReduce(np.add)


def project(matrix: BlockMatrix, axes: np.ndarray) -> BlockMatrix:
    """The matrix times `axes`."""
    size, components = axes.shape
    block = ((0, 0), DenseMatrix(size, components, axes.ravel(order="F")))
    context = matrix.blocks.context
    return matrix.multiply(BlockMatrix(context.parallelize([block], 1), size, components))


def by_row(matrix: BlockMatrix) -> DataFrame:
    """Write a matrix whose blocks hold whole rows as a table of row_number and whitened."""
    height = matrix.rowsPerBlock

    def rows(block: tuple) -> Iterator[tuple[int, list[float]]]:
        (at, _), numbers = block
        return enumerate(numbers.toArray().tolist(), at * height)

    spark = SparkSession.active()
    return saved(spark.createDataFrame(matrix.blocks.flatMap(rows), "row_number bigint, whitened array<double>"))
