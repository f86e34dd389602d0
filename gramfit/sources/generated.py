"""Seeded random stand-ins, generated by Spark in bounded row blocks.

Values come from a hash of (seed, matrix, row, column), not from ``rand``, so
they do not change with the partitioning or the order of evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.functions import uniform_from_md5

DEFAULT_BLOCK_ROWS = 4096


def _row_indices(shapes: DataFrame, block_rows: int) -> DataFrame:
    """matrix_id, n, i for every row of every shape, listed block by block.

    Rows are first listed as blocks of ``block_rows``, the blocks are spread
    over the cluster, and each task expands only its own blocks, so no task
    holds a whole matrix.
    """
    blocks = shapes.where((F.col("m") > 0) & (F.col("n") > 0)).select(
        "matrix_id", "m", "n",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.ceil(F.col("m") / F.lit(block_rows)).cast("long") - 1)).alias("block"),
    )
    return blocks.repartition("matrix_id", "block").select(
        "matrix_id", "n",
        F.explode(F.sequence(F.col("block") * block_rows,
                             F.least(F.col("m"), (F.col("block") + 1) * block_rows) - 1)).alias("i"),
    )


def random_rows(shapes: DataFrame, seed: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows of an m x n uniform matrix per key: matrix_id, i, vals (ARRAY<DOUBLE> of length n).

    ``shapes`` has matrix_id, m and n.
    """
    return _row_indices(shapes, block_rows).select(
        "matrix_id", "i",
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("n").cast("long") - 1),
            lambda j: uniform_from_md5(F.lit(seed), F.col("matrix_id"), F.col("i"), j),
        ).alias("vals"),
    )


def random_cells(shapes: DataFrame, seed: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The same matrices as cells: matrix_id, i, j, v; every cell present."""
    cells = _row_indices(shapes, block_rows).select(
        "matrix_id", "i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n").cast("long") - 1)).alias("j"))
    return cells.select("matrix_id", "i", "j", uniform_from_md5(F.lit(seed), "matrix_id", "i", "j").alias("v"))
