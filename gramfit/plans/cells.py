"""Loading delivered matrix cells and the matrix catalog.

Deliveries are dirty: exact copies of earlier rows, several rows for one
coordinate (they add up), explicit zeros, NULL/NaN/infinite values and
negative indices. Loading keeps each distinct delivered row once, sets aside
the bad ones with a reason and sums the rest per coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.functions import is_finite

CELL_COLUMNS = ["matrix_id", "i", "j", "v", "batch_id", "written_at"]

REASON_NEGATIVE_INDEX = "negative_index"
REASON_NULL_VALUE = "null_value"
REASON_NOT_FINITE = "not_finite"


def cell_reject_reason() -> Column:
    """Why a delivered cell row cannot be used, or NULL when it can."""
    return (
        F.when((F.col("i") < 0) | (F.col("j") < 0), F.lit(REASON_NEGATIVE_INDEX))
        .when(F.col("v").isNull(), F.lit(REASON_NULL_VALUE))
        .when(~is_finite("v"), F.lit(REASON_NOT_FINITE))
    )


def distinct_deliveries(cells: DataFrame) -> DataFrame:
    """Delivered rows with exact copies (equal in all six columns) counted once."""
    return cells.select(*CELL_COLUMNS).distinct()


def quarantine_cells(cells: DataFrame) -> DataFrame:
    """Each distinct rejected row, all six columns plus ``reason``."""
    return (
        distinct_deliveries(cells)
        .withColumn("reason", cell_reject_reason())
        .where(F.col("reason").isNotNull())
    )


def sum_coordinates(good_rows: DataFrame) -> DataFrame:
    """Sum distinct good rows per (matrix_id, i, j); zero sums stay."""
    return good_rows.groupBy("matrix_id", "i", "j").agg(F.sum("v").alias("v"))


def clean_cells(cells: DataFrame) -> DataFrame:
    """The clean entry table: one row per coordinate, the sum of its distinct good rows.

    The row filter runs before the de-duplication, so bad rows never reach the
    shuffle; both aggregates combine map-side, so a hot coordinate or a batch
    delivered many times does not land whole on one task.
    """
    good = cells.select(*CELL_COLUMNS).where(cell_reject_reason().isNull()).distinct()
    return sum_coordinates(good)


def batch_audit(cells: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, copies, rejected distinct rows, matrices, written_at range."""
    per_row = cells.groupBy(*CELL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("batch_id")
        .agg(
            F.sum("_copies").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(cell_reject_reason().isNotNull(), 1).otherwise(0)).cast("long").alias("rejected"),
            F.countDistinct("matrix_id").alias("n_matrices"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
        .select(
            "batch_id", "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("copies"),
            "rejected", "n_matrices", "first_written_at", "last_written_at",
        )
    )


def matrices_with_role(matrices: DataFrame, role: str) -> DataFrame:
    """Catalog rows of one role."""
    return matrices.where(F.col("role") == F.lit(role))


def design_target_pairs(matrices: DataFrame) -> DataFrame:
    """Each design matrix with its target: design_id, target_id, n (design width), t (targets)."""
    design = matrices_with_role(matrices, "design").select(
        F.col("matrix_id").alias("design_id"),
        F.col("partner_id").alias("target_id"),
        F.col("n_cols").cast("long").alias("n"),
    )
    target = matrices.select(F.col("matrix_id").alias("target_id"), F.col("n_cols").cast("long").alias("t"))
    return design.join(target, "target_id", "left").select(
        "design_id", "target_id", "n", F.coalesce(F.col("t"), F.lit(1)).alias("t")
    )


def left_right_pairs(matrices: DataFrame) -> DataFrame:
    """Each left operand with its right operand: left_id, right_id."""
    return matrices_with_role(matrices, "left").select(
        F.col("matrix_id").alias("left_id"), F.col("partner_id").alias("right_id")
    ).where(F.col("right_id").isNotNull())


def design_cells(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Clean cells of design matrices: matrix_id, i, j, v."""
    ids = matrices_with_role(matrices, "design").select("matrix_id")
    return clean.join(ids, "matrix_id", "left_semi")
