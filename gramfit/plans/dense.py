"""Row-stored dense matrices: each row index re-sent with new values keeps its latest delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.functions import is_finite
from gramfit.operators import matrix as mx
from gramfit.operators.row_products import gram_of_rows
from gramfit.operators.solve import STATUS_OK, solve_augmented

REASON_NULL_LIST = "null_list"
REASON_WRONG_LENGTH = "wrong_length"
REASON_BAD_ELEMENT = "bad_element"


def version_order() -> Column:
    """Order of competing versions of a row: later loaded_at, then longer list, then larger list."""
    return F.struct(
        F.col("loaded_at"), F.coalesce(F.size("vals"), F.lit(-1)).alias("_len"), F.col("vals")
    )


def dense_rows_current(rows: DataFrame) -> DataFrame:
    """One row per (matrix_id, i): the current version, bad values included."""
    return (
        rows.groupBy("matrix_id", "i")
        .agg(F.max(version_order()).alias("_cur"))
        .select("matrix_id", "i", F.col("_cur.vals").alias("vals"), F.col("_cur.loaded_at").alias("loaded_at"))
    )


def dense_reason(width: Column) -> Column:
    """Why a current row cannot be used, or NULL when it is good."""
    return (
        F.when(F.col("vals").isNull(), F.lit(REASON_NULL_LIST))
        .when(width.isNull() | (F.size("vals") != width), F.lit(REASON_WRONG_LENGTH))
        .when(F.exists("vals", lambda x: ~is_finite(x)), F.lit(REASON_BAD_ELEMENT))
    )


def with_reason(current: DataFrame, matrices: DataFrame) -> DataFrame:
    widths = matrices.select("matrix_id", F.col("n_cols").cast("int").alias("_n"))
    return current.join(widths, "matrix_id", "left").withColumn("reason", dense_reason(F.col("_n")))


def dense_rows_quarantine(current: DataFrame, matrices: DataFrame) -> DataFrame:
    """Current rows that cannot be used: matrix_id, i, reason."""
    return with_reason(current, matrices).where(F.col("reason").isNotNull()).select("matrix_id", "i", "reason")


def good_rows(current: DataFrame, matrices: DataFrame) -> DataFrame:
    """Current rows of the declared width with only finite elements."""
    return with_reason(current, matrices).where(F.col("reason").isNull()).select("matrix_id", "i", "vals", "_n")


def dense_to_entries(current: DataFrame, matrices: DataFrame) -> DataFrame:
    """One cell per element of each good current row, zeros included."""
    rows = good_rows(current, matrices)
    return rows.select("matrix_id", "i", F.posexplode("vals").alias("j", "v")).select(
        "matrix_id", "i", F.col("j").cast("long").alias("j"), "v"
    )


def dense_gram(current: DataFrame, matrices: DataFrame) -> DataFrame:
    """XᵀX of each dense matrix over its good rows, all n² entries.

    Each row's products are formed inside the row (no shuffle of cells), and
    the keyed sum combines map-side, so a task ships at most n(n+1)/2 partial
    sums per matrix.
    """
    rows = good_rows(current, matrices)
    return mx.symmetric_from_upper(gram_of_rows(rows, "vals", keys=["matrix_id"]), ["matrix_id"])


def dense_rows_fit(rows: DataFrame, matrices: DataFrame, target_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Minimum-norm fit of each dense matrix against its separately delivered targets.

    Only row indices that are good on both sides count. Each such row becomes one array [x | y],
    whose products are summed in place: target_id, matrix_id, j, target, theta.
    """
    owner = targets.select("target_id", "matrix_id")
    as_rows = target_rows.withColumnRenamed("target_id", "matrix_id")
    widths = targets.select(F.col("target_id").alias("matrix_id"), "n_cols")
    y = good_rows(dense_rows_current(as_rows), widths).select(F.col("matrix_id").alias("target_id"), "i", F.col("vals").alias("_y"))
    x = good_rows(dense_rows_current(rows), matrices).select("matrix_id", "i", "vals")
    both = y.join(owner, "target_id").join(x, ["matrix_id", "i"]).select("target_id", F.concat("vals", "_y").alias("vals"))
    gram = gram_of_rows(both, "vals", keys=["target_id"])
    shapes = targets.select("target_id", "matrix_id", F.col("n_cols").cast("long").alias("t")).join(
        matrices.select("matrix_id", F.col("n_cols").cast("long").alias("n")), "matrix_id"
    )
    # A target without a row in common with its matrix has no sums, and so no model.
    shapes = shapes.join(gram.select("target_id").distinct(), "target_id", "left_semi")
    fits = solve_augmented(gram, shapes.select("target_id", "n", "t"), ["target_id"])
    return fits.where(F.col("status") == STATUS_OK).join(owner, "target_id").select("target_id", "matrix_id", "j", "target", "theta")


def unusable_target_rows(target_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Current target rows that no fit can use: target_id, i, reason."""
    widths = targets.select(F.col("target_id").alias("matrix_id"), "n_cols")
    current = dense_rows_current(target_rows.withColumnRenamed("target_id", "matrix_id"))
    return dense_rows_quarantine(current, widths).withColumnRenamed("matrix_id", "target_id")
