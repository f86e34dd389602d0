"""Products, moments and least-squares fits on clean entry tables.

A design matrix X and its target Y share row indices ``i``; absent cells are
zero, so a missing label counts as 0. XᵀX comes from a self-join of X's cells
on (matrix_id, i), XᵀY from a join of X's and Y's cells on (matrix_id, i);
only the n x n and n x t sums reach the solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.operators import matrix as mx
from gramfit.operators.solve import STATUS_OK, column_dependence, gram_rank, solve_augmented
from gramfit.plans.cells import (
    design_cells,
    design_target_pairs,
    left_right_pairs,
)
from gramfit.sources.written import saved

KEY = ["matrix_id"]


def augmented_cells(clean: DataFrame, matrices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of [X | Y] per design, and the shapes (matrix_id, n, t).

    One join of the clean cells with a small catalog map sends design cells
    to columns 0 … n−1 and target cells to n … n+t−1, keyed by the design, so
    the cell table is read and cleaned once for both sides. A target shared
    by several designs is sent to each of them.
    """
    pairs = design_target_pairs(matrices)
    maps = pairs.select(F.col("design_id").alias("_src"), "design_id", F.lit(0).cast("long").alias("_off"),
                        F.col("n").alias("_w")).unionByName(
        pairs.where(F.col("target_id").isNotNull()).select(
            F.col("target_id").alias("_src"), "design_id", F.col("n").alias("_off"), F.col("t").alias("_w")))
    cells = clean.join(maps, clean["matrix_id"] == maps["_src"], "inner").where(F.col("j") < F.col("_w")).select(
        F.col("design_id").alias("matrix_id"), "i", (F.col("j") + F.col("_off")).alias("j"), "v")
    return cells, pairs.select(F.col("design_id").alias("matrix_id"), "n", "t")


def fit_designs(clean: DataFrame, matrices: DataFrame, method: str = "pinv") -> DataFrame:
    """Solve every design against all its targets; keeps ``rank`` and ``status`` columns.

    One Gram of [X | Y] gives both XᵀX and XᵀY from a single self-join.
    """
    cells, shapes = augmented_cells(clean, matrices)
    return solve_augmented(mx.gram_upper(cells, KEY), shapes, KEY, method=method)


def coefficients(fits: DataFrame) -> DataFrame:
    """Solved rows only: matrix_id, j, target, theta."""
    return fits.where(F.col("status") == F.lit(STATUS_OK)).select("matrix_id", "j", "target", "theta")


def failed_designs(fits: DataFrame) -> DataFrame:
    """Designs that could not be solved: matrix_id, rank, status."""
    return fits.where(F.col("status") != F.lit(STATUS_OK)).select("matrix_id", "rank", "status")


def ols_entries(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """θ = (XᵀX)⁻¹XᵀY per design; designs whose scaled XᵀX is singular give no rows."""
    return coefficients(fit_designs(clean, matrices, "inv"))


def ols_entries_pinv(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Minimum-norm least squares per design against all its targets."""
    return coefficients(fit_designs(clean, matrices, "pinv"))


def literal_cells_fit(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """The inverse fit restricted to designs of declared width 2."""
    narrow = matrices.where((F.col("role") != F.lit("design")) | (F.col("n_cols") == 2))
    return ols_entries(clean, narrow)


def fit_rank_report(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Per design: declared width, rows used, empty columns, numerical rank, full rank."""
    pairs = design_target_pairs(matrices)
    shapes = pairs.select(F.col("design_id").alias("matrix_id"), "n", "t")
    all_x, all_y = design_and_target_cells(clean, matrices)
    x = all_x.join(shapes.select("matrix_id", "n"), KEY, "inner").where(F.col("j") < F.col("n")).select(
        "matrix_id", "i", "j", "v")
    # A clean cell's value is never NULL, so the guard keeps every row; naming
    # ``v`` stops column pruning from giving this branch its own cell scan.
    n_rows = all_x.unionByName(all_y).groupBy("matrix_id").agg(
        F.countDistinct(F.when(F.col("v").isNotNull(), F.col("i"))).alias("n_rows"))
    used_cols = x.groupBy("matrix_id").agg(F.countDistinct("j").alias("_used"))
    rank = gram_rank(mx.gram_upper(x, KEY), shapes, KEY)
    return (
        shapes.join(n_rows, KEY, "left")
        .join(used_cols, KEY, "left")
        .join(rank, KEY, "left")
        .select(
            "matrix_id",
            F.col("n").cast("int").alias("n_cols"),
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            (F.col("n") - F.coalesce("_used", F.lit(0))).cast("int").alias("empty_cols"),
            F.coalesce("rank", F.lit(0)).cast("int").alias("rank"),
            (F.coalesce("rank", F.lit(0)) == F.col("n")).alias("full_rank"),
        )
    )


def collinear_columns(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Per design column, whether the others make it redundant and how much they inflate its
    coefficient's variance: matrix_id, j, redundant, inflation (NULL if redundant)."""
    shapes = matrices.where("role = 'design' and n_cols > 0").select("matrix_id", F.col("n_cols").cast("long").alias("n"))
    used = clean.join(shapes, KEY).where(F.col("j") < F.col("n"))
    # A design without cells has one row, without sums.
    sums = mx.gram_upper(used, KEY).join(shapes, KEY, "right")

    def judge(sums: pd.DataFrame) -> pd.DataFrame:
        n = int(sums["n"].iloc[0])
        g, held = np.zeros((n, n)), sums.dropna().astype({"a": int, "b": int})
        g[held["a"], held["b"]] = g[held["b"], held["a"]] = held["g"]
        redundant, inflation = column_dependence(g)
        return pd.DataFrame({"matrix_id": sums["matrix_id"].iloc[0], "j": range(n), "redundant": redundant, "inflation": inflation})

    found = sums.groupBy(*KEY).applyInPandas(judge, "matrix_id bigint, j bigint, redundant boolean, inflation double")
    return found.withColumn("inflation", F.when(~F.col("redundant"), F.greatest("inflation", F.lit(1.0))))


def design_gram(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """XᵀX of every design matrix, both orders: matrix_id, a, b, g."""
    return mx.gram_entries(design_cells(clean, matrices), KEY)


def design_column_pairs(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Same-row cell pairs (a ≤ b) of every design matrix."""
    return mx.column_pairs(design_cells(clean, matrices), KEY)


def _tagged(clean: DataFrame, maps: DataFrame) -> DataFrame:
    """Clean cells sent to their owner through a small catalog map (_src, owner, side).

    Both sides of a two-operand job are filtered from this one join, so the
    cell table is read and cleaned once for both.
    """
    # Both indices are required here, so the optimizer adds the same not-NULL
    # filters to either side and the two sides keep one shared scan.
    kept = clean.where(F.col("i").isNotNull() & F.col("j").isNotNull())
    joined = kept.join(maps, kept["matrix_id"] == maps["_src"], "inner")
    if "_last_j" in maps.columns:
        # The column bound comes from the map, not a literal, so it stays at the
        # join instead of reaching one side's cleaning step and splitting the scan.
        joined = joined.where(F.col("_last_j").isNull() | (F.col("j") <= F.col("_last_j")))
    return joined.select(F.col("owner").alias("matrix_id"), "i", "j", "v", "side")


def _side(tagged: DataFrame, side: str) -> DataFrame:
    return tagged.where(F.col("side") == F.lit(side)).select("matrix_id", "i", "j", "v")


def design_and_target_cells(clean: DataFrame, matrices: DataFrame,
                            first_target_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(cells of every design, cells of each design's target keyed by the design).

    With ``first_target_only`` the target side keeps only target column 0.
    """
    pairs = design_target_pairs(matrices)
    last_j = F.lit(0 if first_target_only else None).cast("long").alias("_last_j")
    maps = pairs.select(F.col("design_id").alias("_src"), F.col("design_id").alias("owner"),
                        F.lit("x").alias("side"), F.lit(None).cast("long").alias("_last_j")).unionByName(
        pairs.where(F.col("target_id").isNotNull()).select(
            F.col("target_id").alias("_src"), F.col("design_id").alias("owner"), F.lit("y").alias("side"),
            last_j))
    tagged = _tagged(clean, maps)
    return _side(tagged, "x"), _side(tagged, "y")


def left_and_right_cells(clean: DataFrame, matrices: DataFrame, written: bool = False) -> tuple[DataFrame, DataFrame]:
    """(cells of every left operand with a partner, cells of its right operand keyed by the left).

    With ``written`` they come from a written table, for jobs that read them several times.
    """
    pairs = left_right_pairs(matrices)
    maps = pairs.select(F.col("left_id").alias("_src"), F.col("left_id").alias("owner"),
                        F.lit("l").alias("side")).unionByName(
        pairs.select(F.col("right_id").alias("_src"), F.col("left_id").alias("owner"), F.lit("r").alias("side")))
    tagged = _tagged(clean, maps)
    if written:
        tagged = saved(tagged)
    return _side(tagged, "l"), _side(tagged, "r")


def design_targets_aligned(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Each design cell next to its row's first target value."""
    x, y = design_and_target_cells(clean, matrices, first_target_only=True)
    labels = y.select("matrix_id", "i", "v")
    return mx.align_entries_labels(x, labels, KEY)


def design_xty_vector(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Xᵀy against the first target column, one row per column 0..n−1 (0 when nothing matches)."""
    pairs = design_target_pairs(matrices)
    x, y = design_and_target_cells(clean, matrices, first_target_only=True)
    labels = y.select("matrix_id", "i", "v")
    b = mx.xty_vector(x, labels, KEY)
    columns = pairs.where(F.col("n") > 0).select(
        F.col("design_id").alias("matrix_id"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("j"),
    )
    return columns.join(b, ["matrix_id", "j"], "left").select(
        "matrix_id", "j", F.coalesce(F.col("b"), F.lit(0.0)).alias("b")
    )


def design_xty_matrix(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """XᵀY against every target column, for (j, target) pairs that share a row."""
    x, y = design_and_target_cells(clean, matrices)
    return mx.xty(x, y, KEY)


def operand_products(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Partial products of each left operand with its right operand."""
    left, right = left_and_right_cells(clean, matrices)
    out = mx.partial_products(left, right, KEY)
    return out.withColumnRenamed("matrix_id", "left_id")


def operand_multiply(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """L·R for each left operand L and its right operand R: left_id, i, j, v."""
    left, right = left_and_right_cells(clean, matrices, written=True)
    out = mx.matrix_multiply(left, right, KEY)
    return out.withColumnRenamed("matrix_id", "left_id")


def operand_row_gram(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """X·Xᵀ of each left operand: matrix_id, r, s, v."""
    ids = matrices.where(F.col("role") == "left").select("matrix_id")
    return mx.row_gram(saved(clean.join(ids, "matrix_id", "left_semi")), KEY)


def catalog_shape(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Height, width and cell count of each stored matrix, with the declared width."""
    return mx.matrix_shape(clean, KEY).join(
        matrices.select("matrix_id", F.col("n_cols").cast("int").alias("catalog_cols")), KEY, "left"
    )
