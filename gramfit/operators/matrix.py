"""Operators on entry tables: DataFrames of cells ``(keys..., i, j, v)``.

``keys`` names the columns that tell matrices apart (for example
``["matrix_id"]``); an empty list means the table holds one matrix. An absent
cell is zero, and a product has a cell wherever some inner index matches, even
if the sum is zero. Every operator is a projection, an equi-join or a keyed
sum, so it partitions and spills like any Spark join or aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.operators.row_products import gram_of_rows
from gramfit.operators.tile_products import multiply_by_transpose, multiply_tiles

Keys = Sequence[str]


def dense_to_entries(rows: DataFrame, values: str, keys: Keys = (), row_id: str = "i") -> DataFrame:
    """One cell per array element, zeros included: keys, ``i``, ``j`` (position), ``v``."""
    return rows.select(
        *keys,
        F.col(row_id).cast("long").alias("i"),
        F.posexplode(values).alias("j", "v"),
    ).select(*keys, "i", F.col("j").cast("long").alias("j"), F.col("v").cast("double").alias("v"))


def wide_to_entries(rows: DataFrame, columns: Sequence[str], keys: Keys = (), row_id: str = "i") -> DataFrame:
    """One cell per listed column of each row, zeros included; ``j`` is the column's position."""
    return dense_to_entries(
        rows.select(*keys, F.col(row_id).alias("i"),
                    F.array(*[F.col(c).cast("double") for c in columns]).alias("_vals")),
        "_vals",
        keys,
    )


def transpose(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Swap row and column indices; a narrow projection with no shuffle."""
    return cells.select(*keys, F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_shape(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Height and width (largest index + 1) and cell count of each matrix."""
    return cells.groupBy(*keys).agg(
        (F.max("i") + 1).alias("height"),
        (F.max("j") + 1).alias("width"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def partial_products(left: DataFrame, right: DataFrame, keys: Keys = ()) -> DataFrame:
    """Every pair of a left cell (i, k) and a right cell (k, j), with their product.

    An inner equi-join on the inner index k, each side sent once; returns keys, ``i``, ``k``, ``j``, ``p``.
    """
    lhs = left.select(*keys, "i", F.col("j").alias("k"), F.col("v").alias("_lv"))
    rhs = right.select(*keys, F.col("i").alias("k"), "j", F.col("v").alias("_rv"))
    return lhs.join(rhs, [*keys, "k"], "inner").select(
        *keys, "i", "k", "j", (F.col("_lv") * F.col("_rv")).alias("p")
    )


def matrix_multiply(left: DataFrame, right: DataFrame, keys: Keys = ()) -> DataFrame:
    """C = L·R as cells, multiplied tile by tile. Both operands are read more than once: give written tables."""
    return multiply_tiles(left, right, keys)


def column_pairs(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pairs of cells in the same row with column a ≤ column b (a = b included).

    A self equi-join on (keys, i) with a residual ``a <= b``; both sides share
    one exchange. Returns keys, ``i``, ``a``, ``b``, ``va``, ``vb``.
    """
    lhs = cells.select(*keys, "i", F.col("j").alias("a"), F.col("v").alias("va"))
    rhs = cells.select(*keys, "i", F.col("j").alias("b"), F.col("v").alias("vb"))
    return (
        lhs.join(rhs, [*keys, "i"], "inner")
        .where(F.col("a") <= F.col("b"))
        .select(*keys, "i", "a", "b", "va", "vb")
    )


def row_vectors(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Each row's cells gathered once: keys, ``i``, and ``columns`` and ``values`` side by side.

    Cells that lie bucketed by (keys, i) are gathered without a shuffle.
    """
    row = F.collect_list(F.struct(F.col("j").cast("long").alias("j"), F.col("v").cast("double").alias("v"))).alias("_row")
    return cells.groupBy(*keys, "i").agg(row).select(
        *keys, "i", F.col("_row.j").alias("columns"), F.col("_row.v").alias("values"))


def gram_upper(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """Upper triangle (a ≤ b) of XᵀX: keys, ``a``, ``b``, ``g``."""
    return gram_of_rows(row_vectors(cells, keys), "values", "columns", keys)


def symmetric_from_upper(upper: DataFrame, keys: Keys = (), a: str = "a", b: str = "b", g: str = "g") -> DataFrame:
    """Both triangles from an upper triangle, the diagonal once.

    Each row is mirrored where it lies (a generator, no shuffle), so the
    upper triangle is computed once however it was produced.
    """
    same = F.array(F.struct(F.col(a).alias(a), F.col(b).alias(b)))
    both = F.array(F.struct(F.col(a).alias(a), F.col(b).alias(b)), F.struct(F.col(b).alias(a), F.col(a).alias(b)))
    return upper.select(*keys, F.inline(F.when(F.col(a) == F.col(b), same).otherwise(both)), g)


def gram_entries(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """The symmetric Gram matrix XᵀX, both orders, for column pairs that share a row."""
    return symmetric_from_upper(gram_upper(cells, keys), keys)


def row_gram(cells: DataFrame, keys: Keys = ()) -> DataFrame:
    """X·Xᵀ: keys, ``r``, ``s``, ``v`` for row pairs that share a column, both orders."""
    once = multiply_by_transpose(cells, keys).withColumnsRenamed({"i": "r", "j": "s"})
    return symmetric_from_upper(once, keys, "r", "s", "v")


def xty(x: DataFrame, y: DataFrame, keys: Keys = ()) -> DataFrame:
    """XᵀY as cells: keys, ``j``, ``target``, ``v``, joining X's and Y's rows on i."""
    lhs = x.select(*keys, "i", "j", F.col("v").alias("_xv"))
    rhs = y.select(*keys, "i", F.col("j").alias("target"), F.col("v").alias("_yv"))
    return (
        lhs.join(rhs, [*keys, "i"], "inner")
        .groupBy(*keys, "j", "target")
        .agg(F.sum(F.col("_xv") * F.col("_yv")).alias("v"))
    )


def align_entries_labels(x: DataFrame, labels: DataFrame, keys: Keys = ()) -> DataFrame:
    """Each cell next to its row's label: keys, ``i``, ``j``, ``v``, ``y``, by an inner join on i."""
    lab = labels.select(*keys, "i", F.col("v").alias("y"))
    return x.select(*keys, "i", "j", "v").join(lab, [*keys, "i"], "inner")


def xty_vector(x: DataFrame, labels: DataFrame, keys: Keys = ()) -> DataFrame:
    """Xᵀy for a label vector ``(keys, i, v)``: keys, ``j``, ``b``; columns with no match are absent."""
    return (
        align_entries_labels(x, labels, keys)
        .groupBy(*keys, "j")
        .agg(F.sum(F.col("v") * F.col("y")).alias("b"))
    )


def group_by_column(cells: DataFrame, keys: Keys = (), block_size: int = 128) -> DataFrame:
    """Each column's cells in row blocks of ``block_size``, sorted by row.

    A list holds at most ``block_size`` cells when coordinates are unique, so
    no group grows with the matrix height.
    """
    return (
        cells.withColumn("block", F.floor(F.col("i") / F.lit(block_size)).cast("long"))
        .groupBy(*keys, "j", "block")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("i").cast("long").alias("i"),
                                                  F.col("v").cast("double").alias("v")))).alias("cells"))
    )
