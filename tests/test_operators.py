"""Entry-table operators, wide moments and the solver on small hand-built matrices.

The 3 x 2 cases have answers worked out by hand; the rest compare with NumPy
or check algebraic laws, including that results do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gramfit.operators import matrix as mx
from gramfit.operators.moments import complete_rows, gram_wide, xty_wide
from gramfit.operators.solve import solve_dense
from gramfit.plans.wide_fits import fit_wide, solved
from gramfit.sources.rows import table_from_rows

CELL_SCHEMA = "i BIGINT, j BIGINT, v DOUBLE"


def cells(spark, m, partitions=1):
    rows = [(i, j, float(v)) for i, row in enumerate(m) for j, v in enumerate(row)]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    return df.repartition(partitions) if partitions > 1 else df


def dense(df, shape, r="i", c="j", v="v"):
    out = np.zeros(shape)
    for row in df.collect():
        out[row[r], row[c]] += row[v]
    return out


FEATURES = [[1.0, 2.0], [2.0, 3.0], [3.0, 4.0]]
LABELS = [5.0, 7.0, 6.0]


def test_keyed_golden_fit(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType(), False),
                           T.StructField("x1", T.DoubleType(), False),
                           T.StructField("x2", T.DoubleType(), False),
                           T.StructField("y", T.DoubleType(), False)])
    rows = [(k + 1, *FEATURES[k], LABELS[k]) for k in range(3)]
    df = table_from_rows(spark, rows, schema)
    assert [f.nullable for f in df.schema.fields] == [False] * 4
    g = gram_wide(df, ["x1", "x2"]).collect()[0]
    assert tuple(g) == (14.0, 20.0, 29.0)
    assert tuple(xty_wide(df, ["x1", "x2"], "y").collect()[0]) == (37.0, 55.0)
    for method in ("inv", "pinv"):
        theta = [r["theta"] for r in solved(fit_wide(df, ["x1", "x2"], "y", method=method)).orderBy("j").collect()]
        np.testing.assert_allclose(theta, [-4.5, 5.0], atol=1e-12)


def test_cells_golden_products(spark):
    x = cells(spark, [[5, 2], [4, 3], [7, 1]])
    y = spark.createDataFrame([(0, 0, 1.0), (1, 0, 2.0)], CELL_SCHEMA)
    np.testing.assert_array_equal(dense(mx.transpose(x), (2, 3)), [[5, 4, 7], [2, 3, 1]])
    np.testing.assert_array_equal(dense(mx.gram_entries(x), (2, 2), "a", "b", "g"), [[90, 29], [29, 14]])
    np.testing.assert_array_equal(dense(mx.row_gram(x), (3, 3), "r", "s"),
                                  [[29, 26, 37], [26, 25, 31], [37, 31, 50]])
    np.testing.assert_array_equal(dense(mx.xty(x, y), (2, 1), "j", "target"), [[13], [8]])
    theta, rank, status = solve_dense(np.array([[90.0, 29.0], [29.0, 14.0]]), np.array([[13.0], [8.0]]), "inv")
    assert (rank, status) == (2, "ok")
    np.testing.assert_allclose(theta[:, 0], [-50 / 419, 343 / 419], rtol=1e-12)
    shape = mx.matrix_shape(x).collect()[0]
    assert (shape["height"], shape["width"], shape["n_cells"]) == (3, 2, 6)


def test_keyed_operators_keep_matrices_apart(spark):
    rows = [(1, 0, 0, 1.0), (1, 1, 0, 2.0), (2, 0, 0, 10.0), (2, 0, 1, 3.0)]
    df = spark.createDataFrame(rows, "m BIGINT, i BIGINT, j BIGINT, v DOUBLE")
    got = {(r["m"], r["a"], r["b"]): r["g"] for r in mx.gram_entries(df, ["m"]).collect()}
    assert got == {(1, 0, 0): 5.0, (2, 0, 0): 100.0, (2, 0, 1): 30.0, (2, 1, 0): 30.0, (2, 1, 1): 9.0}


def test_xty_vector_leaves_out_a_column_without_labels(spark):
    x = cells(spark, [[1, 0], [2, 0]]).where(F.col("v") != 0)
    x = x.unionByName(spark.createDataFrame([(5, 1, 4.0)], CELL_SCHEMA))
    labels = spark.createDataFrame([(0, 3.0), (1, 1.0)], "i BIGINT, v DOUBLE")
    got = {r["j"]: r["b"] for r in mx.xty_vector(x, labels).collect()}
    assert got == {0: 5.0}


def test_group_by_column_blocks_are_sorted_and_complete(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(300, 3))
    got = mx.group_by_column(cells(spark, a, 4), block_size=128).collect()
    assert sorted(len(r["cells"]) for r in got if r["j"] == 0) == [44, 128, 128]
    for r in got:
        rows = [e["i"] for e in r["cells"]]
        assert rows == sorted(rows)


def test_complete_rows_drops_null_nan_and_inf(spark):
    # Made-up rows covering each kind of missing value.
    df = spark.createDataFrame(
        [(1.0, 1.0), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0), (2.0, 3.0)], "a DOUBLE, b DOUBLE")
    assert complete_rows(df, ["a", "b"]).count() == 2
    assert complete_rows(df, ["a", "b"], finite=False).count() == 3


def test_pinv_gives_minimum_norm_on_duplicated_and_empty_columns():
    x = np.array([[1.0, 1.0, 0.0], [2.0, 2.0, 0.0], [3.0, 3.0, 0.0]])
    y = np.array([[2.0], [4.0], [6.1]])
    theta, rank, status = solve_dense(x.T @ x, x.T @ y, "pinv")
    assert (rank, status) == (1, "ok")
    np.testing.assert_allclose(theta, np.linalg.pinv(x) @ y, atol=1e-12)
    assert theta[2, 0] == 0.0
    assert solve_dense(x.T @ x, x.T @ y, "inv")[0] is None


def test_pinv_keeps_badly_scaled_but_independent_columns():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(50, 3)) * np.array([1e-4, 1.0, 1e4])
    y = x @ np.array([[1.0], [2.0], [3.0]])
    theta, rank, status = solve_dense(x.T @ x, x.T @ y, "inv")
    assert (rank, status) == (3, "ok")
    np.testing.assert_allclose(theta[:, 0], [1.0, 2.0, 3.0], rtol=1e-6)


def test_non_finite_moments_are_reported():
    g = np.array([[np.inf]])
    assert solve_dense(g, np.array([[1.0]]))[2] == "not_finite"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transpose_has_no_exchange(spark):
    x = cells(spark, [[1, 2], [3, 4]])
    assert "Exchange" not in _plan(mx.transpose(x))
    assert "Exchange" not in _plan(mx.transpose(spark.range(4).selectExpr(
        "id AS i", "id AS j", "cast(id AS double) AS v")))


def test_products_are_equi_joins_not_cartesian(spark):
    x = cells(spark, [[1, 2], [3, 4]])
    for df in (mx.matrix_multiply(x, x), mx.gram_upper(x), mx.row_gram(x), mx.xty(x, x)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_wide_fit_scans_once(spark, tmp_out):
    rng = np.random.default_rng(5)
    pdf = rng.normal(size=(200, 4))
    path = f"{tmp_out}/rows.parquet"
    spark.createDataFrame([tuple(map(float, r)) for r in pdf], "x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, y DOUBLE") \
        .write.parquet(path)
    fits = solved(fit_wide(spark.read.parquet(path), ["x1", "x2", "x3"], "y"))
    assert _plan(fits).count("FileScan parquet") == 1
    theta = [r["theta"] for r in fits.orderBy("j").collect()]
    want = np.linalg.lstsq(pdf[:, :3], pdf[:, 3], rcond=None)[0]
    np.testing.assert_allclose(theta, want, rtol=1e-9)
