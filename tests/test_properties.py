"""Properties: algebraic laws on random sparse matrices, independence of
partitioning and row order, and agreement with MLlib's normal-equation solver."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from gramfit.operators import matrix as mx
from gramfit.plans.wide_fits import fit_wide, solved

CELL_SCHEMA = "i BIGINT, j BIGINT, v DOUBLE"


def _dense(rows, shape, r, c, v):
    out = np.zeros(shape)
    for row in rows:
        out[row[r], row[c]] += row[v]
    return out


sparse_matrix = st.integers(min_value=1, max_value=6).flatmap(
    lambda m: st.integers(min_value=1, max_value=4).flatmap(
        lambda n: st.lists(
            st.tuples(st.integers(0, m - 1), st.integers(0, n - 1),
                      st.floats(-100, 100, allow_nan=False, allow_infinity=False)),
            min_size=1, max_size=m * n, unique_by=lambda t: (t[0], t[1]),
        ).map(lambda cells: (m, n, cells))
    )
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sparse_matrix, st.integers(min_value=1, max_value=4))
def test_gram_and_product_laws(spark, mat, partitions):
    m, n, cells = mat
    x = np.zeros((m, n))
    for i, j, v in cells:
        x[i, j] = v
    df = spark.createDataFrame(cells, CELL_SCHEMA).repartition(partitions)
    gram = _dense(mx.gram_entries(df).collect(), (n, n), "a", "b", "g")
    np.testing.assert_allclose(gram, x.T @ x, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(gram, gram.T)
    xxt = _dense(mx.matrix_multiply(df, mx.transpose(df)).collect(), (m, m), "i", "j", "v")
    np.testing.assert_allclose(xxt, x @ x.T, rtol=1e-9, atol=1e-9)
    row_gram = _dense(mx.row_gram(df).collect(), (m, m), "r", "s", "v")
    np.testing.assert_allclose(row_gram, xxt, rtol=1e-9, atol=1e-9)


def test_fit_does_not_depend_on_partitioning_or_order(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(400, 4))
    y = x @ np.array([0.5, -1.0, 2.0, 0.0]) + rng.normal(scale=0.1, size=400)
    rows = [(int(k), *map(float, x[k]), float(y[k])) for k in range(400)]
    schema = "k BIGINT, x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, x4 DOUBLE, y DOUBLE"
    feats = ["x1", "x2", "x3", "x4"]
    base = spark.createDataFrame(rows, schema)
    results = []
    for parts, order in ((1, "k"), (7, "y"), (13, "x3")):
        df = base.orderBy(order).repartition(parts)
        results.append([r["theta"] for r in solved(fit_wide(df, feats, "y")).orderBy("j").collect()])
    for other in results[1:]:
        np.testing.assert_allclose(other, results[0], rtol=1e-10)


def test_fit_agrees_with_mllib_normal_equations(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([1.5, -2.0, 0.25]) + rng.normal(scale=0.5, size=300)
    df = spark.createDataFrame([(*map(float, x[k]), float(y[k])) for k in range(300)],
                               "x1 DOUBLE, x2 DOUBLE, x3 DOUBLE, y DOUBLE")
    ours = [r["theta"] for r in solved(fit_wide(df, ["x1", "x2", "x3"], "y")).orderBy("j").collect()]
    assembled = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(df)
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal",
                             fitIntercept=False, regParam=0.0, standardization=False).fit(assembled)
    np.testing.assert_allclose(ours, model.coefficients.toArray(), rtol=1e-7)
