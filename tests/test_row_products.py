"""Sums of products per Arrow batch, QR fits and stored moments against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gramfit.operators import row_products
from gramfit.operators.matrix import gram_upper
from gramfit.operators.moments import gram_wide, xty_wide
from gramfit.plans.cell_fits import collinear_columns
from gramfit.plans.wide_fits import fit_moments, fit_wide, labelled_moments, merged, solved


def _frame(spark, x, y, **columns):
    rows = [(i, *v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    names = ", ".join(f"x{k} DOUBLE" for k in range(x.shape[1]))
    return spark.createDataFrame(rows, f"id BIGINT, {names}, y DOUBLE").repartition(5)


def test_five_hundred_features(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 500))
    y = x @ rng.normal(size=500) + rng.normal(size=900)
    theta = solved(fit_wide(_frame(spark, x, y), [f"x{k}" for k in range(500)], "y")).orderBy("j").collect()
    np.testing.assert_allclose([r["theta"] for r in theta], np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-7, atol=1e-9)
    assert theta[7]["feature"] == "x7"


def test_sparse_rows_with_repeated_cells_and_null_keys(spark, monkeypatch):
    monkeypatch.setattr(row_products, "BLOCK_CELLS", 8)
    rng = np.random.default_rng(2)
    cells = [(k, int(i), int(j), float(v)) for k in (None, "a", "b") for i, j, v in zip(rng.integers(0, 20, 90), rng.integers(0, 50, 90), rng.integers(-3, 4, 90))]
    table = spark.createDataFrame(cells, "k STRING, i BIGINT, j BIGINT, v DOUBLE")
    got = {(r["k"], r["a"], r["b"]): r["g"] for r in gram_upper(table, ["k"]).collect()}
    want: dict = {}
    for key in (None, "a", "b"):
        rows: dict = {}
        for k, i, j, v in cells:
            if k == key:
                rows.setdefault(i, {}).setdefault(j, []).append(v)
        for row in rows.values():
            for a in row:
                for b in row:
                    if a <= b:
                        want[key, a, b] = want.get((key, a, b), 0) + sum(row[a]) * sum(row[b])
    assert got == want


def test_qr_keeps_what_the_normal_equations_lose(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    x[:, 2] = x[:, 0] + 1e-8 * x[:, 2]
    truth = np.array([2.0, -1.0, 3.0])
    df = _frame(spark, x, x @ truth)
    names = ["x0", "x1", "x2"]
    theta = [r["theta"] for r in solved(fit_wide(df, names, "y", method="qr")).orderBy("j").collect()]
    np.testing.assert_allclose(theta, truth, rtol=1e-5)
    lost = [r["theta"] for r in solved(fit_wide(df, names, "y")).orderBy("j").collect()]
    assert abs(lost[0] - 2) > 0.1
    by_key = fit_wide(df.withColumn("k", F.col("id") % 2), names, "y", ["k"], method="qr")
    assert {(r["k"], r["rank"], r["status"]) for r in by_key.collect()} == {(0, 3, "ok"), (1, 3, "ok")}
    assert fit_wide(df.limit(0), names, "y", method="qr").count() == 0


@pytest.mark.parametrize("method", ["pinv", "qr"])
def test_models_wider_than_their_rows_are_reported(spark, method):
    df = spark.createDataFrame([("a", 2, 1.0, 2.0, 5.0), ("b", 1, 2.0, 0.0, 4.0), ("c", 3, 1.0, 1.0, 1.0)], "k STRING, n INT, x1 DOUBLE, x2 DOUBLE, y DOUBLE")
    got = fit_wide(df, ["x1", "x2"], "y", ["k"], width="n", method=method).orderBy("k", "j").collect()
    assert [(r["k"], r["j"], r["feature"], r["status"]) for r in got] == [
        ("a", 0, "x1", "ok"), ("a", 1, "x2", "ok"), ("b", 0, "x1", "ok"), ("c", None, None, "no_column")]
    assert got[2]["theta"] == pytest.approx(2) and got[3]["theta"] is None


def test_stored_moments_of_days_give_the_fit_of_all_rows(spark, tmp_out):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    df = _frame(spark, x, x @ [1.0, 2.0, 3.0] + rng.normal(size=300)).withColumn("day", (F.col("id") / 100).cast("int"))
    names = ["x0", "x1", "x2"]
    for day in range(3):  # each day's rows are read once
        labelled_moments(df.where(F.col("day") == day), names, "y", ["day"]).write.mode("append").parquet(f"{tmp_out}/moments")
    stored = solved(fit_moments(merged(spark.read.parquet(f"{tmp_out}/moments")), names)).orderBy("j").collect()
    whole = solved(fit_wide(df, names, "y")).orderBy("j").collect()
    np.testing.assert_allclose([r["theta"] for r in stored], [r["theta"] for r in whole], rtol=1e-10)


def test_columns_that_others_span_are_named(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 5))
    x[:, 1] = 2 * x[:, 0]
    x[:, 4] = 0
    cells = [(1, i, j, float(v)) for (i, j), v in np.ndenumerate(x) if v] + [(2, i, j, float(i == j)) for i in range(2) for j in range(2)]
    table = spark.createDataFrame(cells, "matrix_id BIGINT, i BIGINT, j BIGINT, v DOUBLE")
    matrices = spark.createDataFrame([(1, "design", 5), (2, "design", 2), (3, "design", 1), (4, "left", 3)], "matrix_id BIGINT, role STRING, n_cols INT")
    got = {(r["matrix_id"], r["j"]): (r["redundant"], r["inflation"]) for r in collinear_columns(table, matrices).collect()}
    assert {k for k, v in got.items() if v == (True, None)} == {(1, 0), (1, 1), (1, 4), (3, 0)}
    assert got[2, 0] == got[2, 1] == (False, 1.0)
    for j in (2, 3):
        others = np.delete(x, j, axis=1)
        rest = x[:, j] - others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
        assert got[1, j][1] == pytest.approx(x[:, j] @ x[:, j] / (rest @ rest))


def test_reproducible_sums_have_equal_bits_in_any_order(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 2)) * 10.0 ** rng.integers(-9, 9, (3000, 1))
    df = _frame(spark, x, x[:, 0]).withColumn("k", F.col("id") % 3)
    orders = [df.repartition(parts, F.xxhash64("id", F.lit(parts))).sortWithinPartitions(F.xxhash64("id", F.lit(parts))) for parts in (1, 3, 8)]
    for run in (lambda d: gram_wide(d, ["x0", "x1"], ["k"], reproducible=True), lambda d: xty_wide(d, ["x0", "x1"], "y", reproducible=True)):
        first, *others = [sorted(map(tuple, run(order).collect())) for order in orders]
        assert all(other == first for other in others)
    exact = [math.fsum((x[:, 0] * x[:, k]).tolist()) for k in (0, 1)]
    assert [*first[0]] == pytest.approx(exact, rel=1e-15)
    assert gram_wide(df.limit(0), ["x0"], reproducible=True).first()[0] is None
    with pytest.raises(ValueError, match="finite"):
        gram_wide(df.withColumn("x0", F.lit(float("nan"))), ["x0"], reproducible=True)
