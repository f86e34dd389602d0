"""Residuals, errors, leverage and predictions, recomputed with NumPy from the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gramfit import jobs
from gramfit.plans import dense, diagnostics, housing, keyed

BOTH = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


def datasets_of(spark, data_dir):
    """{dataset_id: (row ids, X, y)} over the rows that the keyed fits use."""
    rows = keyed.fit_rows(*jobs._keyed_tables(spark, data_dir)).toPandas()
    out = {}
    for dataset, part in rows.groupby("dataset_id"):
        n = int(part["n"].iloc[0])
        out[dataset] = part["row_id"].to_numpy(), part[[f"x{k}" for k in range(1, n + 1)]].to_numpy(float), part["y"].to_numpy(float)
    return out


def scaled(x):
    size = np.linalg.norm(x, axis=0)
    return x / np.where(size > 0, size, 1)


@BOTH
def test_leverage_is_the_diagonal_of_the_hat_matrix(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["row_id"]: r["leverage"] for r in jobs.row_leverage(spark, data_dir).collect()}
    models = datasets_of(spark, data_dir)
    assert len(got) == sum(len(ids) for ids, _, _ in models.values())
    for ids, x, _ in models.values():
        u, s, _ = np.linalg.svd(scaled(x), full_matrices=False)
        want = (u[:, s > 1e-6 * s.max()] ** 2).sum(axis=1)
        np.testing.assert_allclose([got[i] for i in ids], want, atol=1e-6)


@BOTH
def test_errors_of_coefficients(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["dataset_id"], r["j"]): r for r in jobs.coefficient_errors(spark, data_dir).collect()}
    seen = 0
    for dataset, (_, x, y) in datasets_of(spark, data_dir).items():
        m, n = x.shape
        if np.linalg.matrix_rank(scaled(x), tol=1e-6) < n or m <= n:
            assert (dataset, 0) not in got
            continue
        theta = np.linalg.lstsq(x, y, rcond=None)[0]
        rss = ((y - x @ theta) ** 2).sum()
        rss = 0.0 if rss <= 1e-9 * (y**2).sum() else rss
        errors = np.sqrt(rss / (m - n) * np.diag(np.linalg.inv(x.T @ x)))
        for j in range(n):
            row = got[dataset, j]
            assert (row["std_error"], row["df"]) == (pytest.approx(errors[j], rel=1e-6), m - n)
            assert row["t_value"] == (pytest.approx(theta[j] / errors[j], rel=1e-5, abs=1e-6) if errors[j] else None)
            seen += 1
    assert seen == len(got) > 0


@BOTH
def test_cross_validation_leaves_the_fold_out(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["dataset_id"], r["fold"]): tuple(r)[2:] for r in jobs.cross_validated_fit(spark, data_dir).collect()}
    seen = 0
    for dataset, (ids, x, y) in datasets_of(spark, data_dir).items():
        for fold in range(5):
            inside = ids % 5 == fold
            if not inside.any() or inside.all():
                continue
            n_train, n_test, rmse = got[dataset, fold]
            assert (n_train, n_test) == ((~inside).sum(), inside.sum())
            seen += 1
            if np.linalg.matrix_rank(scaled(x[~inside]), tol=1e-6) == x.shape[1]:
                theta = np.linalg.lstsq(x[~inside], y[~inside], rcond=None)[0]
                assert rmse == pytest.approx(np.sqrt(((y - x @ theta)[inside] ** 2).mean()), rel=1e-5, abs=1e-6)
    assert seen == len(got) > 0


def test_rows_without_a_label_are_scored(spark):
    features = spark.createDataFrame(
        [(1, 10, 1.0, 0.0), (2, 10, 0.0, 1.0), (3, 10, 2.0, 3.0), (4, 10, 0.0, 0.0), (5, 10, None, 1.0), (6, 20, 1.0, 1.0)],
        "row_id BIGINT, dataset_id BIGINT, x1 DOUBLE, x2 DOUBLE",
    )
    labels = spark.createDataFrame([(1, 5.0), (2, 7.0), (4, None)], "row_id BIGINT, y DOUBLE").select(
        "*", F.lit("2026-01-01").cast("timestamp").alias("labeled_at"), F.lit("manual").alias("source")
    )
    datasets = spark.createDataFrame([(10, 2), (20, 2)], "dataset_id BIGINT, n_features INT")
    got = diagnostics.score_unlabeled_rows(features, labels, datasets).collect()
    assert {r["row_id"]: r["predicted"] for r in got} == {3: pytest.approx(31.0), 4: 0.0}


@BOTH
def test_cell_residuals_are_orthogonal_to_the_design(spark, request, which):
    data_dir = request.getfixturevalue(which)
    residuals = jobs.ols_entries_residuals(spark, data_dir).cache()
    cells = jobs._clean(spark, data_dir)
    widths = jobs._matrices(spark, data_dir).where("role = 'design'").select("matrix_id", "n_cols")
    products = (
        cells.join(widths, "matrix_id").where("j < n_cols").join(residuals, ["matrix_id", "i"]).groupBy("matrix_id", "j", "target")
        .agg(F.abs(F.sum(F.col("v") * F.col("residual"))).alias("sum"), F.sqrt(F.sum(F.col("v") ** 2)).alias("x"))
    )
    sizes = residuals.groupBy("matrix_id", "target").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("size"))
    worst = products.join(sizes, ["matrix_id", "target"]).where("sum > 1e-5 * x * size + 1e-9")
    assert residuals.count() == residuals.select("matrix_id", "i", "target").distinct().count() > 0
    assert worst.collect() == []


@BOTH
def test_goodness_of_fit(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.fit_diagnostics(spark, data_dir).collect()
    assert {r["layout"] for r in got} == {"cells", "keyed", "wide"}
    assert all(r["r2"] is None if r["tss"] == 0 else -1e-9 <= r["r2"] <= 1 for r in got)
    keyed_models = {r["model_id"]: r for r in got if r["layout"] == "keyed"}
    for dataset, (_, x, y) in datasets_of(spark, data_dir).items():
        row = keyed_models.pop(dataset)
        assert (row["n_rows"], row["tss"]) == (len(y), pytest.approx((y**2).sum()))
    assert not keyed_models


def test_dense_fit_uses_rows_good_on_both_sides(spark):
    """y = 2·x0 − x1 on the good rows; every other row would spoil the fit."""
    rows = [(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [9.0, 9.0], 1), (4, [1.0], 1), (2, [7.0, 7.0], 0)]
    answers = [(0, [2.0], 1), (1, [-1.0], 1), (2, [1.0], 1), (3, [None], 1), (4, [5.0], 1), (8, [5.0], 1), (0, [99.0], 0)]
    schema = "i BIGINT, vals ARRAY<DOUBLE>, at BIGINT"
    x = spark.createDataFrame(rows, schema).select(F.lit(7).cast("long").alias("matrix_id"), "i", "vals", F.timestamp_seconds("at").alias("loaded_at"))
    y = spark.createDataFrame(answers, schema).select(F.lit(1).cast("long").alias("target_id"), "i", "vals", F.timestamp_seconds("at").alias("loaded_at"))
    matrices = spark.createDataFrame([(7, 2)], "matrix_id BIGINT, n_cols INT")
    targets = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (3, 8, 1)], "target_id BIGINT, matrix_id BIGINT, n_cols INT")
    got = dense.dense_rows_fit(x, matrices, y, targets).orderBy("j").collect()
    assert [tuple(r) for r in got] == [(1, 7, 0, 0, pytest.approx(2.0)), (1, 7, 1, 0, pytest.approx(-1.0))]
    assert [tuple(r) for r in dense.unusable_target_rows(y, targets).collect()] == [(1, 3, "bad_element")]


def test_text_files_give_the_fit_of_their_lines(spark, small_dir, tmp_out):
    lines = jobs._lines(spark, small_dir)
    housing.first_loads(lines).select("line").repartition(3).write.text(f"{tmp_out}/survey")
    want = [r["theta"] for r in jobs.ols_from_text(spark, small_dir).orderBy("j").collect()]
    got = [r["theta"] for r in jobs.fit_text_files(spark, f"{tmp_out}/survey").orderBy("j").collect()]
    assert got == pytest.approx(want)
