"""Fits checked against NumPy on the same rows, fetched independently through DuckDB.

Full-rank models must match ``numpy.linalg.lstsq``. Rank-deficient models must
satisfy the normal equations and be no longer than NumPy's minimum-norm answer.
"""

from __future__ import annotations

import numpy as np
import pytest

from duck_tables import duck_for
from gramfit import jobs
from gramfit.plans import reference_sql as sql

FEATURES13 = sql.FEATURE_ORDER


def _theta(rows, n, key=None):
    """Collected rows of (…, j, …, theta) into an array of width n."""
    out = np.zeros(n)
    for r in rows:
        out[r["j"]] = r["theta"]
    return out


def _check_least_squares(x, y, theta, rtol=1e-6):
    """θ solves the normal equations and, if X has full column rank, equals lstsq."""
    want, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    scale = max(1.0, float(np.abs(x.T @ y).max(initial=0.0)))
    resid = x.T @ (y - x @ theta)
    assert np.abs(resid).max(initial=0.0) <= 1e-6 * scale * max(1.0, np.abs(theta).max(initial=0.0))
    if rank == x.shape[1]:
        np.testing.assert_allclose(theta, want, rtol=rtol, atol=rtol * max(1.0, np.abs(want).max()))
    else:
        assert np.linalg.norm(theta) <= np.linalg.norm(want) * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ols_wide_is_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = duck_for(data_dir).execute(sql.TYPED_LINES).df()
    x = df[FEATURES13].to_numpy(dtype=float)
    y = df["label"].to_numpy(dtype=float)
    got = jobs.ols_wide(spark, data_dir).collect()
    assert [r["feature"] for r in sorted(got, key=lambda r: r["j"])] == FEATURES13
    _check_least_squares(x, y, _theta(got, 13))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cell_layout_agrees_with_wide_layout(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wide = _theta(jobs.ols_wide(spark, data_dir).collect(), 13)
    cells = _theta(jobs.housing_cells_fit(spark, data_dir).collect(), 13)
    np.testing.assert_allclose(cells, wide, rtol=1e-7, atol=1e-9)


def test_ols_from_text_is_least_squares(spark, small_dir):
    ok = " AND ".join(sql._valid(k) for k in (1, 2, 3, 14))
    rows_sql = (
        f"SELECT {sql._value(1)} AS f1, {sql._value(2)} AS f2, {sql._value(3)} AS f3, {sql._value(14)} AS y "
        f"FROM (SELECT {sql.TOKENS} AS t FROM ({sql.FIRST_LOADS})) WHERE len(t) = 14 AND {ok}"
    )
    df = duck_for(small_dir).execute(rows_sql).df()
    x = df[["f1", "f2", "f3"]].to_numpy(dtype=float)
    got = jobs.ols_from_text(spark, small_dir).collect()
    _check_least_squares(x, df["y"].to_numpy(dtype=float), _theta(got, 3))


def _design_problems(data_dir):
    """{design_id: (X, Y)} as dense arrays, missing cells zero, from DuckDB."""
    con = duck_for(data_dir)
    shapes = con.execute(
        "SELECT d.matrix_id, d.n_cols AS n, coalesce(t.n_cols, 1) AS t FROM matrices d "
        "LEFT JOIN matrices t ON t.matrix_id = d.partner_id WHERE d.role = 'design'"
    ).fetchall()
    xc = con.execute(sql.DESIGN_CELLS).df()
    yc = con.execute(sql.TARGET_CELLS).df()
    out = {}
    for mid, n, t in shapes:
        xs = xc[(xc.matrix_id == mid) & (xc.j < n)]
        ys = yc[(yc.matrix_id == mid) & (yc.j < t)]
        rows = sorted(set(xs.i) | set(ys.i))
        pos = {r: k for k, r in enumerate(rows)}
        x = np.zeros((len(rows), n))
        y = np.zeros((len(rows), t))
        x[[pos[i] for i in xs.i], xs.j.to_numpy()] = xs.v.to_numpy()
        y[[pos[i] for i in ys.i], ys.j.to_numpy()] = ys.v.to_numpy()
        out[mid] = (x, y)
    return out


def _by_design(rows):
    out = {}
    for r in rows:
        out.setdefault(r["matrix_id"], []).append(r)
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cell_fits_are_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    problems = _design_problems(data_dir)
    pinv = _by_design(jobs.ols_entries_pinv(spark, data_dir).collect())
    inv = _by_design(jobs.ols_entries(spark, data_dir).collect())
    failed = {r["matrix_id"]: r for r in jobs.failed_design_fits(spark, data_dir).collect()}
    assert set(pinv) == set(problems)
    for mid, (x, y) in problems.items():
        n, t = x.shape[1], y.shape[1]
        theta = np.zeros((n, t))
        for r in pinv[mid]:
            theta[r["j"], r["target"]] = r["theta"]
        for k in range(t):
            _check_least_squares(x, y[:, k], theta[:, k])
        full = x.shape[0] > 0 and np.linalg.matrix_rank(x) == n
        if mid in inv:
            assert mid not in failed
            got = np.zeros((n, t))
            for r in inv[mid]:
                got[r["j"], r["target"]] = r["theta"]
            np.testing.assert_allclose(got, theta, rtol=1e-6, atol=1e-9)
        else:
            assert mid in failed and failed[mid]["status"] == "singular"
            assert not full or np.linalg.cond(x) > 1e6


def test_fit_rank_report_matches_numpy(spark, small_dir):
    problems = _design_problems(small_dir)
    report = {r["matrix_id"]: r for r in jobs.fit_rank_report(spark, small_dir).collect()}
    assert set(report) == set(problems)
    for mid, (x, _) in problems.items():
        r = report[mid]
        used = np.abs(x).sum(axis=0) > 0
        assert r["empty_cols"] == int((~used).sum())
        assert r["rank"] == np.linalg.matrix_rank(x[:, used]) if used.any() else r["rank"] == 0
        assert r["full_rank"] == (r["rank"] == r["n_cols"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_keyed_fits_are_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = duck_for(data_dir).execute(sql.FIT_ROWS).df()
    pinv = {}
    for r in jobs.ols_joined_pinv(spark, data_dir).collect():
        pinv.setdefault(r["dataset_id"], []).append(r)
    inv = {}
    for r in jobs.ols_joined(spark, data_dir).collect():
        inv.setdefault(r["dataset_id"], []).append(r)
    assert set(pinv) == set(df.dataset_id)
    for did, part in df.groupby("dataset_id"):
        n = int(part.n.iloc[0])
        x = part[sql.FEATURES[:n]].to_numpy(dtype=float)
        y = part["y"].to_numpy(dtype=float)
        theta = _theta(pinv[did], n)
        _check_least_squares(x, y, theta)
        if did in inv:
            np.testing.assert_allclose(_theta(inv[did], n), theta, rtol=1e-6, atol=1e-9)
        else:
            assert np.linalg.matrix_rank(x) < n or np.linalg.cond(x) > 1e6


def test_residuals_are_orthogonal_to_features(spark, small_dir):
    df = duck_for(small_dir).execute(sql.FIT_ROWS).df().set_index("row_id")
    res = jobs.ols_residuals(spark, small_dir).toPandas().set_index("row_id")
    assert set(res.index) == set(df.index)
    joined = res.join(df[["n"] + sql.FEATURES], how="inner")
    np.testing.assert_allclose(joined.y - joined.fitted, joined.residual, atol=1e-9, rtol=1e-9)
    for _, part in joined.groupby("dataset_id"):
        n = int(part.n.iloc[0])
        x = part[sql.FEATURES[:n]].to_numpy(dtype=float)
        g = x.T @ part.residual.to_numpy()
        assert np.abs(g).max() <= 1e-6 * max(1.0, np.abs(x).sum() * np.abs(part.y).max())


def test_random_matrix_fit_recovers_weights(spark, small_dir):
    got = _by_design(jobs.random_matrix_fit(spark, small_dir).collect())
    cells = jobs.random_matrix(spark, small_dir).toPandas()
    shapes = dict(duck_for(small_dir).execute(
        "SELECT matrix_id, n_cols FROM matrices WHERE role = 'design'").fetchall())
    assert set(got) == set(cells.matrix_id)
    for mid, rows in got.items():
        n = shapes[mid]
        part = cells[cells.matrix_id == mid]
        x = np.zeros((int(part.i.max()) + 1, n))
        x[part.i.to_numpy(), part.j.to_numpy()] = part.v.to_numpy()
        weights = np.arange(1, n + 1, dtype=float)
        theta = _theta(rows, n)
        _check_least_squares(x, x @ weights, theta)
        if x.shape[0] >= n:
            np.testing.assert_allclose(theta, weights, rtol=1e-6)
