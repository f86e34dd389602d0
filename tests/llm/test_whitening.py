"""Whitening against NumPy on small tables of random vectors."""

from __future__ import annotations

import numpy as np

from gramfit.llm import whitening
from gramfit.llm.jobs import whitened_vectors

SCHEMA = "vec_id BIGINT, x ARRAY<BIGINT>, n STRING, row_number INT"


def test_components_agree_with_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 100)  # many blocks
    rng = np.random.default_rng(3)
    x = np.rint(rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * 1000 + 50_000).astype(int)
    x[:, 4] = 7  # constant: no component
    x[10] = x[11]
    odd = [None, [], [1, None, 3, 4, 5], [1, 2]]
    rows = [(i, v.tolist(), "old", 1) for i, v in enumerate(x)] + [(500 + i, v, None, None) for i, v in enumerate(odd)]
    got = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == 200 * 4
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in got:
        k = 5 - r["component"]
        want = (x[r["vec_id"]] - x.mean(axis=0)) @ axes[:, k] / variances[k] ** 0.5
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-8
        assert abs(r["explained"] - variances[k] / variances.sum()) < 1e-9
        assert r["deviation"] == sum((200 * int(v) - int(s)) ** 2 for v, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["n"] == 200 and r["identity_error"] < 1e-9
    wide = {r["vec_id"]: r["whitened"] for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), "x").collect()}
    assert np.allclose(np.cov(np.array([*wide.values()]).T, bias=True), np.eye(4))


def test_fractions_equal_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [0.5, float("nan")]), (2, [1.0, 2.0]), (3, [2.0, 2.0]), (3, [2.0, 2.0])], "id INT, v ARRAY<FLOAT>")
    got = {(r["id"], round(r["whitened"][0], 6)) for r in whitening.whiten(rows, "v").collect()}
    assert got == {(2, -1.414214), (3, 0.707107)}
    same = whitening.whiten(rows.where("id = 3"), "v").collect()
    assert [r["whitened"] for r in same] == [[], []]
    assert whitening.whiten(rows.limit(0), "v").count() == 0
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
