"""Month-end models against fits of what was known then, and fits without unit errors against NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gramfit import jobs
from gramfit.plans import histories, keyed, unit_errors

BOTH = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


@BOTH
def test_a_month_is_the_fit_of_what_was_known_at_its_end(spark, request, which):
    features, labels, datasets = jobs._keyed_tables(spark, request.getfixturevalue(which))
    got = histories.fit_history(features, labels, datasets).toPandas()
    assert not got.duplicated(["month", "dataset_id", "j"]).any()
    sizes = got.drop_duplicates(["month", "dataset_id"]).pivot(index="month", columns="dataset_id", values="n_rows").fillna(0)
    assert (sizes.diff().iloc[1:] >= 0).all().all()
    months = sorted(sizes.index)
    for month in {months[0], months[len(months) // 2], months[-1]}:
        end = F.lit((month + dt.timedelta(days=32)).replace(day=1).isoformat()).cast("timestamp")
        known = features.where(F.col("ingested_at") < end), labels.where(F.col("labeled_at") < end), datasets
        want = keyed.ols_joined(*known, method="pinv").toPandas().set_index(["dataset_id", "j"])["theta"].sort_index()
        counts = keyed.fit_rows(*known).groupBy("dataset_id").count().toPandas().set_index("dataset_id")["count"]
        own = got[got["month"] == month].set_index(["dataset_id", "j"]).sort_index()
        assert list(own.index) == list(want.index)
        np.testing.assert_allclose(own["theta"], want, rtol=1e-6, atol=1e-8)
        assert (own["n_rows"].groupby("dataset_id").first() == counts.sort_index()).all()


def test_corrections_and_late_rows(spark):
    day = dt.datetime.fromisoformat
    features = spark.createDataFrame(
        [(1, 7, 1.0, day("2024-01-05")), (2, 7, 2.0, day("2024-03-01")), (3, 8, 1.0, day("2024-02-29"))],
        "row_id BIGINT, dataset_id BIGINT, x1 DOUBLE, ingested_at TIMESTAMP",
    )
    labels = [(1, 3.0, "2024-01-01"), (1, None, "2024-02-01"), (1, 5.0, "2024-02-02"), (1, 4.0, "2024-02-02"), (2, 10.0, "2023-01-01"), (3, float("nan"), "2024-02-01")]
    labels = spark.createDataFrame([(i, y, day(at), "s") for i, y, at in labels], "row_id BIGINT, y DOUBLE, labeled_at TIMESTAMP, source STRING")
    datasets = spark.createDataFrame([(7, 1), (8, 1)], "dataset_id BIGINT, n_features INT")
    got = histories.fit_history(features, labels, datasets).orderBy("month").collect()
    assert [(r["month"].month, r["dataset_id"], round(r["theta"], 9), r["n_rows"]) for r in got] == [(1, 7, 3.0, 1), (2, 7, 5.0, 1), (3, 7, 5.0, 2)]
    assert histories.fit_history(features.limit(0), labels, datasets).count() == 0


@BOTH
def test_rows_with_unit_errors_are_set_aside(spark, request, which):
    tables = jobs._keyed_tables(spark, request.getfixturevalue(which))
    rows = keyed.fit_rows(*tables).toPandas()
    got = unit_errors.fit_without_unit_errors(*tables).toPandas().set_index(["dataset_id", "j"])
    faults = {r["row_id"]: r["features"] for r in unit_errors.unit_error_rows(*tables).collect()}
    models, aside = 0, {}
    for dataset, part in rows.groupby("dataset_id"):
        n = int(part["n"].iloc[0])
        x = part[[f"x{k}" for k in range(1, n + 1)]].to_numpy(float)
        middle = np.median(np.abs(x), axis=0)
        wrong = (np.abs(x) > 1_000 * middle) & (middle > 0)
        aside |= {i: [f"x{k + 1}" for k in np.flatnonzero(w)] for i, w in zip(part["row_id"], wrong, strict=True) if w.any()}
        sound = ~wrong.any(axis=1)
        if sound.any():
            models += n
            own = got.loc[dataset].sort_index()
            assert set(own["n_rows"]) == {sound.sum()} and set(own["set_aside"]) == {(~sound).sum()}
            y, best = part["y"].to_numpy(float)[sound], np.linalg.lstsq(x[sound], part["y"].to_numpy(float)[sound])[0]
            error, least = (np.linalg.norm(x[sound] @ theta - y) for theta in (own["theta"].to_numpy(), best))
            assert error <= least * (1 + 1e-6) + 1e-6 * np.linalg.norm(y)
    assert faults == aside and len(got) == models


@pytest.mark.parametrize("count", [1, 2, 9, 10, 30_001, 30_002])
def test_medians_are_exact(spark, count):
    values = np.random.default_rng(count).standard_cauchy((count, 2))
    values[: count // 3, 1] = 0.5
    rows = spark.createDataFrame([(1, 2, float(a), float(b)) for a, b in values], "dataset_id INT, n INT, x1 DOUBLE, x2 DOUBLE")
    got = unit_errors.median_sizes(rows).orderBy("k").collect()
    np.testing.assert_allclose([r["median"] for r in got], np.median(np.abs(values), axis=0), rtol=1e-15)
