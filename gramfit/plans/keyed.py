"""Keyed feature sets and their separately delivered labels.

``feature_rows`` holds observations of several datasets; a dataset with n
features uses x1..xn. ``label_rows`` delivers targets, with exact copies,
NULL labels, later corrections and labels for unknown rows. The current label
of a row is its latest non-NULL delivery.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.functions import is_finite
from gramfit.operators.matrix import symmetric_from_upper
from gramfit.operators.row_products import gram_of_rows
from gramfit.plans.wide_fits import fit_wide, solved

LABEL_COLUMNS = ["row_id", "y", "labeled_at", "source"]


def feature_columns(rows: DataFrame) -> list[str]:
    """The feature columns x1, x2, ... that a table has, in the order of their numbers."""
    return sorted((c for c in rows.columns if re.fullmatch("x[0-9]+", c)), key=lambda c: int(c[1:]))


def label_current(labels: DataFrame) -> DataFrame:
    """One current label per row_id: latest labeled_at, ties to the larger y.

    ``versions`` counts the distinct non-NULL deliveries of the row. Both the
    de-duplication and the keyed max combine map-side.
    """
    distinct = labels.select(*LABEL_COLUMNS).where(F.col("y").isNotNull()).distinct()
    return (
        distinct.groupBy("row_id")
        .agg(F.max(F.struct("labeled_at", "y", "source")).alias("_cur"), F.count(F.lit(1)).alias("versions"))
        .select("row_id", F.col("_cur.y").alias("y"), F.col("_cur.labeled_at").alias("labeled_at"),
                F.col("_cur.source").alias("source"), "versions")
    )


def orphan_labels(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Label row_ids that match no feature row, with their distinct label count and first time."""
    per_row = (
        labels.select(*LABEL_COLUMNS).distinct()
        .groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("label_count"), F.min("labeled_at").alias("first_labeled_at"))
    )
    return per_row.join(features.select("row_id"), "row_id", "left_anti")


def with_width(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Feature rows of catalogued datasets with ``n`` = the dataset's feature count."""
    return features.join(
        datasets.select("dataset_id", F.col("n_features").cast("long").alias("n")), "dataset_id", "inner"
    )


def used_features_complete(features: list[str], n_col: str = "n", finite: bool = True) -> Column:
    """Condition: x1..xn all present and not NaN (and not infinite when ``finite``)."""
    cond = F.lit(True)
    for k, c in enumerate(features, start=1):
        ok = is_finite(c) if finite else (F.col(c).isNotNull() & ~F.isnan(c))
        cond = cond & ((F.col(n_col) < k) | ok)
    return cond


def drop_incomplete(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows whose used features are all present and not NaN (infinite values kept)."""
    complete = used_features_complete(feature_columns(features), finite=False)
    return with_width(features, datasets).where(complete).select(
        "row_id", "dataset_id"
    )


def feature_quality_report(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset and used feature: rows, NULLs, NaNs, infinities and the finite range."""
    rows = with_width(features, datasets)
    aggs = [F.count(F.lit(1)).alias("row_count"), F.max("n").alias("n")]
    names = feature_columns(features)
    for c in names:
        finite = is_finite(c)
        aggs += [
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"{c}__nans"),
            F.sum(F.when(F.col(c).isNotNull() & ~F.isnan(c) & ~finite, 1).otherwise(0)).alias(f"{c}__inf"),
            F.min(F.when(finite, F.col(c))).alias(f"{c}__min"),
            F.max(F.when(finite, F.col(c))).alias(f"{c}__max"),
        ]
    packed = rows.groupBy("dataset_id").agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(c).alias("feature"),
                 F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__nans").cast("long").alias("nans"),
                 F.col(f"{c}__inf").cast("long").alias("infinite"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for k, c in enumerate(names, start=1)
    ])
    return packed.select("dataset_id", "row_count", "n", F.inline(items)).where(F.col("k") <= F.col("n")).select(
        "dataset_id", "feature", "row_count", "nulls", "nans", "infinite", "min_value", "max_value"
    )


def join_features_labels(features: DataFrame, current: DataFrame) -> DataFrame:
    """Feature rows with their current label (inner join on row_id), values as read."""
    return features.select("row_id", "dataset_id", *feature_columns(features)).join(
        current.select("row_id", "y"), "row_id", "inner"
    )


def usable_rows(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of catalogued datasets whose used features are all present and finite, with ``n``."""
    return with_width(rows, datasets).where(used_features_complete(feature_columns(rows)))


def gram_wide_long(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Upper triangle of XᵀX per dataset over usable rows: dataset_id, a, b (1-based), g."""
    gram = gram_of_used_features(usable_rows(features, datasets))
    return gram.select("dataset_id", (F.col("a") + 1).cast("int").alias("a"), (F.col("b") + 1).cast("int").alias("b"), "g")


def gram_of_used_features(rows: DataFrame) -> DataFrame:
    """Upper triangle of XᵀX per dataset, from rows with ``n`` used features: dataset_id, a, b (from 0), g."""
    used = F.slice(F.array(*[F.col(c).cast("double") for c in feature_columns(rows)]), F.lit(1), F.col("n").cast("int"))
    return gram_of_rows(rows.select("dataset_id", used.alias("x")), "x", keys=["dataset_id"])


def gram_wide_full(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Both triangles of the per-dataset XᵀX: dataset_id, a, b, g for every (a, b)."""
    return symmetric_from_upper(gram_wide_long(features, datasets), ["dataset_id"])


def fit_rows(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Feature rows joined to their current label, with usable features and finite y."""
    joined = join_features_labels(features, label_current(labels))
    return usable_rows(joined, datasets).where(is_finite("y"))


def xty_joined(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Xᵀy per dataset over the fit rows: dataset_id, a (1-based), b."""
    rows = fit_rows(features, labels, datasets)
    y, names = F.col("y"), feature_columns(features)
    packed = rows.groupBy("dataset_id").agg(
        *[F.sum(F.when(F.col("n") >= k, F.col(c) * y)).alias(f"b_{k}") for k, c in enumerate(names, 1)],
        F.max("n").alias("_w"),
    )
    items = F.array(*[F.struct(F.lit(k).alias("a"), F.col(f"b_{k}").alias("b")) for k in range(1, len(names) + 1)])
    return packed.select("dataset_id", "_w", F.inline(items)).where(F.col("a") <= F.col("_w")).select(
        "dataset_id", F.col("a").cast("int").alias("a"), "b"
    )


def fit_datasets(features: DataFrame, labels: DataFrame, datasets: DataFrame, method: str) -> DataFrame:
    """Per dataset least squares of the current label on x1..xn; keeps rank and status."""
    rows = fit_rows(features, labels, datasets)
    return fit_wide(rows, feature_columns(rows), "y", ["dataset_id"], width="n", method=method)


def ols_joined(features: DataFrame, labels: DataFrame, datasets: DataFrame, method: str = "inv") -> DataFrame:
    """dataset_id, j, feature, theta; with ``inv`` singular datasets give no rows."""
    return solved(fit_datasets(features, labels, datasets, method), ["dataset_id"])


def with_fitted(rows: DataFrame, theta: DataFrame, keys: Sequence[str] = ("dataset_id",)) -> DataFrame:
    """Rows with ``fitted`` = Xθ of their model; rows whose model has no θ are left out."""
    names = feature_columns(rows)
    # One row per model with its coefficients as columns t1, t2, ... (missing = 0).
    wide_theta = theta.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("j") == k - 1, F.col("theta"))).alias(f"t{k}") for k in range(1, len(names) + 1)]
    )
    fitted = F.lit(0.0)
    for k, c in enumerate(names, start=1):
        fitted = fitted + F.when(F.col("n") >= k, F.col(c) * F.coalesce(F.col(f"t{k}"), F.lit(0.0))).otherwise(0.0)
    return rows.join(wide_theta, list(keys)).select(*rows.columns, fitted.alias("fitted"))


def ols_residuals(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Fitted value and residual of every fit row under the per-dataset minimum-norm θ."""
    theta = solved(fit_datasets(features, labels, datasets, "pinv"), ["dataset_id"])
    fitted = with_fitted(fit_rows(features, labels, datasets), theta)
    return fitted.select("row_id", "dataset_id", "y", "fitted", (F.col("y") - F.col("fitted")).alias("residual"))


def sql_over_view(spark: SparkSession, features: DataFrame, view: str = "features") -> DataFrame:
    """Sums of x1·x1, x1·x2 and x2·x2 written in SQL over a named view."""
    features.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT SUM(x1 * x1) AS x1_x1, SUM(x1 * x2) AS x1_x2, SUM(x2 * x2) AS x2_x2
        FROM {view}
        WHERE x1 IS NOT NULL AND x2 IS NOT NULL
          AND abs(x1) < double('inf') AND abs(x2) < double('inf')
        """
    )


def table_from_rows(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of two-feature datasets under the declared schema id, x1, x2 NOT NULL.

    Rows with a NULL x1 or x2 break the schema; :func:`unusable_features` sets them aside. The filter
    makes Spark derive the non-nullable columns. NaN and infinity are kept.
    """
    two = datasets.where(F.col("n_features") == 2).select("dataset_id")
    return (
        features.join(two, "dataset_id", "left_semi")
        .where(F.col("row_id").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
        .select(F.col("row_id").cast("long").alias("id"), "dataset_id",
                F.col("x1").cast("double").alias("x1"), F.col("x2").cast("double").alias("x2"))
    )


def unusable_features(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Feature rows that no fit can use, with the reason and the features at fault.

    Rows of unknown datasets come first, then those with a NULL feature, which also break a declared
    schema without NULLs, then those with NaN or an infinity. Only the features that the row's
    dataset uses count.
    """
    names = feature_columns(features)
    widths = datasets.select("dataset_id", F.col("n_features").alias("n"))
    used = F.slice(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names]), 1, F.coalesce("n", F.lit(0)))
    return (
        features.join(widths, "dataset_id", "left")
        .withColumn("bad", F.filter(used, lambda f: ~is_finite(f["value"])))
        .where(F.col("n").isNull() | (F.size("bad") > 0))
        .select(
            "row_id",
            "dataset_id",
            F.when(F.col("n").isNull(), "unknown_dataset")
            .when(F.exists("bad", lambda f: f["value"].isNull()), "null_feature")
            .otherwise("not_finite")
            .alias("reason"),
            F.transform("bad", lambda f: f["name"]).alias("features"),
        )
    )


def dataset_fit_report(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per catalogued dataset, what became of its rows and whether the inverse fit ran.

    Every row is unlabeled, unusable or fitted. A dataset without fit rows or with dependent
    features has no coefficients in :func:`ols_joined`; here it has a row that says why.
    """
    current = label_current(labels).select("row_id", "y")
    usable = used_features_complete(feature_columns(features)) & is_finite("y")
    counted = (
        with_width(features, datasets)
        .join(current, "row_id", "left")
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("y").isNull()).alias("unlabeled"),
            F.count_if(usable).alias("fit_rows"),
        )
    )
    ranks = fit_datasets(features, labels, datasets, "pinv").groupBy("dataset_id").agg(F.max("rank").alias("rank"))
    n = {name: F.coalesce(name, F.lit(0)) for name in ("row_count", "unlabeled", "fit_rows", "rank")}
    return (
        datasets.select("dataset_id", F.col("n_features").cast("int").alias("n_features"))
        .join(counted, "dataset_id", "left")
        .join(ranks, "dataset_id", "left")
        .select(
            "dataset_id",
            "n_features",
            n["row_count"].alias("row_count"),
            n["unlabeled"].alias("unlabeled"),
            (n["row_count"] - n["unlabeled"] - n["fit_rows"]).alias("unusable"),
            n["fit_rows"].alias("fit_rows"),
            n["rank"].cast("int").alias("rank"),
            F.when(n["fit_rows"] == 0, "no_rows").when(n["rank"] < F.col("n_features"), "singular").otherwise("fitted").alias("status"),
        )
    )


def literal_keyed_fit(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Inverse fit of y on x1, x2 per two-feature dataset, over declared-schema rows."""
    rows = table_from_rows(features, datasets).join(
        label_current(labels).select(F.col("row_id").alias("id"), "y"), "id", "inner"
    ).where(is_finite("x1") & is_finite("x2") & is_finite("y"))
    return solved(fit_wide(rows, ["x1", "x2"], "y", ["dataset_id"], method="inv"), ["dataset_id"])
