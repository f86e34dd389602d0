"""How far a fit can be trusted: its residuals, errors, leverage and predictions for other rows.

The keyed functions take fit rows (see :func:`gramfit.plans.keyed.fit_rows`): dataset_id, row_id, y, n
and the features x1, x2, ... of which a dataset uses the first n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gramfit.operators.solve import STATUS_OK, solve_normal_equations
from gramfit.plans import cell_fits
from gramfit.plans.keyed import feature_columns, fit_rows, gram_of_used_features, label_current, usable_rows, with_fitted
from gramfit.plans.wide_fits import fit_moments, fit_wide, labelled_moments, merged, solved

KEY = ["dataset_id"]
#: A residual sum of squares at or below this share of the sum of y² is rounding, and given as 0.
ROUNDING = 1e-9


def _theta(rows: DataFrame, method: str = "pinv") -> DataFrame:
    return solved(fit_wide(rows, feature_columns(rows), "y", KEY, width="n", method=method), KEY)


def _rss_without_rounding() -> Column:
    return F.when(F.col("rss") <= ROUNDING * F.col("tss"), 0.0).otherwise(F.col("rss"))


def _sums(fitted: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, sum of y² and residual sum of squares of each model."""
    error = F.col("y") - F.col("fitted")
    return fitted.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum(F.col("y") * F.col("y")).alias("tss"), F.sum(error * error).alias("rss")
    )


def _inverse_gram(rows: DataFrame, datasets: DataFrame, method: str) -> DataFrame:
    """(XᵀX)⁻¹ of each dataset, or a generalised inverse: dataset_id, a, b, z (0-based).

    It is the solution of XᵀX Z = I, so rank is decided as in the fits.
    """
    gram = gram_of_used_features(rows)
    shapes = datasets.select(*KEY, F.col("n_features").cast("long").alias("n"), F.col("n_features").cast("long").alias("t"))
    identity = shapes.where("n > 0").select(*KEY, F.explode(F.expr("sequence(0, n - 1)")).alias("a")).select("*", F.col("a").alias("t"), F.lit(1.0).alias("v"))
    inverse = solve_normal_equations(gram, identity, shapes, KEY, method=method)
    return inverse.where(F.col("status") == STATUS_OK).select(*KEY, F.col("j").alias("a"), F.col("target").alias("b"), F.col("theta").alias("z"))


def score_unlabeled_rows(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Predicted label of every usable feature row that has none: row_id, dataset_id, predicted."""
    unlabeled = usable_rows(features, datasets).join(label_current(labels), "row_id", "left_anti")
    theta = _theta(fit_rows(features, labels, datasets))
    return with_fitted(unlabeled, theta).select("row_id", "dataset_id", F.col("fitted").alias("predicted"))


def coefficient_errors(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Standard error and t value of each coefficient of the inverse fit.

    Datasets that are singular, or have no more rows than features, give no rows.
    """
    rows = fit_rows(features, labels, datasets)
    theta = _theta(rows, "inv")
    sums = _sums(with_fitted(rows, theta), KEY)
    diagonal = _inverse_gram(rows, datasets, "inv").where("a = b").select(*KEY, F.col("a").alias("j"), "z")
    widths = datasets.select(*KEY, F.col("n_features").cast("long").alias("n"))
    return (
        theta.join(sums, KEY)
        .join(widths, KEY)
        .join(diagonal, [*KEY, "j"])
        .withColumn("df", F.col("n_rows") - F.col("n"))
        .where("df > 0")
        .withColumn("std_error", F.sqrt(_rss_without_rounding() / F.col("df") * F.col("z")))
        .withColumn("t_value", F.when(F.col("std_error") > 0, F.col("theta") / F.col("std_error")))
        .select("dataset_id", "j", "feature", "theta", "std_error", "t_value", "df")
    )


def row_leverage(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """How much each fit row's own fitted value follows its label, x (XᵀX)⁻¹ xᵀ: row_id, dataset_id, leverage."""
    rows = fit_rows(features, labels, datasets)
    names = feature_columns(rows)
    upper = [(a, b) for a in range(len(names)) for b in range(a, len(names))]
    inverse = _inverse_gram(rows, datasets, "pinv")
    # The sum of both triangles: Z need not be symmetric where columns depend on each other.
    entry = {(a, b): F.when(F.least("a", "b") == a, F.when(F.greatest("a", "b") == b, F.col("z"))) for a, b in upper}
    wide = inverse.groupBy(*KEY).agg(*[F.sum(entry[a, b]).alias(f"z_{a}_{b}") for a, b in upper])
    leverage = F.lit(0.0)
    for a, b in upper:
        leverage = leverage + F.when(F.col("n") > b, F.col(f"z_{a}_{b}") * F.col(names[a]) * F.col(names[b])).otherwise(0.0)
    return rows.join(wide, KEY).select("row_id", "dataset_id", leverage.alias("leverage"))


def cross_validated_fit(features: DataFrame, labels: DataFrame, datasets: DataFrame, folds: int = 5) -> DataFrame:
    """Error of each dataset's model on rows it was not fitted on: dataset_id, fold, n_train, n_test, rmse.

    A row belongs to fold row_id mod ``folds``. Its products are summed once, in its own fold. The moments
    of the rows that a fold's model is fitted on are the sums of all other folds' moments.
    """
    keys = [*KEY, "fold"]
    rows = fit_rows(features, labels, datasets).withColumn("fold", F.pmod("row_id", F.lit(folds)).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda fold: fold != F.col("fold"))
    names = feature_columns(rows)
    moments = labelled_moments(rows, names, "y", keys, width="n").withColumn("fold", F.explode(others))
    theta = solved(fit_moments(merged(moments, keys), names, keys), keys)
    sums = _sums(with_fitted(rows, theta, keys), keys)
    return sums.select(
        *keys,
        (F.sum("n_rows").over(Window.partitionBy(*KEY)) - F.col("n_rows")).alias("n_train"),
        F.col("n_rows").alias("n_test"),
        F.sqrt(F.col("rss") / F.col("n_rows")).alias("rmse"),
    )


def ols_entries_residuals(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Fitted value and residual of every row and target of each design's minimum-norm cell fit.

    One join and one sum give both sides: a design cell adds v·θ to each target's fitted value, a
    target cell adds v to its own target's y and 0 to the others. So each row has all targets.
    """
    return _entry_residuals(clean, matrices, cell_fits.ols_entries_pinv(clean, matrices))


def _entry_residuals(clean: DataFrame, matrices: DataFrame, theta: DataFrame) -> DataFrame:
    cells, shapes = cell_fits.augmented_cells(clean, matrices)
    own = (
        shapes.select("matrix_id", "n", "t", F.explode(F.expr("sequence(0, t - 1)")).alias("column"))
        .select("*", F.explode(F.expr("sequence(0, t - 1)")).alias("target"))
        .select("matrix_id", (F.col("n") + F.col("column")).alias("j"), "target", F.lit(0.0).alias("theta"),
                (F.col("column") == F.col("target")).cast("double").alias("own"))
    )
    weights = theta.select("matrix_id", "j", "target", "theta", F.lit(0.0).alias("own")).unionByName(own)
    return (
        cells.join(weights, ["matrix_id", "j"])
        .groupBy("matrix_id", "i", "target")
        .agg(F.sum(F.col("v") * F.col("own")).alias("y"), F.sum(F.col("v") * F.col("theta")).alias("fitted"))
        .withColumn("residual", F.col("y") - F.col("fitted"))
    )


def cell_goodness(clean: DataFrame, matrices: DataFrame) -> DataFrame:
    """Goodness of fit of every design and target, designs without cells included."""
    theta = cell_fits.ols_entries_pinv(clean, matrices)
    sums = _sums(_entry_residuals(clean, matrices, theta), ["matrix_id", "target"])
    models = theta.select("matrix_id", "target").distinct()
    return _goodness(models.join(sums, ["matrix_id", "target"], "left"), "cells", F.col("matrix_id"), F.col("target"))


def keyed_goodness(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Goodness of fit of every dataset's minimum-norm fit."""
    rows = fit_rows(features, labels, datasets)
    return _goodness(_sums(with_fitted(rows, _theta(rows)), KEY), "keyed", F.col("dataset_id"), F.lit(0))


def wide_goodness(rows: DataFrame, names: list[str], label: str) -> DataFrame:
    """Goodness of fit of one table's minimum-norm fit of ``label`` on the columns ``names``."""
    numbered = rows.select(
        F.lit(0).alias("dataset_id"), F.lit(len(names)).cast("long").alias("n"), F.col(label).alias("y"),
        *[F.col(name).alias(f"x{k}") for k, name in enumerate(names, 1)],
    )
    return _goodness(_sums(with_fitted(numbered, _theta(numbered)), KEY), "wide", F.lit(0), F.lit(0))


def _goodness(sums: DataFrame, layout: str, model: Column, target: Column) -> DataFrame:
    """layout, model_id, target, n_rows, tss, rss and the uncentred r2, NULL where y is always 0."""
    return (
        sums.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_rows", "tss", "rss")})
        .withColumn("rss", _rss_without_rounding())
        .select(
            F.lit(layout).alias("layout"), model.cast("long").alias("model_id"), target.cast("long").alias("target"),
            "n_rows", "tss", "rss", F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss")).alias("r2"),
        )
    )
