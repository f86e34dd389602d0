"""Least squares on wide tables: one scan for the sums of products, then the small solve.

The moments of [y | X] are a table of their own (keys, ``n``, ``a``, ``b``, ``g``; 0 is the label, k the k-th
feature). Moments of disjoint rows add up, so they can be stored for each day or fold and summed later
(:func:`merged`) instead of reading the rows again.

Rows with a missing or non-finite selected value must be dropped before. Groups (``keys``) may have
different widths: with ``width``, group g uses only its first ``width`` features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.operators.row_products import gram_of_rows
from gramfit.operators.solve import STATUS_OK, solve_labelled
from gramfit.operators.tall_qr import solve_by_qr


def labelled_rows(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], width: str | None) -> DataFrame:
    """keys, ``n`` and ``values``: the label and then the features that the row's group uses."""
    n = F.col(width).cast("long") if width else F.lit(len(features)).cast("long")
    x = F.array(*[F.col(f"`{c}`").cast("double") for c in features]).cast("array<double>")
    return df.select(*keys, n.alias("n"), F.concat(F.array(F.col(label).cast("double")), F.slice(x, F.lit(1), n.cast("int"))).alias("values"))


def labelled_moments(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = (), width: str | None = None) -> DataFrame:
    """Sums of products of [y | X] per group: keys, ``n``, ``a``, ``b``, ``g`` with a ≤ b."""
    return gram_of_rows(labelled_rows(df, features, label, keys, width), "values", keys=[*keys, "n"])


def merged(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Moments of more rows from those of parts, which may have further key columns."""
    return moments.groupBy(*keys, "n", "a", "b").agg(F.sum("g").alias("g"))


def fit_moments(moments: DataFrame, features: Sequence[str], keys: Sequence[str] = (), method: str = "pinv") -> DataFrame:
    """Fit each group from its moments; returns what :func:`fit_wide` returns."""
    return named(solve_labelled(moments, keys, method), features, keys)


def fit_wide(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str] = (),
    width: str | None = None,
    method: str = "pinv",
) -> DataFrame:
    """Fit ``label`` on ``features`` per group of ``keys``, no intercept.

    ``df`` must already hold only the rows to fit. Returns keys, ``j`` (0-based), ``feature``, ``theta``,
    ``rank`` and ``status``; a group with no rows gives no rows, an unsolvable group one row with NULL θ.

    ``method`` "inv" and "pinv" solve the normal equations. "qr" factors the rows themselves: it finds
    the coefficients of nearly dependent features, which XᵀX loses to rounding, and costs more.
    """
    if method == "qr":
        return named(solve_by_qr(labelled_rows(df, features, label, keys, width), keys), features, keys)
    return fit_moments(labelled_moments(df, features, label, keys, width), features, keys, method)


def named(fits: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    names = F.get(F.array(*[F.lit(f) for f in features]), F.col("j").cast("int"))
    return fits.select(*keys, "j", names.alias("feature"), "theta", "rank", "status")


def solved(fits: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Solved rows only: keys, j, feature, theta."""
    return fits.where(F.col("status") == F.lit(STATUS_OK)).select(*keys, "j", "feature", "theta")
