"""The last step of every fit: solve the normal equations G θ = B per model.

The inputs are already-aggregated moments, O(n²) numbers per model, as long
DataFrames. They are brought together per model key and solved in a grouped
pandas function. The rows of the original data never reach this step.

Rank is decided on G scaled to unit diagonal, D⁻¹GD⁻¹ with D = diag(√Gₐₐ)
(1 where Gₐₐ is 0): eigenvalues at or below ``rtol`` times the largest count
as zero. Scaling keeps badly scaled but independent columns from being taken
as dependent.

* ``method="inv"``: a model with any zero eigenvalue fails and gets no θ.
* ``method="pinv"``: θ is the minimum-norm least-squares solution in the
  original units. Empty columns get θ = 0.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

DEFAULT_RTOL = 1e-12

STATUS_OK = "ok"
STATUS_SINGULAR = "singular"
STATUS_NOT_FINITE = "not_finite"
# The model declares more features than its table has columns.
STATUS_NO_COLUMN = "no_column"

#: What every solve returns for a model beside its keys.
FIT_FIELDS = [
    T.StructField("j", T.LongType()),
    T.StructField("target", T.LongType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("status", T.StringType()),
]

# The grouped functions below run in Python workers; shipping this module by
# value means workers need only NumPy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scaled_spectrum(g: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigen-decomposition of G scaled to unit diagonal: (scale d, eigenvalues, eigenvectors)."""
    diag = np.diag(g).copy()
    d = np.sqrt(np.where(diag > 0, diag, 1.0))
    s = g / np.outer(d, d)
    s = (s + s.T) / 2.0
    lam, vec = np.linalg.eigh(s)
    return d, lam, vec


def numerical_rank(g: np.ndarray, rtol: float = DEFAULT_RTOL) -> int:
    """Number of eigenvalues of the scaled G above ``rtol`` times the largest."""
    if g.shape[0] == 0:
        return 0
    _, lam, _ = scaled_spectrum(g)
    top = lam.max() if lam.size else 0.0
    return int(np.sum(lam > rtol * top)) if top > 0 else 0


def solve_dense(
    g: np.ndarray, b: np.ndarray, method: str = "pinv", rtol: float = DEFAULT_RTOL
) -> tuple[np.ndarray | None, int, str]:
    """Solve G θ = B for a small symmetric G (n x n) and B (n x t).

    Returns (θ or None, rank, status).
    """
    n = g.shape[0]
    if not (np.all(np.isfinite(g)) and np.all(np.isfinite(b))):
        return None, 0, STATUS_NOT_FINITE
    theta_full = np.zeros((n, b.shape[1]))
    # A column whose diagonal is 0 holds only zeros; its least-norm θ is exactly 0.
    used = np.diag(g) > 0
    if method == "inv" and not used.all():
        return None, int(numerical_rank(g, rtol)), STATUS_SINGULAR
    if not used.any():
        return theta_full, 0, STATUS_OK
    g = g[np.ix_(used, used)]
    b = b[used]
    m = g.shape[0]
    d, lam, vec = scaled_spectrum(g)
    top = lam.max()
    keep = lam > rtol * top if top > 0 else np.zeros(m, dtype=bool)
    rank = int(keep.sum())
    if method == "inv" and rank < n:
        return None, rank, STATUS_SINGULAR
    v_keep = vec[:, keep]
    scaled_b = b / d[:, None]
    theta = (v_keep @ ((v_keep.T @ scaled_b) / lam[keep][:, None])) / d[:, None]
    if rank < m:
        # Remove the component in the null space of G, span(D⁻¹V₀), for the
        # least-norm solution in the original units.
        w = vec[:, ~keep] / d[:, None]
        q, _ = np.linalg.qr(w)
        theta = theta - q @ (q.T @ theta)
    theta_full[used] = theta
    return theta_full, rank, STATUS_OK


def _solve_group_factory(keys: Sequence[str], method: str, rtol: float):
    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        shape = pdf[pdf["kind"] == "shape"]
        rows = []
        if shape.empty:
            # Moments of a key with no shape row belong to no model.
            return pd.DataFrame(rows, columns=[*keys, "j", "target", "theta", "rank", "status"])
        n = int(shape["r"].iloc[0])
        t = int(shape["c"].iloc[0])
        if "aug" in set(pdf["kind"]):
            # Upper triangle of the Gram of [X | Y]: G is its top-left n x n
            # block and B = XᵀY its top-right n x t block.
            aug = pdf[pdf["kind"] == "aug"]
            top = aug[aug["r"] < n]
            pdf = pd.concat([
                top[top["c"] < n].assign(kind="g"),
                top[(top["c"] >= n) & (top["c"] < n + t)].assign(kind="b", c=lambda d: d["c"] - n),
            ])
        g = np.zeros((n, n))
        b = np.zeros((n, t))
        gram = pdf[(pdf["kind"] == "g") & (pdf["r"] < n) & (pdf["c"] < n)]
        ra = gram["r"].to_numpy(dtype=np.int64)
        ca = gram["c"].to_numpy(dtype=np.int64)
        va = gram["val"].to_numpy(dtype=np.float64)
        g[ra, ca] = va
        g[ca, ra] = va
        rhs = pdf[(pdf["kind"] == "b") & (pdf["r"] < n) & (pdf["c"] < t)]
        b[rhs["r"].to_numpy(dtype=np.int64), rhs["c"].to_numpy(dtype=np.int64)] = rhs[
            "val"
        ].to_numpy(dtype=np.float64)
        theta, rank, status = solve_dense(g, b, method, rtol)
        if theta is None:
            rows.append((None, None, None, rank, status))
        else:
            for j in range(n):
                for k in range(t):
                    rows.append((j, k, float(theta[j, k]), rank, status))
        out = pd.DataFrame(rows, columns=["j", "target", "theta", "rank", "status"])
        for k in reversed(list(keys)):
            out.insert(0, k, [key_vals[k]] * len(out))
        return out

    return solve_group


def solve_normal_equations(
    gram: DataFrame,
    rhs: DataFrame,
    shapes: DataFrame,
    keys: Sequence[str],
    method: str = "pinv",
    rtol: float = DEFAULT_RTOL,
) -> DataFrame:
    """Solve G θ = B for every model key.

    ``gram``: keys, ``a``, ``b``, ``g`` — entries of G, 0-based; one triangle or
    both (a value is mirrored); absent entries are 0.
    ``rhs``: keys, ``a``, ``t``, ``v`` — entries of B = XᵀY; absent entries are 0.
    ``shapes``: keys, ``n``, ``t`` — width of X and number of targets.

    Returns keys, ``j``, ``target``, ``theta``, ``rank``, ``status``. A model that
    cannot be solved gives one row with NULL ``j``, ``target`` and ``theta``.
    Only models present in ``shapes`` are solved.
    """
    if method not in ("inv", "pinv"):
        raise ValueError(f"method must be 'inv' or 'pinv', not {method!r}")
    keys = list(keys)
    parts = [
        gram.select(*keys, F.lit("g").alias("kind"), F.col("a").cast("long").alias("r"),
                    F.col("b").cast("long").alias("c"), F.col("g").cast("double").alias("val")),
        rhs.select(*keys, F.lit("b").alias("kind"), F.col("a").cast("long").alias("r"),
                   F.col("t").cast("long").alias("c"), F.col("v").cast("double").alias("val")),
        shapes.select(*keys, F.lit("shape").alias("kind"), F.col("n").cast("long").alias("r"),
                      F.col("t").cast("long").alias("c"), F.lit(None).cast("double").alias("val")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return _solve_stacked(stacked, keys, method, rtol)


def solve_augmented(
    aug_gram: DataFrame,
    shapes: DataFrame,
    keys: Sequence[str],
    method: str = "pinv",
    rtol: float = DEFAULT_RTOL,
) -> DataFrame:
    """Solve G θ = B from the Gram matrix of the augmented matrix [X | Y].

    ``aug_gram``: keys, ``a``, ``b``, ``g`` — the upper triangle (a ≤ b) of
    [X | Y]ᵀ[X | Y], where Y's columns are numbered n … n+t−1. One join and
    one aggregate give both XᵀX and XᵀY this way, so the cells are read once.
    ``shapes``: keys, ``n``, ``t``. Returns what :func:`solve_normal_equations`
    returns.
    """
    if method not in ("inv", "pinv"):
        raise ValueError(f"method must be 'inv' or 'pinv', not {method!r}")
    keys = list(keys)
    stacked = aug_gram.select(
        *keys, F.lit("aug").alias("kind"), F.col("a").cast("long").alias("r"),
        F.col("b").cast("long").alias("c"), F.col("g").cast("double").alias("val"),
    ).unionByName(shapes.select(
        *keys, F.lit("shape").alias("kind"), F.col("n").cast("long").alias("r"),
        F.col("t").cast("long").alias("c"), F.lit(None).cast("double").alias("val"),
    ))
    return _solve_stacked(stacked, keys, method, rtol)


def _solve_stacked(stacked: DataFrame, keys: list[str], method: str, rtol: float) -> DataFrame:
    key_fields = [stacked.schema[k] for k in keys]
    out_schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields], *FIT_FIELDS])
    return stacked.groupBy(*keys).applyInPandas(
        _solve_group_factory(keys, method, rtol), schema=out_schema
    )


def solve_labelled(moments: DataFrame, keys: Sequence[str], method: str = "pinv", rtol: float = DEFAULT_RTOL) -> DataFrame:
    """Solve every model of the moments of [y | X].

    ``moments``: keys, ``n`` (features of the model), ``a``, ``b``, ``g`` — the upper triangle, where 0 is the
    label and k the k-th feature. Returns the same columns as :func:`solve_normal_equations` with
    a single target 0. A model with more features than its rows have columns gets no θ.
    """
    if method not in ("inv", "pinv"):
        raise ValueError(f"method must be 'inv' or 'pinv', not {method!r}")
    keys = list(keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n, size = int(pdf["n"].iloc[0]), int(pdf["b"].max()) + 1
        full = np.zeros((size, size))
        full[pdf["a"], pdf["b"]] = full[pdf["b"], pdf["a"]] = pdf["g"]
        theta, rank, status = (None, 0, STATUS_NO_COLUMN) if size <= n else solve_dense(full[1:, 1:], full[1:, :1], method, rtol)
        found = range(n) if theta is not None else [None]
        out = pd.DataFrame({"j": pd.array(found, "Int64"), "target": pd.array([j if j is None else 0 for j in found], "Int64")})
        out["theta"] = theta[:, 0] if theta is not None else np.nan
        out["rank"], out["status"] = rank, status
        for place, key in enumerate(keys):
            out.insert(place, key, pdf[key].iloc[0])
        return out

    fits = moments.groupBy(*keys, "n").applyInPandas(solve, T.StructType([*[moments.schema[k] for k in keys], *FIT_FIELDS]))
    return fits.withColumn("theta", F.when(F.col("j").isNotNull(), F.col("theta")))


def _rank_group_factory(keys: Sequence[str], rtol: float):
    def rank_group(pdf: pd.DataFrame) -> pd.DataFrame:
        shape = pdf[pdf["kind"] == "shape"]
        if shape.empty:
            return pd.DataFrame({**{k: [] for k in keys}, "rank": []})
        n = int(shape["r"].iloc[0])
        g = np.zeros((n, n))
        gram = pdf[(pdf["kind"] == "g") & (pdf["r"] < n) & (pdf["c"] < n)]
        ra = gram["r"].to_numpy(dtype=np.int64)
        ca = gram["c"].to_numpy(dtype=np.int64)
        g[ra, ca] = gram["val"].to_numpy(dtype=np.float64)
        g[ca, ra] = gram["val"].to_numpy(dtype=np.float64)
        rank = numerical_rank(g, rtol) if np.all(np.isfinite(g)) else 0
        out = pd.DataFrame({"rank": [rank]})
        for k in reversed(list(keys)):
            out.insert(0, k, [pdf[k].iloc[0]])
        return out

    return rank_group


def gram_rank(
    gram: DataFrame, shapes: DataFrame, keys: Sequence[str], rtol: float = DEFAULT_RTOL
) -> DataFrame:
    """Numerical rank of each model's G (scaled to unit diagonal): keys, ``rank``."""
    keys = list(keys)
    stacked = gram.select(*keys, F.lit("g").alias("kind"), F.col("a").cast("long").alias("r"),
                          F.col("b").cast("long").alias("c"), F.col("g").cast("double").alias("val")
                          ).unionByName(
        shapes.select(*keys, F.lit("shape").alias("kind"), F.col("n").cast("long").alias("r"),
                      F.lit(0).cast("long").alias("c"), F.lit(None).cast("double").alias("val")))
    schema = T.StructType(
        [T.StructField(stacked.schema[k].name, stacked.schema[k].dataType, True) for k in keys]
        + [T.StructField("rank", T.IntegerType(), True)]
    )
    return stacked.groupBy(*keys).applyInPandas(_rank_group_factory(keys, rtol), schema=schema)


def column_dependence(g: np.ndarray, rtol: float = DEFAULT_RTOL) -> tuple[np.ndarray, np.ndarray]:
    """For each column of X, from G = XᵀX: whether the others span it, and if not, its inflation.

    Inflation is the column's squared length over its squared distance from the span of the others:
    the diagonal of the inverse of G scaled to unit diagonal.
    """
    n = len(g)
    rank = numerical_rank(g, rtol)
    without = (np.delete(np.delete(g, j, axis=0), j, axis=1) for j in range(n))
    redundant = np.array([numerical_rank(other, rtol) == rank for other in without], bool)
    _, lam, vec = scaled_spectrum(g)
    kept = lam > rtol * lam.max(initial=0)
    return redundant, (vec[:, kept] ** 2 / lam[kept]).sum(axis=1)
