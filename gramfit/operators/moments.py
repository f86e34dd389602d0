"""Sums of products over wide tables: the moments XᵀX and Xᵀy in one scan.

A wide table holds one observation per row and one feature per column. The
upper triangle of XᵀX and the vector Xᵀy are plain ``SUM`` aggregates, so the
table is read once and each task sends only n(n+1)/2 + n partial sums per
group to the shuffle, however skewed the groups are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.functions import is_finite


def pair_name(a: int, b: int) -> str:
    return f"g_{a}_{b}"


def rhs_name(a: int) -> str:
    return f"b_{a}"


def complete_rows(df: DataFrame, features: Sequence[str], finite: bool = True) -> DataFrame:
    """Rows whose listed features are all present (and finite when ``finite``)."""
    if finite:
        cond = F.lit(True)
        for c in features:
            cond = cond & is_finite(c)
        return df.where(cond)
    return df.na.drop("any", subset=list(features))


def gram_wide(df: DataFrame, features: Sequence[str], keys: Sequence[str] = (), reproducible: bool = False) -> DataFrame:
    """One row per group with the upper triangle of XᵀX as ``g_<a>_<b>`` columns."""
    cols = [F.col(c).cast("double") for c in features]
    products = {pair_name(a + 1, b + 1): cols[a] * cols[b] for a in range(len(cols)) for b in range(a, len(cols))}
    return sums(df, products, keys, reproducible)


def xty_wide(df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str] = (), reproducible: bool = False) -> DataFrame:
    """One row per group with Xᵀy as ``b_<a>`` columns."""
    y = F.col(label).cast("double")
    return sums(df, {rhs_name(a + 1): F.col(c).cast("double") * y for a, c in enumerate(features)}, keys, reproducible)


def sums(df: DataFrame, values: dict[str, Column], keys: Sequence[str] = (), reproducible: bool = False) -> DataFrame:
    """The named values summed per group.

    Doubles round at every addition, so the last digits of their sum depend on the order of the rows.
    With ``reproducible`` all values are first rounded to the same decimal place, counted down from the largest
    one in the table, and summed exactly: equal rows give equal bits however they are partitioned. That
    reads the table twice.
    """
    if not reproducible:
        return df.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    largest, count = df.agg(F.max(F.greatest(F.lit(0.0), *[F.abs(v) for v in values.values()])), F.count("*")).first()
    largest = largest or 0.0  # no rows
    if not largest < math.inf:
        raise ValueError("only finite values have a sum that doesn't depend on their order")
    # A power of two scales without rounding. The sum of so many values below 1 leaves these decimal places.
    unit = 2.0 ** min(math.frexp(largest)[1], 1023)
    exact = f"decimal(38,{37 - len(str(count))})"
    return df.groupBy(*keys).agg(*[(F.sum((v / unit).cast(exact)).cast("double") * unit).alias(name) for name, v in values.items()])
