"""Strict number parsing and numeric predicates as JVM-side column expressions.

Spark's ``try_cast`` to DOUBLE also accepts text such as ``1d``, ``NaN`` or
``Infinity``, so text is first matched against a plain decimal pattern and only
then cast. All helpers return :class:`pyspark.sql.Column` and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# An integer written without fraction or exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """DOUBLE value of a decimal text, NULL when the text is missing, not a decimal or out of range."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(c.try_cast("double")) < F.lit(_INF)), c.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """INT value of an integer text, NULL when missing, fractional or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_finite(c: Column | str) -> Column:
    """True when the value is neither NULL, NaN nor infinite; never NULL itself.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for NaN
    and both infinities.
    """
    return F.coalesce(F.abs(_col(c).cast("double")) < F.lit(_INF), F.lit(False))


def uniform_from_md5(*parts: Column | str) -> Column:
    """A value in [0, 1) that depends only on the parts, not on partitioning.

    The parts are joined with ``:``; the first 13 hexadecimal digits of the MD5
    digest of that text, read as an integer, are divided by 2^52.
    """
    text = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(float(2**52))
