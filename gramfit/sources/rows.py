"""Distributing literal rows under a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of small literal rows; Spark checks them against ``schema``
    (a NULL in a non-nullable field raises)."""
    return spark.createDataFrame(list(rows), schema=schema, verifySchema=True)
