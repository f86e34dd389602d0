"""Typed (row, column, value) uploads, one sheet per matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.functions import is_finite
from gramfit.operators import matrix as mx

REASON_MISSING = "missing_field"
REASON_BAD_VALUE = "not_finite"
REASON_BAD_INDEX = "bad_index"


def normalised_sheet(c: Column | str = "sheet") -> Column:
    """Sheet name with surrounding white space removed and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def upload_reason() -> Column:
    """Why an upload cannot be a cell, or NULL when it can."""
    r, c, v = F.col("row_num"), F.col("col_num"), F.col("value")
    return (
        F.when(r.isNull() | c.isNull() | v.isNull(), F.lit(REASON_MISSING))
        .when(~is_finite(v), F.lit(REASON_BAD_VALUE))
        .when(~is_finite(r) | ~is_finite(c) | (r < 0) | (c < 0), F.lit(REASON_BAD_INDEX))
    )


def triples_to_entries(uploads: DataFrame) -> DataFrame:
    """Kept uploads as cells of their sheet: upload_id, sheet, i, j (truncated toward zero), v."""
    return uploads.where(upload_reason().isNull()).select(
        "upload_id", normalised_sheet().alias("sheet"),
        F.col("row_num").cast("long").alias("i"), F.col("col_num").cast("long").alias("j"),
        F.col("value").cast("double").alias("v"),
    )


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that cannot be cells, with the reason."""
    return uploads.withColumn("reason", upload_reason()).where(F.col("reason").isNotNull()).select(
        "upload_id", normalised_sheet().alias("sheet"), "row_num", "col_num", "value", "reason"
    )


def sheet_matrix(entries: DataFrame) -> DataFrame:
    """Each sheet's matrix with repeated coordinates summed; zero sums stay."""
    return entries.groupBy("sheet", "i", "j").agg(F.sum("v").alias("v"))


def sheet_gram(matrix: DataFrame) -> DataFrame:
    """XᵀX of each sheet, both orders: sheet, a, b, g."""
    return mx.gram_entries(matrix, ["sheet"])
