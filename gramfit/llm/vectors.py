"""Which rows of an embedding table hold a usable vector, and their numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramfit.sources.written import saved

#: monotonically_increasing_id counts each partition's rows in so many low bits.
ROW_BITS = 33


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite entries, and as many of them as most such vectors have (of
    equally frequent lengths the longest). Null and empty vectors are left out."""
    finite = rows.where((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    sizes = finite.groupBy(F.size(vector).alias("size")).count()
    usual = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return finite.where(F.size(vector) == (usual or 0))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows with a column of numbers from 0 to their count less one, in no set order."""
    rows = saved(rows.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, ROW_BITS).alias("part")
    # One row for each partition that was written.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(part).count()
    skipped = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    number = F.col(name) - F.shiftleft(part, ROW_BITS) + F.col("skipped")
    columns = [number.alias(name) if c == name else F.col(c) for c in rows.columns]
    return rows.join(F.broadcast(skipped), F.shiftright(name, ROW_BITS) == F.col("part")).select(*columns)
