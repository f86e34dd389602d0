"""Global order positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row when sorted ascending by ``order_cols``.

    The rows are range-partitioned and sorted within partitions, then
    checkpointed so both reads below see the same partitions. Each row's
    position is the count of rows in earlier partitions (one small row per
    partition, broadcast) plus its index within its own partition. No step
    moves all rows to one task. The order columns should form a unique key;
    ties get distinct but arbitrary positions.
    """
    cols = list(df.columns)
    ranked = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"),
    )
    within = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return ranked.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + within).cast("long").alias(name)
    )
