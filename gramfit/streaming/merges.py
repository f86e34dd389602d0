"""Restartable keyed merges: current labels and current dense rows.

Both keep their table in Spark's streaming state store as keyed
aggregations whose results do not depend on arrival order, publish every
changed key after each micro-batch (the upsert), and fold the published
epochs back into one row per key when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gramfit.plans.dense import version_order
from gramfit.plans.keyed import LABEL_COLUMNS
from gramfit.streaming.epochs import latest_by_key, read_epochs, run_sink, write_epoch

LABEL_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
CURRENT_LABEL_SCHEMA = T.StructType([*LABEL_SCHEMA.fields, T.StructField("versions", T.LongType())])

DENSE_SCHEMA = T.StructType([
    T.StructField("matrix_id", T.LongType()),
    T.StructField("i", T.LongType()),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
    T.StructField("loaded_at", T.TimestampType()),
])


def start_label_merge(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
                      ) -> StreamingQuery:
    """Merge a stream of label deliveries by row_id.

    Streaming de-duplication, hashed on all four columns, keeps each distinct
    non-NULL delivery once however far apart the copies arrive; the per-row
    state after it is only the latest version and a count. The current label
    is the latest labeled_at, ties to the larger y, then the larger source.
    """
    distinct = stream.select(*LABEL_COLUMNS).where(F.col("y").isNotNull()).dropDuplicates(LABEL_COLUMNS)
    merged = (
        distinct.groupBy("row_id")
        .agg(F.max(F.struct("labeled_at", "y", "source")).alias("_cur"),
             F.count(F.lit(1)).alias("versions"))
        .select("row_id", F.col("_cur.y").alias("y"), F.col("_cur.labeled_at").alias("labeled_at"),
                F.col("_cur.source").alias("source"), "versions")
    )
    return run_sink(merged, lambda df, epoch: write_epoch(df, out_dir, epoch, lambda r: latest_by_key(r, ["row_id"])),
                    checkpoint_dir, "update", available_now)


def current_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-label table: one row per row_id."""
    return latest_by_key(read_epochs(spark, out_dir, CURRENT_LABEL_SCHEMA), ["row_id"])


def start_dense_upsert(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Upsert a stream of dense rows by (matrix_id, i): later loaded_at wins, ties as in the batch merge."""
    current = (
        stream.groupBy("matrix_id", "i")
        .agg(F.max(version_order()).alias("_cur"))
        .select("matrix_id", "i", F.col("_cur.vals").alias("vals"), F.col("_cur.loaded_at").alias("loaded_at"))
    )
    return run_sink(current, lambda df, epoch: write_epoch(df, out_dir, epoch, lambda r: latest_by_key(r, ["matrix_id", "i"])),
                    checkpoint_dir, "update", available_now)


def current_dense_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current dense rows: one row per (matrix_id, i)."""
    return latest_by_key(read_epochs(spark, out_dir, DENSE_SCHEMA), ["matrix_id", "i"])
