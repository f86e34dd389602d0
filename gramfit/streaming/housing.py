"""Restartable load of survey lines into the typed table.

A streaming aggregation keeps, per (file_name, line_no), the earliest-loaded
copy seen so far (a keyed ``min`` in the state store), so a file loaded again
adds nothing and a copy that arrives out of order still wins if it is older.
Each micro-batch's changed keys are classified with the batch rules: good
lines go to the typed table, the others to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gramfit.plans.housing import TYPED_COLUMNS, line_reason, typed_fields, with_tokens
from gramfit.streaming.epochs import latest_by_key, read_epochs, run_sink, write_epoch

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

KEY = ["file_name", "line_no"]


def _typed_schema() -> T.StructType:
    fields = [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
              T.StructField("line_no", T.IntegerType())]
    for name in TYPED_COLUMNS[3:]:
        kind = T.IntegerType() if name in ("feature4", "feature9") else T.DoubleType()
        fields.append(T.StructField(name, kind))
    return T.StructType([*fields, T.StructField("loaded_at", T.TimestampType())])


TYPED_SCHEMA = _typed_schema()
REJECTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def _sub(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def start_housing_load(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Start the restartable load of a stream of ``housing_lines`` rows."""
    first = F.min(F.struct("loaded_at", "line_id", "line")).alias("_first")
    earliest = stream.groupBy(*KEY).agg(first).select(
        F.col("_first.line_id").alias("line_id"), *KEY,
        F.col("_first.line").alias("line"), F.col("_first.loaded_at").alias("loaded_at"),
    )
    typed_path, rejected_path = _sub(out_dir, "typed"), _sub(out_dir, "rejected")

    def publish(batch: DataFrame, epoch: int) -> None:
        classified = with_tokens(batch).withColumn("reason", line_reason()).persist()
        good = classified.where(F.col("reason").isNull()).select(
            "line_id", *KEY, *typed_fields(), "loaded_at").select(*TYPED_SCHEMA.fieldNames())
        write_epoch(good, typed_path, epoch, _newest)
        write_epoch(classified.where(F.col("reason").isNotNull()).select(*REJECTED_SCHEMA.fieldNames()),
                    rejected_path, epoch, _newest)
        classified.unpersist()

    return run_sink(earliest, publish, checkpoint_dir, "update", available_now)


def _newest(rows: DataFrame) -> DataFrame:
    """A key is published again only when an earlier copy of its line was found."""
    return latest_by_key(rows, KEY)


def _current(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per key, the earliest copy published so far, good or not."""
    typed = read_epochs(spark, _sub(out_dir, "typed"), TYPED_SCHEMA)
    rejected = read_epochs(spark, _sub(out_dir, "rejected"), REJECTED_SCHEMA)
    both = typed.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected, allowMissingColumns=True)
    values = [c for c in both.columns if c not in KEY and c != "epoch"]
    best = F.min(F.struct("loaded_at", "line_id", *[c for c in values if c not in ("loaded_at", "line_id")]))
    return both.groupBy(*KEY).agg(best.alias("_b")).select(*KEY, "_b.*")


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed survey table loaded so far (columns as in the batch parse)."""
    return _current(spark, out_dir).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines loaded so far that are not good: line_id, file_name, line_no, reason."""
    return _current(spark, out_dir).where(F.col("reason").isNotNull()).select("line_id", *KEY, "reason")
