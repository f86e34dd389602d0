"""Rows and fields that can't be used are reported, not lost; answers worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from gramfit.plans import housing, keyed
from gramfit.sources.text import scan_delimited

LINE = " 0.00632  18.00   2.310  0  0.5380  6.5750  65.20  4.0900   1  296.0  15.30 396.90   4.98  24.00"


def lines(spark, *texts):
    rows = [(i, "a.txt", i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING").withColumn(
        "loaded_at", F.lit("2026-01-01").cast("timestamp")
    )


def test_literal_scan_keeps_every_field(spark):
    fields = [f"v{k}" for k in range(16)]
    row = housing.scan_literal_delimiter(lines(spark, "  ".join(fields))).first()
    assert [row[f"_c{k}"] for k in range(13)] + row["more"] == fields


def test_packed_column_is_split(spark):
    scanned = housing.scan_literal_delimiter(lines(spark, "  ".join(["a"] * 10 + ["15.30 396.90", "4.98", "24.00"])))
    row = housing.split_packed_column(scanned).first()
    assert (row["_c10"], row["_c10_2"], row["_c12"], row["more"]) == ("15.30", "396.90", "24.00", [])


def test_numbers_out_of_range_are_bad_values(spark):
    bad = [LINE.replace("296.0", "1e999"), LINE.replace("  0  0.5380", "  99999999999  0.5380")]
    rejected = housing.rejected_lines(lines(spark, LINE, *bad)).orderBy("line_id").collect()
    assert [(r["line_id"], r["reason"]) for r in rejected] == [(1, "bad_value"), (2, "bad_value")]


def test_text_file_is_read_by_white_space(spark, tmp_out):
    spark.createDataFrame([(LINE,)], "value STRING").coalesce(1).write.text(f"{tmp_out}/survey")
    row = scan_delimited(spark, f"{tmp_out}/survey", [f"c{k}" for k in range(1, 15)]).first()
    assert (row["c1"], row["c11"], row["c12"], row["c14"]) == ("0.00632", "15.30", "396.90", "24.00")


def keyed_tables(spark):
    nan, inf = float("nan"), float("inf")
    features = [
        (1, 10, 1.0, 2.0, None), (2, 10, 2.0, 1.0, None), (3, 10, None, nan, None), (4, 10, 1.0, inf, 7.0),
        (5, 20, 1.0, 2.0, 2.0), (6, 20, 2.0, 4.0, 4.0), (7, 99, 1.0, 1.0, 1.0), (8, 10, 5.0, 5.0, None),
    ]
    labels = [(1, 3.0), (2, 3.0), (4, 1.0), (5, 1.0), (6, 2.0)]
    return (
        spark.createDataFrame(features, "row_id BIGINT, dataset_id BIGINT, x1 DOUBLE, x2 DOUBLE, x3 DOUBLE"),
        spark.createDataFrame(labels, "row_id BIGINT, y DOUBLE").select(
            "*", F.lit("2026-01-01").cast("timestamp").alias("labeled_at"), F.lit("manual").alias("source")
        ),
        spark.createDataFrame([(10, 2), (20, 3), (30, 1)], "dataset_id BIGINT, n_features INT"),
    )


def test_unusable_features_have_a_reason(spark):
    features, _, datasets = keyed_tables(spark)
    got = {r["row_id"]: (r["reason"], r["features"]) for r in keyed.unusable_features(features, datasets).collect()}
    assert got == {3: ("null_feature", ["x1", "x2"]), 4: ("not_finite", ["x2"]), 7: ("unknown_dataset", [])}


def test_failed_datasets_are_reported(spark):
    features, labels, datasets = keyed_tables(spark)
    got = {r["dataset_id"]: tuple(r)[1:] for r in keyed.dataset_fit_report(features, labels, datasets).collect()}
    assert got == {10: (2, 5, 2, 1, 2, 2, "fitted"), 20: (3, 2, 0, 0, 2, 1, "singular"), 30: (1, 0, 0, 0, 0, 0, "no_rows")}
    assert {r["dataset_id"] for r in keyed.ols_joined(features, labels, datasets).collect()} == {10}


def test_features_beyond_the_eighth_are_used(spark):
    rows = spark.range(40).select(
        F.col("id").alias("row_id"), F.lit(1).cast("bigint").alias("dataset_id"), *[F.rand(k).alias(f"x{k}") for k in range(1, 11)]
    )
    datasets = spark.createDataFrame([(1, 10)], "dataset_id BIGINT, n_features INT")
    assert keyed.gram_wide_long(rows, datasets).count() == 55
