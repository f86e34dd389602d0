"""Fits without rows whose features came in the wrong unit.

Metres sent as millimetres are a thousand times too large, and a few such rows steer every coefficient. A value
is taken for one if it exceeds a multiple of the median size of its feature in its dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramfit.plans.keyed import feature_columns, fit_rows
from gramfit.plans.wide_fits import fit_wide, solved
from gramfit.sources.written import saved

#: A value this many times the median is in the wrong unit.
UNIT_FACTOR = 1_000.0
#: The quantile sketch errs by at most one rank in so many. The medians are sought within five times that.
SKETCH_ACCURACY = 10_000


def median_sizes(rows: DataFrame) -> DataFrame:
    """Exact median of |x| for each dataset and used feature of `rows`: dataset_id, k (from 1), median.

    A sketch first tells between which values the middle lies. Only the distinct values between them, about a
    thousandth of all, are then put in order.
    """
    sizes = F.transform(F.array(*feature_columns(rows)), lambda x, at: F.struct((at + 1).alias("k"), F.abs(x).alias("size")))
    values = rows.select("dataset_id", F.inline(F.slice(sizes, F.lit(1), F.col("n").cast("int"))))
    key, near = ["dataset_id", "k"], 5 / SKETCH_ACCURACY
    middle = F.percentile_approx("size", [0.5 - near, 0.5 + near], SKETCH_ACCURACY)
    bounds = values.groupBy(*key).agg(middle.alias("middle"), F.count("*").alias("total"))
    # Everything below the bounds counts as one value.
    placed = F.when(F.col("size") >= F.col("middle")[0], F.col("size")).otherwise(-1.0)
    counts = (
        values.join(bounds, key)
        .where(F.col("size") <= F.col("middle")[1])
        .groupBy(*key, "total", placed.alias("size"))
        .agg(F.count("*").alias("times"))
        .withColumn("last", F.sum("times").over(Window.partitionBy(*key).orderBy("size")))
    )
    first = F.col("last") - F.col("times") + 1
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = [(first <= rank) & (rank <= F.col("last")) for rank in (lower, upper)]
    return counts.groupBy(*key).agg(
        (F.max(F.when(holds[0], F.col("size"))) / 2 + F.max(F.when(holds[1], F.col("size"))) / 2).alias("median")
    )


def marked_rows(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """The fit rows, with the names of their features in the wrong unit in ``wrong_units``."""
    rows = saved(fit_rows(features, labels, datasets))
    names = feature_columns(rows)
    # One entry per feature, so the lists are as short as a row.
    medians = median_sizes(rows).groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("k", "median"))).alias("medians")
    )
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.abs(c).alias("size")) for c in names])
    faults = F.zip_with(
        F.slice(values, F.lit(1), F.col("n").cast("int")),
        "medians",
        lambda x, m: F.when((m["median"] > 0) & (x["size"] > UNIT_FACTOR * m["median"]), x["name"]),
    )
    return rows.join(medians, "dataset_id").withColumn("wrong_units", F.array_compact(faults)).drop("medians")


def unit_error_rows(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows that :func:`fit_without_unit_errors` sets aside: row_id, dataset_id, features (those at fault)."""
    rows = marked_rows(features, labels, datasets).where(F.size("wrong_units") > 0)
    return rows.select("row_id", "dataset_id", F.col("wrong_units").alias("features"))


def fit_without_unit_errors(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Minimum-norm fit of each dataset's rows without unit errors: dataset_id, j, feature, theta, n_rows, set_aside.

    Medians are taken over all fit rows, once. Datasets of which no row remains give no rows.
    """
    rows = saved(marked_rows(features, labels, datasets))
    sound = F.size("wrong_units") == 0
    counts = rows.groupBy("dataset_id").agg(F.count_if(sound).alias("n_rows"), F.count_if(~sound).alias("set_aside"))
    theta = solved(fit_wide(rows.where(sound), feature_columns(rows), "y", ["dataset_id"], width="n"), ["dataset_id"])
    return theta.join(counts, "dataset_id").select("dataset_id", "j", "feature", "theta", "n_rows", "set_aside")
