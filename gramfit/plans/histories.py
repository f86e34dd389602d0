"""Models as they stood at every month's end, from what was known then.

A feature row counts with one label at a time: from the month in which both are known until the month of the
row's next label. So a row enters the sums of products once for each of its labels, under the months between
which it holds. The moments of a month are then the sums over all spans that contain it, and no
month reads the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gramfit.functions import is_finite
from gramfit.operators.row_products import gram_of_rows
from gramfit.plans.keyed import feature_columns, usable_rows
from gramfit.plans.wide_fits import fit_moments, labelled_rows, merged, solved
from gramfit.sources.written import saved

DAY_SECONDS = 86_400


def utc_month(df: DataFrame, time: str) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    if isinstance(df.schema[time].dataType, T.TimestampNTZType):
        return F.trunc(F.to_date(time), "month")
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")), "month")


def label_spans(labels: DataFrame) -> DataFrame:
    """Each row's current label at the end of every month that changed it: row_id, y, since, until (NULL: to this day)."""
    latest = (
        labels.select("row_id", "y", "labeled_at", utc_month(labels, "labeled_at").alias("since"))
        .where(F.col("y").isNotNull() & F.col("since").isNotNull())
        .groupBy("row_id", "since")
        .agg(F.max(F.struct("labeled_at", "y")).alias("latest"))
    )
    following = F.lead("since").over(Window.partitionBy("row_id").orderBy("since"))
    return latest.select("row_id", F.col("latest.y").alias("y"), "since", following.alias("until"))


def fit_history(features: DataFrame, labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Minimum-norm coefficients per month and dataset: month, dataset_id, j, feature, theta, n_rows.

    Months are those in which any feature row arrived. A month knows the rows and labels that came before its
    end, so a later correction leaves it as it was. Datasets without news keep their rows.
    """
    names = feature_columns(features)
    known = features.select("row_id", "dataset_id", *names, utc_month(features, "ingested_at").alias("arrived"))
    known = known.where("arrived is not null")
    months = known.select(F.col("arrived").alias("month")).distinct()
    rows = (
        usable_rows(known.join(label_spans(labels), "row_id"), datasets)
        .where(is_finite("y"))
        .withColumn("since", F.greatest("arrived", "since"))
        .where("until is null or since < until")
    )
    span = ["dataset_id", "since", "until"]
    # A last column of ones counts the rows in the same pass.
    counted = labelled_rows(rows, names, "y", span, "n").withColumn("values", F.concat("values", F.array(F.lit(1.0))))
    moments = saved(gram_of_rows(counted, "values", keys=[*span, "n"]))
    # There are twelve months in a year, so the broadcast side stays small.
    within = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    keys = ["month", "dataset_id"]
    monthly = saved(merged(moments.join(F.broadcast(months), within), keys))
    counts = monthly.where("a = n + 1 and b = n + 1").select(*keys, F.round("g").cast("bigint").alias("n_rows"))
    fits = solved(fit_moments(monthly.where("b <= n"), names, keys), keys)
    return fits.join(counts, keys).select(*keys, "j", "feature", "theta", "n_rows")
