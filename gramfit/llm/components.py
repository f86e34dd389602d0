"""Connected components of links between rows, found by Spark joins in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.sources.written import saved



def component_ids(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each id over `links` (a, b BIGINT).

    Returns (id, component_id) for every id that has a link to another one. Each round hangs an id's
    larger neighbours, then its smaller ones, under the smallest id it knows, until every component
    is a star. The rounds grow with the logarithm of the longest path. No links give an empty table.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint")), F.sum(F.col("b").cast("decimal(20,0)"))).first()):
        either = links.union(links.select("b", "a"))
        nearest = either.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = either.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.union(either.join(nearest, "a").where("a != least").select("a", F.col("least").alias("b"))).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(nearest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = saved(links.where("a != b").distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
