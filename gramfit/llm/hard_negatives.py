"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Anchors are clustered by direction. No candidate can score higher with any member of a cluster than
its length times the cosine of its angle to the cluster's centre, less the angle of the widest member.
For each cluster the candidates are sorted by this bound once, and every member walks that list until
the bound falls under the worst score it still needs. What is left out is certain not to matter.

Anchors and candidates meet in blocks: a task holds one shard of the candidates and one band of the
anchors, whatever the size of the table or of a cluster.
"""

from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gramfit.llm.vectors import usable
from gramfit.sources.written import saved

#: Candidates in a shard and anchors in a band, at most about so many.
SHARD, BAND = 1 << 16, 1 << 14
#: Clusters are learned from at most so many anchors. They change the speed and not the result.
SAMPLE = 10_000
CLUSTERS = 256
#: Members that walk a list together, and candidates that they compare at a time.
TOGETHER, STEP = 256, 1024
#: Radians that angles may be off by rounding.
ROUNDING = 1e-6

#: What a walk finds: the anchor and the entry of its list, and the item that was found for it.
FOUND = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "anchor_id", "place", "positive_id")]
    + [("positive_score", pa.float64()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def mine(rows: DataFrame, vector: str, positives: int = 5, negatives: int = 5, lowest: int = 80, highest: int = 100) -> DataFrame:
    """For each anchor and each of its best positives, the best-scored negatives of a similar score.

    `rows` has vec_id BIGINT, label (a whole number), anchor BOOLEAN and an ARRAY column of numbers
    named by `vector`. A score is an inner product. Positives are the other rows of the anchor's label
    with the highest scores. Negatives have another label and a score from `lowest` to `highest`
    percent of the positive's. Equal scores are ordered by vec_id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.

    Rows without vec_id, label or usable vector take no part. Rows that share a vec_id are told
    apart and each count. Scores of whole numbers are exact up to 2**53. No anchors, no positives
    or no negatives in range give no rows.
    """
    named = rows.where("vec_id is not null and label is not null")
    items = saved(
        usable(named, vector).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
            "anchor", F.col(vector).cast("array<double>").alias("vector"),
        )
    )
    anchors = clustered(items.where("anchor"))
    anything = F.array(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("double").alias("score")))
    best = saved(search(items, anchors.withColumn("like", anything), True, positives, (lowest, highest)))
    like = F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("like")
    like = best.groupBy(F.col("anchor").alias("row")).agg(like)
    return search(items, anchors.join(like, "row"), False, negatives, (lowest, highest)).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def clustered(anchors: DataFrame) -> DataFrame:
    """Write the anchors with their cluster and band; a large cluster spreads over several bands."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    direction = F.transform("vector", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0)))
    points = anchors.withColumn("length", length).withColumn("direction", array_to_vector(direction))
    sample = points.select("direction").limit(SAMPLE)
    count = sample.count()
    if not count:
        return saved(anchors.withColumns({"cluster": F.lit(0), "band": F.lit(0)}))
    k = min(isqrt(count) + 1, CLUSTERS)
    model = KMeans(k=k, maxIter=5, seed=1, featuresCol="direction", predictionCol="cluster").fit(sample)
    members = saved(model.transform(points).drop("length", "direction"))
    # One row for each cluster. Members are dealt over the places from `first` to `first` + `size`.
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    before = Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0)))
    band = F.floor((F.col("first") + F.pmod(F.xxhash64("row"), "size")) / BAND).cast("int")
    return saved(members.join(F.broadcast(sizes), "cluster").withColumn("band", band).drop("size", "first"))


def search(items: DataFrame, anchors: DataFrame, same: bool, count: int, percent: tuple[int, int]) -> DataFrame:
    """The `count` best items for each entry (id, score) of each anchor's list `like`, with their rank."""
    shards = max(ceil(items.count() / SHARD), items.sparkSession.sparkContext.defaultParallelism)
    bands = (anchors.agg(F.max("band")).first()[0] or 0) + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = items.drop("anchor").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("band", each(bands))
    seekers = anchors.select("row", "vec_id", "label", "vector", "cluster", "like", "band", each(shards).alias("shard"))

    def task(candidates: pa.Table, seekers: pa.Table) -> pa.Table:
        items = Items(candidates)
        cluster = seekers["cluster"].to_numpy()
        found = [FOUND.empty_table()]
        for one in np.unique(cluster):
            members = seekers.filter(pa.array(cluster == one)).combine_chunks()
            order, reach = shared_list(items.vectors, matrix(members))
            for at in range(0, len(members), TOGETHER):
                found.append(walk(items, order, reach, members.slice(at, TOGETHER), same, count, percent))
        return pa.concat_tables(found)

    keys = ("shard", "band")
    found = candidates.groupBy(*keys).cogroup(seekers.groupBy(*keys)).applyInArrow(task, from_arrow_schema(FOUND))
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def matrix(table: pa.Table) -> np.ndarray:
    """The column `vector` as one matrix."""
    if not len(table):
        return np.zeros((0, 0))
    return np.concatenate([part.flatten().to_numpy() for part in table["vector"].chunks if len(part)]).reshape(len(table), -1)


class Items:
    """The candidates of a shard as arrays."""

    def __init__(self, table: pa.Table):
        self.row, self.id, self.label = (table[name].to_numpy() for name in ("row", "vec_id", "label"))
        self.vectors = matrix(table)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(length, length, 1)[:, None], length


def shared_list(candidates: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates by falling bound, and the bounds: what each can score at most with a member of length 1."""
    units, _ = directions(members)
    centre = directions(units.sum(axis=0, keepdims=True))[0][0]
    if not len(candidates):
        return np.zeros(0, np.int64), np.zeros(0)
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    towards, length = directions(candidates)
    nearest = np.arccos(np.clip(towards @ centre, -1, 1)) - widest - ROUNDING
    reach = length * (np.cos(np.maximum(nearest, 0)) + ROUNDING)
    order = np.argsort(-reach)
    return order, reach[order]


def walk(items: Items, order: np.ndarray, reach: np.ndarray, members: pa.Table, same: bool, count: int, percent: tuple[int, int]) -> pa.Table:
    """Walk a cluster's list until no member can find a better item for any entry of its list `like`."""
    vectors = matrix(members)
    length = np.linalg.norm(vectors, axis=1)
    row, label = members["row"].to_numpy(), members["label"].to_numpy()
    like = members["like"].combine_chunks()
    sizes = like.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(members)), sizes)
    wanted = like.flatten()
    score_of = wanted.field("score").to_numpy(zero_copy_only=False)
    low = np.where(np.isnan(score_of), -np.inf, percent[0] * score_of)
    high = np.where(np.isnan(score_of), np.inf, percent[1] * score_of)
    # The score that an item has to reach to be of use for an entry.
    least = np.where(low <= high, np.nextafter(low / 100, -np.inf), np.inf)
    entry, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for begin in range(0, len(order), STEP):
        walking = np.flatnonzero(length * reach[begin] >= np.minimum.reduceat(least, first))
        if not len(walking):
            break
        block = order[begin : begin + STEP]
        entries = np.flatnonzero(np.isin(owner, walking))
        mine = owner[entries]
        scores = (vectors[walking] @ items.vectors[block].T)[np.searchsorted(walking, mine)]
        fits = (scores >= least[entries, None]) & (100 * scores >= low[entries, None]) & (100 * scores <= high[entries, None])
        fits &= ((label[mine, None] == items.label[block]) == same) & (row[mine, None] != items.row[block])
        new, place = np.nonzero(fits)
        entry, at = np.append(entry, entries[new]), np.append(at, block[place])
        score = np.append(score, scores[new, place])
        ranked = np.lexsort((items.row[at], items.id[at], -score, entry))
        rank = np.arange(len(ranked)) - np.searchsorted(entry[ranked], entry[ranked])
        entry, at, score = (x[ranked[rank < count]] for x in (entry, at, score))
        last = rank[rank < count] == count - 1
        least[entry[last]] = score[last]
    columns = [
        pa.array(row[owner[entry]]),
        members["vec_id"].take(pa.array(owner[entry])).combine_chunks(),
        pa.array(entry - first[owner[entry]]),
        wanted.field("id").take(pa.array(entry)),
        wanted.field("score").take(pa.array(entry)),
        pa.array(items.row[at]),
        pa.array(items.id[at]),
        pa.array(score),
    ]
    return pa.Table.from_arrays(columns, schema=FOUND)
