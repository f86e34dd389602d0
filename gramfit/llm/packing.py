"""Packing token streams into fixed windows with a controlled mixture of sources.

Each source is a queue of token ids. Deficit round-robin serves the queues in quanta: a queue earns
credit in proportion to its share of the mixture, sends a quantum when the credit covers it, and
carries the rest of the credit on. Served that way, quantum k of a source with share w leaves at time
(k + 1) / w. So every quantum's place in the output follows from the totals of the queues alone, and
tasks place their own tokens without waiting for each other. Credit carries over from one window to
the next, and from one partition to the next, because a quantum's number counts all tokens before it.

Only so many queues are served apart. All smaller sources share the last one, inside which the same rule
holds with whole texts for quanta: Spark sorts the texts by the time at which their source's credit covers them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.llm.repeats import stretches
from gramfit.llm.tokens import encoder
from gramfit.sources.written import saved

#: Queues that are served by quanta; in the last one, all smaller sources are served by texts. Bounds what tasks must know.
QUEUES = 1_000
#: Quanta that a source has to have for a queue of its own, as what is left after its last whole quantum comes at the end.
LEAST_QUANTA = 16
#: Shares of the mixture are whole multiples of one in this many.
SHARES = 1 << 20


@dataclass(frozen=True)
class Schedule:
    """Where each queue's quanta lie in the packed stream."""

    totals: np.ndarray
    shares: np.ndarray
    quantum: int

    def place(self, queue: np.ndarray, quantum: np.ndarray) -> np.ndarray:
        """The rank of whole quanta among all: how many leave earlier, ties by queue number."""
        full = self.totals // self.quantum
        credit = (quantum[:, None] + 1) * self.shares[None, :]
        ties = (np.arange(len(full))[None, :] >= queue[:, None]).astype(np.int64)
        return np.minimum((credit - ties) // self.shares[queue][:, None], full[None, :]).sum(axis=1)

    def pieces(self, queue: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut stretches of the queues at quanta: the stretch, start in it, length, and place in the stream."""
        first, last = begin // self.quantum, (begin + size - 1) // self.quantum
        count = last - first + 1
        owner = np.repeat(np.arange(len(size)), count)
        quantum = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner]
        start = np.maximum(quantum * self.quantum, begin[owner])
        length = np.minimum((quantum + 1) * self.quantum, (begin + size)[owner]) - start
        full = self.totals // self.quantum
        whole = quantum < full[queue[owner]]
        at = np.empty(len(owner), np.int64)
        at[whole] = self.place(queue[owner[whole]], quantum[whole]) * self.quantum + start[whole] % self.quantum
        # What is left of each queue, less than a quantum, closes the stream.
        tails = self.totals - full * self.quantum
        after = full.sum() * self.quantum + np.cumsum(tails) - tails
        at[~whole] = after[queue[owner[~whole]]] + start[~whole] % self.quantum
        return owner, start - begin[owner], length, at


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = 1024,
    end_id: int = 0,
    quantum: int = 128,
    mixture: dict[str, float] | None = None,
) -> DataFrame:
    """Pack each text's token ids, followed by `end_id`, into sequences of `size` ids.

    `docs` has doc_id BIGINT, text STRING and source STRING; other columns are ignored. `mixture`
    gives the sources' shares of the tokens of every sequence. By default they are the shares of the
    corpus, so all sources last to the end. A source that runs dry leaves its share to the others.
    There may be any number of sources; those without a queue of their own keep their shares to within a text.
    `quantum` has to divide `size`.

    Returns one row per piece: doc_id, start (ids of the text before it), length, ids (little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id and offset. Sequences are full except the last
    one. Null text has only `end_id`; null is a source of its own; repeated rows are packed as often
    as they come; an empty table gives an empty table.
    """
    if size % quantum:
        raise ValueError("quantum has to divide size")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_ids, part = encoder(tokenizer), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), {}
        for batch in spans.slices(batches):
            ids = [x + end for x in encoded_ids(batch.column("text").fill_null("").to_pylist())]
            before = []
            for queue, x in zip(batch.column("queue").to_pylist(), ids, strict=True):
                before.append(seen.get(queue, 0))
                seen[queue] = before[-1] + len(x) // 4
            columns = [pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), *columns], ["doc_id", "queue", "part", "before", "ids"]
            )

    texts = docs.select("doc_id", F.xxhash64("source").alias("queue"), "text")
    encoded = saved(texts.mapInArrow(encode, "doc_id bigint, queue bigint, part int, before bigint, ids binary"))
    texts, schedule = queued(encoded, quantum, mixture)

    def lay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "ids"):
            data, bounds = spans.text_buffer(batch.column("ids"))
            total = np.diff(bounds) // 4
            owner, start, length, at = schedule.pieces(batch.column("number").to_numpy(), batch.column("begin").to_numpy(), total)
            owner, start, length, at = within(owner, start, length, at, size)
            where = bounds[owner] + 4 * start
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids": stretches(data, where, where + 4 * length),
                "doc_tokens": pa.array(total[owner]),
                "sequence_id": pa.array(at // size),
                "offset": pa.array(at % size),
            }
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return texts.mapInArrow(
        lay, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )


def queued(encoded: DataFrame, quantum: int, mixture: dict[str, float] | None) -> tuple[DataFrame, Schedule]:
    """The encoded texts with the number of their queue and their place in it, and the schedule of the queues."""
    spark = encoded.sparkSession
    size = (F.octet_length("ids") / 4).cast("bigint")
    chunks = saved(encoded.groupBy("part", "queue").agg(F.sum(size).alias("size")))
    queues = chunks.groupBy("queue").agg(F.sum("size").alias("total"))
    if mixture is None:
        queues = queues.withColumn("share", F.col("total").cast("double"))
    else:
        shares = spark.createDataFrame([*mixture.items()], "source string, share double")
        queues = queues.join(shares.select(F.xxhash64("source").alias("queue"), "share"), "queue", "left")
    queues = saved(queues)
    rows = queues.orderBy(F.desc("total"), "queue").limit(QUEUES).collect()
    own = [row for row in rows[: QUEUES - 1] if row["total"] >= LEAST_QUANTA * quantum]
    numbers = F.broadcast(spark.createDataFrame([(row["queue"], k) for k, row in enumerate(own)], "queue bigint, number bigint"))
    line = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = saved(
        chunks.withColumn("ahead", F.coalesce(F.sum("size").over(line), F.lit(0))).drop("size").join(numbers, "queue", "left")
    )
    texts = encoded.join(begun.where("number is not null"), ["part", "queue"])
    texts = texts.select("doc_id", "ids", "number", (F.col("ahead") + F.col("before")).alias("begin"))
    if len(own) < len(rows):
        others = queues.join(numbers, "queue", "left_anti")
        rows = [*own, others.agg(F.sum("total").alias("total"), F.sum("share").alias("share")).first()]
        # A source without a share is served after all that have one.
        credit = (F.col("ahead") + F.col("before") + size) / F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(1e-200))
        served = encoded.join(begun.where("number is null"), ["part", "queue"]).join(others.select("queue", "share"), "queue")
        places = lined_up(served.select("part", "queue", "before", size.alias("size"), credit.alias("time")))
        rest = encoded.join(places, ["part", "queue", "before"])
        texts = texts.unionByName(rest.select("doc_id", "ids", F.lit(len(own)).cast("bigint").alias("number"), "begin"))
    share = np.array([row["share"] or 0.0 for row in rows])
    shares = np.maximum(1, np.round(share / max(share.sum(), 1e-300) * SHARES)).astype(np.int64)
    return texts, Schedule(np.array([row["total"] for row in rows], np.int64), shares, quantum)


def lined_up(texts: DataFrame) -> DataFrame:
    """Put texts into one line by `time`; `begin` is the size of all before a text. No task sees the whole line."""
    order = ["time", "queue", "part", "before"]
    ranges = saved(texts.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.sum("size").alias("of_range"))
    starts = sizes.select("range", F.coalesce(F.sum("of_range").over(earlier), F.lit(0)).alias("start"))
    line = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("start") + F.coalesce(F.sum("size").over(line), F.lit(0))
    return ranges.join(F.broadcast(starts), "range").select("part", "queue", "before", begin.alias("begin"))


def within(owner: np.ndarray, start: np.ndarray, length: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut pieces at the ends of sequences, and join pieces that turn out to be neighbours in one."""
    room = size - at % size
    over = np.flatnonzero(length > room)
    owner, start, at, length = (
        np.append(x, more)
        for x, more in (
            (owner, owner[over]), (start, (start + room)[over]), (at, (at + room)[over]), (np.minimum(length, room), (length - room)[over])
        )
    )
    order = np.lexsort([start, owner])
    owner, start, length, at = owner[order], start[order], length[order], at[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + length[:-1]) | (at[1:] % size == 0)
    head = np.flatnonzero(new)
    return owner[head], start[head], np.add.reduceat(length, head) if len(head) else length, at[head]
