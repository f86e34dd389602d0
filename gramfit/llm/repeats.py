"""Finding the windows of text that occur more than once, in a whole corpus.

Every text is a sequence of units (bytes, or digests of words) and is cut into phrases by
rolling-hash triggers (`spans.phrases`). A phrase covers some neighbouring windows of fixed length.
Equal windows always lie in phrases with equal triggers, so only phrases that share a trigger need
comparing. Most triggers occur once, and their phrases are done with. Equal phrases are kept once,
in a dictionary. What is found for a phrase of the dictionary holds for each of its occurrences.

How the dictionary is searched is up to the caller (`corpus_order`, `substring_index`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.llm.tables import key_filter, may_hold, sieve, with_fields
from gramfit.sources.written import saved


#: The columns that name a text.
TEXT = ("doc_id", "text_key")
#: What mapInArrow runs.
Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Phrases that are added to a shard at once.
SHARD_STEP = 500


@dataclass(frozen=True)
class Cut:
    """How texts become units and phrases. `separators` None: the units are bytes, else words."""

    window: int
    gram: int
    separators: bytes | None = None

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Units, the bounds of each text's units, and the first and last byte of each unit."""
        data, bounds = spans.text_buffer(column)
        if self.separators is None:
            return data, bounds, np.arange(len(data)), np.arange(1, len(data) + 1)
        starts, ends, words = spans.word_bounds(data, bounds, spans.word_table(self.separators))
        return spans.Digests(data).of(starts, ends), words, starts, ends


def occurrences(docs: DataFrame, cut: Cut, only=None) -> DataFrame:
    """One row per phrase: its text, first window start there, number of windows, the digest of its
    trigger and of all it covers. `only`: a key filter that the trigger has to pass.

    A text is named by doc_id and a hash of itself, so rows that share a doc_id don't mix.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            units, bounds, _, _ = cut.units(batch.column("text"))
            owner, first, last, trigger, phrase = spans.phrases(units, bounds, cut.window, cut.gram)
            if only is not None:
                kept = may_hold(only.value, trigger.view(np.int64))
                owner, first, last, trigger, phrase = (x[kept] for x in (owner, first, last, trigger, phrase))
            columns = [
                *(batch.column(name).take(pa.array(owner)) for name in TEXT),
                pa.array((first - bounds[owner]).astype(np.int32)),
                pa.array((last - first + 1).astype(np.int32)),
                pa.array(trigger.view(np.int64)),
                pa.array(phrase.view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT, "first", "n", "trigger", "phrase"])

    return texts(docs).mapInArrow(task, "doc_id bigint, text_key int, first int, n int, trigger bigint, phrase bigint")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and text of every row."""
    return docs.select("doc_id", text_key().alias("text_key"), "text")


def text_key() -> Column:
    """Tells texts apart that share a doc_id. Small, as every occurrence of a phrase carries it."""
    return F.pmod(F.hash("text"), F.lit(1 << 16))


def named(docs: DataFrame) -> DataFrame:
    """Rows without doc_id get one from their text, and a mark in the column no_doc_id."""
    return docs.withColumn("no_doc_id", F.col("doc_id").isNull()).withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))


def unnamed(rows: DataFrame) -> DataFrame:
    """The rows with the doc_id that they had before `named`."""
    return rows.withColumn("doc_id", F.when(~F.col("no_doc_id"), F.col("doc_id"))).drop("no_doc_id")


def repeated_occurrences(docs: DataFrame, cut: Cut) -> DataFrame:
    """The occurrences of all phrases whose trigger occurs more than once, as a written table."""
    triggers = occurrences(docs, cut).groupBy("trigger").count().where("count > 1").select("trigger")
    return saved(occurrences(docs, cut, key_filter(triggers, "trigger")))


def dictionary(found: DataFrame) -> DataFrame:
    """Each distinct phrase once, as a written table: how often it occurs, and where first (the
    smallest doc_id)."""
    at = F.min(F.struct(*TEXT, "first", "n")).alias("at")
    return saved(found.groupBy("trigger", "phrase").agg(F.count("*").alias("times"), at).select("trigger", "phrase", "times", "at.*"))


def phrase_texts(docs: DataFrame, phrases: DataFrame, cut: Cut) -> DataFrame:
    """Fetch the text that each phrase covers, as bytes, from the document it first occurs in."""
    fields = ("first", "n", "times", "trigger", "phrase")
    wanted = phrases.groupBy(*TEXT).agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            data = spans.text_buffer(batch.column("text"))[0]
            _, bounds, starts, ends = cut.units(batch.column("text"))
            owner, values = listed(batch.column("wanted"))
            first, n = values["first"].to_numpy(), values["n"].to_numpy()
            at = bounds[owner] + first
            covers = stretches(data, starts[at], ends[at + n + cut.window - 2])
            names = [batch.column(name).take(pa.array(owner)) for name in TEXT]
            yield pa.RecordBatch.from_arrays([*names, *values.values(), covers], [*TEXT, *values, "covers"])

    named = texts(docs)
    owners = named.mapInArrow(sieve("doc_id", key_filter(phrases, "doc_id")), named.schema)
    return (
        owners.join(wanted, [*TEXT])
        .mapInArrow(
            task,
            "doc_id bigint, text_key int, first int, n int, times bigint, trigger bigint, phrase bigint, covers binary",
        )
    )


def listed(column: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The structs in a column of lists, field by field, and the row that each lies in."""
    sizes = np.diff(column.offsets.to_numpy())
    sizes[column.is_null().to_numpy(zero_copy_only=False)] = 0
    values = column.flatten()
    names = [values.type.field(i).name for i in range(values.type.num_fields)]
    return np.repeat(np.arange(len(column)), sizes), dict(zip(names, values.flatten(), strict=True))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` units, whether any stretch from start to end holds it."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def without_hits(docs: DataFrame, hits: DataFrame, cut_out: Task, **added: str) -> DataFrame:
    """Run `cut_out` on all documents, each with the list `hits` of its repeated windows: first start,
    last start + 1. It adds the columns `added` and drops hits and text_key.

    Only texts that may have a hit are shuffled. The others are picked and finished by one Python
    worker, as every further worker of a task costs its executor memory.
    """
    lists = hits.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "end")).alias("hits"))
    docs = docs.drop("hits", "text_key")
    schema = with_fields(docs.schema, **added)
    docs = docs.withColumn("text_key", text_key())
    held = key_filter(hits, "doc_id")
    others = sieve("doc_id", held, inside=False)
    none = F.lit(None).cast(lists.schema["hits"].dataType).alias("hits")
    hit = docs.mapInArrow(sieve("doc_id", held), docs.schema).join(lists, [*TEXT], "left").select(*docs.columns, "hits")
    free = docs.select("*", none).mapInArrow(lambda batches: cut_out(others(batches)), schema)
    return hit.mapInArrow(cut_out, schema).union(free)


def stretches(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """data[begin:end] for every pair, as an Arrow column of bytes."""
    sizes = end - begin
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    picked = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(picked)]).cast(pa.binary())


def by_shard(phrases: DataFrame, task: Callable[[pa.Table], pa.RecordBatch], size: int, schema: str) -> DataFrame:
    """Run `task` on shards of about `size` bytes of phrases; no trigger is in two shards."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in (whole.slice(at, SHARD_STEP) for whole in batches for at in range(0, whole.num_rows, SHARD_STEP)):
            trigger = batch.column("trigger").to_numpy()
            cut = int(np.searchsorted(trigger, trigger[-1])) if len(trigger) else 0
            if held >= size and (cut or trigger[0] != waiting[-1].column("trigger")[-1].as_py()):
                yield task(once_each([*waiting, batch.slice(0, cut)]))
                batch, waiting, held = batch.slice(cut), [], 0
            waiting.append(batch)
            held += batch.nbytes
        if held:
            yield task(once_each(waiting))

    return phrases.repartition("trigger").sortWithinPartitions("trigger", "phrase").mapInArrow(run, schema)


def once_each(batches: list[pa.RecordBatch]) -> pa.Table:
    """The sorted phrases, each once: rows that repeat in the corpus fetch theirs more than once."""
    table = pa.Table.from_batches(batches).combine_chunks()
    trigger, phrase = table["trigger"].to_numpy(), table["phrase"].to_numpy()
    new = np.ones(len(trigger), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])
    return table if new.all() else table.filter(pa.array(new)).combine_chunks()


def runs(owner: np.ndarray, place: np.ndarray, *alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of neighbouring places with one owner and equal values."""
    new = np.ones(len(owner) + 1, bool)
    new[1:-1] = (np.diff(owner) != 0) | (np.diff(place) != 1)
    for values in alike:
        new[1:-1] |= np.diff(values) != 0
    edge = np.flatnonzero(new)
    return (edge[:-1], edge[1:] - 1) if len(owner) else (edge[:0], edge[:0])
