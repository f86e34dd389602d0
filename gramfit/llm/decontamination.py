"""Finding benchmark items inside documents with a prefix-filtered set join.

An item is a set of windows of consecutive words, and a window a set of shingles. A document that
holds a window holds all of its shingles, so one of them is enough to find it: the necessary prefix
of the window in an order that puts rare shingles first. The place of that shingle in the document
fixes where the window would have to start. Starts outside the document are dropped, and for the
rest the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import repeats, spans
from gramfit.llm.tables import key_filter, may_hold
from gramfit.sources.written import saved

#: ASCII that is neither letter nor digit separates words; so do capitals, once they are lower case.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Words in a shingle; a shorter window is one shingle.
SHINGLE = 5


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items: its words, their number, its shingles and the items."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            data, starts, ends, words, digests = lowered(batch.column("text"))
            count = np.diff(words)
            size = np.minimum(count, window)
            n = np.where(count > 0, count - size + 1, 0)
            item = np.repeat(np.arange(len(n)), n)
            at = words[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
            gram = np.minimum(size, SHINGLE)[item]
            shingles = np.repeat(np.arange(len(item)), size[item] - gram + 1)
            bounds = np.append(0, np.cumsum(size[item] - gram + 1))
            first = at[shingles] + np.arange(len(shingles)) - bounds[shingles]
            digest = spans.Digests(digests).of(first, first + gram[shingles])
            columns = {
                "item_id": batch.column("item_id").take(pa.array(item)),
                "words": word_runs(data, starts, ends, at, at + size[item]),
                "size": pa.array(size[item].astype(np.int32)),
                "gram": pa.array(gram.astype(np.int32)),
                "shingles": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(digest.view(np.int64))),
            }
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        task, "item_id string, words string, size int, gram int, shingles array<bigint>"
    )
    return saved(rows.groupBy("words", "size", "gram", "shingles").agg(F.collect_set("item_id").alias("items")))


def lowered(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes with A-Z in lower case, start and end of each word, bounds of each text's words, digests."""
    data, bounds = spans.text_buffer(column)
    data = spans.lower_ascii(data)
    starts, ends, words = spans.word_bounds(data, bounds, spans.word_table(SEPARATORS))
    return data, starts, ends, words, spans.Digests(data).of(starts, ends)


def word_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words begin to end with single spaces, for every pair."""
    bounds = np.append(0, np.cumsum(end - begin))
    words = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], end - begin)
    return spans.joined(data, starts[words], ends[words], bounds)


def shingle_hits(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Per document its number of words, and each shingle that an item may have too: its place, the
    words around it that a window can reach, and how many of those stand before it."""
    grams = [row["gram"] for row in windows.select("gram").distinct().collect()]  # SHINGLE values at most
    held = key_filter(windows.select(F.explode("shingles").alias("shingle")), "shingle")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            data, starts, ends, words, digests = lowered(batch.column("text"))
            sums, owner = spans.Digests(digests), np.repeat(np.arange(batch.num_rows), np.diff(words))
            found = []
            for gram in grams:
                at = np.arange(len(digests) - gram + 1)
                at = at[at + gram <= words[owner[at] + 1]]
                shingle = sums.of(at, at + gram).view(np.int64)
                hit = may_hold(held.value, shingle)
                found.append(np.column_stack([at[hit], shingle[hit]]))
            at, shingle = np.concatenate([np.zeros((0, 2), np.int64), *found]).T
            order = np.argsort(at, kind="stable")
            at, shingle = at[order], shingle[order]
            text = owner[at]
            begin, end = np.maximum(at - window, words[text]), np.minimum(at + window, words[text + 1])
            values = {
                "at": pa.array((at - words[text]).astype(np.int32)),
                "shingle": pa.array(shingle),
                "before": pa.array((at - begin).astype(np.int32)),
                "around": word_runs(data, starts, ends, begin, end),
            }
            hits = pa.StructArray.from_arrays([*values.values()], [*values])
            edges = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            names = [batch.column(name) for name in repeats.TEXT]
            yield pa.RecordBatch.from_arrays(
                [*names, pa.array(np.diff(words)), pa.ListArray.from_arrays(edges, hits)], [*repeats.TEXT, "n_words", "hits"]
            )

    hit = "array<struct<at: int, shingle: bigint, before: int, around: string>>"
    return repeats.texts(docs).mapInArrow(task, f"doc_id bigint, text_key int, n_words bigint, hits {hit}")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    `docs` has doc_id BIGINT and text STRING, `benchmark` item_id and text. A window is `window`
    consecutive words of an item, or all words of a shorter one. Returns one row per document:
    doc_id, text_key (a hash of its text), n_words, n_hit (words inside any occurrence) and items
    (ids of the items with an occurring window, sorted as strings). Null text has no words; a
    row without doc_id is judged like any other; an item without words never occurs; repeated items count once; empty tables give no hits or no rows.
    """
    windows = item_windows(benchmark, window)
    found = saved(shingle_hits(docs, windows, window))
    hits = found.select(*repeats.TEXT, "n_words", F.inline("hits"))
    rarity = hits.groupBy("shingle").count()
    prefix = (
        windows.select("words", "size", "items", F.posexplode("shingles").alias("offset", "shingle"))
        .join(rarity, "shingle", "left")
        .groupBy("words", "size", "items")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
        .select("words", "size", "items", "rarest.shingle", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    reached = F.array_join(F.slice(F.split("around", " "), F.col("before") - F.col("offset") + 1, F.col("size")), " ")
    contained = (
        hits.join(saved(prefix), "shingle")
        .where((F.col("before") >= F.col("offset")) & (start + F.col("size") <= F.col("n_words")))
        .where(reached == F.col("words"))
        .groupBy(*repeats.TEXT)
        .agg(
            F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end")))).alias("runs"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    n_hit = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum")),
        lambda seen, run: F.struct(
            F.greatest(seen["end"], run["end"]).alias("end"),
            (seen["sum"] + F.greatest(F.lit(0), run["end"] - F.greatest(seen["end"], run["start"]))).alias("sum"),
        ),
        lambda seen: seen["sum"].cast("bigint"),
    )
    named = contained.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), n_hit.alias("n_hit"), "items")
    same_text = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text"))
    return (
        found.select(*repeats.TEXT, "n_words")
        .join(named, same_text, "left")
        .select(*repeats.TEXT, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
