"""Removing passages that an earlier document has too, with a compressed index for each shard.

The corpus is cut into phrases, and each distinct phrase whose trigger occurs more than once goes to
a shard by its trigger (`repeats`). A shard is indexed (`fm_index`), and the phrases are streamed
against it from their last word backwards. The search keeps, for every position, the stretch of
suffixes that match so far: its matching statistic, up to the window length. A window that reaches
this length has all its places in one interval of the index, and the smallest doc_id among them
says whether a document has to give the window up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import repeats, spans
from gramfit.llm.fm_index import FMIndex
from gramfit.llm.tables import with_arrays
from gramfit.sources.written import forget, saved

#: Bytes of phrases that are indexed together in memory.
SHARD_BYTES = 3_000_000
#: Triggers shared by more distinct phrases than this are compared window by window in a shuffle.
CROWDED = 50_000


def remove_earlier_passages(docs: DataFrame, length: int = 13, crowded: int = CROWDED, separators: bytes = spans.SPACES) -> DataFrame:
    """Remove every word in a run of `length` words that also starts in a document with a smaller doc_id.

    `docs` has doc_id BIGINT and text STRING; other columns are kept. The first document with a
    passage keeps it. Added columns: n_words, n_removed and kept_text (the remaining words, one
    space between them). They replace columns of the same names; columns named hits or text_key are
    dropped. Null text has no words; a text of
    fewer than `length` words is kept; repeated rows have the same doc_id and so don't remove each
    other; an empty table gives an empty table.
    """
    cut = repeats.Cut(window=length, gram=max(1, min(5, length - 1)), separators=separators)
    found = repeats.repeated_occurrences(docs, cut)
    phrases = repeats.dictionary(found)
    sharing = phrases.groupBy("trigger").agg(F.count("*").alias("sharing"))
    phrases_sharing = saved(phrases.join(sharing, "trigger"))
    # A phrase that is alone with its trigger has nothing to be searched in but itself.
    alone = phrases_sharing.where("sharing = 1 and times > 1").select(
        "trigger", "phrase", F.lit(0).alias("start"), F.col("n").alias("end"), F.col("doc_id").alias("earliest")
    )
    texts = repeats.phrase_texts(docs, phrases_sharing.where(f"sharing > 1 and sharing <= {crowded}"), cut)
    earliest = repeats.by_shard(texts, lambda table: search(table, length, separators), SHARD_BYTES, EARLIEST)
    windows = repeats.phrase_texts(docs, phrases_sharing.where(f"sharing > {crowded}"), cut).mapInArrow(
        lambda batches: (window_rows(batch, length, separators) for batch in batches), f"{EARLIEST}, window bigint"
    )
    least = windows.groupBy("window").agg(F.min("earliest").alias("earliest"))
    earliest = alone.unionByName(earliest).unionByName(windows.drop("earliest").join(least, "window").drop("window"))
    start, end = ((F.col("first") + F.col(name)).alias(name) for name in ("start", "end"))
    hits = saved(found.join(earliest, ["trigger", "phrase"]).where("earliest < doc_id").select(*repeats.TEXT, start, end))
    forget(found, phrases, phrases_sharing)
    added = {"n_words": "bigint", "n_removed": "bigint", "kept_text": "string"}
    return repeats.without_hits(docs, hits, cut_out(length, separators), **added)


#: The smallest doc_id that has the windows from start to end of a phrase.
EARLIEST = "trigger bigint, phrase bigint, start int, end int, earliest bigint"


def earliest_rows(table: pa.Table, phrase: np.ndarray, start: np.ndarray, end: np.ndarray, earliest: np.ndarray) -> pa.RecordBatch:
    names = ("trigger", "phrase")
    keys = [table[name].combine_chunks().take(pa.array(phrase)) for name in names]
    columns = [*keys, pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(earliest)]
    return pa.RecordBatch.from_arrays(columns, [*names, "start", "end", "earliest"])


def phrase_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The phrase of every window, and the window's place in it."""
    n = table["n"].to_numpy()
    return np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def word_digests(table: pa.Table, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of the phrases, and the bounds of each phrase's words."""
    covers = table["covers"].combine_chunks().cast(pa.large_binary()).view(pa.large_string())
    data, bounds = spans.text_buffer(covers)
    starts, ends, words = spans.word_bounds(data, bounds, spans.word_table(separators))
    return spans.Digests(data).of(starts, ends), words


def window_rows(batch: pa.RecordBatch, length: int, separators: bytes) -> pa.RecordBatch:
    """One row per window with the digest of its words, for the comparison by shuffle."""
    table = pa.Table.from_batches([batch])
    digests, words = word_digests(table, separators)
    phrase, place = phrase_windows(table)
    at = words[phrase] + place
    window = spans.Digests(digests).of(at, at + length)
    rows = earliest_rows(table, phrase, place, place + 1, table["doc_id"].to_numpy()[phrase])
    return rows.append_column("window", pa.array(window.view(np.int64)))


def search(table: pa.Table, length: int, separators: bytes) -> pa.RecordBatch:
    """Index a shard's phrases and stream the same phrases against the index."""
    doc_id, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
    digests, words = word_digests(table, separators)
    ids = np.unique(digests, return_inverse=True)[1] + 1
    owner = np.repeat(np.arange(len(n)), np.diff(words))
    text = np.zeros(len(ids) + len(n), np.int64)  # a separator after each phrase
    text[np.arange(len(ids)) + owner] = ids
    holder = np.append(owner, 0)[np.minimum(np.cumsum(text > 0) - (text > 0), len(ids) - 1)]
    index = FMIndex(text, length)

    phrase, place = phrase_windows(table)
    at = words[phrase] + phrase + place
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text))
    for step in reversed(range(length)):
        live = np.flatnonzero(high - low > 1)  # one place left: the phrase's own
        low[live], high[live] = index.extend(text[at[live] + step], low[live], high[live])
    earliest = doc_id[phrase]
    shared = np.flatnonzero(high - low > 1)
    if len(shared):
        intervals, which = np.unique(low[shared], return_inverse=True)
        until = np.zeros(len(intervals), np.int64)
        until[which] = high[shared]
        docs = doc_id[holder[index.suffixes]]
        edges = np.column_stack([intervals, until]).ravel()
        least = np.minimum.reduceat(np.append(docs, docs[-1]), edges)[::2]
        earliest[shared] = least[which]
    begin, end = repeats.runs(phrase, place, earliest)
    return earliest_rows(table, phrase[begin], place[begin], place[end] + 1, earliest[begin])


def cut_out(length: int, separators: bytes) -> repeats.Task:
    """A task that removes the words which the windows in `hits` cover."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            data, bounds = spans.text_buffer(batch.column("text"))
            starts, ends, words = spans.word_bounds(data, bounds, spans.word_table(separators))
            owner, hits = repeats.listed(batch.column("hits"))
            first, last = (words[owner] + hits[name].to_numpy() for name in ("start", "end"))
            gone = repeats.covered(first, last + length - 1, len(starts))
            removed = np.append(0, np.cumsum(gone))[words]
            kept = spans.joined(data, starts[~gone], ends[~gone], words - removed)
            yield with_arrays(
                batch, ("hits", "text_key"), n_words=pa.array(np.diff(words)), n_removed=pa.array(np.diff(removed)), kept_text=kept
            )

    return task
