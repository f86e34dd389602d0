"""Removing repeated stretches of bytes by prefix-free parsing.

Rolling-hash triggers cut the corpus into phrases, each with the text that its windows reach into.
The corpus is then a parse (which phrase stands where) over a dictionary (each distinct phrase
once), which is small where text is highly repetitive. Suffixes of the dictionary are sorted, and
every suffix counts as often as the parse uses its phrase. Together that is the order of all
suffixes of the corpus, in which equal strings are neighbours.

The sort key is the digest of a suffix's first `length` bytes. Any total order brings equal strings
together, and a fixed-size key keeps the sort cheap for long strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import repeats, spans
from gramfit.llm.tables import with_arrays
from gramfit.sources.written import forget, saved

#: Bytes of dictionary text whose suffixes are sorted together in memory.
SHARD_BYTES = 1_000_000
#: Triggers shared by more distinct phrases than this are sorted by Spark instead of in one task.
CROWDED = 10_000


def remove_repeated_bytes(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """Remove every byte that lies in a `length`-byte string which also starts elsewhere.

    `docs` has doc_id BIGINT and text STRING; other columns are kept. Strings never cross texts and
    are judged on the input, so all copies go, the first one too. Added columns: n_bytes, n_removed,
    n_spans (maximal removed runs) and kept (the remaining bytes). They replace columns of the same
    names; columns named hits, text_key or no_doc_id are dropped. Null text counts as empty; a text
    shorter than `length` is kept; a repeated row is a copy of the other; a row without doc_id is
    treated like any other; an empty table gives an empty table.
    """
    docs = repeats.named(docs)
    cut = repeats.Cut(window=length, gram=min(32, max(1, length // 4)))
    found = repeats.repeated_occurrences(docs, cut)
    phrases = repeats.dictionary(found)
    # A phrase that the parse uses twice is repeated as a whole.
    whole = found.join(phrases.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(
        *repeats.TEXT, F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("end")
    )
    # A phrase that is alone with its trigger has no equal.
    sharing = phrases.groupBy("trigger").agg(F.count("*").alias("sharing")).where("sharing > 1")
    sharing = saved(phrases.join(sharing, "trigger"))
    shared = repeats.phrase_texts(docs, sharing.where(f"sharing <= {crowded}"), cut)
    partly = repeats.by_shard(shared, lambda table: repeated_suffixes(table, length), SHARD_BYTES, HITS)
    # The many phrases round a very common trigger: the same comparison, as a shuffle of suffixes.
    crowd = repeats.phrase_texts(docs, sharing.where(f"sharing > {crowded}"), cut)
    suffixes = crowd.dropDuplicates(["trigger", "phrase"]).mapInArrow(
        lambda batches: (suffix_rows(batch, length) for batch in batches), f"{HITS}, suffix bigint"
    )
    common = suffixes.groupBy("suffix").count().where("count > 1").select("suffix")
    hits = saved(whole.unionByName(partly).unionByName(suffixes.join(common, "suffix").drop("suffix")))
    forget(found, phrases, sharing)
    added = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return repeats.unnamed(repeats.without_hits(docs, hits, cut_out(length), **added))


HITS = "doc_id bigint, text_key int, start int, end int"


def suffix_digests(covers: pa.Array, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of each phrase: the phrase, the window's place in it, and its digest."""
    data, bounds = spans.text_buffer(covers.cast(pa.large_binary()).view(pa.large_string()))
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = bounds[owner] + place
    return owner, place, spans.Digests(data).of(at, at + length)


def repeated_suffixes(table: pa.Table, length: int) -> pa.RecordBatch:
    """Sort all suffixes of a shard of the dictionary and return the runs that have an equal elsewhere.

    Phrases that the parse uses more than once only serve as partners: they are known to be repeated.
    """
    n = table["n"].to_numpy()
    covers = table["covers"].combine_chunks()
    owner, place, digest = suffix_digests(covers, n, length)
    order = np.argsort(digest)
    same = digest[order[1:]] == digest[order[:-1]]
    repeated = np.zeros(len(digest), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    repeated &= (table["times"].to_numpy() == 1)[owner]
    owner, place = owner[repeated], place[repeated]
    begin, end = repeats.runs(owner, place)
    return hit_rows(table, owner[begin], place[begin], place[end] + 1)


def suffix_rows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """One row per suffix, for the comparison by shuffle."""
    table = pa.Table.from_batches([batch])
    owner, place, digest = suffix_digests(batch.column("covers"), batch.column("n").to_numpy(), length)
    return hit_rows(table, owner, place, place + 1).append_column("suffix", pa.array(digest.view(np.int64)))


def hit_rows(table: pa.Table, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Windows start to end of the phrases `owner`, placed in the texts that the phrases come from."""
    first = table["first"].to_numpy()[owner]
    names = [table[name].combine_chunks().take(pa.array(owner)) for name in repeats.TEXT]
    columns = [*names, pa.array((first + start).astype(np.int32)), pa.array((first + end).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, [*repeats.TEXT, "start", "end"])


def cut_out(length: int) -> repeats.Task:
    """A task that removes the bytes which the windows in `hits` cover."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            data, bounds = spans.text_buffer(batch.column("text"))
            owner, hits = repeats.listed(batch.column("hits"))
            start, end = (bounds[owner] + hits[name].to_numpy() for name in ("start", "end"))
            gone = repeats.covered(start, end + length - 1, len(data))
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            inner = bounds[:-1][bounds[:-1] < len(data)]
            new[inner] = gone[inner]  # a run ends with its text
            removed, runs = (np.append(0, np.cumsum(x))[bounds] for x in (gone, new))
            kept = bounds - removed
            yield with_arrays(
                batch,
                ("hits", "text_key"),
                n_bytes=pa.array(np.diff(bounds)),
                n_removed=pa.array(np.diff(removed)),
                n_spans=pa.array(np.diff(runs)),
                kept=repeats.stretches(data[~gone], kept[:-1], kept[1:]),
            )

    return task
