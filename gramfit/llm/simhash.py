"""Near-duplicate texts by SimHash fingerprints and an inverted index over their bytes.

Two 64-bit fingerprints with at most four different bits differ in at most four of their eight bytes,
so they share at least four bytes, each at its place. The index posts every fingerprint under some
of its positional bytes, three at a time, chosen so that any four shared bytes contain one such
triple. Fingerprints that meet there have their shared bytes counted, those under the minimum are
dropped, and the bits of the rest are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.llm.components import component_ids
from gramfit.llm.tables import with_arrays, with_fields
from gramfit.sources.written import saved

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
#: Fingerprints under one posting that are compared directly; more are first parted by some of their bits.
DIRECT = 2_000


def posting_places(groups: tuple[tuple[int, ...], ...] = ((0, 1, 2), (3, 4, 5), (6, 7))) -> list[tuple[int, ...]]:
    """Triples of the eight byte places such that any four places contain a triple.

    Of four places, three lie in one group, or two in one group and one in the next.
    """
    return [
        three
        for three in combinations(range(8), 3)
        for at in [[next(g for g, places in enumerate(groups) if p in places) for p in three]]
        if len(set(at)) == 1 or any(at.count(g) == 2 and at.count((g + 1) % 3) == 1 for g in range(3))
    ]


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's runs of `shingle` words, A-Z in lower case; 0 without words."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    if len(words) < shingle:
        runs: Iterable[tuple[bytes, ...]] = [tuple(words)]
    else:
        runs = zip(*(words[i:] for i in range(shingle)), strict=False)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones, total = np.zeros(64, np.int64), 0
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most `distance` (0 to 4) bits.

    `docs` has doc_id BIGINT and text STRING; its other columns are kept, without the text. Added columns,
    which replace others of the same names: simhash (BIGINT, the 64 bits) and component_id (the smallest
    doc_id of the group). A text that is like no other is its own group. Null text and text without
    words have fingerprint 0 and are linked like any other. Every row is judged by its own text,
    also among rows that share a doc_id or have none; a group without any doc_id has no component_id.
    An empty table gives an empty table.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the index finds fingerprints of at most 4 different bits")

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            prints = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield with_arrays(batch, drop=("text", "component_id"), simhash=pa.array(prints.view(np.int64)))

    prints = saved(docs.mapInArrow(task, with_fields(docs.drop("text", "component_id").schema, simhash="bigint")))
    # Equal fingerprints are one node.
    nodes = saved(prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id")))
    groups = component_ids(links(nodes, distance)).select(F.col("id").alias("simhash"), F.col("component_id").alias("group"))
    members = nodes.join(groups, "simhash", "left").withColumn("group", F.coalesce("group", "simhash"))
    least = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return prints.join(members.select("simhash", "group").join(least, "group").drop("group"), "simhash")


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between fingerprints that are near each other: enough to connect all that are, not all pairs."""
    bits = F.col("simhash")
    postings = [
        sum((F.shiftrightunsigned(bits, 8 * place).bitwiseAND(255) * (1 << 8 * i) for i, place in enumerate(places)), F.lit(number << 24))
        for number, places in enumerate(posting_places())
    ]
    return (
        nodes.select("simhash", F.explode(F.array(*postings)).alias("posting"))
        .repartition("posting")
        .sortWithinPartitions("posting")
        .mapInArrow(lambda batches: linked(batches, distance), "a bigint, b bigint")
    )


def linked(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each posting list; the rows come sorted by posting."""
    rest = [np.zeros(0, np.int64)] * 2
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = [np.concatenate([old, batch.column(name).to_numpy()]) for old, name in zip(rest, ("posting", "simhash"), strict=True)]
            whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
        else:
            whole = len(rest[0])
        posting, prints = (x[:whole] for x in rest)
        rest = [x[whole:] for x in rest]
        edge = np.flatnonzero(np.diff(posting, prepend=-1, append=-1)) if len(posting) else np.zeros(0, np.int64)
        many = np.flatnonzero(np.diff(edge) > 1)
        found = [near(prints[edge[i] : edge[i + 1]].view(np.uint64), distance) + edge[i] for i in many]
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
        yield pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], ["a", "b"])


def near(prints: np.ndarray, distance: int, parted: bool = False) -> np.ndarray:
    """Pairs of indices that connect all fingerprints reachable by steps of at most `distance` bits."""
    if len(prints) == 2:
        return np.array([[0, 1]] if is_near(prints[:1], prints[1], distance)[0] else np.zeros((0, 2)), np.int64)
    if len(prints) > DIRECT and not parted:
        # Cut the bits that vary into distance + 1 parts: near fingerprints agree in at least one of them.
        varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
        pairs = []
        for bits in np.array_split([bit for bit in range(64) if varying >> bit & 1], distance + 1):
            values = prints & np.uint64(sum(1 << int(bit) for bit in bits))
            order = np.argsort(values, kind="stable")
            for alike in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
                if len(alike) > 1:
                    pairs.append(alike[near(prints[alike], distance, True)])
        return np.concatenate([np.zeros((0, 2), np.int64), *pairs])
    left, pairs, waiting = np.arange(len(prints)), [], []
    while len(left) or waiting:
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        hit = is_near(prints[left], prints[at], distance)
        pairs += [(at, other) for other in left[hit]]
        waiting += list(left[hit])
        left = left[~hit]
        if not len(left):
            break
    return np.array(pairs, np.int64).reshape(-1, 2)


def is_near(prints: np.ndarray, one: np.uint64, distance: int) -> np.ndarray:
    """Count the positional bytes shared with `one`; verify the bits where they reach the minimum."""
    different = prints ^ one
    shared = (different.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    return (shared >= 8 - distance) & (np.bitwise_count(different) <= distance)
