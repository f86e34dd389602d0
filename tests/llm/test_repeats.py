"""Repeated text against brute force over every window. The texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gramfit.llm.corpus_order import remove_repeated_bytes
from gramfit.llm.decontamination import contamination
from gramfit.llm.simhash import fingerprint, near_duplicates, posting_places
from gramfit.llm.substring_index import remove_earlier_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Random texts that share passages, with copies, nulls, blanks and one long run of a letter."""
    rng = random.Random(seed)
    words = ["of", "the", "é", "日本", "a", "ring", "stone", "of\n", "x\ty"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n ", "a" * 900, "b" + "a" * 700, *passages[:2], passages[0]]
    texts += [" ".join(rng.choices([*words, *passages], k=rng.randint(1, 25))) for _ in range(40)]
    return list(enumerate(texts))


def table(spark, rows):
    # The extra columns have the names of an output and of a helper column.
    return spark.createDataFrame([(i, text, "old", 0) for i, text in rows], "doc_id BIGINT, text STRING, n_removed STRING, hits INT")


@pytest.mark.parametrize("crowded", [50_000, 1])
def test_repeated_bytes(spark, crowded):
    rows, size = corpus(1), 60
    texts = {i: (text or "").encode() for i, text in rows}
    seen = Counter(data[k : k + size] for data in texts.values() for k in range(len(data) - size + 1))
    got = {r["doc_id"]: r for r in remove_repeated_bytes(table(spark, rows), size, crowded).collect()}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for k in range(len(data) - size + 1):
            if seen[data[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        assert bytes(got[i]["kept"]) == bytes(b for b, x in zip(data, gone, strict=True) if not x)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), sum(gone))
        assert got[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("crowded", [50_000, 1])
def test_earlier_passages(spark, crowded):
    rows, size = corpus(2), 7
    got = {r["doc_id"]: r for r in remove_earlier_passages(table(spark, rows), size, crowded).collect()}
    first: dict[tuple[str, ...], int] = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if first.setdefault(tuple(words[k : k + size]), i) < i:
                gone[k : k + size] = [True] * size
        assert got[i]["kept_text"] == " ".join(w for w, x in zip(words, gone, strict=True) if not x)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), sum(gone))


def test_rows_that_share_a_doc_id(spark):
    copy = " ".join(str(k) for k in range(100))
    rows = [(1, copy), (1, copy), (1, "other text"), (2, copy)]
    got = sorted((r["doc_id"], r["n_removed"]) for r in remove_earlier_passages(table(spark, rows)).collect())
    assert got == [(1, 0), (1, 0), (1, 0), (2, 100)]
    got = sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_bytes(table(spark, rows)).collect())
    assert got == [(1, 0), (1, len(copy)), (1, len(copy)), (2, len(copy))]


def test_rows_without_a_doc_id(spark):
    copy = " ".join(str(k) for k in range(100))
    rows = [(None, copy), (None, "other text " * 30), (None, None), (2, copy), (2, "third text")]
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in remove_repeated_bytes(table(spark, rows)).collect())
    assert got == sorted([(0, 0, 0), (0, 330, 330), (0, len(copy), len(copy)), (2, 10, 0), (2, len(copy), len(copy))])
    near = near_duplicates(table(spark, rows)).collect()
    assert len(near) == len(rows)
    named = {(r["doc_id"], r["simhash"] % 2**64): r["component_id"] for r in near}
    prints = {text: fingerprint(text, 4) for _, text in rows}
    assert named == {(doc_id, prints[text]): 2 if text in (copy, "third text") else None for doc_id, text in rows}
    items = spark.createDataFrame([("a", "5 6 7 8 9 10 11 12 13 14")], "item_id STRING, text STRING")
    found = {(r["doc_id"], r["n_words"]): r["n_hit"] for r in contamination(table(spark, rows), items).collect()}
    assert found == {(None, 100): 10, (None, 60): 0, (None, 0): 0, (2, 100): 10, (2, 2): 0}


def test_postings_meet_wherever_four_bytes_are_shared():
    from itertools import combinations

    places = posting_places()
    assert len(places) == 20
    assert all(any(set(three) <= set(four) for three in places) for four in combinations(range(8), 4))


def test_near_duplicates_are_all_linked(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(20)]
    for text in texts[:12]:
        for _ in range(6):
            parts = text.split()
            parts[rng.randrange(200)] = "changed"
            texts.append(" ".join(parts))
    rows = list(enumerate([*texts, None, "", texts[0].upper()]))
    prints = {i: fingerprint(text, 4) for i, text in rows}
    group = {i: i for i in prints}
    for _ in rows:  # spread the smallest id until nothing changes
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r["doc_id"]: r for r in near_duplicates(table(spark, rows)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["simhash"] % 2**64 for i, r in got.items()} == prints
    assert len(set(group.values())) < len(rows) - 20


@pytest.mark.parametrize("job", [remove_repeated_bytes, remove_earlier_passages, near_duplicates])
def test_empty_table(spark, job):
    assert job(table(spark, [])).count() == 0
