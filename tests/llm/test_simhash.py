"""Links between fingerprints under one posting, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gramfit.llm import simhash
from gramfit.llm.components import component_ids


def groups(size: int, pairs: np.ndarray) -> list[int]:
    """The smallest index that each index is connected to."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, pairs[:, 0], before[pairs[:, 1]])
        np.minimum.at(least, pairs[:, 1], before[pairs[:, 0]])
        if (least == before).all():
            return least.tolist()


@pytest.mark.parametrize("shared_bytes", [3, 4, 7])
def test_many_fingerprints_under_one_posting(shared_bytes):
    rng = np.random.default_rng(shared_bytes)
    free = 64 - 8 * shared_bytes
    centres = rng.integers(0, 1 << free, 1_500, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, free, (1_500, 3), np.uint64), axis=1)
    prints = np.concatenate([centres, centres ^ flips]) | np.uint64((1 << 64) - (1 << free))
    prints = rng.permutation(np.unique(prints) if shared_bytes < 7 else prints)
    assert len(prints) > simhash.DIRECT
    every = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4, 1))
    found = simhash.near(prints, 4)
    assert (np.bitwise_count(prints[found[:, 0]] ^ prints[found[:, 1]]) <= 4).all()
    assert groups(len(prints), found) == groups(len(prints), every)


def test_components_of_ids_that_fill_64_bits(spark):
    top = 2**63 - 1
    links = spark.createDataFrame([(top - k, top - k - 1) for k in range(6)] + [(-top, 5)], "a BIGINT, b BIGINT")
    got = {r["id"]: r["component_id"] for r in component_ids(links).collect()}
    assert got == {**{top - k: top - 6 for k in range(6)}, 5: -top}
