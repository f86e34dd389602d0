"""Hard negatives against all pairs of small tables of random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from gramfit.llm import hard_negatives

SCHEMA = "vec_id BIGINT, label INT, x ARRAY<BIGINT>, anchor BOOLEAN, band STRING"


def brute_force(rows, positives=5, negatives=5):
    """Every anchor against every row, with Python's own numbers."""
    rows = [r for r in rows if None not in (r[0], r[1], r[2]) and r[2] and None not in r[2]]
    out = []
    for at, (anchor, label, x, chosen, _) in enumerate(rows):
        if not chosen:
            continue
        score = [sum(a * b for a, b in zip(x, r[2])) for r in rows]
        ranked = sorted((k for k in range(len(rows)) if k != at), key=lambda k: (-score[k], rows[k][0]))
        for p in [k for k in ranked if rows[k][1] == label][:positives]:
            fits = [k for k in ranked if rows[k][1] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out += [(anchor, rows[p][0], i, rows[k][0], score[p], score[k]) for i, k in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("spread", "together"), [(3, 256), (30, 7)])
def test_all_pairs_give_the_same(spark, monkeypatch, spread, together):
    for name, size in (("STEP", 16), ("BAND", 20), ("TOGETHER", together)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-20, 20, (6, 8))
    x = centres[rng.integers(0, 6, 400)] + rng.integers(-spread, spread + 1, (400, 8))
    x[50:90] = x[50]  # ties
    x[7] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), i % 5 == 0, "old") for i, v in enumerate(x)]
    rows += [(1000, None, [1] * 8, True, None), (1005, 1, None, True, None), (1010, 1, [None] * 8, True, None), (None, 1, [1] * 8, True, None)]
    rows += [(1015, 99, [5] * 8, True, None)]  # alone with its label
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), "x").collect()
    assert sorted(tuple(int(v) for v in r) for r in got) == brute_force(rows)


def test_rows_that_share_an_id_and_tables_without_anchors(spark):
    rows = [(1, 0, [4, 0], True, None), (1, 0, [4, 0], True, None), (2, 1, [4, 0], False, None), (2, 1, [4, 0], False, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(int(v) for v in r) for r in hard_negatives.mine(table, "x").collect()]
    assert sorted(got) == [(1, 1, 1, 2, 16, 16), (1, 1, 1, 2, 16, 16), (1, 1, 2, 2, 16, 16), (1, 1, 2, 2, 16, 16)]
    assert hard_negatives.mine(table.where("not anchor"), "x").count() == 0
    assert hard_negatives.mine(table.limit(0), "x").count() == 0
