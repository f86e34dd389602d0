"""Least squares by a tall-skinny QR factorisation, for designs that XᵀX is too coarse for.

Squaring a design squares its condition number. Here a task factors its rows of [y | X] batch by batch
and keeps only the triangular factor R, a square of the columns' size. Factors of parts are
stacked and factored again, first in some groups and then as one, so no task gets them all.
RᵀR = [y | X]ᵀ[y | X], and the last R is solved with the accuracy of the rows themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gramfit.operators.row_products import parted
from gramfit.operators.solve import FIT_FIELDS, STATUS_NO_COLUMN, STATUS_NOT_FINITE, STATUS_OK

#: Groups in which the factors of the tasks are merged first.
MERGERS = 64
#: Singular values under this share of the largest count as zero, columns scaled to length 1.
RTOL = 1e-13

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_by_qr(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group of ``rows`` (keys, ``n``, ``values`` = label and n features): keys, ``j``, ``target``,
    ``theta``, ``rank``, ``status``. Of many solutions the one with the least norm in scaled columns is taken."""
    keys = [*keys, "n"]
    key_fields = [rows.schema[k] for k in keys]
    factors = T.StructType([*key_fields, T.StructField("size", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType()))])
    found = rows.select(*keys, "values").mapInArrow(factored(keys), factors)
    for merger in (F.spark_partition_id() % MERGERS, F.lit(0)):
        dealt = found.withColumn("_merger", merger.cast("int"))
        names = [*keys, "_merger"]
        found = dealt.groupBy(*names).applyInArrow(merged(keys), factors)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["n", "size", "values"]).to_pylist()):
                theta, rank, status = solve_factor(np.array(row["values"]).reshape(-1, row["size"]), row["n"])
                count = max(len(theta), 1)
                own = [pa.repeat(batch.column(k)[at], count) for k in keys[:-1]]
                j = pa.array([*range(len(theta))] or [None], pa.int64())
                target = pa.array([0] * len(theta) or [None], pa.int64())
                columns = [*own, j, target, pa.array(list(theta) or [None], pa.float64()), pa.repeat(pa.scalar(rank, pa.int32()), count), pa.repeat(status, count)]
                yield pa.RecordBatch.from_arrays(columns, [*keys[:-1], *(f.name for f in FIT_FIELDS)])

    return found.mapInArrow(solve, T.StructType([*key_fields[:-1], *FIT_FIELDS]))


def triangle(stacked: np.ndarray) -> np.ndarray:
    return np.linalg.qr(stacked, mode="r") if np.isfinite(stacked).all() else np.full((1, stacked.shape[1]), np.nan)


def factored(keys: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that factors its rows: one factor for each key."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[list[pa.Scalar], np.ndarray]] = {}
        for batch in batches:
            for names, part in parted(batch, keys):
                block = part.column("values").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                name = tuple(key.as_py() for key in names)
                before = [held[name][1]] if name in held else []
                held[name] = names, triangle(np.vstack([*before, block]))
        for names, factor in held.values():
            yield as_row(names, keys, factor)

    return task


def merged(keys: list[str]) -> Callable[[pa.Table], pa.Table]:
    def task(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        stacked = triangle(np.concatenate([part.flatten().to_numpy() for part in table["values"].chunks]).reshape(-1, size))
        return pa.Table.from_batches([as_row([table[k][0] for k in keys], keys, stacked)])

    return task


def as_row(names: list[pa.Scalar], keys: list[str], factor: np.ndarray) -> pa.RecordBatch:
    values = pa.array([factor.ravel()], pa.list_(pa.float64()))
    columns = [*(pa.repeat(name, 1) for name in names), pa.array([factor.shape[1]], pa.int32()), values]
    return pa.RecordBatch.from_arrays(columns, [*keys, "size", "values"])


def solve_factor(factor: np.ndarray, n: int) -> tuple[np.ndarray, int, str]:
    """θ from a factor of [y | X]."""
    y, x = factor[:, 0], factor[:, 1:]
    if x.shape[1] < n:
        return np.zeros(0), 0, STATUS_NO_COLUMN
    if not np.isfinite(factor).all():
        return np.zeros(0), 0, STATUS_NOT_FINITE
    scale = np.linalg.norm(x, axis=0)
    scale[scale == 0] = 1
    theta, _, rank, _ = np.linalg.lstsq(x / scale, y, rcond=RTOL)
    return theta / scale, int(rank), STATUS_OK
