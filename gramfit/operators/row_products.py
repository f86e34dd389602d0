"""XᵀX from whole rows: every Arrow batch adds up one small square per matrix.

A row of X comes as an array of values, with an array of their columns where the row is sparse. A task
turns each batch into a dense block and multiplies it with its own transpose. Only the squares leave
the task, whose size depends on the number of columns alone, and a keyed sum merges them. No row is
joined with itself, and hundreds of columns cost one multiplication and not one sum for each pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Numbers in one dense block: 32 MB.
BLOCK_CELLS = 1 << 22

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gram_of_rows(rows: DataFrame, values: str, columns: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Upper triangle (a ≤ b) of XᵀX for each key: keys, ``a``, ``b``, ``g``.

    ``values`` names an ARRAY<DOUBLE> and ``columns`` an ARRAY<BIGINT> beside it; without it a value's
    column is its position. Values of one row with one column add up. A pair of columns has an
    entry if some row has values in both, even if the sum is zero.
    """
    keys = list(keys)
    used = rows.select(*keys, F.col(values).alias("_values"), *([F.col(columns).alias("_columns")] if columns else []))
    numbers = [T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("g", T.DoubleType())]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, of_key in parted(batch, keys):
                a, b, g = products(of_key.column("_values"), of_key.column("_columns") if columns else None)
                alike = [pa.repeat(name, len(a)) for name in names]
                yield pa.RecordBatch.from_arrays([*alike, pa.array(a), pa.array(b), pa.array(g)], [*keys, "a", "b", "g"])

    squares = used.mapInArrow(task, T.StructType([*[used.schema[k] for k in keys], *numbers]))
    return squares.groupBy(*keys, "a", "b").agg(F.sum("g").alias("g"))


def parted(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[list[pa.Scalar], pa.RecordBatch]]:
    """The batch's rows for each distinct combination of keys."""
    code = np.zeros(batch.num_rows, np.int64)
    for key in keys:
        column = batch.column(key).dictionary_encode(null_encoding="encode")
        code = np.unique(code * len(column.dictionary) + column.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
        if len(at):
            yield [batch.column(key)[int(at[0])] for key in keys], batch if len(at) == len(code) else batch.take(pa.array(at))


def products(values: pa.ListArray, columns: pa.ListArray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """a, b and the sum of products for all pairs of columns that share a row."""
    sizes = values.value_lengths().fill_null(0).to_numpy()
    value = values.flatten().to_numpy(zero_copy_only=False)
    first = np.cumsum(sizes) - sizes
    column = columns.flatten().to_numpy() if columns is not None else np.arange(len(value)) - np.repeat(first, sizes)
    names, column = np.unique(column, return_inverse=True)
    width = len(names)
    total, shared = np.zeros((width, width)), np.zeros((width, width), bool)
    step = max(BLOCK_CELLS // max(width, 1), 1)
    for begin in range(0, len(sizes), step):
        some = sizes[begin : begin + step]
        lies = slice(first[begin], first[begin] + some.sum())
        cell = np.repeat(np.arange(len(some)), some) * width + column[lies]
        block = np.bincount(cell, value[lies], len(some) * width).reshape(-1, width)
        total += block.T @ block
        if len(cell) == block.size and columns is None:
            shared[:] = True
        else:
            held = (np.bincount(cell, minlength=block.size) > 0).reshape(-1, width).astype(np.float32)
            shared |= held.T @ held > 0
    a, b = np.nonzero(np.triu(shared))
    return names[a], names[b], total[a, b]
