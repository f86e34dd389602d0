"""Fixed-size key filters, and columns added inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of a key filter. Its 8 MB stay the same however many keys it holds.
FILTER_BITS = 1 << 26
#: Bits in one bucket of Spark's bitmap functions.
BUCKET_BITS = 8 * 4096


def key_filter(keys: DataFrame, key: str) -> Broadcast:
    """Broadcast a bitmap that has a set bit for every value of the BIGINT column `key`.

    The bitmap has a fixed size. With very many keys more strangers pass it, so whoever uses it to
    save shuffling still joins exactly afterwards.
    """
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
    rows = (
        keys.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()  # FILTER_BITS / BUCKET_BITS rows at most
    )
    bits = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set; never false for a key that the filter was made from."""
    at = keys.astype(np.int64) & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def sieve(key: str, held: Broadcast, inside: bool = True) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An Arrow task that passes the rows whose key may be in the filter, or else those whose key can't be."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).fill_null(0).to_numpy()
            yield batch.filter(pa.array(may_hold(held.value, keys) == inside))

    return task


def with_fields(schema: T.StructType, **fields: str) -> T.StructType:
    """`schema` with the named columns added; a column that has such a name already is replaced."""
    taken = {name.lower() for name in fields}
    kept = [f for f in schema.fields if f.name.lower() not in taken]
    return T.StructType(kept + [T.StructField(n, T._parse_datatype_string(t)) for n, t in fields.items()])


def with_arrays(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns: pa.Array) -> pa.RecordBatch:
    """The batch that belongs to `with_fields`, without the helper columns in `drop`."""
    taken = {name.lower() for name in (*columns, *drop)}
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n.lower() not in taken}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], [*kept, *columns])
