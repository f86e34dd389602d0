"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds those of its letters: each is
rotated by its place, then all are multiplied. A text's profile is the sum of its n-grams' vectors,
and a language's prototype the sum of the profiles of its texts. A text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramfit.llm import spans
from gramfit.llm.tables import with_arrays, with_fields

#: Length of all vectors. Two random ones have a cosine of about 0.04.
DIMENSIONS = 512
#: Letters in an n-gram. Each stretch of other characters counts as one blank.
GRAM = 3
#: n-grams whose vectors are held at once.
AT_ONCE = 8_192
UNKNOWN = "und"


@lru_cache(maxsize=20_000)
def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a code point; the same in every task."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The profile of each text, and whether it has a letter."""
    words = [(text or "").lower() for text in texts]
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 1 for word in words])
    owner = np.append(0, owner)[: len(points)]
    points = np.where(letters()[points], points, 0x20)
    known = np.bincount(owner[points != 0x20], minlength=len(words)) > 0
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != 0x20) | (points[:-1] != 0x20)
    points, owner = points[kept], owner[kept]
    out = np.zeros((len(words), DIMENSIONS), np.float32)
    size = len(points) - GRAM + 1
    if size <= 0:
        return out, known
    symbols, coded = numbered(points, 0x110000)
    grams = np.zeros(size, np.int64)
    for i in range(GRAM):
        grams = grams * len(symbols) + coded[i : i + size]
    # An n-gram over the end of a text belongs to no text, unless only its blank does.
    inner = owner[1 : size + 1] if GRAM > 2 else owner[:size]
    grams, which = numbered(grams, len(symbols) ** GRAM)
    base = np.array([letter_vector(int(point)) for point in symbols])
    turned = [np.roll(base, GRAM - 1 - i, axis=1) for i in range(GRAM)]
    for begin in range(0, len(grams), AT_ONCE):
        some = grams[begin : begin + AT_ONCE]
        bound = np.ones((len(some), DIMENSIONS), np.int8)
        for i in range(GRAM):
            bound *= turned[i][some // len(symbols) ** (GRAM - 1 - i) % len(symbols)]
        at = np.flatnonzero((which >= begin) & (which < begin + len(some)))
        cells = inner[at] * len(some) + which[at] - begin
        counts = np.bincount(cells, minlength=len(words) * len(some)).reshape(len(words), len(some))
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out, known


def numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all under `limit`, and the number of each value among them."""
    if limit > 1 << 23:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(limit, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - 1)[values]


def scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Learn each language's prototype from all rows with text and lang.

    Tasks add up their texts and send one vector per language. The driver gets DIMENSIONS numbers
    for each language.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in spans.slices(batches):
            vectors = scaled(profiles(batch.column("text").to_pylist())[0])
            names = np.array(batch.column("lang").to_pylist())
            for name in np.unique(names):
                sums[str(name)] = sums.get(str(name), 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
        lists = [vector.tolist() for vector in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.string()), pa.array(lists, pa.list_(pa.float64()))], ["lang", "sums"])

    sums = docs.select("lang", "text").dropna().mapInArrow(task, "lang string, sums array<double>")
    totals = sums.select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("values")).collect()
    return {row["lang"]: np.array([value for _, value in row["values"]]) for row in sorted(rows)}


def identify(docs: DataFrame, learned: dict[str, np.ndarray]) -> DataFrame:
    """Predict each text's language from the learned prototypes.

    `docs` has text STRING; other columns are kept. Added columns, which replace others of the same
    names: lang_pred and score, the cosine with that prototype, from 0 to 1. Null text and text
    without a letter get `und` and 0, as does every text if nothing was learned. Of equally near
    languages the first by name is taken. An empty table gives an empty table.
    """
    names = [*learned, UNKNOWN]
    table = scaled(np.array([*learned.values()]).reshape(len(learned), DIMENSIONS)).astype(np.float32)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            vectors, known = profiles(batch.column("text").to_pylist())
            cosines = np.column_stack([scaled(vectors) @ table.T, np.full(len(vectors), -2)])
            best = np.where(known, cosines.argmax(axis=1), len(learned))
            score = np.clip(cosines[np.arange(len(best)), best].astype(np.float64), 0, 1)
            yield with_arrays(batch, lang_pred=pa.array([names[i] for i in best], pa.string()), score=pa.array(score))

    return docs.mapInArrow(task, with_fields(docs.schema, lang_pred="string", score="double"))
