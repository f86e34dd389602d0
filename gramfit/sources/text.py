"""Reading raw delimited text files, such as space-aligned survey files.

``scan_delimited`` with a separator reads like Spark's CSV reader (all columns
strings, no header). With ``sep=None`` every line is split on runs of white
space, which keeps right-aligned fields apart even when two are one space
apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.functions import whitespace_tokens


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file name: file_name, line.

    Only a line feed ends a line.
    """
    return spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def scan_delimited(
    spark: SparkSession, path: str, names: Sequence[str], sep: str | None = None
) -> DataFrame:
    """Headerless text as string columns ``names``.

    ``sep`` given: the CSV reader with that literal (possibly multi-character)
    separator. ``sep=None``: white-space fields; missing fields are NULL and
    extra fields are dropped.
    """
    if sep is not None:
        schema = ", ".join(f"`{n}` STRING" for n in names)
        return spark.read.schema(schema).csv(path, sep=sep, header=False)
    tokens = whitespace_tokens(F.col("value"))
    return spark.read.text(path).select(
        *[F.get(tokens, k).alias(n) for k, n in enumerate(names)]
    )
