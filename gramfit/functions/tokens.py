"""Splitting raw text lines into white-space separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is a maximal run of characters other than space, tab and carriage return.
TOKEN_PATTERN = r"[^ \t\r]+"


def whitespace_tokens(line: Column | str) -> Column:
    """ARRAY<STRING> of the fields of a line, in order; an empty array for a blank line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)
