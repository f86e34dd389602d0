"""Column expressions shared by the operators: number parsing, finiteness, hashing."""

from gramfit.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_finite,
    parse_decimal,
    parse_integer,
    uniform_from_md5,
)
from gramfit.functions.tokens import TOKEN_PATTERN, whitespace_tokens

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TOKEN_PATTERN",
    "is_finite",
    "parse_decimal",
    "parse_integer",
    "uniform_from_md5",
    "whitespace_tokens",
]
