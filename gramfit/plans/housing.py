"""Survey text: raw space-aligned lines to typed training rows and fits.

A good line holds 14 numeric fields. Fields are right-aligned in fixed widths,
so two neighbours may be one space apart; splitting on runs of white space
finds every field, where splitting on exactly two spaces shifts them. Fields
4 and 9 are integers; field 12 is ``feature13`` and field 13 ``feature12``;
field 14 is the label. A file loaded twice counts once: per (file_name,
line_no) the earliest-loaded row is used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramfit.functions import parse_decimal, parse_integer, whitespace_tokens

N_FIELDS = 14
INTEGER_FIELDS = (4, 9)
# Output name of each field, in field order: field 12 holds feature13 and field 13 feature12.
FIELD_NAMES = [
    "feature1", "feature2", "feature3", "feature4", "feature5", "feature6", "feature7",
    "feature8", "feature9", "feature10", "feature11", "feature13", "feature12", "label",
]
FEATURES = [f"feature{k}" for k in range(1, 14)]
TYPED_COLUMNS = ["line_id", "file_name", "line_no", *FEATURES, "label"]

REASON_BLANK = "blank"
REASON_TOKEN_COUNT = "token_count"
REASON_BAD_VALUE = "bad_value"

# Columns that a line has when it is split on exactly two spaces and fields 11 and 12 are fused.
LITERAL_WIDTH = 13
LITERAL_DELIMITER = "  "


def first_loads(lines: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """One row per (file_name, line_no): the earliest-loaded copy (ties: smaller line_id).

    A keyed ``min`` over a struct, combined map-side, rather than a window sort.
    ``carry`` holds named expressions of the line computed before the
    aggregate and returned as columns; later references to them read a struct
    field instead of evaluating the expression again.
    """
    carried = [lines.select(c).columns[0] for c in carry]
    first = F.min(F.struct("loaded_at", "line_id", "line", *carry)).alias("_first")
    return lines.groupBy("file_name", "line_no").agg(first).select(
        F.col("_first.line_id").alias("line_id"), "file_name", "line_no",
        F.col("_first.line").alias("line"), F.col("_first.loaded_at").alias("loaded_at"),
        *[F.col(f"_first.{c}").alias(c) for c in carried],
    )


def tokenised_first_loads(lines: DataFrame) -> DataFrame:
    """First loads with their ``tokens``, each line split once, before the aggregate.

    Splitting after the aggregate would let the optimizer copy the split into
    every field expression and into pushed-down filters.
    """
    return first_loads(lines, [whitespace_tokens("line").alias("tokens")])


def token(k: int) -> Column:
    """The k-th (1-based) field of the ``tokens`` column, NULL when absent."""
    return F.get(F.col("tokens"), k - 1)


def field_is_valid(k: int) -> Column:
    """Whether the field has a value of its type; numbers out of range have none."""
    return field_value(k).isNotNull()


def field_value(k: int) -> Column:
    return parse_integer(token(k)) if k in INTEGER_FIELDS else parse_decimal(token(k))


def with_tokens(lines: DataFrame) -> DataFrame:
    return computed_once(lines, whitespace_tokens("line").alias("tokens"))


def computed_once(rows: DataFrame, column: Column) -> DataFrame:
    """``rows`` with ``column``, which is evaluated once per row however often it is used later.

    The optimizer moves filters ahead of a plain projection, with a copy of the expression for each use. It
    doesn't move them ahead of a generator.
    """
    name = rows.select(column).columns[0]
    return rows.select("*", F.explode(F.array(column)).alias(name))


def line_reason() -> Column:
    """Why a tokenised line is not good, or NULL for a good line."""
    all_valid = F.lit(True)
    for k in range(1, N_FIELDS + 1):
        all_valid = all_valid & field_is_valid(k)
    n = F.size("tokens")
    return (
        F.when(n == 0, F.lit(REASON_BLANK))
        .when(n != N_FIELDS, F.lit(REASON_TOKEN_COUNT))
        .when(~all_valid, F.lit(REASON_BAD_VALUE))
    )


def typed_fields() -> list[Column]:
    return [field_value(k).alias(FIELD_NAMES[k - 1]) for k in range(1, N_FIELDS + 1)]


def classify(lines: DataFrame) -> DataFrame:
    """First loads with their tokens and reason (NULL for good lines)."""
    return tokenised_first_loads(lines).withColumn("reason", line_reason())


def parse_lines(lines: DataFrame) -> DataFrame:
    """The typed table: good first-loaded lines as 13 features and a label."""
    good = classify(lines).where(F.col("reason").isNull())
    return good.select("line_id", "file_name", "line_no", *typed_fields()).select(*TYPED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """First-loaded lines that are not good: line_id, file_name, line_no, reason."""
    return classify(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def scan_whitespace_tokens(lines: DataFrame) -> DataFrame:
    """Every line as its list of fields: line_id, tokens, n_tokens."""
    return with_tokens(lines).select("line_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def cast_columns(lines: DataFrame) -> DataFrame:
    """Every line's first 14 fields cast to their types, NULL where missing or bad: line_id, c1..c14."""
    return with_tokens(lines).select(
        "line_id", *[field_value(k).alias(f"c{k}") for k in range(1, N_FIELDS + 1)]
    )


def select_features(lines: DataFrame) -> DataFrame:
    """Every line projected to feature1..feature3 and the label, as DOUBLE or NULL."""
    return with_tokens(lines).select(
        "line_id",
        *[parse_decimal(token(k)).alias(f"feature{k}") for k in (1, 2, 3)],
        parse_decimal(token(N_FIELDS)).alias("label"),
    )


def text_fit_rows(lines: DataFrame) -> DataFrame:
    """First loads that the three-feature fit can use, with their line_id."""
    return three_feature_rows(tokenised_first_loads(lines), "line_id")


def three_feature_rows(tokenised: DataFrame, *keep: str) -> DataFrame:
    """Rows for the three-feature fit: lines with exactly 14 fields whose
    fields 1, 2, 3 and 14 are valid decimals (other fields may be bad)."""
    ok = (F.size("tokens") == N_FIELDS)
    for k in (1, 2, 3, N_FIELDS):
        ok = ok & parse_decimal(token(k)).isNotNull()
    return tokenised.where(ok).select(
        *keep, *[parse_decimal(token(k)).alias(f"feature{k}") for k in (1, 2, 3)],
        parse_decimal(token(N_FIELDS)).alias("label"),
    )


def scan_literal_delimiter(lines: DataFrame, width: int = LITERAL_WIDTH, sep: str = LITERAL_DELIMITER) -> DataFrame:
    """Every line split on exactly ``sep``: ``width`` string columns, and all further fields in ``more``.

    Empty fields are NULL. This is the literal reading, which shifts fields on lines where two values
    are one space apart or more than two; :func:`scan_whitespace_tokens` is the robust one.
    """
    fields = F.transform(F.split("line", re.escape(sep)), lambda field: F.nullif(field, F.lit("")))
    split = lines.select("line_id", fields.alias("fields"))
    more = F.slice("fields", width + 1, F.greatest(F.size("fields") - width, F.lit(0)))
    return split.select("line_id", *[F.get("fields", k).alias(f"_c{k}") for k in range(width)], more.alias("more"))


def split_packed_column(scanned: DataFrame, column: str = "_c10", into: str = "_c10_2") -> DataFrame:
    """Split a column holding two values one space apart: token 1 replaces it,
    token 2 becomes ``into`` (NULL when missing); further tokens are dropped."""
    parts = F.split(F.col(column), " ")
    return scanned.withColumn(into, F.get(parts, 1)).withColumn(column, F.get(parts, 0))


def delimited_tokens(lines: DataFrame, sep: str = LITERAL_DELIMITER) -> DataFrame:
    """Lines of a delimited export with their ``tokens``: split on exactly ``sep``, and the fused eleventh field
    on its single space. A line of another shape has no tokens."""
    split = computed_once(lines, F.split("line", re.escape(sep)).alias("_fields"))
    split = computed_once(split, F.split(F.get("_fields", 10), " ").alias("_packed"))
    tokens = F.concat(F.slice("_fields", 1, 10), "_packed", F.slice("_fields", 12, 2))
    whole = (F.size("_fields") == LITERAL_WIDTH) & (F.size("_packed") == 2)
    return computed_once(split, F.when(whole, tokens).alias("tokens")).drop("_fields", "_packed")


def typed_and_rejected(tokenised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of all good lines, the other lines with their reason)."""
    judged = tokenised.withColumn("reason", F.when(F.col("tokens").isNull(), REASON_TOKEN_COUNT).otherwise(line_reason()))
    typed = judged.where(F.col("reason").isNull()).select(*typed_fields()).select(*FEATURES, "label")
    return typed, judged.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")


def with_interactions(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """The features, their squares and their pairwise products as columns, and the names of these columns."""
    pairs = [(a, b) for k, a in enumerate(FEATURES) for b in FEATURES[k:]]
    number = lambda name: F.col(name).cast("double")
    terms = {name: number(name) for name in FEATURES} | {f"{a}*{b}": number(a) * number(b) for a, b in pairs}
    return rows.select("label", *[term.alias(name) for name, term in terms.items()]), [*terms]
