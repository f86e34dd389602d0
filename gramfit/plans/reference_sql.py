"""Reference SQL, in DuckDB's dialect, stating what each job returns.

Every statement reads the input tables as views named after the tables
(``matrix_cells``, ``matrices``, ``housing_lines``, ...). Tests run them in
DuckDB and compare with the Spark jobs of the same name. Fits that need an
eigen-decomposition have no SQL; they are tested against NumPy instead.
"""

from __future__ import annotations

# ---- shared building blocks --------------------------------------------------

CLEAN_CELLS = """
SELECT matrix_id, i, j, SUM(v) AS v
FROM (SELECT DISTINCT matrix_id, i, j, v, batch_id, written_at FROM matrix_cells)
WHERE i >= 0 AND j >= 0 AND v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
GROUP BY matrix_id, i, j
"""

DESIGN_CELLS = f"""
SELECT c.matrix_id, c.i, c.j, c.v
FROM ({CLEAN_CELLS}) c JOIN matrices m ON m.matrix_id = c.matrix_id
WHERE m.role = 'design'
"""

# Cells of each design's target, keyed by the design.
TARGET_CELLS = f"""
SELECT m.matrix_id, c.i, c.j, c.v
FROM ({CLEAN_CELLS}) c JOIN matrices m ON m.partner_id = c.matrix_id
WHERE m.role = 'design'
"""

LEFT_CELLS = f"""
SELECT c.matrix_id, c.i, c.j, c.v
FROM ({CLEAN_CELLS}) c JOIN matrices m ON m.matrix_id = c.matrix_id
WHERE m.role = 'left' AND m.partner_id IS NOT NULL
"""

RIGHT_CELLS_BY_LEFT = f"""
SELECT m.matrix_id, c.i, c.j, c.v
FROM ({CLEAN_CELLS}) c JOIN matrices m ON m.partner_id = c.matrix_id
WHERE m.role = 'left'
"""

DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER_RE = r"[+-]?[0-9]+"
TOKENS = "regexp_extract_all(line, '[^ ' || chr(9) || chr(13) || ']+')"

FIRST_LOADS = """
SELECT line_id, file_name, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at, line_id) AS rn
  FROM housing_lines) WHERE rn = 1
"""

INTEGER_FIELDS = (4, 9)
FIELD_NAMES = [
    "feature1", "feature2", "feature3", "feature4", "feature5", "feature6", "feature7",
    "feature8", "feature9", "feature10", "feature11", "feature13", "feature12", "label",
]
FEATURE_ORDER = [f"feature{k}" for k in range(1, 14)]


def _valid(k: int) -> str:
    if k in INTEGER_FIELDS:
        return f"coalesce(regexp_full_match(t[{k}], '{INTEGER_RE}') AND TRY_CAST(t[{k}] AS INTEGER) IS NOT NULL, false)"
    return f"coalesce(regexp_full_match(t[{k}], '{DECIMAL_RE}'), false)"


def _value(k: int) -> str:
    typ = "INTEGER" if k in INTEGER_FIELDS else "DOUBLE"
    return f"CASE WHEN {_valid(k)} THEN TRY_CAST(t[{k}] AS {typ}) END"


ALL_FIELDS_VALID = " AND ".join(_valid(k) for k in range(1, 15))

CLASSIFIED_LINES = f"""
SELECT *, CASE WHEN len(t) = 0 THEN 'blank' WHEN len(t) <> 14 THEN 'token_count'
               WHEN NOT ({ALL_FIELDS_VALID}) THEN 'bad_value' END AS reason
FROM (SELECT *, {TOKENS} AS t FROM ({FIRST_LOADS}))
"""

PARSED_LINES = (
    "SELECT line_id, file_name, line_no, "
    + ", ".join(f"{_value(k)} AS {FIELD_NAMES[k - 1]}" for k in range(1, 15))
    + f" FROM ({CLASSIFIED_LINES}) WHERE reason IS NULL"
)

TYPED_LINES = f"SELECT line_id, file_name, line_no, {', '.join(FEATURE_ORDER)}, label FROM ({PARSED_LINES})"

CURRENT_LABELS = """
SELECT row_id, y, labeled_at, source, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC, y DESC, source DESC) AS rn,
         count(*) OVER (PARTITION BY row_id) AS versions
  FROM (SELECT DISTINCT row_id, y, labeled_at, source FROM label_rows WHERE y IS NOT NULL))
WHERE rn = 1
"""

FEATURES = [f"x{k}" for k in range(1, 9)]


def _used_ok(finite: bool) -> str:
    parts = []
    for k, c in enumerate(FEATURES, start=1):
        ok = f"({c} IS NOT NULL AND NOT isnan({c})" + (f" AND NOT isinf({c}))" if finite else ")")
        parts.append(f"(d.n_features < {k} OR {ok})")
    return " AND ".join(parts)


USABLE_FEATURE_ROWS = f"""
SELECT f.*, d.n_features AS n FROM feature_rows f JOIN datasets d ON d.dataset_id = f.dataset_id
WHERE {_used_ok(True)}
"""

FIT_ROWS = f"""
SELECT f.*, d.n_features AS n, l.y
FROM feature_rows f JOIN datasets d ON d.dataset_id = f.dataset_id
JOIN ({CURRENT_LABELS}) l ON l.row_id = f.row_id
WHERE {_used_ok(True)} AND NOT isnan(l.y) AND NOT isinf(l.y)
"""

CURRENT_DENSE_ROWS = """
SELECT matrix_id, i, vals, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY matrix_id, i
                               ORDER BY loaded_at DESC, coalesce(len(vals), -1) DESC, vals DESC NULLS LAST) AS rn
  FROM dense_rows) WHERE rn = 1
"""

DENSE_WITH_REASON = f"""
SELECT c.*, m.n_cols,
  CASE WHEN c.vals IS NULL THEN 'null_list'
       WHEN m.n_cols IS NULL OR len(c.vals) <> m.n_cols THEN 'wrong_length'
       WHEN list_bool_or(list_transform(c.vals, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_element'
  END AS reason
FROM ({CURRENT_DENSE_ROWS}) c LEFT JOIN matrices m ON m.matrix_id = c.matrix_id
"""

DENSE_ENTRIES = f"""
SELECT matrix_id, i, (generate_subscripts(vals, 1) - 1)::BIGINT AS j, unnest(vals) AS v
FROM ({DENSE_WITH_REASON}) WHERE reason IS NULL
"""

SHEET_ENTRIES = """
SELECT upload_id, lower(regexp_replace(sheet, '^\\s+|\\s+$', '', 'g')) AS sheet,
       trunc(row_num)::BIGINT AS i, trunc(col_num)::BIGINT AS j, value AS v
FROM triple_uploads
WHERE row_num IS NOT NULL AND col_num IS NOT NULL AND value IS NOT NULL
  AND NOT isnan(value) AND NOT isinf(value)
  AND NOT isnan(row_num) AND NOT isnan(col_num) AND NOT isinf(row_num) AND NOT isinf(col_num)
  AND row_num >= 0 AND col_num >= 0
"""

SHEET_MATRIX = f"SELECT sheet, i, j, SUM(v) AS v FROM ({SHEET_ENTRIES}) GROUP BY sheet, i, j"

# ---- per-job statements -----------------------------------------------------------

CELLS_INGEST_CLEAN = CLEAN_CELLS

CELLS_QUARANTINE = """
SELECT DISTINCT matrix_id, i, j, v, batch_id, written_at,
  CASE WHEN i < 0 OR j < 0 THEN 'negative_index' WHEN v IS NULL THEN 'null_value' ELSE 'not_finite' END AS reason
FROM matrix_cells
WHERE i < 0 OR j < 0 OR v IS NULL OR isnan(v) OR isinf(v)
"""

CELLS_BATCH_AUDIT = """
SELECT batch_id, SUM(c)::BIGINT AS row_count, COUNT(*)::BIGINT AS distinct_rows,
  (SUM(c) - COUNT(*))::BIGINT AS copies,
  SUM(CASE WHEN i < 0 OR j < 0 OR v IS NULL OR isnan(v) OR isinf(v) THEN 1 ELSE 0 END)::BIGINT AS rejected,
  COUNT(DISTINCT matrix_id)::BIGINT AS n_matrices,
  MIN(written_at) AS first_written_at, MAX(written_at) AS last_written_at
FROM (SELECT matrix_id, i, j, v, batch_id, written_at, COUNT(*) AS c FROM matrix_cells
      GROUP BY matrix_id, i, j, v, batch_id, written_at)
GROUP BY batch_id
"""

MATRIX_TRANSPOSE = f"SELECT matrix_id, j AS i, i AS j, v FROM ({CLEAN_CELLS})"

MATRIX_SHAPE = f"""
SELECT c.matrix_id, MAX(c.i) + 1 AS height, MAX(c.j) + 1 AS width, COUNT(*)::BIGINT AS n_cells,
       ANY_VALUE(m.n_cols) AS catalog_cols
FROM ({CLEAN_CELLS}) c LEFT JOIN matrices m ON m.matrix_id = c.matrix_id
GROUP BY c.matrix_id
"""

SORTED_ENTRIES = f"""
SELECT matrix_id, i, j, v, (row_number() OVER (ORDER BY matrix_id, i, j) - 1)::BIGINT AS pos
FROM ({CLEAN_CELLS})
"""

GROUP_BY_COLUMN = f"""
SELECT matrix_id, j, (i // 128)::BIGINT AS block, list({{'i': i, 'v': v}} ORDER BY i) AS cells
FROM ({CLEAN_CELLS}) GROUP BY matrix_id, j, i // 128
"""

COLUMN_PAIRS = f"""
SELECT x.matrix_id, x.i, x.j AS a, z.j AS b, x.v AS va, z.v AS vb
FROM ({DESIGN_CELLS}) x JOIN ({DESIGN_CELLS}) z ON x.matrix_id = z.matrix_id AND x.i = z.i AND x.j <= z.j
"""

GRAM_ENTRIES = f"""
SELECT x.matrix_id, x.j AS a, z.j AS b, SUM(x.v * z.v) AS g
FROM ({DESIGN_CELLS}) x JOIN ({DESIGN_CELLS}) z ON x.matrix_id = z.matrix_id AND x.i = z.i
GROUP BY x.matrix_id, x.j, z.j
"""

ALIGN_ENTRIES_LABELS = f"""
SELECT x.matrix_id, x.i, x.j, x.v, y.v AS y
FROM ({DESIGN_CELLS}) x JOIN ({TARGET_CELLS}) y ON y.matrix_id = x.matrix_id AND y.i = x.i AND y.j = 0
"""

XTY_VECTOR = f"""
WITH cols AS (SELECT matrix_id, unnest(range(n_cols::BIGINT)) AS j FROM matrices WHERE role = 'design'),
sums AS (
  SELECT x.matrix_id, x.j, SUM(x.v * y.v) AS b
  FROM ({DESIGN_CELLS}) x JOIN ({TARGET_CELLS}) y ON y.matrix_id = x.matrix_id AND y.i = x.i AND y.j = 0
  GROUP BY x.matrix_id, x.j)
SELECT c.matrix_id, c.j, COALESCE(s.b, 0.0) AS b FROM cols c LEFT JOIN sums s USING (matrix_id, j)
"""

XTY_MATRIX = f"""
SELECT x.matrix_id, x.j, y.j AS target, SUM(x.v * y.v) AS v
FROM ({DESIGN_CELLS}) x JOIN ({TARGET_CELLS}) y ON y.matrix_id = x.matrix_id AND y.i = x.i
GROUP BY x.matrix_id, x.j, y.j
"""

PARTIAL_PRODUCTS = f"""
SELECT l.matrix_id AS left_id, l.i, l.j AS k, r.j, l.v * r.v AS p
FROM ({LEFT_CELLS}) l JOIN ({RIGHT_CELLS_BY_LEFT}) r ON r.matrix_id = l.matrix_id AND r.i = l.j
"""

MATRIX_MULTIPLY = f"""
SELECT l.matrix_id AS left_id, l.i, r.j, SUM(l.v * r.v) AS v
FROM ({LEFT_CELLS}) l JOIN ({RIGHT_CELLS_BY_LEFT}) r ON r.matrix_id = l.matrix_id AND r.i = l.j
GROUP BY l.matrix_id, l.i, r.j
"""

ROW_GRAM = f"""
WITH l AS (SELECT c.matrix_id, c.i, c.j, c.v FROM ({CLEAN_CELLS}) c JOIN matrices m USING (matrix_id)
           WHERE m.role = 'left')
SELECT a.matrix_id, a.i AS r, b.i AS s, SUM(a.v * b.v) AS v
FROM l a JOIN l b ON a.matrix_id = b.matrix_id AND a.j = b.j
GROUP BY a.matrix_id, a.i, b.i
"""

HOUSING_PARSE = TYPED_LINES

HOUSING_REJECTED_LINES = f"SELECT line_id, file_name, line_no, reason FROM ({CLASSIFIED_LINES}) WHERE reason IS NOT NULL"

SCAN_WHITESPACE_TOKENS = f"SELECT line_id, t AS tokens, len(t)::INTEGER AS n_tokens FROM (SELECT line_id, {TOKENS} AS t FROM housing_lines)"

CAST_COLUMNS = (
    "SELECT line_id, "
    + ", ".join(f"{_value(k)} AS c{k}" for k in range(1, 15))
    + f" FROM (SELECT line_id, {TOKENS} AS t FROM housing_lines)"
)


def _decimal_value(k: int) -> str:
    return f"CASE WHEN coalesce(regexp_full_match(t[{k}], '{DECIMAL_RE}'), false) THEN TRY_CAST(t[{k}] AS DOUBLE) END"


SELECT_FEATURES = (
    f"SELECT line_id, {_decimal_value(1)} AS feature1, {_decimal_value(2)} AS feature2, "
    f"{_decimal_value(3)} AS feature3, {_decimal_value(14)} AS label "
    f"FROM (SELECT line_id, {TOKENS} AS t FROM housing_lines)"
)

HOUSING_MOMENTS_STRICT = f"""
SELECT SUM(feature1 * feature1) AS f1_f1, SUM(feature1 * feature2) AS f1_f2, SUM(feature1 * feature3) AS f1_f3,
       SUM(feature2 * feature2) AS f2_f2, SUM(feature2 * feature3) AS f2_f3, SUM(feature3 * feature3) AS f3_f3,
       SUM(feature1 * label) AS f1_y, SUM(feature2 * label) AS f2_y, SUM(feature3 * label) AS f3_y
FROM ({TYPED_LINES})
"""

XTY_WIDE = (
    f"WITH p AS ({TYPED_LINES}) "
    + " UNION ALL ".join(
        f"SELECT {k}::BIGINT AS j, '{c}' AS feature, SUM({c} * label) AS b FROM p HAVING COUNT(*) > 0"
        for k, c in enumerate(FEATURE_ORDER)
    )
)

LABEL_VECTOR = f"SELECT line_id AS i, label AS v FROM ({TYPED_LINES})"

PREVIEW_ROWS = f"SELECT * FROM ({TYPED_LINES}) ORDER BY file_name, line_no LIMIT 5"

LABEL_CURRENT = CURRENT_LABELS

ORPHAN_LABELS = """
SELECT row_id, COUNT(*)::BIGINT AS label_count, MIN(labeled_at) AS first_labeled_at
FROM (SELECT DISTINCT row_id, y, labeled_at, source FROM label_rows) l
WHERE NOT EXISTS (SELECT 1 FROM feature_rows f WHERE f.row_id = l.row_id)
GROUP BY row_id
"""

FEATURE_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT f.dataset_id, '{c}' AS feature, COUNT(*)::BIGINT AS row_count,
  SUM(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)::BIGINT AS nulls,
  SUM(CASE WHEN isnan({c}) THEN 1 ELSE 0 END)::BIGINT AS nans,
  SUM(CASE WHEN isinf({c}) THEN 1 ELSE 0 END)::BIGINT AS infinite,
  MIN(CASE WHEN NOT isnan({c}) AND NOT isinf({c}) THEN {c} END) AS min_value,
  MAX(CASE WHEN NOT isnan({c}) AND NOT isinf({c}) THEN {c} END) AS max_value
FROM feature_rows f JOIN datasets d ON d.dataset_id = f.dataset_id
WHERE d.n_features >= {k} GROUP BY f.dataset_id"""
    for k, c in enumerate(FEATURES, start=1)
)

DROP_INCOMPLETE = f"""
SELECT f.row_id, f.dataset_id FROM feature_rows f JOIN datasets d ON d.dataset_id = f.dataset_id
WHERE {_used_ok(False)}
"""

JOIN_FEATURES_LABELS = f"""
SELECT f.row_id, f.dataset_id, {', '.join('f.' + c for c in FEATURES)}, l.y
FROM feature_rows f JOIN ({CURRENT_LABELS}) l ON l.row_id = f.row_id
"""

GRAM_WIDE = " UNION ALL ".join(
    f"SELECT dataset_id, {a}::INTEGER AS a, {b}::INTEGER AS b, SUM(x{a} * x{b}) AS g "
    f"FROM ({USABLE_FEATURE_ROWS}) WHERE n >= {b} GROUP BY dataset_id"
    for a in range(1, 9) for b in range(a, 9)
)

SYMMETRIC_FROM_UPPER = f"""
WITH u AS ({GRAM_WIDE})
SELECT dataset_id, a, b, g FROM u UNION ALL SELECT dataset_id, b AS a, a AS b, g FROM u WHERE a <> b
"""

XTY_JOINED = " UNION ALL ".join(
    f"SELECT dataset_id, {a}::INTEGER AS a, SUM(x{a} * y) AS b FROM ({FIT_ROWS}) WHERE n >= {a} GROUP BY dataset_id"
    for a in range(1, 9)
)

SQL_OVER_VIEW = """
SELECT SUM(x1 * x1) AS x1_x1, SUM(x1 * x2) AS x1_x2, SUM(x2 * x2) AS x2_x2
FROM feature_rows
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND NOT isnan(x1) AND NOT isnan(x2) AND NOT isinf(x1) AND NOT isinf(x2)
"""

TABLE_FROM_ROWS = """
SELECT f.row_id AS id, f.dataset_id, f.x1, f.x2
FROM feature_rows f JOIN datasets d ON d.dataset_id = f.dataset_id
WHERE d.n_features = 2 AND f.x1 IS NOT NULL AND f.x2 IS NOT NULL
"""

# A 2 x 2 inverse by Cramer's rule, failing when the matrix scaled to unit
# diagonal has an eigenvalue (1 - |r|) at most 1e-12 of the largest (1 + |r|).
_TWO_BY_TWO_OK = "g11 > 0 AND g22 > 0 AND (1 - abs(g12 / sqrt(g11 * g22))) > 1e-12 * (1 + abs(g12 / sqrt(g11 * g22)))"

LITERAL_KEYED_FIT = f"""
WITH r AS (
  SELECT t.dataset_id, t.x1, t.x2, l.y FROM ({TABLE_FROM_ROWS}) t JOIN ({CURRENT_LABELS}) l ON l.row_id = t.id
  WHERE NOT isnan(t.x1) AND NOT isinf(t.x1) AND NOT isnan(t.x2) AND NOT isinf(t.x2)
    AND NOT isnan(l.y) AND NOT isinf(l.y)),
s AS (SELECT dataset_id, SUM(x1 * x1) AS g11, SUM(x1 * x2) AS g12, SUM(x2 * x2) AS g22,
             SUM(x1 * y) AS b1, SUM(x2 * y) AS b2 FROM r GROUP BY dataset_id),
ok AS (SELECT *, g11 * g22 - g12 * g12 AS det FROM s WHERE {_TWO_BY_TWO_OK})
SELECT dataset_id, 0::BIGINT AS j, 'x1' AS feature, (g22 * b1 - g12 * b2) / det AS theta FROM ok
UNION ALL
SELECT dataset_id, 1::BIGINT AS j, 'x2' AS feature, (g11 * b2 - g12 * b1) / det AS theta FROM ok
"""

LITERAL_CELLS_FIT = f"""
WITH d AS (SELECT m.matrix_id, COALESCE(t.n_cols, 1) AS t
           FROM matrices m LEFT JOIN matrices t ON t.matrix_id = m.partner_id
           WHERE m.role = 'design' AND m.n_cols = 2),
x AS (SELECT c.* FROM ({DESIGN_CELLS}) c JOIN d USING (matrix_id) WHERE c.j < 2),
y AS (SELECT c.* FROM ({TARGET_CELLS}) c JOIN d USING (matrix_id) WHERE c.j < d.t),
g AS (SELECT d.matrix_id,
        COALESCE((SELECT SUM(v * v) FROM x WHERE x.matrix_id = d.matrix_id AND x.j = 0), 0) AS g11,
        COALESCE((SELECT SUM(v * v) FROM x WHERE x.matrix_id = d.matrix_id AND x.j = 1), 0) AS g22,
        COALESCE((SELECT SUM(a.v * b.v) FROM x a JOIN x b ON a.matrix_id = b.matrix_id AND a.i = b.i
                  WHERE a.matrix_id = d.matrix_id AND a.j = 0 AND b.j = 1), 0) AS g12
      FROM d),
tg AS (SELECT d.matrix_id, unnest(range(d.t::BIGINT)) AS target FROM d),
b AS (SELECT tg.matrix_id, tg.target,
        COALESCE((SELECT SUM(x.v * y.v) FROM x JOIN y ON x.matrix_id = y.matrix_id AND x.i = y.i
                  WHERE x.matrix_id = tg.matrix_id AND x.j = 0 AND y.j = tg.target), 0) AS b1,
        COALESCE((SELECT SUM(x.v * y.v) FROM x JOIN y ON x.matrix_id = y.matrix_id AND x.i = y.i
                  WHERE x.matrix_id = tg.matrix_id AND x.j = 1 AND y.j = tg.target), 0) AS b2
      FROM tg),
ok AS (SELECT g.*, g11 * g22 - g12 * g12 AS det FROM g WHERE {_TWO_BY_TWO_OK})
SELECT ok.matrix_id, 0::BIGINT AS j, b.target, (g22 * b1 - g12 * b2) / det AS theta FROM ok JOIN b USING (matrix_id)
UNION ALL
SELECT ok.matrix_id, 1::BIGINT AS j, b.target, (g11 * b2 - g12 * b1) / det AS theta FROM ok JOIN b USING (matrix_id)
"""

DENSE_ROWS_CURRENT = CURRENT_DENSE_ROWS

DENSE_ROWS_QUARANTINE = f"SELECT matrix_id, i, reason FROM ({DENSE_WITH_REASON}) WHERE reason IS NOT NULL"

DENSE_TO_ENTRIES = DENSE_ENTRIES

DENSE_GRAM = f"""
WITH e AS ({DENSE_ENTRIES})
SELECT a.matrix_id, a.j AS a, b.j AS b, SUM(a.v * b.v) AS g
FROM e a JOIN e b ON a.matrix_id = b.matrix_id AND a.i = b.i
GROUP BY a.matrix_id, a.j, b.j
"""

TRIPLES_TO_ENTRIES = SHEET_ENTRIES

SHEET_MATRIX_SQL = SHEET_MATRIX

SHEET_GRAM = f"""
WITH s AS ({SHEET_MATRIX})
SELECT a.sheet, a.j AS a, b.j AS b, SUM(a.v * b.v) AS g
FROM s a JOIN s b ON a.sheet = b.sheet AND a.i = b.i
GROUP BY a.sheet, a.j, b.j
"""

RANDOM_MATRIX = f"""
WITH shapes AS (
  SELECT m.matrix_id, m.n_cols::BIGINT AS n, MAX(c.i) + 1 AS m
  FROM matrices m JOIN ({CLEAN_CELLS}) c ON c.matrix_id = m.matrix_id
  WHERE m.role = 'design' GROUP BY m.matrix_id, m.n_cols),
r AS (SELECT matrix_id, n, unnest(range(m)) AS i FROM shapes),
c AS (SELECT matrix_id, i, unnest(range(n)) AS j FROM r)
SELECT matrix_id, i, j,
  (('0x' || substr(md5('42:' || matrix_id || ':' || i || ':' || j), 1, 13))::BIGINT)::DOUBLE / 4503599627370496.0 AS v
FROM c
"""

BY_JOB = {
    "cells_ingest_clean": CELLS_INGEST_CLEAN,
    "cells_quarantine": CELLS_QUARANTINE,
    "cells_batch_audit": CELLS_BATCH_AUDIT,
    "matrix_transpose": MATRIX_TRANSPOSE,
    "matrix_shape": MATRIX_SHAPE,
    "sorted_entries": SORTED_ENTRIES,
    "group_by_column": GROUP_BY_COLUMN,
    "column_pairs": COLUMN_PAIRS,
    "gram_entries": GRAM_ENTRIES,
    "align_entries_labels": ALIGN_ENTRIES_LABELS,
    "xty_vector": XTY_VECTOR,
    "xty_matrix": XTY_MATRIX,
    "partial_products": PARTIAL_PRODUCTS,
    "matrix_multiply": MATRIX_MULTIPLY,
    "row_gram": ROW_GRAM,
    "housing_parse": HOUSING_PARSE,
    "housing_rejected_lines": HOUSING_REJECTED_LINES,
    "scan_whitespace_tokens": SCAN_WHITESPACE_TOKENS,
    "cast_columns": CAST_COLUMNS,
    "select_features": SELECT_FEATURES,
    "housing_moments_strict": HOUSING_MOMENTS_STRICT,
    "xty_wide": XTY_WIDE,
    "label_vector": LABEL_VECTOR,
    "preview_rows": PREVIEW_ROWS,
    "label_current": LABEL_CURRENT,
    "orphan_labels": ORPHAN_LABELS,
    "feature_quality_report": FEATURE_QUALITY_REPORT,
    "drop_incomplete": DROP_INCOMPLETE,
    "join_features_labels": JOIN_FEATURES_LABELS,
    "gram_wide": GRAM_WIDE,
    "symmetric_from_upper": SYMMETRIC_FROM_UPPER,
    "xty_joined": XTY_JOINED,
    "sql_over_view": SQL_OVER_VIEW,
    "table_from_rows": TABLE_FROM_ROWS,
    "literal_keyed_fit": LITERAL_KEYED_FIT,
    "literal_cells_fit": LITERAL_CELLS_FIT,
    "dense_rows_current": DENSE_ROWS_CURRENT,
    "dense_rows_quarantine": DENSE_ROWS_QUARANTINE,
    "dense_to_entries": DENSE_TO_ENTRIES,
    "dense_gram": DENSE_GRAM,
    "triples_to_entries": TRIPLES_TO_ENTRIES,
    "sheet_matrix": SHEET_MATRIX_SQL,
    "sheet_gram": SHEET_GRAM,
    "random_matrix": RANDOM_MATRIX,
}
