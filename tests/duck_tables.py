"""DuckDB views of the test tables."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "matrix_cells", "matrices", "housing_lines", "feature_rows", "label_rows",
    "datasets", "dense_rows", "triple_uploads",
)


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
