"""gramfit: distributed matrix products and closed-form least squares on Spark.

Matrices are DataFrames, either of cells ``(i, j, v)`` or of feature columns.
Everything whose size grows with the number of rows runs as Spark joins and
aggregates; only the final n x n solve of the normal equations runs in a
grouped pandas function, one small group per fitted model.
"""

__version__ = "0.1.0"
