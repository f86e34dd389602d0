"""Ready-made jobs over a data folder of Parquet tables.

Each function takes a Spark session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; nothing runs
until the caller writes or collects it. The functions compose the table-level
plans of :mod:`gramfit.plans`.

Jobs on matrix cells clean the raw deliveries first. With ``cell_table``, the name of a table that
:func:`publish_cells` wrote, they read the clean cells from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramfit.operators import matrix as mx
from gramfit.operators.order import with_position
from gramfit.operators.row_products import gram_of_rows
from gramfit.operators.solve import STATUS_OK, solve_augmented
from gramfit.plans import cell_fits, cells, dense, diagnostics, histories, housing, keyed, sheets, unit_errors
from gramfit.plans.wide_fits import fit_wide, solved
from gramfit.sources.generated import random_cells, random_rows
from gramfit.sources.named import publish
from gramfit.sources.tables import read_table
from gramfit.sources.text import read_lines
from gramfit.sources.written import saved

RANDOM_SEED = 42
GROUP_BLOCK_ROWS = 128


def _clean(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    if cell_table:
        return spark.table(cell_table)
    return cells.clean_cells(read_table(spark, data_dir, "matrix_cells"))


def _matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrices")


# ---- cell loading ---------------------------------------------------------

def cells_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean entry table: matrix_id, i, j, v (distinct good deliveries summed)."""
    return saved(_clean(spark, data_dir))


def publish_cells(spark: SparkSession, data_dir: str, name: str, buckets: int = 200) -> DataFrame:
    """Write the clean entry table under a name, bucketed by matrix row: sums over rows read it without a shuffle."""
    return publish(_clean(spark, data_dir), name, ["matrix_id", "i"], buckets)


def publish_tables(spark: SparkSession, data_dir: str, cell_table: str = "clean_cells", survey: str = "housing_rows",
                   labels: str = "current_labels", products: str = "matrix_products", buckets: int = 200) -> DataFrame:
    """Publish the cleaned tables and the matrix products, each under the given name, and describe what is there."""
    publish_cells(spark, data_dir, cell_table, buckets)
    publish(housing.parse_lines(_lines(spark, data_dir)), survey)
    publish(keyed.label_current(_labels(spark, data_dir)), labels)
    publish(cell_fits.operand_multiply(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir)), products)
    described = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.array(*map(F.lit, spark.table(name).columns)).alias("column_names"))
        for name in (cell_table, survey, labels, products)
    ]
    return reduce(DataFrame.unionByName, described)


def cells_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rejected cell rows with their reason."""
    return cells.quarantine_cells(read_table(spark, data_dir, "matrix_cells"))


def cells_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, copies, rejections, matrices and time range."""
    return cells.batch_audit(read_table(spark, data_dir, "matrix_cells"))


# ---- entry-table operators -------------------------------------------------

def matrix_transpose(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Every stored matrix transposed."""
    return mx.transpose(_clean(spark, data_dir, cell_table), ["matrix_id"])


def matrix_shape(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Height, width and cell count of each stored matrix beside its declared width."""
    return cell_fits.catalog_shape(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def sorted_entries(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Clean cells with their 0-based position in (matrix_id, i, j) order."""
    return with_position(_clean(spark, data_dir, cell_table), ["matrix_id", "i", "j"], "pos")


def group_by_column(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Each column's cells in sorted blocks of 128 rows."""
    return mx.group_by_column(_clean(spark, data_dir, cell_table), ["matrix_id"], GROUP_BLOCK_ROWS)


def column_pairs(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Same-row cell pairs (a ≤ b) of every design matrix."""
    return cell_fits.design_column_pairs(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def gram_entries(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """XᵀX of every design matrix from its cells."""
    return cell_fits.design_gram(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def align_entries_labels(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Design cells paired with their row's first target value."""
    return cell_fits.design_targets_aligned(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def xty_vector(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Xᵀy against each design's first target column."""
    return cell_fits.design_xty_vector(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def xty_matrix(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """XᵀY against all target columns."""
    return cell_fits.design_xty_matrix(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def partial_products(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Matching cell pairs of each left operand and its right operand, unsummed."""
    return cell_fits.operand_products(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def matrix_multiply(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Write the product of each left operand with its right operand."""
    return saved(cell_fits.operand_multiply(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir)))


def row_gram(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """X·Xᵀ of each left operand."""
    return cell_fits.operand_row_gram(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


# ---- fits on cells -----------------------------------------------------------

def ols_entries(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Inverse fit of every design against its targets; singular designs give no rows."""
    return cell_fits.ols_entries(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def ols_entries_pinv(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Minimum-norm fit of every design against its targets."""
    return cell_fits.ols_entries_pinv(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def failed_design_fits(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Designs the inverse fit cannot solve, with their rank and status."""
    fits = cell_fits.fit_designs(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir), "inv")
    return cell_fits.failed_designs(fits)


def fit_rank_report(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Per design: rows used, empty columns and numerical rank."""
    return cell_fits.fit_rank_report(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def collinear_columns(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """The columns that make a design's fit fail or its coefficients unreliable."""
    return cell_fits.collinear_columns(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def literal_cells_fit(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Inverse fit of the two-column designs, missing labels counting as zero."""
    return cell_fits.literal_cells_fit(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def _design_shapes(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    clean = _clean(spark, data_dir, cell_table)
    matrices = _matrices(spark, data_dir)
    design = matrices.where(F.col("role") == "design").select("matrix_id", F.col("n_cols").cast("long").alias("n"))
    heights = clean.groupBy("matrix_id").agg((F.max("i") + 1).alias("m"))
    return design.join(heights, "matrix_id", "inner")


def random_matrix(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Seeded uniform stand-in cells with the shape of each design matrix."""
    return random_cells(_design_shapes(spark, data_dir, cell_table), RANDOM_SEED)


def random_matrix_fit(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Minimum-norm fit of y = Σ (j+1)·X[:, j] on each design's stand-in; θ should be 1..n."""
    # One row per design, used twice: written, so that the cells are cleaned once.
    shapes = saved(_design_shapes(spark, data_dir, cell_table))
    rows = random_rows(shapes, RANDOM_SEED)
    rows = rows.withColumn(
        "y", F.aggregate(F.zip_with(F.col("vals"), F.sequence(F.lit(1), F.size("vals")),
                                    lambda v, k: v * k.cast("double")),
                         F.lit(0.0), lambda acc, p: acc + p),
    )
    # The label is appended as column n, so one sum of products over [X | y]
    # gives XᵀX and Xᵀy together.
    aug = rows.select("matrix_id", F.concat(F.col("vals"), F.array(F.col("y"))).alias("aug"))
    gram = gram_of_rows(aug, "aug", keys=["matrix_id"])
    fits = solve_augmented(gram, shapes.select("matrix_id", "n", F.lit(1).cast("long").alias("t")),
                           ["matrix_id"], "pinv")
    return fits.where(F.col("status") == STATUS_OK).select("matrix_id", "j", "theta")


# ---- survey text ---------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_lines")


def housing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed survey rows: good first-loaded lines as 13 features and a label."""
    return saved(housing.parse_lines(_lines(spark, data_dir)))


def housing_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded survey lines that are not good, with the reason."""
    return housing.rejected_lines(_lines(spark, data_dir))


def scan_whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey line as its white-space fields."""
    return housing.scan_whitespace_tokens(_lines(spark, data_dir))


def scan_literal_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey line split on exactly two spaces."""
    return housing.scan_literal_delimiter(_lines(spark, data_dir))


def split_packed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-space scan with its fused eleventh column split in two."""
    return housing.split_packed_column(housing.scan_literal_delimiter(_lines(spark, data_dir)))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey line's 14 fields cast to 12 doubles and 2 integers."""
    return housing.cast_columns(_lines(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey line as feature1..feature3 and the label."""
    return housing.select_features(_lines(spark, data_dir))


def ols_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey lines to the minimum-norm fit of the label on feature1..feature3."""
    rows = housing.text_fit_rows(_lines(spark, data_dir))
    return solved(fit_wide(rows, ["feature1", "feature2", "feature3"], "label"))


def fit_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fit of the label on feature1..feature3 over all survey text files in ``folder``."""
    rows = housing.three_feature_rows(housing.with_tokens(read_lines(spark, folder)))
    return saved(solved(fit_wide(rows, ["feature1", "feature2", "feature3"], "label")))


def load_delimited_files(spark: SparkSession, folder: str, name: str, sep: str = housing.LITERAL_DELIMITER) -> DataFrame:
    """Publish the typed rows of all text files in ``folder`` as the table ``name``, and other lines as ``name``_rejected."""
    typed, rejected = housing.typed_and_rejected(housing.delimited_tokens(read_lines(spark, folder), sep))
    publish(rejected, f"{name}_rejected")
    return publish(typed, name)


def housing_interactions_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm fit of the survey label on all features, their squares and their pairwise products."""
    rows, terms = housing.with_interactions(housing.parse_lines(_lines(spark, data_dir)))
    return solved(fit_wide(rows, terms, "label")).select(F.col("feature").alias("term"), "theta")


def ols_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm fit of the survey label on all 13 features of the typed table."""
    rows = housing.parse_lines(_lines(spark, data_dir))
    return solved(fit_wide(rows, housing.FEATURES, "label"))


def housing_moments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of products of feature1..feature3 and the label over fully good lines."""
    rows = housing.parse_lines(_lines(spark, data_dir))
    f = [F.col(f"feature{k}") for k in (1, 2, 3)]
    y = F.col("label")
    aggs = []
    for a in range(3):
        for b in range(a, 3):
            aggs.append(F.sum(f[a] * f[b]).alias(f"f{a + 1}_f{b + 1}"))
    aggs += [F.sum(f[a] * y).alias(f"f{a + 1}_y") for a in range(3)]
    return rows.agg(*aggs)


def xty_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each typed survey feature times the label: j, feature, b."""
    rows = housing.parse_lines(_lines(spark, data_dir))
    y = F.col("label")
    packed = rows.agg(*[F.sum(F.col(c) * y).alias(c) for c in housing.FEATURES], F.count(F.lit(1)).alias("_rows"))
    items = F.array(*[F.struct(F.lit(k).cast("long").alias("j"), F.lit(c).alias("feature"), F.col(c).alias("b"))
                      for k, c in enumerate(housing.FEATURES)])
    return packed.where(F.col("_rows") > 0).select(F.inline(items))


def label_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed survey label as a vector table: i = line_id, v = label."""
    rows = housing.parse_lines(_lines(spark, data_dir))
    return rows.select(F.col("line_id").alias("i"), F.col("label").alias("v"))


def housing_cells_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-feature survey fit computed on cells and a label vector."""
    rows = housing.parse_lines(_lines(spark, data_dir))
    # The label is cell column 13 of [X | y]; one Gram of the cells gives XᵀX and Xᵀy.
    cells = mx.wide_to_entries(rows, [*housing.FEATURES, "label"], row_id="line_id")
    gram = mx.gram_upper(cells).withColumn("_model", F.lit(0))
    # Every row gives all 14 cells, so the (0, 0) sum exists exactly when there are rows;
    # taking the shape from it avoids a second parse of the text.
    shapes = gram.where((F.col("a") == 0) & (F.col("b") == 0)).select(
        "_model", F.lit(len(housing.FEATURES)).cast("long").alias("n"), F.lit(1).cast("long").alias("t"))
    fits = solve_augmented(gram, shapes, ["_model"], "pinv")
    names = F.element_at(F.array(*[F.lit(c) for c in housing.FEATURES]), (F.col("j") + 1).cast("int"))
    return fits.where(F.col("status") == STATUS_OK).select("j", names.alias("feature"), "theta")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five typed survey rows by file_name, line_no (a top-k, not a full sort)."""
    return housing.parse_lines(_lines(spark, data_dir)).orderBy("file_name", "line_no").limit(5)


# ---- keyed feature sets ------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_rows")


def _datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "datasets")


def label_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current label per row id."""
    return saved(keyed.label_current(_labels(spark, data_dir)))


def orphan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels whose row id matches no feature row."""
    return keyed.orphan_labels(_labels(spark, data_dir), _features(spark, data_dir))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and used feature: missing, NaN, infinite and finite range."""
    return keyed.feature_quality_report(_features(spark, data_dir), _datasets(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every used feature present and not NaN."""
    return keyed.drop_incomplete(_features(spark, data_dir), _datasets(spark, data_dir))


def join_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their current label."""
    return keyed.join_features_labels(_features(spark, data_dir), keyed.label_current(_labels(spark, data_dir)))


def gram_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper triangle of each dataset's XᵀX over complete finite rows."""
    return keyed.gram_wide_long(_features(spark, data_dir), _datasets(spark, data_dir))


def symmetric_from_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's XᵀX with both triangles."""
    return keyed.gram_wide_full(_features(spark, data_dir), _datasets(spark, data_dir))


def xty_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Xᵀy per dataset with labels from the label table."""
    return keyed.xty_joined(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir))


def ols_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse fit per dataset of the current label on its features."""
    return keyed.ols_joined(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir), "inv")


def dataset_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, what became of its rows and whether the inverse fit ran."""
    return keyed.dataset_fit_report(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir))


def feature_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that no fit can use, with the reason and the features at fault."""
    return keyed.unusable_features(_features(spark, data_dir), _datasets(spark, data_dir))


def ols_joined_pinv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm fit per dataset of the current label on its features."""
    return keyed.ols_joined(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir), "pinv")


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of the per-dataset minimum-norm fit."""
    return keyed.ols_residuals(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir))


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL sums of products of x1 and x2 over a named view of the feature rows."""
    return keyed.sql_over_view(spark, _features(spark, data_dir), "feature_rows_view")


def table_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-feature rows under the declared non-nullable schema (id, x1, x2)."""
    return keyed.table_from_rows(_features(spark, data_dir), _datasets(spark, data_dir))


def literal_keyed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse fit of y on x1, x2 per two-feature dataset."""
    return keyed.literal_keyed_fit(_features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir))


# ---- dense rows ---------------------------------------------------------------------

def _dense_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense.dense_rows_current(read_table(spark, data_dir, "dense_rows"))


def dense_rows_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery of each dense row."""
    return _dense_current(spark, data_dir)


def dense_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dense rows that cannot be used, with the reason."""
    return dense.dense_rows_quarantine(_dense_current(spark, data_dir), _matrices(spark, data_dir))


def dense_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good current dense rows exploded to cells."""
    return dense.dense_to_entries(_dense_current(spark, data_dir), _matrices(spark, data_dir))


def dense_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX of each dense matrix over its good current rows."""
    return dense.dense_gram(_dense_current(spark, data_dir), _matrices(spark, data_dir))


# ---- sheet uploads ------------------------------------------------------------------

def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triple_uploads")


def triples_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept uploads as cells of their normalised sheet."""
    return sheets.triples_to_entries(_uploads(spark, data_dir))


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that cannot be cells, with the reason."""
    return sheets.rejected_uploads(_uploads(spark, data_dir))


def sheet_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet's matrix, repeated coordinates summed."""
    return sheets.sheet_matrix(sheets.triples_to_entries(_uploads(spark, data_dir)))


def sheet_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX of each sheet."""
    return sheets.sheet_gram(sheets.sheet_matrix(sheets.triples_to_entries(_uploads(spark, data_dir))))


# ---- how far the fits can be trusted --------------------------------------------------

def _keyed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _features(spark, data_dir), _labels(spark, data_dir), _datasets(spark, data_dir)


def score_unlabeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for usable feature rows that have no label."""
    return diagnostics.score_unlabeled_rows(*_keyed_tables(spark, data_dir))


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's coefficients at every month's end, to see models drift and to reproduce old ones."""
    return histories.fit_history(*_keyed_tables(spark, data_dir))


def fit_without_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's coefficients without the rows that have features in the wrong unit."""
    return unit_errors.fit_without_unit_errors(*_keyed_tables(spark, data_dir))


def unit_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with features in the wrong unit, and which features these are."""
    return unit_errors.unit_error_rows(*_keyed_tables(spark, data_dir))


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors and t values of each dataset's coefficients."""
    return diagnostics.coefficient_errors(*_keyed_tables(spark, data_dir))


def row_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each row steers its dataset's fit."""
    return diagnostics.row_leverage(*_keyed_tables(spark, data_dir))


def cross_validated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample error of each dataset's model in five folds."""
    return diagnostics.cross_validated_fit(*_keyed_tables(spark, data_dir))


def ols_entries_residuals(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Fitted value and residual of every row and target of each design."""
    return diagnostics.ols_entries_residuals(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))


def fit_diagnostics(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Goodness of fit of every model: designs, datasets and the survey table."""
    survey = housing.parse_lines(_lines(spark, data_dir))
    return (
        diagnostics.cell_goodness(_clean(spark, data_dir, cell_table), _matrices(spark, data_dir))
        .unionByName(diagnostics.keyed_goodness(*_keyed_tables(spark, data_dir)))
        .unionByName(diagnostics.wide_goodness(survey, housing.FEATURES, "label"))
    )


def dense_rows_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm fit of each dense matrix against its targets."""
    tables = ("dense_rows", "matrices", "dense_target_rows", "dense_targets")
    return dense.dense_rows_fit(*[read_table(spark, data_dir, name) for name in tables])
