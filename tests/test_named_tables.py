"""Published tables: found by name, replaced whole, and read by cell jobs without a shuffle."""

from __future__ import annotations

import pytest

from gramfit import jobs
from gramfit.plans import housing
from rows import assert_same_rows


@pytest.fixture(scope="module")
def published(spark, small_dir):
    return jobs.publish_cells(spark, small_dir, "cells_by_row", buckets=4)


@pytest.mark.parametrize("job", ["gram_entries", "matrix_multiply", "ols_entries_pinv", "xty_matrix", "matrix_shape"])
def test_cell_jobs_read_the_published_table(spark, small_dir, published, job):
    run = getattr(jobs, job)
    got = run(spark, small_dir, cell_table="cells_by_row")
    assert_same_rows(got.collect(), run(spark, small_dir).collect())


def test_gram_sums_need_no_shuffle_of_published_cells(spark, small_dir, published):
    plan = jobs.gram_entries(spark, small_dir, cell_table="cells_by_row")._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("MapInArrow"):]
    assert "Exchange hashpartitioning" not in below and "Exchange hashpartitioning" in plan
    assert "Join" not in below.replace("BroadcastHashJoin", "")


def test_publishing_again_replaces_the_tables(spark, small_dir, odd_dir):
    names = {"cell_table": "c1", "survey": "s1", "labels": "l1", "products": "p1"}
    jobs.publish_tables(spark, odd_dir, **names, buckets=2)
    first = {r["table_name"]: r for r in jobs.publish_tables(spark, small_dir, **names, buckets=2).collect()}
    assert first.keys() == {"c1", "s1", "l1", "p1"}
    assert first["c1"]["row_count"] == jobs.cells_ingest_clean(spark, small_dir).count() == spark.table("c1").count()
    assert first["c1"]["column_names"] == ["matrix_id", "i", "j", "v"]
    assert first["p1"]["column_names"] == ["left_id", "i", "j", "v"]
    assert first["l1"]["row_count"] == jobs.label_current(spark, small_dir).count()


def test_delimited_files_become_a_named_table(spark, tmp_out):
    good = "1  2.5  3  1  5  6  7  8  9  10  11 13  12  -1e2"
    lines = [good, good, good.replace("11 13", "11  13"), good.replace("2.5", "NA"), good + "  1", "", "1 2"]
    spark.createDataFrame([(line,) for line in lines], "line STRING").write.text(f"{tmp_out}/files")
    got = jobs.load_delimited_files(spark, f"{tmp_out}/files", "survey_rows").collect()
    assert [tuple(r) for r in got] == [(1.0, 2.5, 3.0, 1, 5.0, 6.0, 7.0, 8.0, 9, 10.0, 11.0, 12.0, 13.0, -100.0)] * 2
    assert spark.table("survey_rows").count() == 2
    assert spark.table("survey_rows_rejected").groupBy("reason").count().orderBy("reason").collect() == [("bad_value", 1), ("token_count", 4)]


def test_lines_are_split_once(spark):
    lines = spark.range(3).selectExpr("cast(id AS string) AS line", "'f' AS file_name")
    for rows in housing.typed_and_rejected(housing.delimited_tokens(lines)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 2  # the line, and its fused field
    plan = housing.three_feature_rows(housing.with_tokens(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
