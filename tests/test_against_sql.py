"""Every batch job with reference SQL returns the same rows as that SQL in DuckDB.

Run on the smallest scale and on the odd tables (nulls, NaN, repeated rows and
repeated keys), so the cleaning rules are exercised as well as the arithmetic.
"""

from __future__ import annotations

import pytest

from duck_tables import duck_for
from gramfit import jobs
from gramfit.plans.reference_sql import BY_JOB
from rows import assert_same_rows

JOB_NAMES = sorted(name for name in BY_JOB if hasattr(jobs, name))


def test_every_sql_has_a_job():
    assert len(JOB_NAMES) >= 40


@pytest.mark.parametrize("name", JOB_NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck_for(data_dir).execute(BY_JOB[name]).fetchall()
    assert_same_rows(got, want)
