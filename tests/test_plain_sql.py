"""Every job with a plain SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from shelflife.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_over

CASES = sorted(jobs.plain_sql())
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck_over(path)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_plain_sql(spark, folder, name):
    path, con = folder
    actual = getattr(jobs, name)(spark, path)
    expected_cursor = con.execute(jobs.plain_sql()[name])
    expected_cols = [d[0] for d in expected_cursor.description]
    expected = expected_cursor.fetchall()
    assert actual.columns == expected_cols
    assert_same_rows(actual.collect(), expected)
