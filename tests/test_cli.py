"""The command line runs a job and saves its result."""

import os

from shelflife.__main__ import available_jobs, main
from shelflife.plans import jobs
from tests.conftest import data_root


def test_every_plain_sql_job_is_runnable_from_the_command_line():
    assert set(jobs.plain_sql()) <= set(available_jobs())


def test_cli_writes_the_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "monthly")
    folder = os.path.join(data_root(), "sf0.001")
    assert main(["monthly_revenue", folder, out, "--format", "csv"], spark=spark) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["month_start", "gross_revenue", "total_discount", "total_gst",
                            "net_revenue"]
    assert back.count() == jobs.monthly_revenue(spark, folder).count()
