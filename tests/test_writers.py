"""Jobs that write tables: the fact table, the check table and the validation split."""

import os

from pyspark.sql import functions as F

from shelflife.operators import checks
from shelflife.plans import quality
from shelflife.sources.tables import load_tables
from tests.conftest import data_root


def _db(spark, scratch, name):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch}/{name}'")
    return name


def test_check_table_appends_one_stamped_run_each_time(spark, scratch_dir):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    db = _db(spark, scratch_dir, "checks_case")
    first = dict(quality.write_quality_checks(spark, t, db).collect())
    second = dict(quality.write_quality_checks(spark, t, db).collect())
    assert first == second and len(first) == 5
    assert first["unmatched_sale_items"] == checks.unmatched_sale_items(t).count()
    stored = spark.table(f"{db}.data_quality_checks")
    assert stored.count() == 10 and stored.select("run_at").distinct().count() == 2


def test_validation_split_reconciles_with_input(spark, scratch_dir):
    t = load_tables(spark, os.path.join(data_root(), "odd"))
    db = _db(spark, scratch_dir, "split_case")
    reasons = quality.split_sale_items(spark, t, db)
    clean = spark.table(f"{db}.sale_item_clean")
    quarantine = spark.table(f"{db}.sale_item_quarantine")
    flagged_clean = checks.flag_sale_items(t).where(F.size("reasons") == 0).count()
    dropped = flagged_clean - clean.count()
    assert clean.count() + quarantine.count() + dropped == t.pharmacy_sale_item.count()
    assert clean.count() == clean.distinct().count()
    assert reasons.agg(F.sum("row_count")).first()[0] == \
        quarantine.select(F.explode("reasons")).count()
