"""Incremental refresh, CSV export and managed-table ingest."""

import glob
import os

from pyspark.sql import functions as F
from shelflife.plans import export, refresh
from shelflife.sources import catalog
from shelflife.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.fixtures import AS_OF, END, START, hand_tables


def _upto(t: Tables, cut) -> Tables:
    lines = t.pharmacy_sale_item
    if cut is not None:
        lines = lines.where(F.col("loaded_at") <= F.lit(cut))
    return Tables(**{**t.as_dict(), "pharmacy_sale_item": lines})


def test_export_writes_nine_folders_and_reads_back(spark, scratch_dir):
    t = hand_tables(spark)
    out = os.path.join(scratch_dir, "reports")
    for _ in range(2):
        got = export.export_reports(spark, t, out, AS_OF, START, END)
    folders = sorted(os.listdir(out))
    assert folders == sorted(export.standard_reports(t, AS_OF, START, END))
    header = open(glob.glob(os.path.join(out, "monthly_revenue", "part-*.csv"))[0]).readline()
    assert header.strip() == "month,gross_revenue,total_discount,total_gst,net_revenue"
    assert_same_rows(got.collect(), [("2024-01", 20.0, 1.0, 2.4, 21.4),
                                     ("2024-02", 140.0, 10.0, 5.0, 135.0)])


def test_ingest_refuses_mismatched_table_and_reruns_cleanly(spark, scratch_dir):
    t = hand_tables(spark)
    src = os.path.join(scratch_dir, "raw")
    for name, df in t.as_dict().items():
        if name == "supplier_dim":
            # A file with a retyped column is refused.
            df = df.withColumn("promised_days", F.col("promised_days").cast("string"))
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ingest_case LOCATION '{scratch_dir}/db'")
    for _ in range(2):
        got = {r[0]: (r[1], r[2]) for r in
               catalog.ingest_tables(spark, src, database="ingest_case").collect()}
    assert "supplier_dim" not in got
    assert got["pharmacy_sale_item"] == (4, 9) and got["medicine"] == (4, 7)
    assert spark.table("ingest_case.pharmacy_sale_item").count() == 4


def test_table_inventory_counts_every_row(spark):
    got = {r[0]: (r[1], r[2]) for r in catalog.table_inventory(hand_tables(spark)).collect()}
    assert got["stock_move"] == (0, 7)
    assert got["pharmacy_sale_item"] == (4, 9)


def test_csv_ingest_checks_header_and_values(spark, scratch_dir):
    t = hand_tables(spark)
    src = os.path.join(scratch_dir, "raw")
    for name, df in t.as_dict().items():
        if name == "medicine":
            # Made-up corruption for the test: a tax rate that is not a number.
            df = df.withColumn("gst_percentage", F.lit("twelve"))
        df.write.option("header", True).csv(os.path.join(src, f"{name}.csv"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS csv_case LOCATION '{scratch_dir}/db'")
    got = {r[0]: r[1] for r in
           catalog.ingest_tables(spark, src, database="csv_case", fmt="csv").collect()}
    assert "medicine" not in got
    assert got["pharmacy_sale_item"] == 4 and got["supplier_dim"] == 1
