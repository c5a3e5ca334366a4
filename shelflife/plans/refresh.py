"""Incremental upkeep of a stored monthly revenue table.

Layout under ``state``: ``data/v=<n>/`` holds version n of the table and
``log/`` holds one small JSON record per committed run (version and the
largest ``loaded_at`` handled). A run writes its version first and commits
the log record last, so a run that dies midway is simply redone by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.measures import local_time, month_start
from shelflife.operators.revenue import monthly_revenue
from shelflife.sources.tables import Tables

REPORT_SCHEMA = ("month_start date, gross_revenue double, total_discount double, "
                 "total_gst double, net_revenue double")


def _last_commit(spark: SparkSession, state: str):
    try:
        log = spark.read.schema("version long, watermark string").json(f"{state}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("version")).first()


def _stored(spark: SparkSession, state: str, commit) -> DataFrame:
    if commit is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(f"{state}/data/v={commit['version']}")


def _in_months(name: str, months: list[dt.date | None]) -> Column:
    """Whether a date or time lies in one of the months; None stands for a null."""
    at = F.col(name)
    inside = F.lit(False)
    for first in months:
        if first is None:
            inside = inside | at.isNull()
        else:
            after = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            inside = inside | ((at >= local_time(first)) & (at < local_time(after)))
    return F.coalesce(inside, F.lit(False))


def refresh_monthly_revenue(spark: SparkSession, t: Tables, state: str) -> DataFrame:
    """Merge sale lines loaded since the last run into the stored monthly revenue table.

    Months touched by new lines are recomputed from every line loaded so far
    and replace their stored rows; other months stay. A run with no new lines
    changes nothing. Returns the stored table.
    """
    commit = _last_commit(spark, state)
    current = _stored(spark, state, commit)
    lines = t.pharmacy_sale_item
    fresh = lines if commit is None else lines.where(F.col("loaded_at") > local_time(commit["watermark"]))
    high = fresh.agg(F.max("loaded_at").cast("string")).first()[0]
    if high is None:
        return current
    loaded = lines.where(F.col("loaded_at") <= local_time(high))
    touched = (fresh.where(F.col("loaded_at") <= local_time(high)).select("sale_id")
               .join(t.pharmacy_sale.select("sale_id", month_start("sale_datetime")
                                            .alias("month_start")), "sale_id")
               .select("month_start").distinct())
    # At most one month per calendar month of the table: few enough to filter the scan by.
    months = [r["month_start"] for r in touched.collect()]
    sales = t.pharmacy_sale.where(_in_months("sale_datetime", months))
    recomputed = monthly_revenue(Tables(
        medicine=t.medicine, supplier_dim=t.supplier_dim, purchase_stock=t.purchase_stock,
        pharmacy_sale=sales, pharmacy_sale_item=loaded, stock_move=t.stock_move))
    kept = current.where(~_in_months("month_start", months))
    version = 1 if commit is None else commit["version"] + 1
    target = f"{state}/data/v={version}"
    kept.unionByName(recomputed).write.mode("overwrite").parquet(target)
    (spark.createDataFrame([(version, high)], "version long, watermark string")
     .coalesce(1).write.mode("append").json(f"{state}/log"))
    return spark.read.parquet(target)
