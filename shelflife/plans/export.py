"""Export the nine standard reports as CSV folders with a header row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.operators import margin, revenue, stock, suppliers
from shelflife.sources.tables import Tables

MONTH_CSV_SCHEMA = ("month string, gross_revenue double, total_discount double, "
                    "total_gst double, net_revenue double")


def standard_reports(t: Tables, as_of, start, end) -> dict[str, DataFrame]:
    """The nine standard reports by name, with the month written as text 'YYYY-MM'."""
    monthly = revenue.monthly_revenue(t)
    monthly = monthly.select(F.date_format("month_start", "yyyy-MM").alias("month"),
                             *[c for c in monthly.columns if c != "month_start"])
    return {
        "monthly_revenue": monthly,
        "top_medicines_by_quantity": revenue.top_medicines_by_quantity(t),
        "top_medicines_by_revenue": revenue.top_medicines_by_revenue(t),
        "near_expiry_batches": stock.near_expiry_batches(t, as_of),
        "supplier_performance": suppliers.supplier_performance(t),
        "medicine_margin": margin.medicine_margin(t),
        "revenue_by_customer_payment": revenue.revenue_by_customer_payment(t, start, end),
        "stock_movement": stock.stock_movement(t, start, end),
        "high_discount_impact": margin.high_discount_impact(t),
    }


def export_reports(spark: SparkSession, t: Tables, out: str, as_of, start, end,
                   parallel: int = 4) -> DataFrame:
    """Write each report to ``out/<report>/`` as CSV with a header, replacing earlier runs.

    Executors write the files; no report rows pass through the driver.
    Returns the monthly revenue file as read back.
    """
    base = out.rstrip("/")

    def write(item):
        name, df = item
        df.write.mode("overwrite").option("header", True).csv(f"{base}/{name}")

    # The reports are independent jobs; submitting them together lets the
    # scheduler fill the cluster with the small ones instead of queueing them.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, standard_reports(t, as_of, start, end).items()))
    return (spark.read.schema(MONTH_CSV_SCHEMA).option("header", True)
            .csv(f"{base}/monthly_revenue"))
