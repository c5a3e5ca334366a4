"""Approximate aggregates for dashboards: sketches that merge map-side and stay small.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both are partial aggregates, so no group is ever
collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import month_start
from shelflife.sources.tables import Tables

# Relative standard deviation of the distinct-count sketches (1%: well inside 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_monthly(t: Tables) -> DataFrame:
    """Estimated distinct identified customers per calendar month of sale."""
    sales = t.pharmacy_sale.where(F.col("sale_datetime").isNotNull()
                                  & F.col("customer_id").isNotNull())
    return (sales.groupBy(month_start("sale_datetime").alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("customers_approx"))
            .orderBy("month_start"))


def approx_median_purchase_price(t: Tables) -> DataFrame:
    """Approximate median unit purchase price per medicine, with the exact row count."""
    priced = t.purchase_stock.where(F.col("purchase_price").isNotNull())
    return (priced.groupBy("medicine_id")
            .agg(F.percentile_approx("purchase_price", 0.5, QUANTILE_ACCURACY).cast("double")
                 .alias("median_price_approx"),
                 F.count(F.lit(1)).alias("purchase_rows"))
            .orderBy(F.asc_nulls_last("medicine_id")))


def approx_top_medicines(t: Tables, share: float = 0.01) -> DataFrame:
    """Medicines on at least ``share`` of all sale lines, with their line counts.

    Counting per medicine is a partial aggregate whose size is bounded by the
    catalogue, so exact counts cost no more than a sketch; the total is a
    scalar subquery over the same scan.
    """
    lines = t.pharmacy_sale_item.where(F.col("medicine_id").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (lines.groupBy("medicine_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= total * F.lit(share))
            .select("medicine_id", F.col("n").cast("double").alias("lines_approx"))
            .orderBy(F.desc("lines_approx"), "medicine_id"))


def approx_distinct_medicines_per_supplier(t: Tables) -> DataFrame:
    """Estimated distinct medicines bought from each supplier, with the exact row count."""
    return (t.purchase_stock.groupBy("supplier_id")
            .agg(F.approx_count_distinct("medicine_id", DISTINCT_RSD).cast("double")
                 .alias("medicines_approx"),
                 F.count(F.lit(1)).alias("purchase_rows"))
            .orderBy(F.asc_nulls_last("supplier_id")))


# Exact statement of the heavy-hitter report (its counts are exact here).
TOP_MEDICINES_SHARE_SQL = """
SELECT medicine_id, count(*)::double AS lines_approx
FROM pharmacy_sale_item WHERE medicine_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= (SELECT count(*) FROM pharmacy_sale_item WHERE medicine_id IS NOT NULL)
                   * {share}
"""
