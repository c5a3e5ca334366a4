"""Further management views: stock turnover, purchase price trends, customer retention
and basket size by sales channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import dbl, gross, month_start, pct, ratio, unset_clock
from shelflife.operators.stock import monthly_ledger_by_id, stock_on_hand
from shelflife.sources.tables import Tables


def _date(d) -> Column:
    return F.lit(d).cast("date")


def stock_turnover(t: Tables, first_month, last_month) -> DataFrame:
    """Per catalogue medicine_id: units sold in the month range over the mean month-end stock.

    Turnover is null when the mean stock is not positive.
    """
    ledger = monthly_ledger_by_id(t, first_month, last_month)
    agg = ledger.groupBy("medicine_id").agg(F.sum("sales").alias("units"),
                                           F.avg(dbl("closing_stock")).alias("mean_stock"))
    return (agg.select("medicine_id", F.col("units").cast("bigint").alias("units_sold"),
                       "mean_stock",
                       F.when(F.col("mean_stock") > 0, dbl("units") / F.col("mean_stock"))
                       .alias("turnover"))
            .orderBy(F.desc_nulls_last("turnover"), "medicine_id"))


def supplier_price_trend(t: Tables) -> DataFrame:
    """Mean unit purchase price per supplier, medicine and month, with the change from the
    calendar month before (null when that month had no priced purchase)."""
    priced = t.purchase_stock.where(F.col("purchase_price").isNotNull())
    keys = ["supplier_id", "medicine_id"]
    monthly = (priced.groupBy(*keys, month_start("purchase_date").alias("month_start"))
               .agg(ratio(F.sum("purchase_price"), F.count(F.lit(1))).alias("mean_price")))
    prev = monthly.select(*[F.col(k).alias(f"prev_{k}") for k in keys],
                          F.add_months("month_start", 1).alias("prev_month"),
                          F.col("mean_price").alias("prev_mean_price"))
    cond = [F.col(k).eqNullSafe(F.col(f"prev_{k}")) for k in keys] + [
        F.col("month_start") == F.col("prev_month")]
    return (monthly.join(prev, cond, "left")
            .select(*keys, "month_start", "mean_price", "prev_mean_price",
                    pct(F.col("mean_price") - F.col("prev_mean_price"), "prev_mean_price")
                    .alias("change_pct"))
            .orderBy(F.asc_nulls_last("supplier_id"), "medicine_id", "month_start"))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-purchase-month cohort of identified customers buying in each
    later month (months_since 0 is the cohort month itself). Sales stamped by an unset clock
    belong to no month and are left out."""
    active = (t.pharmacy_sale.where(F.col("customer_id").isNotNull()
                                    & (F.col("sale_datetime") != unset_clock()))
              .select("customer_id", month_start("sale_datetime").alias("m")).distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("m", "cohort_month").cast("int")
    counts = (active.join(first, "customer_id")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    ratio("active_customers", "cohort_size").alias("retention"))
            .orderBy("cohort_month", "months_since"))


def basket_size_by_channel(t: Tables) -> DataFrame:
    """Mean lines, units and gross per sale by customer type and payment mode (as stored).

    Sales count when they have at least one line (inner join); lines of
    unknown sales are left out.
    """
    per_sale = (t.pharmacy_sale_item.groupBy("sale_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("sold_quantity").alias("units"),
                     F.sum(gross()).alias("g")))
    sales = t.pharmacy_sale.select("sale_id", "customer_type", "payment_mode")
    agg = (per_sale.join(sales, "sale_id").groupBy("customer_type", "payment_mode")
           .agg(F.count(F.lit(1)).alias("sales"), F.sum("lines").alias("lines"),
                F.sum("units").alias("units"), F.sum("g").alias("g")))
    return (agg.select("customer_type", "payment_mode", "sales",
                       ratio("lines", "sales").alias("mean_lines"),
                       ratio("units", "sales").alias("mean_units"),
                       ratio("g", "sales").alias("mean_gross"))
            .orderBy(F.desc("sales"), F.asc_nulls_last("customer_type"),
                     F.asc_nulls_last("payment_mode")))


def price_realisation(t: Tables) -> DataFrame:
    """Per catalogue (medicine_id, name): mean selling price per unit after line discounts,
    and that price as a percentage of the printed maximum price (mrp).

    Lines with a null price or quantity are left out; a group without units or
    without an mrp has a null percentage.
    """
    g = gross()
    per_med = (t.pharmacy_sale_item.where(g.isNotNull()).groupBy("medicine_id")
               .agg(F.sum(g - F.coalesce("discount_amount", F.lit(0))).alias("net"),
                    F.sum("sold_quantity").alias("units")))
    grouped = (per_med.join(t.medicine.select("medicine_id", "name", "mrp"), "medicine_id")
               .groupBy("medicine_id", "name", "mrp")
               .agg(F.sum("net").alias("net"), F.sum("units").alias("units")))
    unit_price = ratio("net", "units")
    return (grouped.select("medicine_id", "name", dbl("mrp").alias("mrp"),
                           unit_price.alias("mean_net_unit_price"),
                           pct(unit_price, "mrp").alias("realisation_pct"))
            .orderBy(F.asc_nulls_last("realisation_pct"), "medicine_id", "name"))


def dead_stock(t: Tables, as_of, days: int = 90) -> DataFrame:
    """Catalogue rows holding stock at ``as_of`` that sold nothing in the ``days`` before.

    Stock on hand is purchases by ``as_of`` minus sales by the end of that day;
    the last sale date looks at all sales of at least one unit up to the end of ``as_of``
    (null when the medicine never sold). Returns don't count as sales.
    """
    end = _date(as_of)
    cut = F.date_add(end, 1).cast("timestamp_ntz")
    sales = (t.pharmacy_sale.where(F.col("sale_datetime") < cut)
             .select("sale_id", F.to_date("sale_datetime").alias("d")))
    last = (t.pharmacy_sale_item.where(F.col("sold_quantity") > 0).select("sale_id", "medicine_id").join(sales, "sale_id")
            .groupBy("medicine_id").agg(F.max("d").alias("last_sale_date")))
    rows = (t.medicine.select("medicine_id", "name")
            .join(stock_on_hand(t, as_of), "medicine_id", "left")
            .join(last, "medicine_id", "left")
            .select("medicine_id", "name",
                    F.coalesce("stock_on_hand", F.lit(0)).cast("bigint").alias("stock_on_hand"),
                    "last_sale_date",
                    F.datediff(end, "last_sale_date").alias("days_since_last_sale")))
    idle = F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= F.date_sub(end, days))
    return (rows.where((F.col("stock_on_hand") > 0) & idle)
            .orderBy(F.desc("stock_on_hand"), F.asc_nulls_last("medicine_id"), "name"))


# Plain SQL for cross-checking in DuckDB.
STOCK_TURNOVER_SQL = """
WITH ids AS (SELECT DISTINCT medicine_id FROM medicine WHERE medicine_id IS NOT NULL),
months AS (SELECT unnest(generate_series(DATE '{first_month}', DATE '{last_month}',
                                         INTERVAL 1 MONTH))::date AS m),
f AS (
  SELECT ids.medicine_id, months.m,
    coalesce((SELECT sum(purchase_quantity) FROM purchase_stock ps
              WHERE ps.medicine_id = ids.medicine_id
                AND ps.purchase_date < months.m + INTERVAL 1 MONTH), 0)
    - coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
                JOIN pharmacy_sale s ON si.sale_id = s.sale_id
                WHERE si.medicine_id = ids.medicine_id
                  AND s.sale_datetime < months.m + INTERVAL 1 MONTH), 0) AS closing,
    coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
              JOIN pharmacy_sale s ON si.sale_id = s.sale_id
              WHERE si.medicine_id = ids.medicine_id AND s.sale_datetime >= months.m
                AND s.sale_datetime < months.m + INTERVAL 1 MONTH), 0) AS sales
  FROM ids CROSS JOIN months)
SELECT medicine_id, sum(sales)::bigint AS units_sold, avg(closing::double) AS mean_stock,
       CASE WHEN avg(closing::double) > 0 THEN sum(sales)::double / avg(closing::double) END
         AS turnover
FROM f GROUP BY 1
"""

SUPPLIER_PRICE_TREND_SQL = """
WITH m AS (SELECT supplier_id, medicine_id, date_trunc('month', purchase_date)::date AS month_start,
                  sum(purchase_price)::double / count(*) AS mean_price
           FROM purchase_stock WHERE purchase_price IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.supplier_id, a.medicine_id, a.month_start, a.mean_price, b.mean_price AS prev_mean_price,
       (a.mean_price - b.mean_price) / nullif(b.mean_price, 0) * 100.0 AS change_pct
FROM m a LEFT JOIN m b ON a.supplier_id IS NOT DISTINCT FROM b.supplier_id
  AND a.medicine_id IS NOT DISTINCT FROM b.medicine_id
  AND b.month_start = a.month_start - INTERVAL 1 MONTH
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', sale_datetime)::date AS m
           FROM pharmacy_sale WHERE customer_id IS NOT NULL AND sale_datetime <> TIMESTAMP '2000-01-01'),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, a.m)::int AS months_since,
       s.cohort_size, count(*) AS active_customers,
       count(*)::double / s.cohort_size AS retention
FROM a JOIN f ON f.customer_id = a.customer_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3
"""

BASKET_SIZE_BY_CHANNEL_SQL = """
WITH b AS (SELECT sale_id, count(*) AS lines, sum(sold_quantity) AS units,
                  sum(selling_price * sold_quantity) AS g
           FROM pharmacy_sale_item GROUP BY 1)
SELECT s.customer_type, s.payment_mode, count(*) AS sales,
       sum(b.lines)::double / count(*) AS mean_lines,
       sum(b.units)::double / count(*) AS mean_units,
       sum(b.g)::double / count(*) AS mean_gross
FROM b JOIN pharmacy_sale s ON s.sale_id = b.sale_id
GROUP BY 1, 2
"""

PRICE_REALISATION_SQL = """
SELECT m.medicine_id, m.name, m.mrp::double AS mrp,
       sum(si.selling_price * si.sold_quantity - coalesce(si.discount_amount, 0))::double
         / nullif(sum(si.sold_quantity), 0) AS mean_net_unit_price,
       sum(si.selling_price * si.sold_quantity - coalesce(si.discount_amount, 0))::double
         / nullif(sum(si.sold_quantity), 0) / nullif(m.mrp::double, 0) * 100.0 AS realisation_pct
FROM pharmacy_sale_item si JOIN medicine m ON si.medicine_id = m.medicine_id
WHERE si.selling_price IS NOT NULL AND si.sold_quantity IS NOT NULL
GROUP BY m.medicine_id, m.name, m.mrp
"""

DEAD_STOCK_SQL = """
WITH soh AS (
  SELECT m.medicine_id,
         coalesce((SELECT sum(purchase_quantity) FROM purchase_stock ps
                   WHERE ps.medicine_id = m.medicine_id AND ps.purchase_date <= DATE '{as_of}'), 0)
         - coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
                     JOIN pharmacy_sale s ON si.sale_id = s.sale_id
                     WHERE si.medicine_id = m.medicine_id
                       AND s.sale_datetime < DATE '{as_of}' + INTERVAL 1 DAY), 0) AS v,
         (SELECT max(s.sale_datetime::date) FROM pharmacy_sale_item si
          JOIN pharmacy_sale s ON si.sale_id = s.sale_id
          WHERE si.medicine_id = m.medicine_id AND si.sold_quantity > 0
            AND s.sale_datetime < DATE '{as_of}' + INTERVAL 1 DAY) AS last_sale_date
  FROM (SELECT DISTINCT medicine_id FROM medicine) m)
SELECT m.medicine_id, m.name, coalesce(soh.v, 0)::bigint AS stock_on_hand, soh.last_sale_date,
       (DATE '{as_of}' - soh.last_sale_date)::int AS days_since_last_sale
FROM medicine m LEFT JOIN soh ON soh.medicine_id = m.medicine_id
WHERE coalesce(soh.v, 0) > 0
  AND (soh.last_sale_date IS NULL OR soh.last_sale_date <= DATE '{as_of}' - {days})
ORDER BY stock_on_hand DESC, m.medicine_id NULLS LAST, m.name
"""
