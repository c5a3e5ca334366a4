"""Stock on hand, movement and expiry reports.

Stock is never stored: it is units purchased minus units sold. Every report
sums each fact table once with conditional sums, keyed by medicine or batch,
and joins the catalogue or batch list afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import dbl
from shelflife.sources.tables import Tables

BATCH_KEY = ["batch_no", "medicine_id"]


def _date(d) -> Column:
    """A date literal; ``None`` means today's date, as the expiry reports default to."""
    return F.current_date() if d is None else F.lit(d).cast("date")


def _midnight_after(d) -> Column:
    """Start of the day after ``d``: sales before it happened on or before ``d``."""
    day = dt.date.fromisoformat(str(d)[:10])
    return F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _dated_line_units(t: Tables, cols: list[str], sale_filter: Column | None = None) -> DataFrame:
    """Line columns joined (inner) to their sale's ``sale_datetime``."""
    sales = t.pharmacy_sale.where(F.col("sale_datetime").isNotNull())
    if sale_filter is not None:
        sales = sales.where(sale_filter)
    return (t.pharmacy_sale_item.select("sale_id", *cols)
            .join(sales.select("sale_id", "sale_datetime"), "sale_id"))


# ---------------------------------------------------------------------------
# Expiry window

def _window_purchases(t: Tables, as_of, days: int) -> DataFrame:
    lo = _date(as_of)
    return t.purchase_stock.where(F.col("expiry_date").between(lo, F.date_add(lo, days)))


def near_expiry_batches(t: Tables, as_of=None, days: int = 60) -> DataFrame:
    """Batches expiring within [as_of, as_of + days] that still hold stock (as_of: today
    when not given).

    Purchase rows equal in batch, medicine, catalogue name, expiry and
    quantity merge into one row, and every matching sale line (sold at any
    time) is counted once per merged purchase row. Lines are restricted to
    the window's batch keys with a semi-join before they are summed.
    """
    window = _window_purchases(t, as_of, days).select(
        *BATCH_KEY, "expiry_date", "purchase_quantity")
    keys = window.select(*BATCH_KEY).distinct()
    sold = (t.pharmacy_sale_item.select(*BATCH_KEY, "sold_quantity")
            .join(keys, BATCH_KEY, "left_semi")
            .groupBy(*BATCH_KEY).agg(F.sum("sold_quantity").alias("sold")))
    grouped = (window.join(t.medicine.select("medicine_id", "name"), "medicine_id", "left")
               .groupBy(*BATCH_KEY, "name", "expiry_date", "purchase_quantity")
               .agg(F.count(F.lit(1)).alias("rows")))
    sold_qty = F.coalesce(F.col("rows") * F.col("sold"), F.lit(0)).cast("bigint")
    return (grouped.join(sold, BATCH_KEY, "left")
            .select("batch_no", "medicine_id",
                    F.coalesce("name", F.lit("UNKNOWN")).alias("medicine_name"),
                    "expiry_date", F.col("purchase_quantity").alias("purchased_qty"),
                    sold_qty.alias("sold_qty"),
                    (F.col("purchase_quantity") - sold_qty).alias("remaining_qty"))
            .where(F.col("remaining_qty") > 0)
            .orderBy(F.asc_nulls_last("expiry_date"), F.asc_nulls_last("batch_no"),
                     F.asc_nulls_last("medicine_id")))


def expiry_risk_summary(t: Tables, as_of=None, days: int = 60) -> DataFrame:
    """Count, remaining units and cost of the near-expiry batches. Always one row.

    A row's unit cost is the mean non-null price of the purchase rows that
    formed it (same batch key, expiry and quantity, expiry in the window).
    """
    cost_key = [*BATCH_KEY, "expiry_date", "purchase_quantity"]
    costs = (_window_purchases(t, as_of, days).groupBy(*cost_key)
             .agg((dbl(F.sum("purchase_price")) / F.count("purchase_price")).alias("unit_cost")))
    rows = (near_expiry_batches(t, as_of, days)
            .withColumnRenamed("purchased_qty", "purchase_quantity")
            .join(costs, cost_key, "left"))
    agg = rows.agg(F.count(F.lit(1)).alias("batches"),
                   F.sum("remaining_qty").alias("units"),
                   F.sum(dbl("remaining_qty") * F.col("unit_cost")).alias("cost"))
    return agg.select(_date(as_of).alias("as_of"), F.col("batches").cast("bigint"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("remaining_units"),
                      F.coalesce("cost", F.lit(0.0)).alias("remaining_cost"))


def markdown_candidates(t: Tables, as_of=None, days: int = 60, n: int = 100) -> DataFrame:
    """Near-expiry batches to promote first: highest-margin medicines, then soonest expiry."""
    from shelflife.operators.margin import margin_by_medicine_id

    rows = near_expiry_batches(t, as_of, days).join(margin_by_medicine_id(t), "medicine_id", "left")
    return (rows.select("batch_no", "medicine_id", "medicine_name", "expiry_date",
                        "purchased_qty", "remaining_qty", "margin_pct")
            .orderBy(F.desc_nulls_last("margin_pct"), F.asc_nulls_last("expiry_date"),
                     F.asc_nulls_last("batch_no"), F.asc_nulls_last("medicine_id"),
                     F.asc_nulls_last("medicine_name"), F.asc_nulls_last("purchased_qty"))
            .limit(n))


# ---------------------------------------------------------------------------
# Stock per medicine

def stock_movement(t: Tables, start, end, whole_end_day: bool = False) -> DataFrame:
    """Opening stock, purchases, sales and closing stock of every catalogue row for a period.

    Purchases count by purchase date within [start, end]; sales by sale time
    within [start midnight, end midnight] (or the whole end day). Each fact
    table is read once with two conditional sums.
    """
    lo, hi = _date(start), _date(end)
    pd_ = F.col("purchase_date")
    bought = (t.purchase_stock.groupBy("medicine_id")
              .agg(F.sum(F.when(pd_ < lo, F.col("purchase_quantity"))).alias("p_before"),
                   F.sum(F.when((pd_ >= lo) & (pd_ <= hi), F.col("purchase_quantity")))
                   .alias("p_during")))
    lo_ts = F.lit(start).cast("timestamp_ntz")
    ts = F.col("sale_datetime")
    if whole_end_day:
        in_period = (ts >= lo_ts) & (ts < _midnight_after(end))
        upto = ts < _midnight_after(end)
    else:
        hi_ts = F.lit(end).cast("timestamp_ntz")
        in_period = (ts >= lo_ts) & (ts <= hi_ts)
        upto = ts <= hi_ts
    sold = (_dated_line_units(t, ["medicine_id", "sold_quantity"], sale_filter=upto)
            .groupBy("medicine_id")
            .agg(F.sum(F.when(ts < lo_ts, F.col("sold_quantity"))).alias("s_before"),
                 F.sum(F.when(in_period, F.col("sold_quantity"))).alias("s_during")))
    z = _zero
    opening = z("p_before") - z("s_before")
    return (t.medicine.select("medicine_id", "name")
            .join(bought, "medicine_id", "left").join(sold, "medicine_id", "left")
            .select("medicine_id", "name", opening.alias("opening_stock"),
                    z("p_during").alias("purchases_during_period"),
                    z("s_during").alias("sales_during_period"),
                    (opening + z("p_during") - z("s_during")).alias("closing_stock"))
            .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("medicine_id")))


def stock_on_hand(t: Tables, as_of) -> DataFrame:
    """Per medicine_id: units purchased by ``as_of`` minus units sold by the end of that day."""
    bought = (t.purchase_stock.where(F.col("purchase_date") <= _date(as_of))
              .groupBy("medicine_id").agg(F.sum("purchase_quantity").alias("bought")))
    sold = (_dated_line_units(t, ["medicine_id", "sold_quantity"],
                              sale_filter=F.col("sale_datetime") < _midnight_after(as_of))
            .groupBy("medicine_id").agg(F.sum("sold_quantity").alias("sold")))
    return (bought.join(sold, "medicine_id", "full")
            .select("medicine_id",
                    (F.coalesce("bought", F.lit(0)) - F.coalesce("sold", F.lit(0)))
                    .cast("bigint").alias("stock_on_hand")))


def low_stock_alerts(t: Tables, as_of, threshold: int = 100) -> DataFrame:
    """Catalogue rows whose stock on hand at ``as_of`` is under ``threshold``.

    Status is 'oversold' below 0, 'out' at 0 and 'low' otherwise; medicines
    never bought or sold show as 'out'.
    """
    soh = F.coalesce("stock_on_hand", F.lit(0)).cast("bigint")
    rows = (t.medicine.select("medicine_id", "name")
            .join(stock_on_hand(t, as_of), "medicine_id", "left")
            .select("medicine_id", "name", soh.alias("stock_on_hand")))
    status = (F.when(F.col("stock_on_hand") < 0, "oversold")
              .when(F.col("stock_on_hand") == 0, "out").otherwise("low"))
    return (rows.where(F.col("stock_on_hand") < threshold)
            .withColumn("status", status)
            .orderBy("stock_on_hand", F.asc_nulls_last("medicine_id"), F.asc_nulls_last("name")))


def _months(first_month, last_month) -> Column:
    return F.explode(F.sequence(_date(first_month), _date(last_month), F.expr("INTERVAL 1 MONTH")))


def monthly_ledger_by_id(t: Tables, first_month, last_month) -> DataFrame:
    """Per catalogue medicine_id and month: opening stock, purchases, sales, closing stock.

    Movements are summed per (medicine_id, month), everything before the first
    month is folded into one opening figure, and a running sum over each
    medicine's months (a partition bounded by the month range) links each
    month's opening to the previous close.
    """
    first = _date(first_month)
    after_last = F.add_months(_date(last_month), 1)

    def bucket(d: Column) -> Column:
        """Month of ``d``; null for anything before the first month (the opening)."""
        return F.when(d < first, F.lit(None).cast("date")).otherwise(F.trunc(d, "month"))

    bought = (t.purchase_stock.where(F.col("purchase_date") < after_last)
              .select("medicine_id", bucket(F.col("purchase_date")).alias("month_start"),
                      F.col("purchase_quantity").alias("q"))
              .groupBy("medicine_id", "month_start").agg(F.sum("q").alias("bought")))
    sold = (_dated_line_units(t, ["medicine_id", "sold_quantity"],
                              sale_filter=F.col("sale_datetime") < after_last.cast("timestamp_ntz"))
            .select("medicine_id", bucket(F.to_date("sale_datetime")).alias("month_start"),
                    F.col("sold_quantity").alias("q"))
            .groupBy("medicine_id", "month_start").agg(F.sum("q").alias("sold")))
    moves = bought.join(sold, ["medicine_id", "month_start"], "full")
    net = F.coalesce("bought", F.lit(0)) - F.coalesce("sold", F.lit(0))
    opening0 = (moves.where(F.col("month_start").isNull()).groupBy("medicine_id")
                .agg(F.sum(net).alias("opening0")))
    in_range = moves.where(F.col("month_start").isNotNull())
    ids = t.medicine.select("medicine_id").where(F.col("medicine_id").isNotNull()).distinct()
    grid = ids.select("medicine_id", _months(first_month, last_month).alias("month_start"))
    w = (Window.partitionBy("medicine_id").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    z = _zero
    return (grid.join(in_range, ["medicine_id", "month_start"], "left")
            .join(opening0, "medicine_id", "left")
            .select("medicine_id", "month_start",
                    z("bought").alias("purchases"), z("sold").alias("sales"),
                    z("opening0").alias("opening0"))
            .withColumn("opening_stock",
                        F.col("opening0")
                        + F.coalesce(F.sum(F.col("purchases") - F.col("sales")).over(w), F.lit(0)))
            .withColumn("closing_stock",
                        F.col("opening_stock") + F.col("purchases") - F.col("sales"))
            .drop("opening0"))


def monthly_stock_ledger(t: Tables, first_month, last_month) -> DataFrame:
    """Opening, purchases, sales and closing stock per catalogue row and month.

    Catalogue rows with a null id get zeros; an id listed twice repeats its
    figures. Each month opens at the previous month's close.
    """
    ledger = monthly_ledger_by_id(t, first_month, last_month)
    rows = t.medicine.select("medicine_id", "name", _months(first_month, last_month)
                             .alias("month_start"))
    z = _zero
    return (rows.join(ledger, ["medicine_id", "month_start"], "left")
            .select("medicine_id", "name", "month_start", z("opening_stock").alias("opening_stock"),
                    z("purchases").alias("purchases"), z("sales").alias("sales"),
                    z("closing_stock").alias("closing_stock"))
            .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("medicine_id"), "month_start"))


# ---------------------------------------------------------------------------
# Stock per batch

def batch_stock_on_hand(t: Tables, as_of) -> DataFrame:
    """Units bought, sold and left for every batch received by ``as_of``, with days to expiry."""
    bought = (t.purchase_stock.where(F.col("purchase_date") <= _date(as_of))
              .groupBy(*BATCH_KEY)
              .agg(F.sum("purchase_quantity").alias("bought"),
                   F.min("expiry_date").alias("expiry_date"),
                   F.sum("purchase_price").alias("price_sum"),
                   F.count("purchase_price").alias("price_n")))
    sold = (_dated_line_units(t, [*BATCH_KEY, "sold_quantity"],
                              sale_filter=F.col("sale_datetime") < _midnight_after(as_of))
            .groupBy(*BATCH_KEY).agg(F.sum("sold_quantity").alias("sold")))
    sold_qty = F.coalesce("sold", F.lit(0)).cast("bigint")
    return (bought.join(sold, BATCH_KEY, "left")
            .select(*BATCH_KEY, F.col("bought").cast("bigint").alias("purchased_qty"),
                    sold_qty.alias("sold_qty"),
                    (F.col("bought") - sold_qty).cast("bigint").alias("remaining_qty"),
                    "expiry_date",
                    F.datediff("expiry_date", _date(as_of)).alias("days_to_expiry"),
                    F.try_divide(dbl("price_sum"), F.col("price_n").cast("double"))
                    .alias("unit_cost")))


def batch_stock_report(t: Tables, as_of) -> DataFrame:
    """``batch_stock_on_hand`` with its public columns only, in batch order."""
    return (batch_stock_on_hand(t, as_of).drop("unit_cost")
            .orderBy(F.asc_nulls_last("batch_no"), F.asc_nulls_last("medicine_id")))


def expired_stock_writeoff(t: Tables, as_of) -> DataFrame:
    """Expired batches still holding units at ``as_of``, with the cost to write off."""
    return (batch_stock_on_hand(t, as_of)
            .where((F.col("expiry_date") < _date(as_of)) & (F.col("remaining_qty") > 0))
            .select(*BATCH_KEY, "expiry_date", "remaining_qty", "unit_cost",
                    (dbl("remaining_qty") * F.col("unit_cost")).alias("writeoff_value"))
            .orderBy(F.asc_nulls_last("expiry_date"), F.asc_nulls_last("batch_no"),
                     F.asc_nulls_last("medicine_id")))


def stock_valuation(t: Tables, as_of) -> DataFrame:
    """Per medicine: sellable and expired units on hand at ``as_of`` and their value at cost."""
    rows = batch_stock_on_hand(t, as_of).where(F.col("remaining_qty") > 0)
    expired = F.col("expiry_date") < _date(as_of)
    value = dbl("remaining_qty") * F.col("unit_cost")
    agg = rows.groupBy("medicine_id").agg(
        F.sum(F.when(~expired | F.col("expiry_date").isNull(), F.col("remaining_qty")))
        .alias("su"),
        F.sum(F.when(~expired | F.col("expiry_date").isNull(), value)).alias("sv"),
        F.sum(F.when(expired, F.col("remaining_qty"))).alias("eu"),
        F.sum(F.when(expired, value)).alias("ev"))
    return agg.select(
        "medicine_id",
        F.coalesce("su", F.lit(0)).cast("bigint").alias("sellable_units"),
        F.coalesce("sv", F.lit(0.0)).alias("sellable_value"),
        F.coalesce("eu", F.lit(0)).cast("bigint").alias("expired_units"),
        F.coalesce("ev", F.lit(0.0)).alias("expired_value")).orderBy(F.asc_nulls_last("medicine_id"))


# Plain SQL for cross-checking in DuckDB; braces hold report parameters.
_STOCK_ON_HAND = """
SELECT m.medicine_id,
       (coalesce((SELECT sum(purchase_quantity) FROM purchase_stock ps
                  WHERE ps.medicine_id = m.medicine_id AND ps.purchase_date <= DATE '{as_of}'), 0)
        - coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
                    JOIN pharmacy_sale s ON si.sale_id = s.sale_id
                    WHERE si.medicine_id = m.medicine_id
                      AND s.sale_datetime < DATE '{as_of}' + INTERVAL 1 DAY), 0))::bigint
         AS stock_on_hand
FROM (SELECT DISTINCT medicine_id FROM medicine) m
"""

LOW_STOCK_ALERTS_SQL = """
WITH soh AS (""" + _STOCK_ON_HAND + """)
SELECT m.medicine_id, m.name, coalesce(soh.stock_on_hand, 0) AS stock_on_hand,
       CASE WHEN coalesce(soh.stock_on_hand, 0) < 0 THEN 'oversold'
            WHEN coalesce(soh.stock_on_hand, 0) = 0 THEN 'out' ELSE 'low' END AS status
FROM medicine m LEFT JOIN soh ON soh.medicine_id = m.medicine_id
WHERE coalesce(soh.stock_on_hand, 0) < {threshold}
ORDER BY stock_on_hand, m.medicine_id NULLS LAST, m.name
"""

MONTHLY_STOCK_LEDGER_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '{first_month}', DATE '{last_month}',
                                              INTERVAL 1 MONTH))::date AS month_start),
grid AS (SELECT m.medicine_id, m.name, mo.month_start FROM medicine m CROSS JOIN months mo),
f AS (
  SELECT g.medicine_id, g.name, g.month_start,
    coalesce((SELECT sum(purchase_quantity) FROM purchase_stock ps
              WHERE ps.medicine_id = g.medicine_id AND ps.purchase_date < g.month_start), 0)
    - coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
                JOIN pharmacy_sale s ON si.sale_id = s.sale_id
                WHERE si.medicine_id = g.medicine_id AND s.sale_datetime < g.month_start), 0)
      AS opening_stock,
    coalesce((SELECT sum(purchase_quantity) FROM purchase_stock ps
              WHERE ps.medicine_id = g.medicine_id AND ps.purchase_date >= g.month_start
                AND ps.purchase_date < g.month_start + INTERVAL 1 MONTH), 0) AS purchases,
    coalesce((SELECT sum(si.sold_quantity) FROM pharmacy_sale_item si
              JOIN pharmacy_sale s ON si.sale_id = s.sale_id
              WHERE si.medicine_id = g.medicine_id AND s.sale_datetime >= g.month_start
                AND s.sale_datetime < g.month_start + INTERVAL 1 MONTH), 0) AS sales
  FROM grid g)
SELECT medicine_id, name, month_start, opening_stock::bigint AS opening_stock,
       purchases::bigint AS purchases, sales::bigint AS sales,
       (opening_stock + purchases - sales)::bigint AS closing_stock
FROM f
ORDER BY name, medicine_id NULLS LAST, month_start
"""

_BATCHES = """
WITH b AS (
  SELECT batch_no, medicine_id, sum(purchase_quantity) AS bought, min(expiry_date) AS expiry_date,
         sum(purchase_price)::double / nullif(count(purchase_price), 0) AS unit_cost
  FROM purchase_stock WHERE purchase_date <= DATE '{as_of}' GROUP BY 1, 2),
s AS (
  SELECT si.batch_no, si.medicine_id, sum(si.sold_quantity) AS sold
  FROM pharmacy_sale_item si JOIN pharmacy_sale s ON si.sale_id = s.sale_id
  WHERE s.sale_datetime < DATE '{as_of}' + INTERVAL 1 DAY GROUP BY 1, 2),
bs AS (
  SELECT b.batch_no, b.medicine_id, b.bought::bigint AS purchased_qty,
         coalesce(s.sold, 0)::bigint AS sold_qty,
         (b.bought - coalesce(s.sold, 0))::bigint AS remaining_qty, b.expiry_date,
         (b.expiry_date - DATE '{as_of}')::int AS days_to_expiry, b.unit_cost
  FROM b LEFT JOIN s ON s.batch_no = b.batch_no AND s.medicine_id = b.medicine_id)
"""

BATCH_STOCK_ON_HAND_SQL = _BATCHES + """
SELECT batch_no, medicine_id, purchased_qty, sold_qty, remaining_qty, expiry_date,
       days_to_expiry
FROM bs ORDER BY batch_no, medicine_id
"""

EXPIRED_STOCK_WRITEOFF_SQL = _BATCHES + """
SELECT batch_no, medicine_id, expiry_date, remaining_qty, unit_cost,
       remaining_qty::double * unit_cost AS writeoff_value
FROM bs WHERE expiry_date < DATE '{as_of}' AND remaining_qty > 0
ORDER BY expiry_date, batch_no, medicine_id
"""

STOCK_VALUATION_SQL = _BATCHES + """
SELECT medicine_id,
  coalesce(sum(CASE WHEN expiry_date IS NULL OR expiry_date >= DATE '{as_of}'
                    THEN remaining_qty END), 0)::bigint AS sellable_units,
  coalesce(sum(CASE WHEN expiry_date IS NULL OR expiry_date >= DATE '{as_of}'
                    THEN remaining_qty::double * unit_cost END), 0) AS sellable_value,
  coalesce(sum(CASE WHEN expiry_date < DATE '{as_of}' THEN remaining_qty END), 0)::bigint
    AS expired_units,
  coalesce(sum(CASE WHEN expiry_date < DATE '{as_of}'
                    THEN remaining_qty::double * unit_cost END), 0) AS expired_value
FROM bs WHERE remaining_qty > 0
GROUP BY 1 ORDER BY 1
"""
