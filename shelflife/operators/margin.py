"""Margin and discount reports, costing sale lines at their batch's purchase price.

A line joins purchase rows on (batch_no, medicine_id); a line matching k rows
counts k times and an unmatched line counts once at cost 0. Instead of joining
every line, lines and purchases are each summed per batch key first, and the
per-key totals are combined exactly:

    profit = k * sum(price * qty) - sum(cost) * sum(qty)
    units  = k * sum(qty)

(k = 1 and sum(cost) = 0 for a key without purchases). The shuffle then moves
one row per batch key instead of one per line, and hot medicines collapse in
the map-side partial aggregate.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import dbl, gross, pct, ratio
from shelflife.sources.tables import Tables

BATCH_KEY = ["batch_no", "medicine_id"]


def line_sums_by_batch(lines: DataFrame) -> DataFrame:
    """Per batch key: gross, costable units, all units and discount of its lines.

    ``g`` sums price * qty; ``qp`` sums qty over the same lines (price and qty
    both present), so a key's cost share is ``cost * qp``; ``units`` sums qty
    over all lines; ``disc`` sums discounts with nulls as 0.
    """
    g = gross()
    return (lines.groupBy(*BATCH_KEY)
            .agg(F.sum(g).alias("g"),
                 F.sum(F.when(g.isNotNull(), F.col("sold_quantity"))).alias("qp"),
                 F.sum("sold_quantity").alias("units"),
                 F.sum(F.coalesce("discount_amount", F.lit(0))).alias("disc"),
                 F.count(F.lit(1)).alias("n_lines")))


def purchase_sums_by_batch(purchases: DataFrame) -> DataFrame:
    """Per batch key: matching purchase rows ``k`` and their summed cost (null as 0)."""
    return (purchases.groupBy(*BATCH_KEY)
            .agg(F.count(F.lit(1)).alias("k"),
                 F.sum(F.coalesce("purchase_price", F.lit(0))).alias("cost")))


def costed_by_medicine(t: Tables) -> DataFrame:
    """Per line medicine_id (null included): gross, profit, units and discount.

    Counts each line once per matching purchase row, as the batch-costed
    reports do.
    """
    keyed = line_sums_by_batch(t.pharmacy_sale_item).join(
        purchase_sums_by_batch(t.purchase_stock), BATCH_KEY, "left")
    k = F.coalesce("k", F.lit(1))
    cost = F.coalesce("cost", F.lit(0))
    return (keyed.groupBy("medicine_id")
            .agg(F.sum(k * F.col("g")).alias("gross"),
                 F.sum(k * F.col("g") - cost * F.col("qp")).alias("profit"),
                 F.sum(k * F.col("units")).alias("units"),
                 F.sum(k * F.col("disc")).alias("disc")))


def medicine_margin(t: Tables) -> DataFrame:
    """Gross profit, units and margin % per catalogue (medicine_id, name).

    Margin is a ratio of sums: ``profit / gross * 100``, null when gross is 0.
    Lines of unknown medicines drop out (inner catalogue join).
    """
    grouped = (costed_by_medicine(t)
               .join(t.medicine.select("medicine_id", "name"), "medicine_id")
               .groupBy("medicine_id", "name")
               .agg(F.sum("profit").alias("profit"), F.sum("units").alias("units"),
                    F.sum("gross").alias("gross")))
    return (grouped.select("medicine_id", "name", dbl("profit").alias("total_gross_profit"),
                           F.col("units").cast("bigint").alias("total_units_sold"),
                           pct("profit", "gross").alias("avg_margin_pct"))
            .orderBy(F.desc_nulls_last("avg_margin_pct"), F.asc_nulls_last("medicine_id"),
                     F.asc_nulls_last("name")))


def discount_impact(t: Tables) -> DataFrame:
    """Every (line medicine_id, name) group with positive gross: discount share and margin.

    Unknown medicines are kept under the name 'UNKNOWN'.
    """
    named = costed_by_medicine(t).join(
        t.medicine.select("medicine_id", "name"), "medicine_id", "left")
    grouped = (named.groupBy("medicine_id", "name")
               .agg(F.sum("gross").alias("gross"), F.sum("disc").alias("disc"),
                    F.sum("units").alias("units"), F.sum("profit").alias("profit"))
               .where(F.col("gross") > 0))
    return grouped.select(
        "medicine_id", F.coalesce("name", F.lit("UNKNOWN")).alias("name"),
        dbl("gross").alias("gross_sales_value"), dbl("disc").alias("total_discount"),
        pct("disc", "gross").alias("avg_discount_pct"),
        F.col("units").cast("bigint").alias("total_qty_sold"),
        dbl("profit").alias("total_profit"), pct("profit", "gross").alias("margin_pct"))


def _discount_order():
    return [F.desc_nulls_last("avg_discount_pct"), F.asc_nulls_last("medicine_id"),
            F.asc_nulls_last("name")]


def high_discount_impact(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` medicine groups with the highest discount share of gross sales."""
    return discount_impact(t).orderBy(*_discount_order()).limit(n)


def discount_margin_flags(t: Tables, min_discount_pct: float = 5,
                          max_margin_pct: float = 30) -> DataFrame:
    """Medicine groups discounted above one bound while their margin is under the other."""
    return (discount_impact(t)
            .where((F.col("avg_discount_pct") > min_discount_pct)
                   & (F.col("margin_pct") < max_margin_pct))
            .orderBy(*_discount_order()))


def discount_effect(t: Tables) -> DataFrame:
    """Per medicine, lines sold with and without a discount: how many, their mean units and mean profit.

    Counts lines with a price and units above 0. Profit is net of the discount and costs a line at
    the mean purchase price of its batch; lines without such a price stay out of the mean profit.
    Lines are summed per batch before they meet its price.
    """
    is_discounted = F.coalesce(F.col("discount_amount") > 0, F.lit(False))
    lines = (t.pharmacy_sale_item.where("medicine_id is not null and selling_price is not null and sold_quantity > 0")
             .groupBy(*BATCH_KEY, is_discounted.alias("is_discounted"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("sold_quantity").alias("units"),
                  dbl(F.sum(gross() - F.when(is_discounted, F.col("discount_amount")).otherwise(0))).alias("takings")))
    costs = t.purchase_stock.groupBy(*BATCH_KEY).agg(F.avg(dbl("purchase_price")).alias("unit_cost")).where("unit_cost is not null")
    costed = lines.join(costs, BATCH_KEY, "left").withColumn("profit", F.col("takings") - F.col("unit_cost") * F.col("units"))

    def total(column, discounted: bool):
        return F.sum(F.when(F.col("is_discounted") == discounted, column))

    kinds = {"discounted": True, "full_price": False}
    has_cost = F.when(F.col("profit").isNotNull(), F.col("n_lines"))
    return costed.groupBy("medicine_id").agg(
        *[F.coalesce(total(F.col("n_lines"), kind), F.lit(0)).alias(f"{name}_lines") for name, kind in kinds.items()],
        *[ratio(total(F.col("units"), kind), total(F.col("n_lines"), kind)).alias(f"{name}_units_per_line") for name, kind in kinds.items()],
        *[ratio(total(F.col("profit"), kind), total(has_cost, kind)).alias(f"{name}_profit_per_line") for name, kind in kinds.items()])


def margin_by_medicine_id(t: Tables) -> DataFrame:
    """Batch-costed margin % per line medicine_id (no catalogue join)."""
    return costed_by_medicine(t).select("medicine_id", pct("profit", "gross").alias("margin_pct"))


# ---------------------------------------------------------------------------
# Fallback costs for lines whose batch was never purchased.

def _sale_dates(t: Tables, lines: DataFrame) -> DataFrame:
    """Attach each line's sale date; null when the sale is missing or undated."""
    sales = t.pharmacy_sale.select("sale_id", F.to_date("sale_datetime").alias("sale_date"))
    return lines.join(sales, "sale_id", "left")


def latest_price_asof(purchases: DataFrame, keys: DataFrame) -> DataFrame:
    """As-of lookup: for each (medicine_id, sale_date) in ``keys``, the price of the
    latest purchase of that medicine on or before the date.

    Ties on a date go to the highest purchase_id (null ids lowest). Purchases
    are first reduced to one row per (medicine, date); the distinct key dates
    are merged in and a running ``last(ignorenulls)`` over each medicine's
    dates carries the price forward. Each window partition holds one
    medicine's distinct dates, which the calendar bounds, so hot medicines do
    not make it grow with sales volume.
    """
    best = (purchases.where(F.col("purchase_price").isNotNull())
            .groupBy("medicine_id", F.col("purchase_date").alias("d"))
            .agg(F.max(F.struct(F.col("purchase_id").isNotNull(), F.col("purchase_id"),
                                F.col("purchase_price"))).alias("best"))
            .select("medicine_id", "d", F.col("best.purchase_price").alias("price"),
                    F.lit(0).alias("is_key")))
    wanted = (keys.where(F.col("sale_date").isNotNull() & F.col("medicine_id").isNotNull())
              .select("medicine_id", F.col("sale_date").alias("d")).distinct()
              .select("medicine_id", "d", F.lit(None).cast(best.schema["price"].dataType)
                      .alias("price"), F.lit(1).alias("is_key")))
    w = (Window.partitionBy("medicine_id").orderBy("d", "is_key")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (best.unionByName(wanted)
            .withColumn("asof_price", F.last("price", ignorenulls=True).over(w))
            .where(F.col("is_key") == 1)
            .select("medicine_id", F.col("d").alias("sale_date"), "asof_price"))


def median_price_window(purchases: DataFrame, keys: DataFrame, days: int = 365) -> DataFrame:
    """Exact median purchase price per (medicine_id, sale_date) over the ``days`` before.

    Purchases are first counted per (medicine, date, price). The wanted dates join them as rows
    without a price, and each row takes the counted median over the ``days`` up to its date; so
    no date is paired with the purchases it looks back on.
    """
    counted = (purchases.where(F.col("purchase_price").isNotNull())
               .groupBy("medicine_id", F.col("purchase_date").alias("day"), dbl("purchase_price").alias("price"))
               .agg(F.count(F.lit(1)).alias("n")))
    wanted = (keys.where(F.col("sale_date").isNotNull() & F.col("medicine_id").isNotNull())
              .select("medicine_id", F.col("sale_date").alias("day"), F.lit(None).cast("double").alias("price"),
                      F.lit(1).cast("long").alias("n")).distinct())
    before = Window.partitionBy("medicine_id").orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    return (counted.unionByName(wanted).withColumn("median_price", F.percentile("price", 0.5, F.col("n")).over(before))
            .where(F.col("price").isNull()).select("medicine_id", F.col("day").alias("sale_date"), "median_price"))


def cost_fallback_latest(t: Tables) -> DataFrame:
    """Unmatched sale lines priced at their medicine's latest purchase on or before the sale date.

    ``cost_source`` is 'latest' when such a purchase exists, else 'none'.
    """
    from shelflife.operators.checks import unmatched_sale_items

    lines = _sale_dates(t, unmatched_sale_items(t))
    prices = latest_price_asof(t.purchase_stock, lines)
    out = lines.join(prices, ["medicine_id", "sale_date"], "left")
    return out.select(
        "sale_item_id", "sale_id", "medicine_id", "batch_no", "sold_quantity", "selling_price",
        "sale_date", dbl("asof_price").alias("fallback_cost"),
        F.when(F.col("asof_price").isNotNull(), F.lit("latest")).otherwise(F.lit("none"))
        .alias("cost_source"))


def cost_fallback_median(t: Tables, days: int = 365) -> DataFrame:
    """Unmatched sale lines priced at the median purchase price of the ``days`` before the sale."""
    from shelflife.operators.checks import unmatched_sale_items

    lines = _sale_dates(t, unmatched_sale_items(t))
    medians = median_price_window(t.purchase_stock, lines, days)
    out = lines.join(medians, ["medicine_id", "sale_date"], "left")
    return out.select(
        "sale_item_id", "sale_id", "medicine_id", "batch_no", "sold_quantity", "selling_price",
        "sale_date", F.col("median_price").alias("fallback_cost"),
        F.when(F.col("median_price").isNotNull(), F.lit("median")).otherwise(F.lit("none"))
        .alias("cost_source"))


def margin_with_fallback_cost(t: Tables) -> DataFrame:
    """Medicine margin where lines with no purchased batch cost the latest earlier price.

    Joined rows still without a cost, or with a null price or quantity, are
    left out of profit, units and the margin base and counted in
    ``uncosted_rows``. Matched lines are combined per batch key; only the
    unmatched lines are priced one by one.
    """
    lines = t.pharmacy_sale_item
    g = gross()
    keyed_lines = (lines.groupBy(*BATCH_KEY)
                   .agg(F.sum(g).alias("g"),
                        F.sum(F.when(g.isNotNull(), F.col("sold_quantity"))).alias("qp"),
                        F.count(g).alias("n_valid"), F.count(F.lit(1)).alias("n_all")))
    keyed_buys = (t.purchase_stock.groupBy(*BATCH_KEY)
                  .agg(F.count("purchase_price").alias("k_cost"),
                       F.count(F.lit(1)).alias("k_all"),
                       F.sum("purchase_price").alias("cost")))
    costed = F.col("k_cost") > 0
    matched = (keyed_lines.join(keyed_buys, BATCH_KEY)
               .select("medicine_id",
                       F.when(costed, F.col("k_cost") * F.col("g")).alias("gross"),
                       F.when(costed, F.col("k_cost") * F.col("g")
                              - F.col("cost") * F.col("qp")).alias("profit"),
                       F.when(costed, F.col("k_cost") * F.col("qp")).alias("units"),
                       (F.col("k_all") * F.col("n_all") - F.col("k_cost") * F.col("n_valid"))
                       .alias("uncosted")))
    loose = _sale_dates(t, lines.join(t.purchase_stock.select(*BATCH_KEY).distinct(),
                                      BATCH_KEY, "left_anti"))
    prices = latest_price_asof(t.purchase_stock, loose)
    priced = loose.join(prices, ["medicine_id", "sale_date"], "left")
    ok = g.isNotNull() & F.col("asof_price").isNotNull()
    unmatched = priced.select(
        "medicine_id",
        F.when(ok, g).alias("gross"),
        F.when(ok, (F.col("selling_price") - F.col("asof_price")) * F.col("sold_quantity"))
        .alias("profit"),
        F.when(ok, F.col("sold_quantity")).alias("units"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).alias("uncosted"))
    per_med = (matched.unionByName(unmatched).groupBy("medicine_id")
               .agg(F.sum("gross").alias("gross"), F.sum("profit").alias("profit"),
                    F.sum("units").alias("units"), F.sum("uncosted").alias("uncosted")))
    grouped = (per_med.join(t.medicine.select("medicine_id", "name"), "medicine_id")
               .groupBy("medicine_id", "name")
               .agg(F.sum("profit").alias("profit"), F.sum("units").alias("units"),
                    F.sum("gross").alias("gross"), F.sum("uncosted").alias("uncosted")))
    return (grouped.select("medicine_id", "name", dbl("profit").alias("total_gross_profit"),
                           F.col("units").cast("bigint").alias("total_units_sold"),
                           pct("profit", "gross").alias("avg_margin_pct"),
                           F.col("uncosted").cast("bigint").alias("uncosted_rows"))
            .orderBy(F.desc_nulls_last("avg_margin_pct"), F.asc_nulls_last("medicine_id"),
                     F.asc_nulls_last("name")))


# Plain SQL: the line-level statements, for cross-checking in DuckDB.
MARGIN_WITH_FALLBACK_COST_SQL = """
WITH j AS (
  SELECT si.*, ps.purchase_id, ps.purchase_price, ps.batch_no AS ps_batch,
         s.sale_datetime::date AS sale_date, row_number() OVER () AS rid
  FROM pharmacy_sale_item si
  LEFT JOIN purchase_stock ps ON si.batch_no = ps.batch_no AND si.medicine_id = ps.medicine_id
  LEFT JOIN pharmacy_sale s ON si.sale_id = s.sale_id),
cand AS (
  SELECT j.rid, ps.purchase_price,
         row_number() OVER (PARTITION BY j.rid
                            ORDER BY ps.purchase_date DESC, ps.purchase_id DESC NULLS LAST) AS rn
  FROM j JOIN purchase_stock ps
    ON j.ps_batch IS NULL AND ps.medicine_id = j.medicine_id
   AND ps.purchase_price IS NOT NULL AND ps.purchase_date <= j.sale_date),
c AS (
  SELECT j.*, CASE WHEN j.ps_batch IS NULL THEN cand.purchase_price ELSE j.purchase_price END
           AS cost
  FROM j LEFT JOIN cand ON cand.rid = j.rid AND cand.rn = 1),
ok AS (
  SELECT c.*, (cost IS NOT NULL AND selling_price IS NOT NULL AND sold_quantity IS NOT NULL)
           AS costed
  FROM c)
SELECT m.medicine_id, m.name,
       sum(CASE WHEN costed THEN (selling_price - cost) * sold_quantity END)::double
         AS total_gross_profit,
       sum(CASE WHEN costed THEN sold_quantity END)::bigint AS total_units_sold,
       sum(CASE WHEN costed THEN (selling_price - cost) * sold_quantity END)::double
         / nullif(sum(CASE WHEN costed THEN selling_price * sold_quantity END), 0)::double
         * 100.0 AS avg_margin_pct,
       sum(CASE WHEN costed THEN 0 ELSE 1 END)::bigint AS uncosted_rows
FROM ok JOIN medicine m ON ok.medicine_id = m.medicine_id
GROUP BY 1, 2
ORDER BY avg_margin_pct DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST
"""
