"""Periods without stock and the sales that were probably lost in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import dbl
from shelflife.sources.tables import Tables


def stockout_periods(t: Tables, first_day, last_day) -> DataFrame:
    """Longest runs of days in [first_day, last_day] on which a catalogue medicine had no stock.

    Stock at the end of a day is all units purchased less all units sold up to it. A medicine
    counts from its first purchase on. ``daily_demand`` is what it sold per day while in stock,
    and ``lost_units`` what that makes over the run beyond what was sold anyway; both are null if
    it was never in stock.

    Only days on which stock changed are kept, at most one row per medicine and day of the range;
    what happened before a medicine's first day is folded into that day.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    bought = (t.purchase_stock.groupBy("medicine_id", F.col("purchase_date").alias("day"))
              .agg(F.sum("purchase_quantity").alias("change")))
    sales = t.pharmacy_sale.select("sale_id", F.to_date("sale_datetime").alias("day")).where(F.col("day") <= hi)
    sold = (t.pharmacy_sale_item.select("sale_id", "medicine_id", "sold_quantity").join(sales, "sale_id")
            .groupBy("medicine_id", "day").agg(F.sum("sold_quantity").alias("sold")))
    starts = (t.medicine.select("medicine_id").distinct()
              .join(bought.groupBy("medicine_id").agg(F.min("day").alias("start")), "medicine_id")
              .select("medicine_id", F.greatest("start", lo).alias("start")).where(F.col("start") <= hi))
    none = F.lit(0).cast("bigint")
    moves = (bought.where(F.col("day") <= hi).select("medicine_id", "day", "change", none.alias("sold"))
             .unionByName(sold.select("medicine_id", "day", (-F.col("sold")).alias("change"), "sold"))
             .join(starts, "medicine_id")
             .select("medicine_id", F.greatest("day", "start").alias("day"), "change",
                     F.when(F.col("day") >= F.col("start"), F.col("sold")).otherwise(none).alias("sold"))
             .unionByName(starts.select("medicine_id", F.col("start").alias("day"), none.alias("change"), none.alias("sold"))))
    own = Window.partitionBy("medicine_id")
    in_order = own.orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    spells = (moves.groupBy("medicine_id", "day").agg(F.sum("change").alias("change"), F.sum("sold").alias("sold"))
              .withColumn("is_out", F.sum("change").over(so_far) <= 0)
              .withColumn("days", F.datediff(F.coalesce(F.lead("day").over(in_order), F.date_add(hi, 1)), "day"))
              .withColumn("turns", (F.col("is_out") != F.lag("is_out", 1, False).over(in_order)).cast("int"))
              .withColumn("run", F.sum("turns").over(so_far))
              .withColumn("daily_demand", F.try_divide(dbl(F.sum(F.when(~F.col("is_out"), F.col("sold"))).over(own)),
                                                       dbl(F.sum(F.when(~F.col("is_out"), F.col("days"))).over(own)))))
    lost = F.greatest(F.lit(0.0), F.col("daily_demand") * F.col("days") - F.col("units_sold"))
    return (spells.where("is_out").groupBy("medicine_id", "run")
            .agg(F.min("day").alias("start_day"), F.sum("days").cast("int").alias("days"),
                 F.sum("sold").alias("units_sold"), F.first("daily_demand").alias("daily_demand"))
            .select("medicine_id", "start_day", F.expr("date_add(start_day, days - 1)").alias("end_day"), "days",
                    "units_sold", "daily_demand",
                    F.when(F.col("daily_demand").isNotNull(), F.round(lost, 6)).alias("lost_units"))
            .orderBy("medicine_id", "start_day"))


# Plain SQL for cross-checking in DuckDB: the stock of every single day.
STOCKOUT_PERIODS_SQL = """
WITH b AS (SELECT medicine_id, purchase_date AS day, sum(purchase_quantity) AS q FROM purchase_stock GROUP BY 1, 2),
s AS (SELECT medicine_id, sale_datetime::DATE AS day, sum(sold_quantity) AS q
      FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id) WHERE sale_datetime IS NOT NULL GROUP BY 1, 2),
c AS (SELECT medicine_id, greatest(min(day), DATE '{start}') AS since
      FROM b WHERE medicine_id IN (SELECT medicine_id FROM medicine) GROUP BY 1),
d AS (SELECT medicine_id, unnest(generate_series(since, DATE '{end}', INTERVAL 1 DAY))::DATE AS day FROM c),
m AS (SELECT medicine_id, day, q, 0 AS sold FROM b UNION ALL SELECT medicine_id, day, -q, q FROM s
      UNION ALL SELECT medicine_id, day, 0, 0 FROM d),
r AS (SELECT medicine_id, day, sum(sum(q)) OVER (PARTITION BY medicine_id ORDER BY day) AS stock, sum(sold) AS sold
      FROM m GROUP BY 1, 2),
x AS (SELECT r.*, stock <= 0 AS is_out FROM r JOIN d USING (medicine_id, day)),
y AS (SELECT *, day - (row_number() OVER (PARTITION BY medicine_id, is_out ORDER BY day))::INT AS run,
             sum(sold) FILTER (NOT is_out) OVER (PARTITION BY medicine_id)::DOUBLE
             / count(*) FILTER (NOT is_out) OVER (PARTITION BY medicine_id) AS demand FROM x)
SELECT medicine_id, min(day) AS start_day, max(day) AS end_day, count(*)::INT AS days, sum(sold)::BIGINT AS units_sold,
       any_value(demand) AS daily_demand,
       CASE WHEN any_value(demand) IS NOT NULL
            THEN round(greatest(0, any_value(demand) * count(*) - sum(sold)::DOUBLE), 6) END AS lost_units
FROM y WHERE is_out GROUP BY medicine_id, run ORDER BY 1, 2
"""
