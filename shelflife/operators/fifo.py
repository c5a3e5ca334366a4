"""First in, first out: every sale line costed by the oldest stock still left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import dbl
from shelflife.sources.tables import Tables

# Units in one block of a medicine's queue; purchases and sales meet block by block.
BLOCK_UNITS = 256
UNDATED = 1 << 40


def _day_number(day: Column) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint")


def _queued(rows: DataFrame, units: str, order: list[Column]) -> DataFrame:
    """Add ``start`` and ``stop``: the places of a row's ``units`` in its medicine's queue.

    Rows carry a ``share`` that rises along the queue. Sums per share place the shares, and each
    share is then sorted by itself, so a medicine on a tenth of all lines is no single task.
    """
    sums = rows.groupBy("medicine_id", "share").agg(F.sum(units).alias("units"))
    earlier = Window.partitionBy("medicine_id").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("medicine_id", "share", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"))
    up_to = Window.partitionBy("medicine_id", "share").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("stop", F.sum(units).over(up_to)).join(sums, ["medicine_id", "share"])
            .withColumn("stop", F.col("stop") + F.col("before"))
            .withColumn("start", F.col("stop") - F.col(units)).drop("before", "share"))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """One row for each block of the queue that a row's units reach into."""
    block = F.sequence(F.floor(F.col("start") / BLOCK_UNITS), F.floor((F.col("stop") - 1) / BLOCK_UNITS))
    return rows.withColumn("block", F.explode(block))


def fifo_stock_costs(t: Tables) -> DataFrame:
    """Cost and profit of each sale line if the units received first are sold first.

    Per medicine, received units queue by purchase date and sold units by time of sale; the n-th
    unit sold costs what the n-th unit received did, so no unit is used twice. Units sold beyond
    all received ones, or received without a price, stay uncosted, as do lines without a
    medicine. Lines loaded twice count once; returns and reversals play no part.

    Both queues are cut into blocks of 256 units. A block holds at most 256 lines and 256
    purchases, so matching them within the block stays small for any medicine.
    """
    bought = (t.purchase_stock.where("purchase_quantity > 0 and medicine_id is not null")
              .select("medicine_id", "purchase_quantity", "purchase_price", "purchase_date", "purchase_id",
                      F.coalesce(_day_number(F.col("purchase_date")), F.lit(UNDATED)).alias("share")))
    bought = _queued(bought, "purchase_quantity", [F.asc_nulls_last(c) for c in ("purchase_date", "purchase_id", "purchase_price")])
    received = _in_blocks(bought).select("medicine_id", "block", F.col("start").alias("from_unit"), F.col("stop").alias("to_unit"), "purchase_price")

    lines = (t.pharmacy_sale_item.where("sold_quantity > 0").select("sale_item_id", "sale_id", "medicine_id", "sold_quantity", "selling_price")
             .dropDuplicates(["sale_item_id"]))
    # Undated sales come last, in order of their lines' ids.
    share = F.coalesce(_day_number(F.to_date("sale_datetime")) * 24 + F.hour("sale_datetime"), F.lit(UNDATED) + F.shiftright("sale_item_id", 16))
    sold = (lines.where("medicine_id is not null")
            .join(t.pharmacy_sale.select("sale_id", "sale_datetime"), "sale_id", "left").withColumn("share", share).drop("sale_id"))
    sold = _in_blocks(_queued(sold, "sold_quantity", [F.asc_nulls_last("sale_datetime"), F.col("sale_item_id")]))

    first, last = F.col("block") * BLOCK_UNITS, (F.col("block") + 1) * BLOCK_UNITS
    shared = F.greatest(F.lit(0), F.least("stop", "to_unit", last) - F.greatest("start", "from_unit", first))
    units = F.when(F.col("purchase_price").isNotNull(), shared).otherwise(F.lit(0))
    costed = (sold.join(received, ["medicine_id", "block"], "left").withColumn("units", units)
              .groupBy("sale_item_id").agg(F.first("medicine_id").alias("medicine_id"), F.first("sold_quantity").alias("sold_quantity"),
                                           F.first("selling_price").alias("selling_price"), F.sum("units").alias("costed_units"),
                                           dbl(F.coalesce(F.sum(F.col("purchase_price") * F.col("units")), F.lit(0))).alias("fifo_cost")))
    uncosted = (lines.where("medicine_id is null")
                .select("sale_item_id", "medicine_id", "sold_quantity", "selling_price", F.lit(0).cast("bigint").alias("costed_units"), F.lit(0.0).alias("fifo_cost")))
    return (costed.unionByName(uncosted)
            .select("sale_item_id", "medicine_id", "sold_quantity", "costed_units", "fifo_cost",
                    (dbl("selling_price") * F.col("costed_units") - F.col("fifo_cost")).alias("fifo_profit")))


# Plain SQL for cross-checking in DuckDB: running totals over each whole queue, joined where they overlap.
FIFO_STOCK_COSTS_SQL = """
WITH r AS (
  SELECT medicine_id, purchase_price AS price, purchase_quantity AS q,
         sum(purchase_quantity) OVER (PARTITION BY medicine_id
           ORDER BY purchase_date NULLS LAST, purchase_id NULLS LAST, purchase_price NULLS LAST
           ROWS UNBOUNDED PRECEDING) AS stop
  FROM purchase_stock WHERE purchase_quantity > 0),
l AS (
  SELECT DISTINCT ON (sale_item_id) sale_item_id, sale_id, medicine_id, sold_quantity, selling_price
  FROM pharmacy_sale_item WHERE sold_quantity > 0),
s AS (
  SELECT l.*, sum(sold_quantity) OVER (PARTITION BY medicine_id
           ORDER BY sale_datetime NULLS LAST, sale_item_id ROWS UNBOUNDED PRECEDING) AS stop
  FROM l LEFT JOIN pharmacy_sale USING (sale_id)),
c AS (
  SELECT sale_item_id, sum(least(s.stop, r.stop) - greatest(s.stop - sold_quantity, r.stop - q)) AS units,
         sum((least(s.stop, r.stop) - greatest(s.stop - sold_quantity, r.stop - q)) * price) AS cost
  FROM s JOIN r ON r.medicine_id = s.medicine_id AND r.stop > s.stop - sold_quantity AND r.stop - q < s.stop
  WHERE price IS NOT NULL GROUP BY 1)
SELECT sale_item_id, medicine_id, sold_quantity, coalesce(units, 0)::BIGINT AS costed_units,
       coalesce(cost, 0)::DOUBLE AS fifo_cost,
       selling_price::DOUBLE * coalesce(units, 0)::DOUBLE - coalesce(cost, 0)::DOUBLE AS fifo_profit
FROM s LEFT JOIN c USING (sale_item_id)
"""
