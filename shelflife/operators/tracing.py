"""Following batches: who received them, and whether the movement feed agrees with the books."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.checks import BATCH_KEY
from shelflife.operators.linkage import typed_form
from shelflife.sources.tables import Tables

# A task keeps its lines in several hash tables at once, some hundred bytes a line.
TASK_LINES = 500_000


def batch_customer_trace(t: Tables) -> DataFrame:
    """The customers who received each batch, with their sales, units and last purchase, for recalls.

    Case and spaces in batch numbers don't matter, and a line loaded twice counts once. Anonymous
    buyers and lines whose sale is missing are one row per batch, without customer_id.

    The lines move once, to their sale; copies, units per sale and the sale's customer are all settled there.
    The number of tasks follows the number of lines, so that a task's memory doesn't.
    """
    tasks = t.pharmacy_sale_item.count() // TASK_LINES + 1
    tasks = max(tasks, t.pharmacy_sale_item.sparkSession.sparkContext.defaultParallelism)
    lines = (t.pharmacy_sale_item.where("batch_no is not null and medicine_id is not null")
             .select("sale_item_id", "sale_id", typed_form("batch_no").alias("batch_no"), "medicine_id", "sold_quantity")
             .repartition(tasks, "sale_id").distinct())
    per_sale = lines.groupBy("sale_id", *BATCH_KEY).agg(F.sum("sold_quantity").alias("units"))
    return (per_sale.join(t.pharmacy_sale.select("sale_id", "customer_id", "sale_datetime"), "sale_id", "left")
            .groupBy("batch_no", "medicine_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"), F.max("sale_datetime").alias("last_sale")))


def stock_reconciliation(t: Tables) -> DataFrame:
    """Batches whose units in the movement feed differ from those purchased or sold by the books.

    A movement delivered again counts once, as it first arrived; so does a sale line loaded twice.
    Rows without a batch number form one group per medicine. Gaps are feed less books.
    """
    first = F.min(F.struct("received_at", "kind", "quantity", *BATCH_KEY)).alias("first")
    moves = t.stock_move.groupBy("move_id").agg(first).select("first.*")
    lines = t.pharmacy_sale_item.select("sale_item_id", *BATCH_KEY, "sold_quantity").distinct()
    units = [moves.select(*BATCH_KEY, F.expr("if(kind = 'purchase', quantity, 0)").alias("feed_purchased"), F.expr("if(kind = 'sale', quantity, 0)").alias("feed_sold")),
             t.purchase_stock.select(*BATCH_KEY, F.col("purchase_quantity").alias("booked_purchased")),
             lines.select(*BATCH_KEY, F.col("sold_quantity").alias("booked_sold"))]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("feed_purchased", "booked_purchased", "feed_sold", "booked_sold")]
    return (reduce(partial(DataFrame.unionByName, allowMissingColumns=True), units).groupBy(*BATCH_KEY).agg(*sums)
            .select("batch_no", "medicine_id", "feed_purchased", "booked_purchased", F.expr("feed_purchased - booked_purchased").alias("purchased_gap"),
                    "feed_sold", "booked_sold", F.expr("feed_sold - booked_sold").alias("sold_gap"))
            .where("purchased_gap <> 0 or sold_gap <> 0"))
