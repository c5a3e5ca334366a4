"""Data checks on the raw tables. They count or list problems; no report filters by them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import gross
from shelflife.sources.tables import Tables

BATCH_KEY = ["batch_no", "medicine_id"]


def _check(df: DataFrame, name: str, condition) -> DataFrame:
    """One row (check_name, cnt) counting rows of ``df`` where ``condition`` holds."""
    return df.agg(F.count_if(condition).alias("cnt")).select(
        F.lit(name).alias("check_name"), F.col("cnt").cast("bigint").alias("cnt"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_key_checks(t: Tables) -> DataFrame:
    """Catalogue rows with a missing medicine or supplier id; always two rows."""
    return _union([
        _check(t.medicine, "medicine_id_null", F.col("medicine_id").isNull()),
        _check(t.supplier_dim, "supplier_id_null", F.col("supplier_id").isNull()),
    ])


def negative_quantity_checks(t: Tables) -> DataFrame:
    """Purchase rows and sale lines with a negative quantity; always two rows."""
    return _union([
        _check(t.purchase_stock, "negative_purchase_qty", F.col("purchase_quantity") < 0),
        _check(t.pharmacy_sale_item, "negative_sell_qty", F.col("sold_quantity") < 0),
    ])


def sale_date_range(t: Tables) -> DataFrame:
    """Earliest and latest non-null sale time, implausible values included."""
    return t.pharmacy_sale.agg(F.min("sale_datetime").alias("first_sale"),
                               F.max("sale_datetime").alias("last_sale"))


def unmatched_sale_items(t: Tables) -> DataFrame:
    """Sale lines whose (batch_no, medicine_id) matches no purchased batch.

    As in the plain left join with a null test on ``purchase_id``, a line is
    returned once when nothing matches and once per matching purchase row whose
    id is null. Purchases are reduced to one row per batch key, so lines join
    an aggregate rather than every purchase row.
    """
    per_key = (t.purchase_stock.groupBy(*BATCH_KEY)
               .agg(F.count_if(F.col("purchase_id").isNull()).alias("null_ids")))
    copies = F.coalesce(F.col("null_ids"), F.lit(1)).cast("int")
    return (t.pharmacy_sale_item.join(per_key, BATCH_KEY, "left")
            .select("sale_item_id", "sale_id", "medicine_id", "batch_no", "sold_quantity",
                    "selling_price", F.explode(F.array_repeat(F.lit(1), copies)).alias("_c"))
            .drop("_c"))


def control_totals(t: Tables) -> DataFrame:
    """Units over all sale lines and the number of sale rows, in one row."""
    txn = t.pharmacy_sale.agg(F.count(F.lit(1))).scalar()
    return t.pharmacy_sale_item.agg(
        F.sum("sold_quantity").cast("bigint").alias("total_units_sold")).select(
        "total_units_sold", txn.cast("bigint").alias("total_sales_txn"))


ID_COLUMNS = {
    "medicine": "medicine_id",
    "supplier_dim": "supplier_id",
    "purchase_stock": "purchase_id",
    "pharmacy_sale": "sale_id",
    "pharmacy_sale_item": "sale_item_id",
    "stock_move": "move_id",
}


def _key_stats(name: str, df: DataFrame, id_col: str) -> DataFrame:
    """Null, repeated and copied ids of one table from a single scan.

    Rows are first counted per id and content (exact copies fold together), then per id; both
    statistics come from that one aggregate. Two 64-bit hashes stand for a row's content, so
    long texts are not shuffled. They skip nulls, so which columns are null is hashed too.
    """
    cells = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    content = [F.xxhash64(F.lit(seed), *cells).alias(f"content_{seed}") for seed in (1, 2)]
    rows = df.groupBy(id_col, *content).agg(F.count(F.lit(1)).alias("n"))
    per_id = rows.groupBy(id_col).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies"))
    has_id = F.col(id_col).isNotNull()
    stats = per_id.agg(
        F.sum(F.when(~has_id, F.col("n"))).alias("null_ids"),
        F.count_if(has_id & (F.col("n") > 1)).alias("repeated_ids"),
        F.sum(F.when(has_id, F.col("n") - 1)).alias("extra_rows"),
        F.sum("copies").alias("exact_repeats"))
    return stats.select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("null_ids", "repeated_ids", "extra_rows", "exact_repeats")])


def duplicate_key_checks(t: Tables) -> DataFrame:
    """Per table: rows with a null id, ids held by several rows, their extra rows, exact copies."""
    frames = t.as_dict()
    return _union([_key_stats(name, frames[name], col) for name, col in ID_COLUMNS.items()])


def duplicate_batch_keys(t: Tables) -> DataFrame:
    """Batch keys received in more than one purchase row."""
    return (t.purchase_stock.groupBy(*BATCH_KEY)
            .agg(F.count(F.lit(1)).alias("purchase_rows"),
                 F.sum("purchase_quantity").cast("bigint").alias("total_quantity"),
                 F.countDistinct("expiry_date").alias("distinct_expiry_dates"),
                 F.min("purchase_date").alias("first_purchase_date"),
                 F.max("purchase_date").alias("last_purchase_date"))
            .where(F.col("purchase_rows") >= 2)
            .orderBy(F.desc("purchase_rows"), F.asc_nulls_last("batch_no"),
                     F.asc_nulls_last("medicine_id")))


RULES = ["null_medicine", "unknown_medicine", "orphan_sale", "null_batch", "unmatched_batch",
         "negative_quantity", "zero_quantity", "null_price", "discount_over_gross"]


def flag_sale_items(t: Tables) -> DataFrame:
    """Every stored line row with ``reasons``: the array of validation rules it fails.

    Lookups are semi-joins against distinct keys: catalogue ids, sale ids and
    purchased batch keys.
    """
    known_meds = t.medicine.select("medicine_id").where(F.col("medicine_id").isNotNull()) \
        .distinct().withColumn("_med", F.lit(True))
    known_sales = t.pharmacy_sale.select("sale_id").distinct().withColumn("_sale", F.lit(True))
    known_batches = t.purchase_stock.select(*BATCH_KEY).distinct().withColumn("_batch", F.lit(True))
    lines = (t.pharmacy_sale_item
             .join(known_meds, "medicine_id", "left")
             .join(known_sales, "sale_id", "left")
             .join(known_batches, BATCH_KEY, "left"))
    c = F.col
    checks = {
        "null_medicine": c("medicine_id").isNull(),
        "unknown_medicine": c("medicine_id").isNotNull() & c("_med").isNull(),
        "orphan_sale": c("_sale").isNull(),
        "null_batch": c("batch_no").isNull(),
        "unmatched_batch": c("batch_no").isNotNull() & c("_batch").isNull(),
        "negative_quantity": c("sold_quantity") < 0,
        "zero_quantity": c("sold_quantity") == 0,
        "null_price": c("selling_price").isNull(),
        "discount_over_gross": c("discount_amount") > gross(),
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return (lines.select(*t.pharmacy_sale_item.columns, reasons.alias("reasons")))


def validate_sale_items(t: Tables) -> DataFrame:
    """One row per (sale_item_id, failed rule) with the number of stored rows failing it."""
    return (flag_sale_items(t)
            .select("sale_item_id", F.explode("reasons").alias("reason"))
            .groupBy("sale_item_id", "reason")
            .agg(F.count(F.lit(1)).alias("row_count")))


def _dated_lines(t: Tables) -> DataFrame:
    sales = (t.pharmacy_sale.where(F.col("sale_datetime").isNotNull())
             .select("sale_id", F.to_date("sale_datetime").alias("sale_date")))
    return t.pharmacy_sale_item.join(sales, "sale_id")


def expired_batch_sales(t: Tables) -> DataFrame:
    """Sale lines sold after the latest expiry date of the batch they cite."""
    expiry = (t.purchase_stock.groupBy(*BATCH_KEY)
              .agg(F.max("expiry_date").alias("expiry_date"))
              .where(F.col("expiry_date").isNotNull()))
    return (_dated_lines(t).join(expiry, BATCH_KEY)
            .where(F.col("sale_date") > F.col("expiry_date"))
            .select("sale_item_id", "sale_id", "medicine_id", "batch_no", "sale_date",
                    "expiry_date",
                    F.datediff("sale_date", "expiry_date").alias("days_past_expiry"),
                    "sold_quantity"))


def sale_before_purchase(t: Tables) -> DataFrame:
    """Sale lines dated before their batch was first received."""
    first = (t.purchase_stock.groupBy(*BATCH_KEY)
             .agg(F.min("purchase_date").alias("first_purchase_date")))
    return (_dated_lines(t).join(first, BATCH_KEY)
            .where(F.col("sale_date") < F.col("first_purchase_date"))
            .select("sale_item_id", "sale_id", "medicine_id", "batch_no", "sale_date",
                    "first_purchase_date",
                    F.datediff("first_purchase_date", "sale_date").alias("days_early")))


def data_quality_counts(t: Tables) -> DataFrame:
    """The five standing data-quality counts as (check_name, cnt) rows."""
    unmatched = _check(unmatched_sale_items(t), "unmatched_sale_items", F.lit(True))
    return _union([null_key_checks(t), negative_quantity_checks(t), unmatched])


# Plain SQL for cross-checking in DuckDB.
NULL_KEY_CHECKS_SQL = """
SELECT 'medicine_id_null' AS check_name, count(*) AS cnt FROM medicine WHERE medicine_id IS NULL
UNION ALL
SELECT 'supplier_id_null', count(*) FROM supplier_dim WHERE supplier_id IS NULL
"""

NEGATIVE_QUANTITY_CHECKS_SQL = """
SELECT 'negative_purchase_qty' AS check_name, count(*) AS cnt
FROM purchase_stock WHERE purchase_quantity < 0
UNION ALL
SELECT 'negative_sell_qty', count(*) FROM pharmacy_sale_item WHERE sold_quantity < 0
"""

SALE_DATE_RANGE_SQL = """
SELECT min(sale_datetime) AS first_sale, max(sale_datetime) AS last_sale FROM pharmacy_sale
"""

CONTROL_TOTALS_SQL = """
SELECT (SELECT sum(sold_quantity) FROM pharmacy_sale_item)::bigint AS total_units_sold,
       (SELECT count(*) FROM pharmacy_sale)::bigint AS total_sales_txn
"""

_KEY_STATS = """
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table} WHERE {id} IS NULL) AS null_ids,
       (SELECT count(*) FROM (SELECT {id} FROM {table} WHERE {id} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count({id}) - count(DISTINCT {id}) FROM {table}) AS extra_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
         AS exact_repeats
"""

DUPLICATE_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    _KEY_STATS.replace("{table}", table).replace("{id}", id_col)
    for table, id_col in ID_COLUMNS.items())

DUPLICATE_BATCH_KEYS_SQL = """
SELECT batch_no, medicine_id, count(*) AS purchase_rows,
       sum(purchase_quantity)::bigint AS total_quantity,
       count(DISTINCT expiry_date) AS distinct_expiry_dates,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM purchase_stock
GROUP BY 1, 2
HAVING count(*) >= 2
"""

VALIDATE_SALE_ITEMS_SQL = """
WITH f AS (
  SELECT si.*,
    si.medicine_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM medicine m WHERE m.medicine_id = si.medicine_id) AS unknown_med,
    NOT EXISTS (SELECT 1 FROM pharmacy_sale s WHERE s.sale_id = si.sale_id) AS orphan,
    si.batch_no IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM purchase_stock ps
      WHERE ps.batch_no = si.batch_no AND ps.medicine_id = si.medicine_id) AS unmatched
  FROM pharmacy_sale_item si),
r AS (
  SELECT sale_item_id, 'null_medicine' AS reason FROM f WHERE medicine_id IS NULL
  UNION ALL SELECT sale_item_id, 'unknown_medicine' FROM f WHERE unknown_med
  UNION ALL SELECT sale_item_id, 'orphan_sale' FROM f WHERE orphan
  UNION ALL SELECT sale_item_id, 'null_batch' FROM f WHERE batch_no IS NULL
  UNION ALL SELECT sale_item_id, 'unmatched_batch' FROM f WHERE unmatched
  UNION ALL SELECT sale_item_id, 'negative_quantity' FROM f WHERE sold_quantity < 0
  UNION ALL SELECT sale_item_id, 'zero_quantity' FROM f WHERE sold_quantity = 0
  UNION ALL SELECT sale_item_id, 'null_price' FROM f WHERE selling_price IS NULL
  UNION ALL SELECT sale_item_id, 'discount_over_gross' FROM f
            WHERE discount_amount > selling_price * sold_quantity)
SELECT sale_item_id, reason, count(*) AS row_count FROM r GROUP BY 1, 2
"""

EXPIRED_BATCH_SALES_SQL = """
WITH e AS (SELECT batch_no, medicine_id, max(expiry_date) AS expiry_date
           FROM purchase_stock GROUP BY 1, 2)
SELECT si.sale_item_id, si.sale_id, si.medicine_id, si.batch_no,
       s.sale_datetime::date AS sale_date, e.expiry_date,
       (s.sale_datetime::date - e.expiry_date)::int AS days_past_expiry, si.sold_quantity
FROM pharmacy_sale_item si
JOIN pharmacy_sale s ON si.sale_id = s.sale_id
JOIN e ON e.batch_no = si.batch_no AND e.medicine_id = si.medicine_id
WHERE s.sale_datetime IS NOT NULL AND s.sale_datetime::date > e.expiry_date
"""

SALE_BEFORE_PURCHASE_SQL = """
WITH p AS (SELECT batch_no, medicine_id, min(purchase_date) AS first_purchase_date
           FROM purchase_stock GROUP BY 1, 2)
SELECT si.sale_item_id, si.sale_id, si.medicine_id, si.batch_no,
       s.sale_datetime::date AS sale_date, p.first_purchase_date,
       (p.first_purchase_date - s.sale_datetime::date)::int AS days_early
FROM pharmacy_sale_item si
JOIN pharmacy_sale s ON si.sale_id = s.sale_id
JOIN p ON p.batch_no = si.batch_no AND p.medicine_id = si.medicine_id
WHERE s.sale_datetime IS NOT NULL AND s.sale_datetime::date < p.first_purchase_date
"""
