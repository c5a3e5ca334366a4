"""Streaming revenue: monthly totals kept current, and hourly sales for live monitoring.

Each micro-batch appends its own sums to a log under its batch id, and readers add them up. So
no batch looks at earlier ones, and a batch replayed after a failure appends the same rows
again, which count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflife.functions.measures import dbl, gross, month_start, tax_on
from shelflife.sources.tables import Tables
from shelflife.streaming.sinks import VERSION, append_changes, read_log

LINE_COLUMNS = ["sale_id", "medicine_id", "sold_quantity", "selling_price", "discount_amount"]
MONTHLY_SUMS = "month_start date, gross decimal(38,4), discount decimal(38,4), tax decimal(38,6)"
HOURLY_SUMS = "hour_start timestamp_ntz, latest timestamp_ntz, units bigint, gross decimal(38,4), line_count bigint"


def _typed(sums: DataFrame, schema: str) -> DataFrame:
    return sums.select(*[F.col(name).cast(kind) for name, kind in (f.split(" ") for f in schema.split(", "))])


def _sales_of(lines: DataFrame, t: Tables) -> DataFrame:
    """The sales in the id range of ``lines``; the range reaches the scan, which skips the rest."""
    ids = lines.agg(F.min("sale_id").alias("first"), F.max("sale_id").alias("last")).first()
    return t.pharmacy_sale.where(F.col("sale_id").between(F.lit(ids["first"]), F.lit(ids["last"])))


def _start(lines: DataFrame, sums: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_changes(sums(batch), batch_id, table)
        finally:
            batch.unpersist()

    writer = (lines.select(*LINE_COLUMNS).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_sums(lines: DataFrame, t: Tables) -> DataFrame:
    """Gross, discount and tax of ``lines`` per month of sale."""
    sales = _sales_of(lines, t).select("sale_id", month_start("sale_datetime").alias("month_start"))
    joined = (lines.select("sale_id", "medicine_id", gross().alias("gross"), "discount_amount")
              .join(sales, "sale_id").join(t.medicine.select("medicine_id", "gst_percentage"), "medicine_id"))
    return _typed(joined.groupBy("month_start").agg(
        F.sum(tax_on("gross")).alias("tax"), F.sum("gross").alias("gross"),
        F.sum("discount_amount").alias("discount")), MONTHLY_SUMS)


def start_monthly_revenue(lines: DataFrame, t: Tables, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Log each micro-batch's revenue by month of sale to ``table``.

    A line loaded months late still counts in its sale's month. Progress lives in
    ``checkpoint``; a restart neither loses nor double-counts a line. Read the table with
    ``read_monthly_revenue``.
    """
    return _start(lines, lambda batch: monthly_sums(batch, t), table, checkpoint, available_now)


def read_monthly_revenue(spark, table: str) -> DataFrame:
    """Monthly revenue over all lines that ``start_monthly_revenue`` has read so far."""
    log = read_log(spark, table, MONTHLY_SUMS).dropDuplicates([VERSION, "month_start"])
    totals = log.groupBy("month_start").agg(F.sum("gross").alias("g"), F.sum("discount").alias("d"),
                                            F.sum("tax").alias("tax"))
    return totals.select(
        "month_start", dbl("g").alias("gross_revenue"), dbl("d").alias("total_discount"),
        dbl("tax").alias("total_gst"),
        dbl(F.col("g") - F.coalesce("d", F.lit(0)) + F.coalesce("tax", F.lit(0))).alias("net_revenue"))


def hourly_sums(lines: DataFrame, t: Tables) -> DataFrame:
    """Units, gross and number of ``lines`` per hour of sale, with the latest sale time of each.

    Hours are those of the clock that stamped the sale, whatever zone the session has. Lines
    whose sale is unknown or has no time belong to no hour.
    """
    sales = _sales_of(lines, t).where("sale_datetime is not null").select(
        "sale_id", F.col("sale_datetime").cast("timestamp_ntz").alias("sold_at"))
    past_hour = "make_dt_interval(0, 0, minute(sold_at), extract(second from sold_at))"
    joined = lines.select("sale_id", "sold_quantity", gross().alias("gross")).join(sales, "sale_id")
    return _typed(joined.groupBy(F.expr(f"sold_at - {past_hour}").alias("hour_start")).agg(
        F.max("sold_at").alias("latest"), F.sum("sold_quantity").alias("units"),
        F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("line_count")), HOURLY_SUMS)


def start_hourly_sales(lines: DataFrame, t: Tables, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Log each micro-batch's sales by hour to ``table``; read it with ``read_hourly_sales``."""
    return _start(lines, lambda batch: hourly_sums(batch, t), table, checkpoint, available_now)


def read_hourly_sales(spark, table: str, lateness: str = "2 hours") -> DataFrame:
    """One row per hour of sale; an hour is closed once a sale ``lateness`` after its end was seen.

    ``units_sold``, ``gross_sales`` and ``line_count`` never change after the hour is closed.
    Lines that arrive later are counted apart, in ``late_units``, ``late_gross`` and
    ``late_lines``, so the rows always add up to all lines read.
    """
    log = read_log(spark, table, HOURLY_SUMS).dropDuplicates([VERSION, "hour_start"])
    # One row per micro-batch: how far sale times had come before it.
    earlier = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, -1)
    seen = log.groupBy(VERSION).agg(F.max("latest").alias("latest")).select(
        VERSION, F.max("latest").over(earlier).alias("seen"))
    due = F.col("hour_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    late = F.coalesce(F.col("seen") >= due, F.lit(False))
    hours = log.join(seen, VERSION).groupBy("hour_start").agg(
        *[F.sum(F.when(late if name.startswith("late") else ~late, F.col(value))).alias(name)
          for name, value in [("units_sold", "units"), ("gross_sales", "gross"), ("line_count", "line_count"),
                              ("late_units", "units"), ("late_gross", "gross"), ("late_lines", "line_count")]])
    newest = log.agg(F.max("latest")).scalar()
    return hours.select(
        "hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        (newest >= due).alias("closed"),
        "units_sold", dbl("gross_sales").alias("gross_sales"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "late_units", dbl("late_gross").alias("late_gross"), F.coalesce("late_lines", F.lit(0)).alias("late_lines"))
