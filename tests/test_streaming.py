"""Streaming jobs against their batch twins, over several micro-batches and a restart."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F
from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.tables import load_tables
from shelflife.streaming import ingest, revenue as srev, stock as sstock
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.fixtures import hand_tables

PARTS = 4


def _land(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet drops in ``order_col`` order, one sub-folder each."""
    # Test input only: one ordered window to cut a small table into arrival drops.
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"drop-{p:03d}")
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, name, landing):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def _feed(spark, name, order_col, scratch):
    """Drops written to a staging folder, moved into the landing folder one by one."""
    src = load_tables(spark, os.path.join(data_root(), "sf0.01")).as_dict()[name]
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    drops = _land(spark, src, order_col, staging, PARTS)
    return src, drops, landing


def _release(drops, landing, upto):
    for path in drops[:upto]:
        target = os.path.join(landing, os.path.basename(path))
        if not os.path.exists(target):
            os.rename(path, target)


def test_stream_stock_alerts_counts_each_move_once(spark, scratch_dir):
    src, drops, landing = _feed(spark, "stock_move", "received_at", scratch_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS alerts_case LOCATION '{scratch_dir}/db'")
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    as_of = dt.date(2025, 6, 1)
    for upto in (1, PARTS):
        _release(drops, landing, upto)
        for q in sstock.run_stock_pipeline(_stream(spark, "stock_move", landing), as_of,
                                           "alerts_case.moves", table, ck):
            q.awaitTermination()
    got = sstock.read_stock_alerts(spark, table)
    # Batch twin: the earliest arrival of each move id, then plain conditional sums.
    first = Window.partitionBy("move_id").orderBy("received_at")
    once = (src.withColumn("_r", F.row_number().over(first)).where("_r = 1")
            .where(F.col("batch_no").isNotNull()))
    k, q = F.col("kind"), F.col("quantity")
    cut = F.lit("2025-06-02").cast("timestamp_ntz")
    signed = F.when(k == "purchase", q).when(k == "sale", -q).when(k == "adjustment", q)
    want = (once.groupBy("batch_no", "medicine_id")
            .agg(F.coalesce(F.sum(F.when(k == "purchase", q)), F.lit(0)).alias("p"),
                 F.coalesce(F.sum(F.when(k == "sale", q)), F.lit(0)).alias("s"),
                 F.coalesce(F.sum(F.when(k == "adjustment", q)), F.lit(0)).alias("a"),
                 F.coalesce(F.sum(F.when(F.col("moved_at") < cut, signed)), F.lit(0)).alias("h"))
            .select("batch_no", "medicine_id", "p", "s", "a", (F.col("p") - F.col("s") + F.col("a")),
                    "h", (F.col("p") - F.col("s") + F.col("a")) < 10))
    assert_same_rows(got.collect(), want.collect())


def _landing_db(spark, scratch, name):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch}/{name}'")
    return f"{name}.landed"


def test_sale_item_landing_keeps_each_id_once(spark, scratch_dir):
    src, drops, landing = _feed(spark, "pharmacy_sale_item", "loaded_at", scratch_dir)
    out, ck = _landing_db(spark, scratch_dir, "lines_case"), os.path.join(scratch_dir, "ck")
    for upto in (2, PARTS, PARTS):
        _release(drops, landing, upto)
        ingest.start_sale_item_landing(_stream(spark, "pharmacy_sale_item", landing), out, ck) \
            .awaitTermination()
    got = spark.table(out)
    assert got.count() == src.select("sale_item_id").distinct().count()
    assert_same_rows(got.collect(), src.distinct().collect())


def test_stock_move_landing_keeps_first_arrival(spark, scratch_dir):
    src, drops, landing = _feed(spark, "stock_move", "received_at", scratch_dir)
    out, ck = _landing_db(spark, scratch_dir, "moves_case"), os.path.join(scratch_dir, "ck")
    for upto in (1, 3, PARTS):
        _release(drops, landing, upto)
        ingest.start_stock_move_landing(_stream(spark, "stock_move", landing), out, ck) \
            .awaitTermination()
    got = spark.table(out)
    first = (src.groupBy("move_id").agg(F.min("received_at").alias("received_at"))
             .join(src, ["move_id", "received_at"]).dropDuplicates(["move_id"])
             .select(*SCHEMAS["stock_move"].fieldNames()))
    assert_same_rows(got.collect(), first.collect())


def test_hourly_sales_closes_hours_and_counts_late_lines(spark, scratch_dir):
    """Made-up sales in two drops; the second brings a line for an hour closed by the first."""
    def at(text):
        return dt.datetime.fromisoformat(text)

    def line(number, sale, units):
        return (number, sale, 1, "X", units, D("10.50"), None, False, at("2024-02-01 00:05:00"))

    t = hand_tables(spark, pharmacy_sale=[
        (1, at("2024-02-01 09:00:00"), "Retail", "Cash", 501), (2, at("2024-02-01 09:59:59.999"), "Retail", "Cash", 501),
        (3, at("2024-02-01 12:10:00"), "Retail", "Cash", 501), (4, None, "Retail", "Cash", 501)])
    landing, table, ck = (os.path.join(scratch_dir, name) for name in ("landing", "table", "ck"))
    for drop, lines in enumerate([[line(1, 1, 2), line(2, 2, None), line(3, 3, 1), line(4, 4, 9)],
                                  [line(5, 2, 3), line(6, 3, 4), line(7, 99, 9)]]):
        spark.createDataFrame(lines, SCHEMAS["pharmacy_sale_item"]).coalesce(1).write.parquet(f"{landing}/drop-{drop}")
        srev.start_hourly_sales(_stream(spark, "pharmacy_sale_item", landing), t, table, ck).awaitTermination()
    assert sorted(map(tuple, srev.read_hourly_sales(spark, table).collect())) == [
        (at("2024-02-01 09:00:00"), at("2024-02-01 10:00:00"), True, 2, 21.0, 2, 3, 31.5, 1),
        (at("2024-02-01 12:00:00"), at("2024-02-01 13:00:00"), False, 5, 52.5, 2, None, None, 0)]


def test_hourly_sales_add_up_to_all_lines_in_any_zone(spark, scratch_dir):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    lines, drops, landing = _feed(spark, "pharmacy_sale_item", "loaded_at", scratch_dir)
    _release(drops, landing, PARTS)
    table, zone = os.path.join(scratch_dir, "table"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        srev.start_hourly_sales(_stream(spark, "pharmacy_sale_item", landing), t, table,
                                os.path.join(scratch_dir, "ck")).awaitTermination()
        got = srev.read_hourly_sales(spark, table).select(
            F.date_format("hour_start", "yyyy-MM-dd HH:mm"), F.col("line_count") + F.col("late_lines"),
            F.coalesce("units_sold", F.lit(0)) + F.coalesce("late_units", F.lit(0))).collect()
        late = srev.read_hourly_sales(spark, table).agg(F.sum("late_lines")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    sold = lines.join(t.pharmacy_sale.where("sale_datetime is not null"), "sale_id")
    want = sold.groupBy(F.date_format("sale_datetime", "yyyy-MM-dd HH:00")).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("sold_quantity"), F.lit(0)))
    assert_same_rows(got, want.collect())
    assert late > 0


def test_change_log_compaction_keeps_current_rows(spark, scratch_dir):
    from shelflife.streaming import sinks
    schema = "k string, v bigint"
    log, snap = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "snap")
    sinks.append_changes(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0, log)
    sinks.append_changes(spark.createDataFrame([("a", 2), (None, 6)], schema), 1, log)
    sinks.append_changes(spark.createDataFrame([("a", 2), (None, 6)], schema), 1, log)
    want = [("a", 2), ("b", 1), (None, 6)]
    assert_same_rows(sinks.read_current(spark, log, ["k"], schema).collect(), want)
    sinks.compact(spark, log, ["k"], schema, snap)
    assert_same_rows(sinks.read_current(spark, snap, ["k"], schema).collect(), want)


def test_read_stream_takes_a_table_file_or_folder(spark, scratch_dir):
    from shelflife.plans.jobs import read_stream
    t = hand_tables(spark)
    folder = os.path.join(scratch_dir, "tables")
    t.stock_move.write.parquet(os.path.join(folder, "stock_move.parquet"))
    t.pharmacy_sale_item.coalesce(1).write.parquet(os.path.join(scratch_dir, "single"))
    part = [f for f in os.listdir(os.path.join(scratch_dir, "single")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(scratch_dir, "single", part),
              os.path.join(folder, "pharmacy_sale_item.parquet"))
    for name, rows in [("pharmacy_sale_item", 4), ("stock_move", 0)]:
        q = (read_stream(spark, folder, name).writeStream.format("memory")
             .queryName(f"probe_{name}").option("checkpointLocation",
                                                os.path.join(scratch_dir, f"ck_{name}"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        assert spark.table(f"probe_{name}").count() == rows
