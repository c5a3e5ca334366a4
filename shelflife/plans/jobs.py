"""Ready-to-run jobs over a folder holding the six raw tables.

Each job has the signature ``job(spark, path) -> DataFrame``: it scans the
tables under ``path``, applies one report with the standard parameters below
and returns the lazy result. Jobs that write (exports, managed tables, streams,
models) put their output on the shared storage named by the session.
"""

from __future__ import annotations

import datetime as dt

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.operators import (approx, baskets, checks, customers, fifo, insights, linkage, margin,
                                 planning, policy, revenue, segments, sequences, stock, stockouts, substitutes, suppliers, times,
                                 tracing)
from shelflife.plans import export, orders, quality, refresh
from shelflife.session import shared_root, table_database
from shelflife.sources import catalog
from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.tables import load_tables, read_table
from shelflife.streaming import ingest as stream_ingest
from shelflife.streaming import reminders as stream_reminders
from shelflife.streaming import revenue as stream_revenue
from shelflife.streaming import stock as stream_stock

# Standard parameters of the scheduled reports. Sales in the data run from
# June 2023 to July 2025; the dates sit inside that span.
AS_OF = dt.date(2025, 6, 1)
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)
FIRST_MONTH = dt.date(2023, 6, 1)
LAST_MONTH = dt.date(2025, 7, 1)
CUSTOMER_CUTOFF = dt.datetime(2025, 1, 1)
HORIZON_DAYS = 182
SCORE_DATE = dt.date(2025, 8, 1)
SOURCE_ZONE = "Europe/London"
TARGET_ZONE = "Asia/Kolkata"
BASKET_MIN_SUPPORT = 0.004
BASKET_MIN_CONFIDENCE = 0.05
MODEL_SEED = 7
STREAM_LOW_STOCK = 10
REMINDER_DAYS = 7
HOURLY_LATENESS = "2 hours"


def _data_key(path: str) -> str:
    """Stable short name for a data folder, for state that must outlive one run."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def _data_folder(spark: SparkSession, job: str, path: str) -> str:
    """The folder of ``job`` for one data folder, the same in every session."""
    return f"{shared_root(spark)}/shelflife/{job}/{_data_key(path)}"


def read_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table as a file stream under its declared schema.

    A table stored as a folder is streamed as it is; a single file is picked
    out of its folder with a file-name filter.
    """
    location = f"{path.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    files = spark.read.schema(SCHEMAS[name]).parquet(location).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
    return reader.parquet(location)


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue(load_tables(spark, path))


def monthly_revenue_tax_inclusive(spark: SparkSession, path: str) -> DataFrame:
    return revenue.monthly_revenue_tax_inclusive(load_tables(spark, path))


def category_revenue_monthly(spark: SparkSession, path: str) -> DataFrame:
    return revenue.category_revenue_monthly(load_tables(spark, path))


def sales_by_weekday_hour(spark: SparkSession, path: str) -> DataFrame:
    return revenue.sales_by_weekday_hour(load_tables(spark, path))


def gst_by_rate_monthly(spark: SparkSession, path: str) -> DataFrame:
    return revenue.gst_by_rate_monthly(load_tables(spark, path))


def revenue_by_customer_payment(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_by_customer_payment(load_tables(spark, path), PERIOD_START, PERIOD_END)


def top_medicines_by_quantity(spark: SparkSession, path: str) -> DataFrame:
    return revenue.top_medicines_by_quantity(load_tables(spark, path))


def top_medicines_by_revenue(spark: SparkSession, path: str) -> DataFrame:
    return revenue.top_medicines_by_revenue(load_tables(spark, path))


def revenue_pareto(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_pareto(load_tables(spark, path))


def abc_inventory_classes(spark: SparkSession, path: str) -> DataFrame:
    return revenue.abc_inventory_classes(load_tables(spark, path))


def revenue_concentration(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_concentration(load_tables(spark, path))


def revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_trend(load_tables(spark, path))


def revenue_seasonality(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_seasonality(load_tables(spark, path))


def near_expiry_batches(spark: SparkSession, path: str) -> DataFrame:
    return stock.near_expiry_batches(load_tables(spark, path), AS_OF)


def expiry_risk_summary(spark: SparkSession, path: str) -> DataFrame:
    return stock.expiry_risk_summary(load_tables(spark, path), AS_OF)


def markdown_candidates(spark: SparkSession, path: str) -> DataFrame:
    return stock.markdown_candidates(load_tables(spark, path), AS_OF)


def stock_movement(spark: SparkSession, path: str) -> DataFrame:
    return stock.stock_movement(load_tables(spark, path), PERIOD_START, PERIOD_END)


def low_stock_alerts(spark: SparkSession, path: str) -> DataFrame:
    return stock.low_stock_alerts(load_tables(spark, path), AS_OF)


def monthly_stock_ledger(spark: SparkSession, path: str) -> DataFrame:
    return stock.monthly_stock_ledger(load_tables(spark, path), FIRST_MONTH, LAST_MONTH)


def batch_stock_on_hand(spark: SparkSession, path: str) -> DataFrame:
    return stock.batch_stock_report(load_tables(spark, path), AS_OF)


def expired_stock_writeoff(spark: SparkSession, path: str) -> DataFrame:
    return stock.expired_stock_writeoff(load_tables(spark, path), AS_OF)


def stock_valuation(spark: SparkSession, path: str) -> DataFrame:
    return stock.stock_valuation(load_tables(spark, path), AS_OF)


def medicine_margin(spark: SparkSession, path: str) -> DataFrame:
    return margin.medicine_margin(load_tables(spark, path))


def high_discount_impact(spark: SparkSession, path: str) -> DataFrame:
    return margin.high_discount_impact(load_tables(spark, path))


def discount_margin_flags(spark: SparkSession, path: str) -> DataFrame:
    return margin.discount_margin_flags(load_tables(spark, path))


def cost_fallback_latest(spark: SparkSession, path: str) -> DataFrame:
    return margin.cost_fallback_latest(load_tables(spark, path))


def cost_fallback_median(spark: SparkSession, path: str) -> DataFrame:
    return margin.cost_fallback_median(load_tables(spark, path))


def margin_with_fallback_cost(spark: SparkSession, path: str) -> DataFrame:
    return margin.margin_with_fallback_cost(load_tables(spark, path))


def supplier_performance(spark: SparkSession, path: str) -> DataFrame:
    return suppliers.supplier_performance(load_tables(spark, path))


def supplier_concentration(spark: SparkSession, path: str) -> DataFrame:
    return suppliers.supplier_concentration(load_tables(spark, path))


def supplier_reliability(spark: SparkSession, path: str) -> DataFrame:
    return suppliers.supplier_reliability(load_tables(spark, path))


def supplier_lead_time(spark: SparkSession, path: str) -> DataFrame:
    return suppliers.supplier_lead_time(load_tables(spark, path))


def expiry_loss_by_supplier(spark: SparkSession, path: str) -> DataFrame:
    return suppliers.expiry_loss_by_supplier(load_tables(spark, path), AS_OF)


def null_key_checks(spark: SparkSession, path: str) -> DataFrame:
    return checks.null_key_checks(load_tables(spark, path))


def negative_quantity_checks(spark: SparkSession, path: str) -> DataFrame:
    return checks.negative_quantity_checks(load_tables(spark, path))


def sale_date_range(spark: SparkSession, path: str) -> DataFrame:
    return checks.sale_date_range(load_tables(spark, path))


def unmatched_sale_items(spark: SparkSession, path: str) -> DataFrame:
    return checks.unmatched_sale_items(load_tables(spark, path))


def control_totals(spark: SparkSession, path: str) -> DataFrame:
    return checks.control_totals(load_tables(spark, path))


def duplicate_key_checks(spark: SparkSession, path: str) -> DataFrame:
    return checks.duplicate_key_checks(load_tables(spark, path))


def duplicate_batch_keys(spark: SparkSession, path: str) -> DataFrame:
    return checks.duplicate_batch_keys(load_tables(spark, path))


def expired_batch_sales(spark: SparkSession, path: str) -> DataFrame:
    return checks.expired_batch_sales(load_tables(spark, path))


def sale_before_purchase(spark: SparkSession, path: str) -> DataFrame:
    return checks.sale_before_purchase(load_tables(spark, path))


def validate_sale_items(spark: SparkSession, path: str) -> DataFrame:
    return quality.split_sale_items(spark, load_tables(spark, path))


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.write_quality_checks(spark, load_tables(spark, path))


def sale_line_measures(spark: SparkSession, path: str) -> DataFrame:
    facts = revenue.sale_line_measures(load_tables(spark, path))
    return quality.write_fact_table(spark, facts, "sale_line_measures")


def weekly_demand(spark: SparkSession, path: str) -> DataFrame:
    return planning.weekly_demand(load_tables(spark, path), AS_OF)


def reorder_points(spark: SparkSession, path: str) -> DataFrame:
    return planning.reorder_points(load_tables(spark, path), AS_OF)


def monthly_medicine_demand(spark: SparkSession, path: str) -> DataFrame:
    return planning.monthly_medicine_demand(load_tables(spark, path), FIRST_MONTH, LAST_MONTH)


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return planning.demand_forecast(load_tables(spark, path), AS_OF)


def approx_distinct_customers_monthly(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(load_tables(spark, path))


def approx_median_purchase_price(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_median_purchase_price(load_tables(spark, path))


def approx_top_medicines(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_medicines(load_tables(spark, path))


def approx_distinct_medicines_per_supplier(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_medicines_per_supplier(load_tables(spark, path))


def normalize_sale_times(spark: SparkSession, path: str) -> DataFrame:
    return times.normalize_sale_times(load_tables(spark, path), SOURCE_ZONE, TARGET_ZONE)


def frequent_itemsets(spark: SparkSession, path: str) -> DataFrame:
    return baskets.frequent_itemsets(load_tables(spark, path), BASKET_MIN_SUPPORT)


def association_rules(spark: SparkSession, path: str) -> DataFrame:
    return baskets.association_rules(load_tables(spark, path), BASKET_MIN_SUPPORT,
                                     BASKET_MIN_CONFIDENCE)


def cross_sell_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return baskets.cross_sell_recommendations(load_tables(spark, path), 3, BASKET_MIN_SUPPORT,
                                              BASKET_MIN_CONFIDENCE)


def customer_features(spark: SparkSession, path: str) -> DataFrame:
    return customers.customer_features(load_tables(spark, path), CUSTOMER_CUTOFF)


def prepare_features(spark: SparkSession, path: str) -> DataFrame:
    return customers.prepare_features(load_tables(spark, path), CUSTOMER_CUTOFF)


def _model_path(spark: SparkSession, path: str) -> str:
    return f"{shared_root(spark)}/shelflife/models/repeat_purchase/{_data_key(path)}"


def repeat_purchase_model(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return customers.train_repeat_purchase(t, CUSTOMER_CUTOFF, HORIZON_DAYS, MODEL_SEED,
                                           _model_path(spark, path))


def repeat_purchase_scoring(spark: SparkSession, path: str) -> DataFrame:
    model_path = _model_path(spark, path)
    try:
        spark.read.text(f"{model_path}/metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        repeat_purchase_model(spark, path).collect()
    scores = customers.score_repeat_purchase(load_tables(spark, path), SCORE_DATE, model_path)
    return quality.write_fact_table(spark, scores, "repeat_purchase_scores")


def ingest_tables(spark: SparkSession, path: str) -> DataFrame:
    return catalog.ingest_tables(spark, path, bucketed=True)


def table_inventory(spark: SparkSession, path: str) -> DataFrame:
    return catalog.table_inventory(load_tables(spark, path))


def table_preview(spark: SparkSession, path: str) -> DataFrame:
    return catalog.table_preview(read_table(spark, path, "pharmacy_sale_item"))


def export_reports(spark: SparkSession, path: str) -> DataFrame:
    out = _data_folder(spark, "export_reports", path)
    return export.export_reports(spark, load_tables(spark, path), out, AS_OF, PERIOD_START,
                                 PERIOD_END)


# Bumped whenever the stored layout or the measures change, so old state is not reused.
REFRESH_STATE_FORMAT = 2


def incremental_revenue_refresh(spark: SparkSession, path: str) -> DataFrame:
    state = (f"{shared_root(spark)}/shelflife/monthly_revenue_state/"
             f"f{REFRESH_STATE_FORMAT}-{_data_key(path)}")
    return refresh.refresh_monthly_revenue(spark, load_tables(spark, path), state)


def stream_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "monthly_revenue_sums", path)
    query = stream_revenue.start_monthly_revenue(
        read_stream(spark, path, "pharmacy_sale_item"), load_tables(spark, path),
        f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return (stream_revenue.read_monthly_revenue(spark, f"{run}/table")
            .orderBy(F.asc_nulls_last("month_start")))


def stream_stock_alerts(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "stream_stock_alerts", path)
    landing = _landing_table(spark, "stock_alert_moves", run, "stock_move")
    for query in stream_stock.run_stock_pipeline(
            read_stream(spark, path, "stock_move"), AS_OF, landing, f"{run}/table",
            f"{run}/checkpoint", STREAM_LOW_STOCK):
        query.awaitTermination()
    return stream_stock.read_stock_alerts(spark, f"{run}/table")


def stream_expiry_alerts(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "stream_expiry_alerts", path)
    landing = _landing_table(spark, "expiry_alert_moves", run, "stock_move")
    for query in stream_stock.run_stock_pipeline(
            read_stream(spark, path, "stock_move"), AS_OF, landing, f"{run}/table", f"{run}/checkpoint"):
        query.awaitTermination()
    return stream_stock.read_expiry_alerts(spark, f"{run}/table", read_table(spark, path, "purchase_stock"), AS_OF)


def _landing_table(spark: SparkSession, job: str, run: str, raw: str) -> str:
    """The table in which ``job`` lands the raw table ``raw``.

    It lies in the job's own folder. A session that does not know it registers it again, with
    all that earlier sessions have landed.
    """
    table = f"{table_database(spark)}.{job}_{run.rsplit('/', 1)[-1]}"
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=f"{run}/landed", source="parquet", schema=SCHEMAS[raw])
    return table


def stream_sale_item_ingest(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "stream_sale_item_ingest", path)
    table = _landing_table(spark, "sale_item_landing", run, "pharmacy_sale_item")
    query = stream_ingest.start_sale_item_landing(
        read_stream(spark, path, "pharmacy_sale_item"), table, f"{run}/checkpoint")
    query.awaitTermination()
    spark.catalog.refreshTable(table)  # the stream has added files that this session has not listed
    return spark.table(table)


def stream_stock_move_ingest(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "stream_stock_move_ingest", path)
    table = _landing_table(spark, "stock_move_landing", run, "stock_move")
    query = stream_ingest.start_stock_move_landing(
        read_stream(spark, path, "stock_move"), table, f"{run}/checkpoint")
    query.awaitTermination()
    spark.catalog.refreshTable(table)  # the stream has added files that this session has not listed
    return spark.table(table)


def stream_reorder_reminders(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "reorder_reminders", path)
    moves = _landing_table(spark, "reminder_moves", run, "stock_move")
    stream_ingest.start_stock_move_landing(read_stream(spark, path, "stock_move"), moves, f"{run}/checkpoint/landing").awaitTermination()
    stream_reminders.start_reorder_reminders(spark.readStream.table(moves), f"{run}/table", f"{run}/checkpoint/waits",
                                             STREAM_LOW_STOCK, REMINDER_DAYS).awaitTermination()
    # Redelivered moves do not land, but they move the clock too.
    clock = read_table(spark, path, "stock_move").agg(F.max("received_at")).scalar()
    return stream_reminders.read_reorder_reminders(spark, f"{run}/table", clock)


def stream_hourly_sales(spark: SparkSession, path: str) -> DataFrame:
    run = _data_folder(spark, "hourly_sales_sums", path)
    query = stream_revenue.start_hourly_sales(
        read_stream(spark, path, "pharmacy_sale_item"), load_tables(spark, path),
        f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return stream_revenue.read_hourly_sales(spark, f"{run}/table", HOURLY_LATENESS).orderBy("hour_start")


def stock_turnover(spark: SparkSession, path: str) -> DataFrame:
    return insights.stock_turnover(load_tables(spark, path), FIRST_MONTH, LAST_MONTH)


def supplier_price_trend(spark: SparkSession, path: str) -> DataFrame:
    return insights.supplier_price_trend(load_tables(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return insights.customer_cohort_retention(load_tables(spark, path))


def basket_size_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return insights.basket_size_by_channel(load_tables(spark, path))


def price_realisation(spark: SparkSession, path: str) -> DataFrame:
    return insights.price_realisation(load_tables(spark, path))


def dead_stock(spark: SparkSession, path: str) -> DataFrame:
    return insights.dead_stock(load_tables(spark, path), AS_OF)


def unmatched_line_causes(spark: SparkSession, path: str) -> DataFrame:
    return linkage.unmatched_line_causes(load_tables(spark, path))


def supplier_order_drafts(spark: SparkSession, path: str) -> DataFrame:
    lines = planning.supplier_order_lines(load_tables(spark, path), AS_OF)
    return orders.write_order_lists(spark, lines, _data_folder(spark, "order_lists", path), AS_OF)


def forecast_backtest(spark: SparkSession, path: str) -> DataFrame:
    return planning.forecast_backtest(load_tables(spark, path), AS_OF)


def reorder_policy_replay(spark: SparkSession, path: str) -> DataFrame:
    return policy.reorder_policy_replay(load_tables(spark, path), PERIOD_START, PERIOD_END)


def fifo_stock_costs(spark: SparkSession, path: str) -> DataFrame:
    return fifo.fifo_stock_costs(load_tables(spark, path))


def stockout_periods(spark: SparkSession, path: str) -> DataFrame:
    return stockouts.stockout_periods(load_tables(spark, path), PERIOD_START, PERIOD_END)


def substitute_medicines(spark: SparkSession, path: str) -> DataFrame:
    return substitutes.substitute_medicines(load_tables(spark, path), AS_OF)


def seasonal_forecast(spark: SparkSession, path: str) -> DataFrame:
    return planning.seasonal_forecast(load_tables(spark, path), AS_OF)


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    features = customers.prepare_features(load_tables(spark, path), CUSTOMER_CUTOFF)
    return segments.customer_segments(features, _data_folder(spark, "customer_segments", path), MODEL_SEED)


def purchase_sequences(spark: SparkSession, path: str) -> DataFrame:
    return sequences.purchase_sequences(load_tables(spark, path))


def batch_customer_trace(spark: SparkSession, path: str) -> DataFrame:
    return tracing.batch_customer_trace(load_tables(spark, path))


def stock_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return tracing.stock_reconciliation(load_tables(spark, path))


def discount_effect(spark: SparkSession, path: str) -> DataFrame:
    return margin.discount_effect(load_tables(spark, path))


def plain_sql() -> dict[str, str]:
    """Plain SQL of each job with its standard parameters, for cross-checking in another
    engine over views named after the raw tables."""
    params = {
        "as_of": AS_OF.isoformat(), "days": 60, "n": 10, "k": 3, "threshold": 100,
        "start": PERIOD_START.isoformat(), "end": PERIOD_END.isoformat(),
        "first_month": FIRST_MONTH.isoformat(), "last_month": LAST_MONTH.isoformat(),
        "min_discount_pct": 5, "max_margin_pct": 30, "default_promised_days": 10,
        "cutoff": CUSTOMER_CUTOFF.isoformat(sep=" "), "share": 0.01,
    }
    templates = {
        "monthly_revenue_tax_inclusive": revenue.MONTHLY_REVENUE_TAX_INCLUSIVE_SQL,
        "gst_by_rate_monthly": revenue.GST_BY_RATE_MONTHLY_SQL,
        "category_revenue_monthly": revenue.CATEGORY_REVENUE_MONTHLY_SQL,
        "sales_by_weekday_hour": revenue.SALES_BY_WEEKDAY_HOUR_SQL,
        "revenue_pareto": revenue.REVENUE_PARETO_SQL,
        "revenue_concentration": revenue.REVENUE_CONCENTRATION_SQL,
        "abc_inventory_classes": revenue.ABC_INVENTORY_CLASSES_SQL.replace(
            "{a_pct}", "80.0").replace("{b_pct}", "95.0"),
        "low_stock_alerts": stock.LOW_STOCK_ALERTS_SQL,
        "monthly_stock_ledger": stock.MONTHLY_STOCK_LEDGER_SQL,
        "batch_stock_on_hand": stock.BATCH_STOCK_ON_HAND_SQL,
        "expired_stock_writeoff": stock.EXPIRED_STOCK_WRITEOFF_SQL,
        "stock_valuation": stock.STOCK_VALUATION_SQL,
        "margin_with_fallback_cost": margin.MARGIN_WITH_FALLBACK_COST_SQL,
        "supplier_concentration": suppliers.SUPPLIER_CONCENTRATION_SQL,
        "supplier_reliability": suppliers.SUPPLIER_RELIABILITY_SQL,
        "null_key_checks": checks.NULL_KEY_CHECKS_SQL,
        "negative_quantity_checks": checks.NEGATIVE_QUANTITY_CHECKS_SQL,
        "sale_date_range": checks.SALE_DATE_RANGE_SQL,
        "control_totals": checks.CONTROL_TOTALS_SQL,
        "duplicate_key_checks": checks.DUPLICATE_KEY_CHECKS_SQL,
        "duplicate_batch_keys": checks.DUPLICATE_BATCH_KEYS_SQL,
        "validate_sale_items": checks.VALIDATE_SALE_ITEMS_SQL,
        "expired_batch_sales": checks.EXPIRED_BATCH_SALES_SQL,
        "sale_before_purchase": checks.SALE_BEFORE_PURCHASE_SQL,
        "sale_line_measures": revenue.SALE_LINE_MEASURES_SQL,
        "weekly_demand": planning.WEEKLY_DEMAND_SQL.replace("{weeks}", "52"),
        "reorder_points": planning.REORDER_POINTS_SQL.replace("{weeks}", "52")
        .replace("{lead_weeks}", "2").replace("{z}", "1.65"),
        "monthly_medicine_demand": planning.MONTHLY_MEDICINE_DEMAND_SQL,
        "demand_forecast": planning.DEMAND_FORECAST_SQL.replace("{history}", "24")
        .replace("{horizon}", "3"),
        "frequent_itemsets": baskets.FREQUENT_ITEMSETS_SQL.replace(
            "{min_support}", str(BASKET_MIN_SUPPORT)),
        "association_rules": baskets.ASSOCIATION_RULES_SQL.replace(
            "{min_support}", str(BASKET_MIN_SUPPORT)).replace(
            "{min_confidence}", str(BASKET_MIN_CONFIDENCE)),
        "cross_sell_recommendations": baskets.CROSS_SELL_RECOMMENDATIONS_SQL.replace(
            "{min_support}", str(BASKET_MIN_SUPPORT)).replace(
            "{min_confidence}", str(BASKET_MIN_CONFIDENCE)),
        "customer_features": customers.CUSTOMER_FEATURES_SQL,
        "prepare_features": customers.PREPARE_FEATURES_SQL,
        "approx_top_medicines": approx.TOP_MEDICINES_SHARE_SQL,
        "stock_turnover": insights.STOCK_TURNOVER_SQL,
        "supplier_price_trend": insights.SUPPLIER_PRICE_TREND_SQL,
        "customer_cohort_retention": insights.CUSTOMER_COHORT_RETENTION_SQL,
        "basket_size_by_channel": insights.BASKET_SIZE_BY_CHANNEL_SQL,
        "price_realisation": insights.PRICE_REALISATION_SQL,
        "supplier_order_drafts": planning.SUPPLIER_ORDER_LINES_SQL.replace("{history}", "24").replace("{horizon}", "3"),
        "forecast_backtest": planning.FORECAST_BACKTEST_SQL,
        "fifo_stock_costs": fifo.FIFO_STOCK_COSTS_SQL,
        "substitute_medicines": substitutes.SUBSTITUTE_MEDICINES_SQL,
        "stockout_periods": stockouts.STOCKOUT_PERIODS_SQL,
        "dead_stock": insights.DEAD_STOCK_SQL.replace("{days}", "90"),
        "table_inventory": catalog.TABLE_INVENTORY_SQL,
        "ingest_tables": catalog.TABLE_INVENTORY_SQL,
        "stream_sale_item_ingest": stream_ingest.SALE_ITEM_LANDING_SQL,
        "stream_stock_move_ingest": stream_ingest.STOCK_MOVE_LANDING_SQL,
        "stream_stock_alerts": stream_stock.STOCK_ALERTS_SQL.replace(
            "{threshold}", str(STREAM_LOW_STOCK)),
    }
    return {name: sql.format(**params) for name, sql in templates.items()}
