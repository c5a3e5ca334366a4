"""Line causes, first-in-first-out costs, stockouts, forecast errors and order lists, on made-up rows worked out by hand."""

import datetime as dt
import math
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelflife.operators import fifo, linkage, segments, stockouts, substitutes
from shelflife.operators.customers import NUMERIC_FEATURES
from shelflife.plans.orders import write_order_lists
from tests.fixtures import tables_from_rows


def _d(s):
    return dt.date.fromisoformat(s)


def _buy(n, medicine, batch, day, units, price="1.00", supplier=1):
    return n, supplier, medicine, batch, None, _d(day), None, units, D(price) if price else None, None


def _sale(n, when):
    return n, dt.datetime.fromisoformat(when) if when else None, "Retail", "Cash", None


def _line(n, sale, medicine, units, batch=None, price="10.00"):
    return n, sale, medicine, batch, units, D(price) if price else None, None, False, dt.datetime(2024, 1, 1)


def _medicines(*ids):
    return [(i, f"M{i}", "x", None, None, 1, None) for i in ids]


def test_each_line_gets_its_first_cause_and_the_lowest_proof(spark):
    t = tables_from_rows(spark, {
        "purchase_stock": [_buy(1, 1, "AB 1", "2024-01-01", 5), _buy(2, 1, "ab1", "2024-01-01", 5), _buy(None, 2, "C", "2024-01-01", 5),
                           _buy(3, 4, "Q7", "2024-01-01", 5), _buy(4, 3, "q 7", "2024-01-01", 5), _buy(5, 5, "OK", "2024-01-01", 5)],
        "pharmacy_sale_item": [_line(1, 1, 1, 1, "aB1"), _line(1, 1, 1, 1, "aB1"), _line(2, 1, 2, 1, "C"), _line(3, 1, 1, 1, "Q7"), _line(4, 1, 9, 1, "Q7"),
                               _line(5, 1, 9, 1, "none"), _line(6, 1, 1, 1, "none"), _line(7, 1, None, 1, "OK"), _line(8, 1, 1, 1, None), _line(9, 1, 5, 1, "OK")]})
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in linkage.unmatched_line_causes(t).collect() if r["sale_item_id"] < 7)
    assert found == [
        (1, 1, "aB1", "text_form", "AB 1", 1), (1, 1, "aB1", "text_form", "AB 1", 1), (2, 2, "C", "missing_purchase_id", "C", 2),
        (3, 1, "Q7", "other_medicine", "q 7", 3), (4, 9, "Q7", "other_medicine", "q 7", 3),
        (5, 9, "none", "never_purchased", None, None), (6, 1, "none", "unknown_batch", None, None)]
    rest = {r["sale_item_id"]: r["cause"] for r in linkage.unmatched_line_causes(t).where("sale_item_id >= 7").collect()}
    assert rest == {7: "missing_key", 8: "missing_key"}


@pytest.mark.parametrize("block", [1, 3, 256])
def test_oldest_units_are_sold_first_and_only_once(spark, monkeypatch, block):
    monkeypatch.setattr(fifo, "BLOCK_UNITS", block)
    t = tables_from_rows(spark, {
        # Queue of medicine 1: four at 2, then three without a price, then two at 5; the reversal plays no part.
        "purchase_stock": [_buy(3, 1, "c", "2024-01-03", 2, "5.00"), _buy(1, 1, "a", "2024-01-01", 4, "2.00"), _buy(2, 1, "b", "2024-01-01", 3, None),
                           _buy(4, 1, "d", "2024-01-01", -9, "1.00")],
        "pharmacy_sale": [_sale(1, "2024-01-05 10:00:00"), _sale(2, "2024-01-05 09:00:00"), _sale(3, None)],
        # Sold in the order 12, 10 and 11 (a tie, so by id), 13 (undated), 14 (no sale).
        "pharmacy_sale_item": [_line(11, 1, 1, 2), _line(10, 1, 1, 1), _line(12, 2, 1, 2), _line(12, 2, 1, 2), _line(14, 99, 1, 5), _line(13, 3, 1, 3, price=None),
                               _line(15, 1, None, 2), _line(16, 1, 8, 2), _line(17, 1, 1, -1)]})
    found = {r["sale_item_id"]: tuple(r)[1:] for r in fifo.fifo_stock_costs(t).collect()}
    assert found == {12: (1, 2, 2, 4.0, 16.0), 10: (1, 1, 1, 2.0, 8.0), 11: (1, 2, 1, 2.0, 8.0), 13: (1, 3, 1, 5.0, None), 14: (1, 5, 1, 5.0, 5.0),
                     15: (None, 2, 0, 0.0, 0.0), 16: (8, 2, 0, 0.0, 0.0)}


def test_stockouts_are_runs_of_days_without_stock(spark):
    t = tables_from_rows(spark, {
        "medicine": _medicines(1, 1, 2, 3, None),
        "purchase_stock": [_buy(1, 1, "a", "2023-12-01", 10), _buy(2, 1, "b", "2024-01-08", 1), _buy(3, 2, "c", "2024-01-09", 0), _buy(4, 7, "d", "2024-01-01", 0)],
        "pharmacy_sale": [_sale(1, "2023-12-31 12:00:00"), _sale(2, "2024-01-03 23:59:59"), _sale(3, "2024-01-05 00:00:00"), _sale(4, None)],
        # Medicine 1 sells 4 before the range, 6 on the third, a returned unit and two more on the fifth (a line loaded twice).
        "pharmacy_sale_item": [_line(1, 1, 1, 4), _line(2, 2, 1, 6), _line(3, 3, 1, 1), _line(3, 3, 1, 1), _line(4, 3, 1, -1), _line(5, 4, 1, 50), _line(6, 2, 3, 1)]})
    found = [tuple(r) for r in stockouts.stockout_periods(t, "2024-01-01", "2024-01-10").collect()]
    # In stock on the first two days only, without a sale; the delivery of the eighth just settles what was oversold.
    assert found == [(1, _d("2024-01-03"), _d("2024-01-10"), 8, 7, 0.0, 0.0), (2, _d("2024-01-09"), _d("2024-01-10"), 2, 0, None, None)]


def test_lost_units_follow_the_demand_while_in_stock(spark):
    t = tables_from_rows(spark, {
        "medicine": _medicines(1), "purchase_stock": [_buy(1, 1, "a", "2024-01-01", 5), _buy(2, 1, "b", "2024-01-06", 5)],
        "pharmacy_sale": [_sale(1, "2024-01-02 10:00:00"), _sale(2, "2024-01-03 10:00:00")],
        "pharmacy_sale_item": [_line(1, 1, 1, 3), _line(2, 2, 1, 2)]})
    # Three units in the four days with stock (1, 2, 6 and 7); three days without.
    assert [tuple(r) for r in stockouts.stockout_periods(t, "2024-01-01", "2024-01-07").collect()] == [
        (1, _d("2024-01-03"), _d("2024-01-05"), 3, 2, 0.75, 0.25)]


def test_a_rerun_replaces_the_order_lists_of_its_date_only(spark, scratch_dir):
    schema = "medicine_id bigint, supplier_id bigint, order_quantity bigint, unit_price decimal(12,2), order_value double"
    lines = [(1, 5, 2, D("1.10"), 2.2), (2, None, 3, None, None), (3, 5, 1, D("0.10"), 0.1)]
    first = spark.createDataFrame(lines, schema)
    assert sorted(write_order_lists(spark, first, scratch_dir, "2024-01-01").collect()) == sorted(first.collect())
    write_order_lists(spark, first, scratch_dir, "2024-01-02")
    again = write_order_lists(spark, spark.createDataFrame([(4, 6, 1, D("2.00"), 2.0)], schema), scratch_dir, "2024-01-01")
    assert [tuple(r) for r in again.collect()] == [(4, 6, 1, D("2.00"), 2.0)]
    lists = {day: sorted(x for x in os.listdir(f"{scratch_dir}/as_of={day}") if "=" in x) for day in ("2024-01-01", "2024-01-02")}
    assert lists == {"2024-01-01": ["supplier_id=6"], "2024-01-02": ["supplier_id=5", "supplier_id=__HIVE_DEFAULT_PARTITION__"]}
    assert write_order_lists(spark, first.limit(0), scratch_dir, "2024-01-03").count() == 0


def _monthly_sales(months, units):
    """One sale a month from January 2022 on, with a line for each medicine that sold."""
    sales = [(m, dt.datetime(2022 + m // 12, m % 12 + 1, 5), None, None, None) for m in range(months)]
    return sales, [_line(100 * i + m, m, i, n) for i, series in units.items() for m, n in enumerate(series) if n]


def _smoothed(y, a=0.3, b=0.1, c=0.3):
    mean = sum(y[:12]) / 12
    trend = (sum(y[12:]) / 12 - mean) / 12
    level, season = mean + 5.5 * trend, [y[i] - mean - (i - 5.5) * trend for i in range(12)]
    for t in range(12, 24):
        new = a * (y[t] - season[t - 12]) + (1 - a) * (level + trend)
        trend, level = b * (new - level) + (1 - b) * trend, new
        season.append(c * (y[t] - new) + (1 - c) * season[t - 12])
    return [max(0.0, level + h * trend + season[11 + h]) for h in range(1, 13)]


def test_substitutes_share_ingredients_whatever_their_order_or_case(spark):
    texts = {1: "Alphol 5 mg + Betin 10 mg; take with water + food", 2: "betin 10mg+ALPHOL 5 MG", 3: "Alphol 10 mg", 4: "Gammine 1 mg", 5: "5 mg", 6: "Betin 1 mg + Deltan 2 mg + Epsil 1 mg"}
    medicines = [(i, f"M{i}", text, None, None, 1, None) for i, text in texts.items()]
    t = tables_from_rows(spark, {"medicine": medicines, "purchase_stock": [_buy(i, i, "b", "2024-01-01", 500 if i == 2 else 7) for i in (2, 3, 4, 5, 6)]})
    found = sorted(tuple(r) for r in substitutes.substitute_medicines(t, "2024-02-01").collect())
    # The text behind the semicolon ends only its own part, so medicine 1 also has "food".
    assert found == [(1, 2, 2 / 3, False, 500), (3, 2, 0.5, False, 500)]


@pytest.mark.parametrize("first", [100_000, 45])
def test_segments_follow_clear_groups_and_number_them_by_size(spark, scratch_dir, monkeypatch, first):
    monkeypatch.setattr(segments, "FIRST_CUSTOMERS", first)
    spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    rng = random.Random(2)
    centres = {0: (1, 1, 0.0, 0.1, 0.1, 700), 1: (40, 80, 0.2, 0.5, 0.9, 5), 2: (400, 9000, 0.9, 0.1, 0.9, 1)}
    rows = [(i, *(float(x * rng.uniform(0.97, 1.03)) for x in centres[g])) for i, g in enumerate([0] * 30 + [1] * 50 + [2] * 10)]
    features = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES))
    found = {r["customer_id"]: r["segment"] for r in segments.customer_segments(features, scratch_dir, seed=7).collect()}
    assert [found[i] for i in range(90)] == [2] * 30 + [1] * 50 + [3] * 10
    kept = {r["segment"]: r for r in spark.read.parquet(f"{scratch_dir}/segments").collect()}
    assert {s: r["size"] for s, r in kept.items()} == {1: 50, 2: 30, 3: 10} and math.isclose(kept[3]["mean_n_sales"], 400, rel_tol=0.03)
    tried = {r["k"]: r["silhouette"] for r in spark.read.parquet(f"{scratch_dir}/silhouettes").collect()}
    assert set(tried) == set(range(2, 11)) and max(tried, key=tried.get) == 3
    alike = features.limit(1).union(features.limit(1).withColumn("customer_id", F.lit(999)))
    assert {r["segment"] for r in segments.customer_segments(alike, scratch_dir, seed=7).collect()} == {1}
    assert segments.customer_segments(features.limit(0), scratch_dir, seed=7).count() == 0
