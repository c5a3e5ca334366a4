"""More report rows worked out by hand on the small made-up tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelflife.operators import checks, customers, margin, stock
from shelflife.plans import quality
from shelflife.sources import catalog
from tests.compare import assert_same_rows
from tests.fixtures import AS_OF, HAND, hand_tables


def _d(s):
    return dt.date.fromisoformat(s)


def _line(n, sale, medicine, batch, units=1, price="10.00", discount=None):
    return n, sale, medicine, batch, units, D(price), D(discount) if discount else None, None, dt.datetime(2024, 3, 1)


def _more(table, *rows):
    return {table: [*HAND[table], *rows]}


@pytest.fixture
def next_year(spark):
    """The hand tables with a sale of three B a year later."""
    sale = (4, dt.datetime(2025, 2, 10, 10), "Retail", "Cash", 501)
    return hand_tables(spark, **_more("pharmacy_sale", sale), **_more("pharmacy_sale_item", _line(5, 4, 2, "Y", 3, "20.00")))


def test_first_and_last_sale(next_year):
    assert tuple(checks.sale_date_range(next_year).first()) == (dt.datetime(2024, 1, 31, 23, 59, 59), dt.datetime(2025, 2, 10, 10))


def test_low_stock_is_tagged(spark):
    # A has 13 units left.
    assert [tuple(r) for r in stock.low_stock_alerts(hand_tables(spark), AS_OF, 9).collect()] == [
        (3, "C", -1, "oversold"), (4, "D", 0, "out"), (2, "B", 8, "low")]


def test_features_of_a_customer(spark):
    # Two of three sales, each with a medicine that is in one sale only; active in both months.
    assert_same_rows(customers.customer_features(hand_tables(spark), AS_OF).collect(), [(501, 2, 2, 0.0, 1 / 3, 1.0, 29)])


def test_value_of_stock_and_of_what_expired(spark):
    t = hand_tables(spark)
    assert_same_rows(stock.stock_valuation(t, AS_OF).collect(), [(1, 13, 88.0, 0, 0.0), (2, 8, 120.0, 0, 0.0)])
    assert_same_rows(stock.stock_valuation(t, "2024-04-01").collect(), [(1, 5, 40.0, 8, 48.0), (2, 8, 120.0, 0, 0.0)])
    assert_same_rows(stock.expired_stock_writeoff(t, "2024-04-01").collect(), [("X", 1, _d("2024-03-01"), 8, 6.0, 48.0)])


def test_fallback_costs_of_unmatched_lines(spark):
    lines = [_line(1, 3, 1, "?"), _line(2, 1, 1, None), _line(2, 1, 1, None), _line(3, 99, 1, "?"), _line(4, 3, 1, "X")]
    again = (9, 1, 1, "V", None, _d("2024-02-29"), None, 1, D("9.00"), 0)
    t = hand_tables(spark, pharmacy_sale_item=lines, **_more("purchase_stock", again))
    # Bought at 6 in January, and at 8 and then 9 on the day of the third sale.
    latest = sorted((r["sale_item_id"], r["fallback_cost"], r["cost_source"]) for r in margin.cost_fallback_latest(t).collect())
    assert latest == [(1, 9.0, "latest"), (2, 6.0, "latest"), (2, 6.0, "latest"), (3, None, "none")]
    median = sorted((r["sale_item_id"], r["fallback_cost"], r["cost_source"]) for r in margin.cost_fallback_median(t).collect())
    assert median == [(1, 8.0, "median"), (2, 6.0, "median"), (2, 6.0, "median"), (3, None, "none")]


def test_sales_outside_the_life_of_their_batch(spark):
    sale = (4, dt.datetime(2024, 3, 5, 8), None, None, None)
    lines = [_line(1, 4, 1, "X"), _line(2, 1, 2, "Y"), _line(3, 3, 1, "X"), _line(4, 3, 2, None)]
    t = hand_tables(spark, pharmacy_sale_item=lines, **_more("pharmacy_sale", sale))
    assert [tuple(r) for r in checks.expired_batch_sales(t).collect()] == [(1, 4, 1, "X", _d("2024-03-05"), _d("2024-03-01"), 4, 1)]
    assert [tuple(r) for r in checks.sale_before_purchase(t).collect()] == [(2, 1, 2, "Y", _d("2024-01-31"), _d("2024-02-01"), 1)]


def test_batches_received_twice(spark):
    again = (9, 1, 1, "X", None, _d("2024-01-12"), _d("2024-03-01"), 4, D("6.00"), 0)
    found = checks.duplicate_batch_keys(hand_tables(spark, **_more("purchase_stock", again))).collect()
    assert [tuple(r) for r in found] == [("X", 1, 2, 14, 1, _d("2024-01-10"), _d("2024-01-12"))]


def test_markdowns_start_with_the_highest_margin(spark):
    # B earns 85% and expires later than A, which earns 40%.
    t = hand_tables(spark, pharmacy_sale_item=[_line(1, 2, 2, "Y", 1, "100.00"), _line(2, 2, 1, "X")])
    assert [(r["medicine_id"], r["margin_pct"]) for r in stock.markdown_candidates(t, AS_OF).collect()] == [(2, 85.0), (1, 40.0)]


def test_a_high_discount_on_a_low_margin_is_flagged(spark):
    # A: 5 of 16 given away at a margin of 25%. B: the same discount at 85%.
    t = hand_tables(spark, pharmacy_sale_item=[_line(1, 2, 1, "X", 2, "8.00", "5.00"), _line(2, 2, 2, "Y", 1, "100.00", "31.00")])
    assert [r["medicine_id"] for r in margin.discount_margin_flags(t).collect()] == [1]


def test_quality_report_counts_each_problem(spark):
    lines = _more("pharmacy_sale_item", _line(8, 1, 1, "X", -1))
    found = {r["check_name"]: r["cnt"] for r in quality.write_quality_checks(spark, hand_tables(spark, **lines)).collect()}
    assert found == {"medicine_id_null": 0, "supplier_id_null": 0, "negative_purchase_qty": 0, "negative_sell_qty": 1, "unmatched_sale_items": 2}


def test_preview_shows_whole_rows(spark):
    t = hand_tables(spark)
    found = catalog.table_preview(t.medicine, 2)
    assert found.columns == t.medicine.columns and found.count() == 2 and found.exceptAll(t.medicine).isEmpty()
