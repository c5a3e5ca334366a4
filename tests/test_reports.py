"""Report rows on the hand data set, worked out by hand, and the semantics easy to get wrong."""

import datetime as dt
from decimal import Decimal as D

from shelflife.operators import checks, margin, stock
from tests.compare import assert_same_rows
from tests.fixtures import AS_OF, END, HAND, START, hand_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_near_expiry_window_includes_both_ends(spark):
    got = rows(stock.near_expiry_batches(hand_tables(spark), AS_OF))
    assert got == [("X", 1, "A", dt.date(2024, 3, 1), 10, 2, 8),
                   ("Y", 2, "B", dt.date(2024, 4, 30), 10, 2, 8)]


def test_near_expiry_repeated_batch_doubles_sales(spark):
    buys = HAND["purchase_stock"] + [
        (4, 1, 1, "X", None, dt.date(2024, 1, 12), dt.date(2024, 3, 1), 10, D("6.00"), 0)]
    got = rows(stock.near_expiry_batches(hand_tables(spark, purchase_stock=buys), AS_OF))
    assert got[0] == ("X", 1, "A", dt.date(2024, 3, 1), 10, 4, 6)


def test_medicine_margin_unmatched_batch_costs_zero(spark):
    got = rows(margin.medicine_margin(hand_tables(spark)))
    assert_same_rows(got, [(3, "C", 100.0, 1, 100.0), (1, "A", 8.0, 2, 40.0),
                           (2, "B", 10.0, 2, 25.0)], ordered=True)


def test_margin_repeated_batch_counts_line_twice(spark):
    buys = HAND["purchase_stock"] + [
        (6, 1, 2, "Y", None, dt.date(2024, 2, 2), dt.date(2024, 4, 30), 3, D("11.00"), 0)]
    got = {r[0]: r for r in rows(margin.medicine_margin(hand_tables(spark, purchase_stock=buys)))}
    # Line 2 (20.00 x 2) joins two purchases costing 15 and 11: profit 10 + 18.
    assert_same_rows([got[2]], [(2, "B", 28.0, 4, 35.0)])


def test_stock_movement_lists_idle_medicines(spark):
    got = rows(stock.stock_movement(hand_tables(spark), START, END))
    assert got == [(1, "A", 8, 5, 0, 13), (2, "B", 0, 10, 2, 8), (3, "C", 0, 0, 0, 0),
                   (4, "D", 0, 0, 0, 0)]
    whole = rows(stock.stock_movement(hand_tables(spark), START, END, whole_end_day=True))
    assert (3, "C", 0, 0, 1, -1) in whole


def test_high_discount_impact_keeps_unknown_medicine(spark):
    got = rows(margin.high_discount_impact(hand_tables(spark)))
    assert_same_rows(got, [(3, "C", 100.0, 10.0, 10.0, 1, 100.0, 100.0),
                           (1, "A", 20.0, 1.0, 5.0, 2, 8.0, 40.0),
                           (2, "B", 40.0, 0.0, 0.0, 2, 10.0, 25.0),
                           (9, "UNKNOWN", 50.0, 0.0, 0.0, 1, 50.0, 100.0)], ordered=True)


def test_high_discount_impact_drops_zero_gross(spark):
    lines = HAND["pharmacy_sale_item"] + [
        (7, 2, 4, "V", 0, D("9.00"), D("1.00"), False, dt.datetime(2024, 2, 1, 2))]
    got = rows(margin.high_discount_impact(hand_tables(spark, pharmacy_sale_item=lines)))
    assert all(r[0] != 4 for r in got)


def test_unmatched_lines_and_control_totals(spark):
    t = hand_tables(spark)
    assert sorted(r[0] for r in rows(checks.unmatched_sale_items(t))) == [3, 4]
    assert rows(checks.control_totals(t)) == [(6, 3)]


def test_unmatched_counts_null_purchase_id_match(spark):
    buys = HAND["purchase_stock"] + [
        (None, 1, 3, "X", None, dt.date(2024, 1, 1), dt.date(2025, 1, 1), 1, D("1.00"), 0)]
    got = rows(checks.unmatched_sale_items(hand_tables(spark, purchase_stock=buys)))
    assert sorted(r[0] for r in got) == [3, 4]


def test_checks_report_zero_rows_on_clean_tables(spark):
    got = dict(rows(checks.null_key_checks(hand_tables(spark))))
    assert got == {"medicine_id_null": 0, "supplier_id_null": 0}
    got = dict(rows(checks.negative_quantity_checks(hand_tables(spark))))
    assert got == {"negative_purchase_qty": 0, "negative_sell_qty": 0}


def test_validation_rules_and_reconciliation(spark):
    lines = HAND["pharmacy_sale_item"] + [
        HAND["pharmacy_sale_item"][0],
        (8, 99, None, None, -1, None, D("5.00"), None, dt.datetime(2024, 3, 1)),
        (9, 2, 1, "X", 1, D("2.00"), D("5.00"), False, dt.datetime(2024, 3, 1))]
    t = hand_tables(spark, pharmacy_sale_item=lines)
    got = {(r[0], r[1]): r[2] for r in rows(checks.validate_sale_items(t))}
    assert got[(3, "unmatched_batch")] == 1
    assert got[(4, "unknown_medicine")] == 1 and got[(4, "unmatched_batch")] == 1
    for reason in ["orphan_sale", "null_medicine", "null_batch", "negative_quantity",
                   "null_price"]:
        assert got[(8, reason)] == 1
    assert got[(9, "discount_over_gross")] == 1
    flagged = checks.flag_sale_items(t)
    clean = flagged.where("size(reasons) = 0").drop("reasons")
    quarantined = flagged.where("size(reasons) > 0").count()
    assert clean.distinct().count() + quarantined + (clean.count() - clean.distinct().count()) \
        == len(lines)
    assert clean.distinct().count() == 2


def test_expiry_window_defaults_to_today(spark):
    today = dt.date.today()
    buys = [(1, 1, 1, "T", None, today - dt.timedelta(days=3), today + dt.timedelta(days=5), 4,
             D("1.00"), 0)]
    t = hand_tables(spark, purchase_stock=buys, pharmacy_sale_item=[])
    assert rows(stock.near_expiry_batches(t)) == [("T", 1, "A", today + dt.timedelta(days=5),
                                                   4, 0, 4)]
