"""Purchase sequences, batch tracing, reconciliation and discount effects, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

import pytest

from shelflife.operators import margin, sequences, tracing
from tests.fixtures import tables_from_rows

NOON = dt.datetime(2024, 1, 1, 12)


def _sale(n, hour, customer):
    return n, NOON + dt.timedelta(hours=hour) if hour is not None else None, "Retail", "Cash", customer


def _line(n, sale, medicine, units=1, batch=None, price="10.00", discount=None):
    return n, sale, medicine, batch, units, D(price) if price else None, D(discount) if discount else None, False, NOON


def _buy(n, medicine, batch, units, price):
    return n, 1, medicine, batch, None, NOON.date(), None, units, D(price) if price else None, None


def _move(n, medicine, batch, kind, units, hour):
    return n, medicine, batch, kind, units, NOON, NOON + dt.timedelta(hours=hour)


def _patterns(baskets):
    """Every pattern that one customer's ordered baskets follow."""
    found = {()}
    for basket in baskets:
        sets = [c for n in range(1, len(basket) + 1) for c in combinations(sorted(basket), n)]
        found |= {(*p, s) for p in found for s in sets}
    return found - {()}


@pytest.mark.parametrize("slice_baskets", [1, 20_000])
def test_sequences_equal_those_counted_one_by_one(spark, monkeypatch, slice_baskets):
    monkeypatch.setattr(sequences, "SLICE_BASKETS", slice_baskets)
    rng = random.Random(5)
    sales = [_sale(n, rng.randrange(4), rng.randrange(8)) for n in range(36)] + [_sale(90, 1, None), _sale(91, None, 1), _sale(92, 2, 77)]
    lines = [_line(i, rng.randrange(36), rng.choice([1, 2, 3, 4, None])) for i in range(60)] + [_line(70, 90, 1), _line(71, 91, 1), _line(72, 92, None), _line(73, 999, 1)]
    t = tables_from_rows(spark, {"pharmacy_sale": sales, "pharmacy_sale_item": lines + lines[:3]})
    customers = {}
    for n, when, _, _, customer in sales:
        bought = {r[2] for r in lines if r[1] == n} - {None}
        if customer is not None and when and bought:
            customers.setdefault(customer, {}).setdefault(when, set()).update(bought)
    followed = [_patterns([own[when] for when in sorted(own)]) for own in customers.values()]
    counts = {p: sum(p in own for own in followed) for p in set().union(*followed)}
    expected = {p: (n, n / len(customers)) for p, n in counts.items() if n / len(customers) >= 0.25}
    found = sequences.purchase_sequences(t, 0.25).collect()
    assert max(len(p) for p in expected) > 1 and any(len(s) > 1 for p in expected for s in p)
    assert {tuple(map(tuple, r["pattern"])): (r["customers"], r["support"]) for r in found} == expected
    assert len(found) == len(expected)


def test_no_sales_have_no_sequences(spark):
    assert sequences.purchase_sequences(tables_from_rows(spark, {})).count() == 0


def test_trace_joins_spellings_and_counts_copies_once(spark):
    lines = [_line(1, 1, 1, 2, "ab 1"), _line(1, 1, 1, 2, "ab 1"), _line(2, 1, 1, 3, "AB1"), _line(3, 2, 1, -1, "aB1"), _line(4, 3, 1, 4, "AB1"),
             _line(5, 99, 1, 5, "AB1"), _line(6, 1, 2, 6, "AB1"), _line(7, 1, None, 7, "AB1"), _line(8, 1, 1, 8, None)]
    t = tables_from_rows(spark, {"pharmacy_sale": [_sale(1, 1, 501), _sale(2, 5, 501), _sale(3, None, None)], "pharmacy_sale_item": lines})
    assert {tuple(r) for r in tracing.batch_customer_trace(t).collect()} == {
        ("AB1", 1, 501, 2, 4, NOON + dt.timedelta(hours=5)), ("AB1", 1, None, 2, 9, None), ("AB1", 2, 501, 1, 6, NOON + dt.timedelta(hours=1))}


def test_trace_takes_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(tracing, "TASK_LINES", 2)
    lines = [_line(i, i % 50, 1, 1, "A") for i in range(200)]
    found = tracing.batch_customer_trace(tables_from_rows(spark, {"pharmacy_sale_item": lines}))
    assert "hashpartitioning(sale_id#" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 101), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in found.collect()] == [("A", 1, None, 50, 200, None)]


def test_reconciliation_lists_only_batches_that_disagree(spark):
    t = tables_from_rows(spark, {
        "stock_move": [_move(1, 1, "A", "purchase", 10, 1), _move(1, 1, "A", "purchase", 99, 2), _move(2, 1, "A", "sale", 3, 1), _move(3, 2, None, "sale", 4, 1),
                       _move(4, 2, None, "sale", 1, 1), _move(5, 3, "C", "adjustment", 7, 1), _move(6, 4, "D", "purchase", 2, 1)],
        "purchase_stock": [_buy(1, 1, "A", 6, "1.00"), _buy(2, 1, "A", 4, None), _buy(3, 5, "a", 8, "1.00")],
        "pharmacy_sale_item": [_line(1, 1, 1, 3, "A"), _line(1, 1, 1, 3, "A"), _line(2, 1, 2, 2, None)]})
    assert {tuple(r) for r in tracing.stock_reconciliation(t).collect()} == {
        (None, 2, 0, 0, 0, 5, 2, 3), ("D", 4, 2, 0, 2, 0, 0, 0), ("a", 5, 0, 8, -8, 0, 0, 0)}


def test_discounts_compare_units_and_profit_per_line(spark):
    lines = [_line(1, 1, 1, 2, "A", "10.00", "1.00"), _line(1, 1, 1, 2, "A", "10.00", "1.00"), _line(2, 1, 1, 5, None, "10.00", "2.00"), _line(3, 1, 1, 1, "A", "10.00", "0.00"),
             _line(4, 1, 2, 4, "A", "5.00"), _line(5, 1, 1, 0, "A"), _line(6, 1, 1, 1, "A", None), _line(7, 1, None, 1, "A")]
    t = tables_from_rows(spark, {"purchase_stock": [_buy(1, 1, "A", 1, "4.00"), _buy(2, 1, "A", 9, "6.00"), _buy(3, 1, "A", 1, None), _buy(4, 2, "A", 1, None)],
                                 "pharmacy_sale_item": lines})
    # Batch A of medicine 1 costs 5: two lines earn 20 - 10 - 1, one at full price 10 - 5.
    assert {tuple(r) for r in margin.discount_effect(t).collect()} == {(1, 3, 1, 3.0, 1.0, 9.0, 5.0), (2, 0, 1, None, 4.0, None, None)}
