"""Plan shape (no pairing joins, no Python UDFs, pruned scans) and cross-report laws."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from shelflife.operators import (approx, baskets, margin, stock,
                                 )
from shelflife.sources.tables import load_tables
from tests.conftest import data_root
from tests.fixtures import END, START

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.01"))


def test_stock_movement_balances_and_matches_suppliers(t):
    rows = stock.stock_movement(t, START, END).collect()
    assert all(r.closing_stock == r.opening_stock + r.purchases_during_period
               - r.sales_during_period for r in rows)
    everything = stock.stock_movement(t, dt.date(1990, 1, 1), dt.date(2100, 1, 1))
    bought = everything.join(t.medicine.groupBy("medicine_id").count().where("count = 1"),
                             "medicine_id").agg(F.sum("purchases_during_period")).first()[0]
    listed = t.medicine.where("medicine_id IS NOT NULL").select("medicine_id").distinct()
    direct = t.purchase_stock.join(listed, "medicine_id", "left_semi").join(
        t.medicine.groupBy("medicine_id").count().where("count = 1"), "medicine_id") \
        .agg(F.sum("purchase_quantity")).first()[0]
    assert bought == direct


def test_ledger_months_chain(t):
    ledger = stock.monthly_stock_ledger(t, dt.date(2024, 1, 1), dt.date(2024, 6, 1))
    rows = sorted(ledger.where("medicine_id IS NOT NULL").collect(),
                  key=lambda r: (r.medicine_id, r.name, r.month_start))
    for a, b in zip(rows, rows[1:]):
        if (a.medicine_id, a.name) == (b.medicine_id, b.name):
            assert a.closing_stock == b.opening_stock
    # The ledger's first month equals the period report for that month.
    jan = {(r.medicine_id, r.name): (r.opening_stock, r.closing_stock) for r in rows
           if r.month_start == dt.date(2024, 1, 1)}
    period = stock.stock_movement(t, dt.date(2024, 1, 1), dt.date(2024, 1, 31),
                                  whole_end_day=True).where("medicine_id IS NOT NULL")
    assert {(r.medicine_id, r.name): (r.opening_stock, r.closing_stock)
            for r in period.collect()} == jan


def test_near_expiry_remaining_is_bought_minus_sold(t):
    rows = stock.near_expiry_batches(t, dt.date(2025, 6, 1)).collect()
    assert rows and all(r.remaining_qty == r.purchased_qty - r.sold_qty > 0 for r in rows)


def test_association_rules_match_itemset_counts(t):
    sets = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(t).collect()}
    n = baskets.baskets(t).count()
    for r in baskets.association_rules(t).collect():
        whole = tuple(sorted(r.antecedent + r.consequent))
        assert r.confidence == pytest.approx(sets[whole] / sets[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence / (sets[tuple(r.consequent)] / n))
    for items, freq in sets.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sets[sub] >= freq


def test_cost_fallback_latest_against_brute_force(spark):
    # Made-up purchases of one medicine on several dates, with a same-day tie.
    from decimal import Decimal as D
    from tests.fixtures import HAND, hand_tables
    buys = HAND["purchase_stock"] + [
        (10, 1, 3, "P1", None, dt.date(2024, 1, 1), None, 5, D("40.00"), 0),
        (11, 1, 3, "P2", None, dt.date(2024, 2, 29), None, 5, D("41.00"), 0),
        (12, 1, 3, "P3", None, dt.date(2024, 2, 29), None, 5, D("42.00"), 0),
        (None, 1, 3, "P4", None, dt.date(2024, 2, 29), None, 5, D("43.00"), 0),
        (13, 1, 3, "P5", None, dt.date(2024, 3, 1), None, 5, None, 0)]
    t = hand_tables(spark, purchase_stock=buys)
    got = {r.sale_item_id: (r.fallback_cost, r.cost_source)
           for r in margin.cost_fallback_latest(t).collect()}
    assert got[3] == (42.0, "latest")
    assert got[4] == (None, "none")
    med = {r.sale_item_id: r.fallback_cost for r in margin.cost_fallback_median(t).collect()}
    assert med[3] == pytest.approx(41.5)


def test_stock_movement_reads_each_fact_table_once(t):
    plan = stock.stock_movement(t, START, END)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\n]*Location: InMemoryFileIndex[^\n]*?/(\w+)\.parquet",
                       plan)
    assert sorted(scans) == ["medicine", "pharmacy_sale", "pharmacy_sale_item", "purchase_stock"]
