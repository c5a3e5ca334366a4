"""The reorder rule replayed over past sales and expiry alerts from the movement feed, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from shelflife.operators.policy import reorder_policy_replay
from shelflife.sources.schemas import PURCHASE_STOCK, STOCK_MOVE
from shelflife.streaming import stock
from tests.fixtures import tables_from_rows

START = dt.date(2024, 1, 1)


def _tables(spark, medicines, sold):
    """Tables with one sale for each (medicine, day from ``START``, units)."""
    noon = dt.datetime.combine(START, dt.time(12))
    return tables_from_rows(spark, {
        "medicine": [(m, name, "x", "c", None, 10, None) for m, name in medicines],
        "pharmacy_sale": [(i, noon + dt.timedelta(days=day), "Retail", "Cash", None) for i, (_, day, _) in enumerate(sold)],
        "pharmacy_sale_item": [(i, i, m, "X", units, D("1.00"), None, False, noon) for i, (m, _, units) in enumerate(sold)]})


def test_replay_of_the_reorder_rule(spark):
    # Seven units a week give a reorder point of 14 and a target of 42.
    weekly = [(1, -7 * week, 7) for week in range(1, 53)]
    sold = weekly + [(1, 0, 15), (1, 0, 15), (1, 1, 20), (1, 14, -3), (1, 15, 5), (1, 16, 99), (2, 3, 4), (None, 3, 4), (9, 3, 4)]
    t = _tables(spark, [(1, "A"), (1, "A again"), (2, "B"), (3, "C"), (None, "D")], sold)
    found = {r["medicine_id"]: tuple(r)[1:] for r in reorder_policy_replay(t, START, START + dt.timedelta(days=15)).collect()}
    # Day 0 leaves 12 and orders 30 for day 14; day 1 loses 8; days 14 and 15 end with 30 and 25.
    assert found == {1: (14, 55, 8, 1, 1, (12 + 30 + 25) / 16), 2: (0, 4, 4, 1, 0, 0.0), 3: (0, 0, 0, 0, 0, 0.0)}
    with pytest.raises(ValueError):
        reorder_policy_replay(t, START, START, lead_days=0)


def _followed(level, target, demand, lead):
    """One medicine followed with a list of open orders."""
    stock, coming, lost, orders, left = target, [], [], 0, []
    for day, wanted in enumerate(demand):
        stock += sum(units for due, units in coming if due == day)
        coming = [(due, units) for due, units in coming if due > day]
        lost.append(max(0, wanted - stock))
        stock = max(0, stock - wanted)
        position = stock + sum(units for _, units in coming)
        if position <= level and target > position:
            coming.append((day + lead, target - position))
            orders += 1
        left.append(stock)
    return sum(demand), sum(lost), sum(x > 0 for x in lost), orders, sum(left) / len(left)


def test_replay_equals_following_each_medicine(spark):
    rng, days, lead = random.Random(3), 60, 5
    weekly = [(m, -7 * week, 7 * m) for m in range(1, 9) for week in range(1, 53)]
    demand = {m: [rng.choice([0, 0, m, 2 * m, 9 * m]) for _ in range(days)] for m in range(1, 9)}
    t = _tables(spark, [(m, "A") for m in demand], weekly + [(m, day, units) for m in demand for day, units in enumerate(demand[m])])
    found = reorder_policy_replay(t, START, START + dt.timedelta(days=days - 1), lead_days=lead, cover_weeks=1).collect()
    assert len(found) == 8 and sum(r["orders"] for r in found) > 20
    for r in found:
        m = r["medicine_id"]
        assert r["reorder_level"] == 14 * m and tuple(r)[2:] == pytest.approx(_followed(14 * m, 21 * m, demand[m], lead))


def test_expiry_alerts_follow_the_feed(spark, scratch_dir):
    now = dt.datetime(2024, 1, 1)

    def move(n, batch, kind, units, minute, medicine=1):
        return n, medicine, batch, kind, units, now, now + dt.timedelta(minutes=minute)

    def bought(n, batch, expiry, medicine=1):
        return n, 1, medicine, batch, None, START, expiry, 10, None, None

    day = dt.timedelta(days=1)
    purchases = spark.createDataFrame([
        bought(1, "A", START + 60 * day), bought(2, "A", START + 90 * day), bought(3, "B", START), bought(4, "C", START + 61 * day), bought(5, "D", START - day),
        bought(6, "E", None), bought(7, "F", START + day), bought(8, "A", START + 2 * day, medicine=2)], PURCHASE_STOCK)
    drops = [[move(1, "A", "purchase", 10, 0), move(2, "B", "purchase", 5, 1), move(3, "C", "purchase", 5, 1), move(4, "D", "purchase", 5, 1), move(5, "E", "purchase", 5, 1),
              move(6, "F", "purchase", 5, 1), move(7, None, "purchase", 5, 1), move(8, "a", "purchase", 5, 1)],
             [move(1, "A", "purchase", 10, 9), move(9, "A", "sale", 3, 10), move(10, "F", "sale", 5, 10), move(11, "B", "adjustment", -1, 11), move(12, "B", "lost", 4, 11)]]
    seen = []
    spark.sql("CREATE DATABASE IF NOT EXISTS expiry_case")
    for drop in drops:
        spark.createDataFrame(drop, STOCK_MOVE).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        feed = spark.readStream.schema(STOCK_MOVE).parquet(f"{scratch_dir}/feed")
        for query in stock.run_stock_pipeline(feed, START, "expiry_case.moves", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"):
            query.awaitTermination()
        seen.append({tuple(r) for r in stock.read_expiry_alerts(spark, f"{scratch_dir}/table", purchases, START).collect()})
    spark.sql("DROP DATABASE expiry_case CASCADE")
    assert seen[0] == {("A", 1, START + 60 * day, 60, 10), ("B", 1, START, 0, 5), ("F", 1, START + day, 1, 5)}
    assert seen[1] == {("A", 1, START + 60 * day, 60, 7), ("B", 1, START, 0, 4)}
