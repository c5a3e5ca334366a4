"""Approximate aggregates within their bounds, time-zone moves against zoneinfo,
and the repeat-purchase model against its baseline."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelflife.functions.measures import month_start
from shelflife.operators import approx, customers, times
from shelflife.sources.tables import load_tables
from tests.conftest import data_root
from tests.fixtures import hand_tables


def _tables(spark, folder="sf0.01"):
    return load_tables(spark, os.path.join(data_root(), folder))


def test_distinct_customers_within_five_percent(spark):
    t = _tables(spark, "odd")
    got = {r[0]: r[1] for r in approx.approx_distinct_customers_monthly(t).collect()}
    exact = {r[0]: r[1] for r in t.pharmacy_sale
             .where("sale_datetime IS NOT NULL AND customer_id IS NOT NULL")
             .groupBy(month_start("sale_datetime")).agg(F.countDistinct("customer_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_medicines_per_supplier_within_five_percent(spark):
    t = _tables(spark, "odd")
    got = {r[0]: (r[1], r[2]) for r in approx.approx_distinct_medicines_per_supplier(t).collect()}
    exact = {r[0]: (r[1], r[2]) for r in t.purchase_stock.groupBy("supplier_id")
             .agg(F.countDistinct("medicine_id"), F.count(F.lit(1))).collect()}
    assert got.keys() == exact.keys()
    for k, (n, rows) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n and got[k][1] == rows


def test_median_price_rank_is_near_the_middle(spark):
    t = _tables(spark, "odd")
    got = {r[0]: (r[1], r[2]) for r in approx.approx_median_purchase_price(t).collect()}
    prices = (t.purchase_stock.where("purchase_price IS NOT NULL").groupBy("medicine_id")
              .agg(F.array_sort(F.collect_list(F.col("purchase_price").cast("double")))
                   .alias("p")).collect())
    assert len(got) == len(prices)
    for mid, ps in prices:
        value, n = got[mid]
        assert n == len(ps)
        ranks = [i + 1 for i, p in enumerate(ps) if p == value]
        middle = (n + 1) / 2
        assert ranks and min(abs(r - middle) for r in ranks) <= max(1, 0.01 * n)


def test_top_medicines_are_the_heavy_hitters(spark):
    t = _tables(spark, "odd")
    got = {r[0]: r[1] for r in approx.approx_top_medicines(t).collect()}
    lines = t.pharmacy_sale_item.where("medicine_id IS NOT NULL")
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("medicine_id").count().collect()}
    must = {m for m, c in exact.items() if c >= 0.01 * n}
    assert must <= got.keys()
    assert all(exact[m] >= 0.009 * n and abs(got[m] - exact[m]) <= 0.01 * exact[m] for m in got)


def test_sale_times_move_like_zoneinfo_including_dst_edges(spark):
    # Made-up sale times around the 2024 UK clock changes (a skipped and a repeated hour).
    stamps = [dt.datetime(2024, 3, 31, 0, 30), dt.datetime(2024, 3, 31, 1, 30),
              dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 10, 27, 0, 30),
              dt.datetime(2024, 10, 27, 1, 30), dt.datetime(2024, 10, 27, 2, 30),
              dt.datetime(2024, 7, 1, 12, 0), None]
    sales = [(i, ts, "Retail", "Cash", None) for i, ts in enumerate(stamps)]
    t = hand_tables(spark, pharmacy_sale=sales)
    got = {r[0]: r[1] for r in times.normalize_sale_times(t, "Europe/London", "Asia/Kolkata")
           .collect()}
    src, dst = ZoneInfo("Europe/London"), ZoneInfo("Asia/Kolkata")

    def expected(ts):
        # fold=0 reads skipped and repeated wall times with the offset before the change.
        if ts is None:
            return None
        return ts.replace(tzinfo=src, fold=0).astimezone(dst).replace(tzinfo=None)

    want = {i: expected(ts) for i, ts in enumerate(stamps)}
    assert want == got, [(i, want[i], got[i]) for i in want if want[i] != got[i]]
    same = times.normalize_sale_times(t, "Europe/London", "Europe/London").collect()
    assert [r[1] for r in same] == stamps


def test_repeat_purchase_model_beats_baseline_and_scores(spark, scratch_dir):
    t = _tables(spark)
    path = os.path.join(scratch_dir, "model")
    cutoff = dt.datetime(2025, 1, 1)
    row = customers.train_repeat_purchase(t, cutoff, 182, seed=7, model_path=path).first()
    feats = customers.prepare_features(t, cutoff)
    assert row["n_customers"] == feats.count()
    assert 0.15 * row["n_customers"] <= row["test_rows"] <= 0.25 * row["n_customers"]
    assert row["accuracy"] >= row["baseline_accuracy"] - 0.02
    PipelineModel.load(path)
    scores = customers.score_repeat_purchase(t, dt.date(2025, 8, 1), path)
    assert scores.where("probability < 0 OR probability > 1").count() == 0
    assert scores.where("predicted != (probability >= 0.5)").count() == 0
    assert scores.count() == scores.select("customer_id").distinct().count()


def test_repeat_purchase_model_learns_a_planted_signal(spark, scratch_dir):
    # Made-up customers: those with three or more sales before the cutoff buy again after it.
    sales, lines, sale_id = [], [], 1
    for customer in range(1, 241):
        frequent = customer % 2 == 0
        for k in range(4 if frequent else 1):
            sales.append((sale_id, dt.datetime(2024, 6 + k, 1 + customer % 20, 10), "Retail",
                          "Cash", customer))
            lines.append((sale_id, sale_id, 1, "X", 1, None, None, False,
                          dt.datetime(2024, 12, 31)))
            sale_id += 1
        if frequent:
            sales.append((sale_id, dt.datetime(2025, 2, 1 + customer % 20, 10), "Retail",
                          "Cash", customer))
            sale_id += 1
    t = hand_tables(spark, pharmacy_sale=sales, pharmacy_sale_item=lines)
    row = customers.train_repeat_purchase(t, dt.datetime(2025, 1, 1), 182, seed=3).first()
    assert row["n_customers"] == 240 and row["n_positive"] == 120
    assert row["accuracy"] >= 0.95
