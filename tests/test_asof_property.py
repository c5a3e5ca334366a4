"""The as-of price lookup equals a brute-force scan of earlier purchases."""

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelflife.operators import margin
from tests.fixtures import tables_from_rows

DAY0 = dt.date(2024, 1, 1)
purchase = st.tuples(st.sampled_from([1, 2]), st.integers(0, 6),
                     st.one_of(st.none(), st.integers(1, 50)),
                     st.one_of(st.none(), st.integers(1, 99).map(D)))
key = st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 7))


def brute(purchases, med, day):
    """Latest purchase on or before ``day`` with a price; ties to the highest id, nulls lowest,
    and rows tied on both to the higher price."""
    best = None
    for m, d, pid, price in purchases:
        if m != med or price is None or d > day:
            continue
        rank = (d, pid is not None, pid or 0, price)
        if best is None or rank > best[0]:
            best = (rank, price)
    return None if best is None else float(best[1])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(purchase, max_size=10), st.lists(key, min_size=1, max_size=6))
def test_latest_price_matches_brute_force(spark, purchases, keys):
    # Made-up purchases of two medicines over a week; ids may repeat or be missing.
    rows = [(pid, 1, m, "B", None, DAY0 + dt.timedelta(days=d), None, 1, price, 0)
            for m, d, pid, price in purchases]
    t = tables_from_rows(spark, {"purchase_stock": rows})
    wanted = spark.createDataFrame(
        [(m, DAY0 + dt.timedelta(days=d)) for m, d in keys], "medicine_id bigint, sale_date date")
    got = {(r[0], r[1]): (None if r[2] is None else float(r[2]))
           for r in margin.latest_price_asof(t.purchase_stock, wanted).collect()}
    for m, d in set(keys):
        assert got[(m, DAY0 + dt.timedelta(days=d))] == brute(purchases, m, d)
