"""Near-expiry rows equal a brute-force join-then-group over random batches and lines."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelflife.operators import stock
from tests.fixtures import tables_from_rows

AS_OF = dt.date(2024, 3, 1)
buy = st.tuples(st.sampled_from([1, 2, 5]), st.sampled_from(["A", "B"]),
                st.integers(-2, 70), st.integers(1, 9))
line = st.tuples(st.sampled_from([1, 2, 5, None]), st.sampled_from(["A", "B", None]),
                 st.integers(-2, 6))


def brute(buys, lines, catalogue):
    groups = defaultdict(int)
    for med, batch, days, qty in buys:
        expiry = AS_OF + dt.timedelta(days=days)
        if not (AS_OF <= expiry <= AS_OF + dt.timedelta(days=60)):
            continue
        names = [n for m, n in catalogue if m == med] or [None]
        matches = [q for m, b, q in lines if m == med and b == batch]
        for name in names:
            key = (batch, med, name if name is not None else "UNKNOWN", expiry, qty)
            groups[key] += sum(matches)
    # Each (purchase row, catalogue row) pair adds every matching line once.
    return {(batch, med, name, expiry, qty, sold, qty - sold)
            for (batch, med, name, expiry, qty), sold in groups.items() if qty - sold > 0}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(buy, max_size=8), st.lists(line, max_size=10))
def test_near_expiry_matches_brute_force(spark, buys, lines):
    # Made-up rows: medicine 2 is listed twice, medicine 5 is missing from the catalogue.
    catalogue = [(1, "A"), (2, "B"), (2, "B2")]
    rows = {
        "medicine": [(m, n, "x", "c", D("5.00"), 1, None) for m, n in catalogue],
        "purchase_stock": [(i, 1, m, b, None, dt.date(2024, 1, 1),
                            AS_OF + dt.timedelta(days=d), q, D("1.00"), 0)
                           for i, (m, b, d, q) in enumerate(buys)],
        "pharmacy_sale_item": [(i, 1, m, b, q, D("2.00"), None, False, dt.datetime(2024, 1, 1))
                               for i, (m, b, q) in enumerate(lines)],
    }
    t = tables_from_rows(spark, rows)
    got = {tuple(r) for r in stock.near_expiry_batches(t, AS_OF).collect()}
    assert got == brute(buys, lines, catalogue)
