"""The per-batch-key margin algebra equals a brute-force line-by-purchase join."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelflife.operators import margin
from tests.fixtures import tables_from_rows

MEDS = [1, 2, 3, None]
BATCHES = ["A", "B", None]
prices = st.one_of(st.none(), st.integers(1, 500).map(lambda c: D(c) / 10))
line = st.tuples(st.sampled_from(MEDS), st.sampled_from(BATCHES), st.integers(-3, 5),
                 prices, st.one_of(st.none(), st.integers(0, 30).map(D)))
buy = st.tuples(st.sampled_from(MEDS[:3]), st.sampled_from(BATCHES[:2]), prices)


def brute(lines, buys, catalogue):
    """Join every line to every matching purchase row, then group as the report does."""
    out = defaultdict(lambda: [None, 0, None])
    for med, batch, qty, price, _ in lines:
        matches = [p for (m, b, p) in buys if m == med and b == batch and med is not None
                   and batch is not None] or [D(0)]
        for mid, name in catalogue:
            if mid != med:
                continue
            acc = out[(mid, name)]
            for cost in matches:
                cost = cost if cost is not None else D(0)
                acc[1] += qty
                if price is not None:
                    acc[0] = (acc[0] or 0) + (price - cost) * qty
                    acc[2] = (acc[2] or 0) + price * qty
    return {k: (None if v[0] is None else float(v[0]), v[1],
                None if not v[2] else float(v[0]) / float(v[2]) * 100) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, max_size=12), st.lists(buy, max_size=6))
def test_medicine_margin_matches_brute_force(spark, lines, buys):
    # Made-up rows: medicine 2 is listed twice under two names.
    catalogue = [(1, "A"), (2, "B"), (2, "B2"), (3, "C")]
    rows = {
        "medicine": [(m, n, "x", "c", D("5.00"), 1, None) for m, n in catalogue],
        "purchase_stock": [(i, 1, m, b, None, dt.date(2024, 1, 1), None, 1, p, 0)
                           for i, (m, b, p) in enumerate(buys)],
        "pharmacy_sale_item": [(i, 1, m, b, q, p, d, False, dt.datetime(2024, 1, 1))
                               for i, (m, b, q, p, d) in enumerate(lines)],
    }
    t = tables_from_rows(spark, rows)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in margin.medicine_margin(t).collect()}
    want = brute(lines, buys, catalogue)
    assert got.keys() == want.keys()
    for k, (profit, units, pct) in want.items():
        g = got[k]
        assert g[1] == units
        assert (g[0] is None) == (profit is None) and (profit is None or abs(g[0] - profit) < 1e-6)
        assert (g[2] is None) == (pct is None) and (pct is None or abs(g[2] - pct) < 1e-6)
