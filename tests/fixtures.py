"""A hand-sized data set whose report rows are worked out by hand.

Made up for the tests: four medicines (one never purchased, one idle), one
listed supplier, three batches (one from an unlisted supplier), three sales
around a month boundary and four lines (one citing another medicine's batch,
one for a medicine missing from the catalogue).
"""

import datetime as dt
from decimal import Decimal as D

from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.tables import TABLE_NAMES, Tables

AS_OF = dt.date(2024, 3, 1)
START = dt.date(2024, 2, 1)
END = dt.date(2024, 2, 29)


def _d(s):
    return dt.date.fromisoformat(s)


def _ts(s):
    return dt.datetime.fromisoformat(s)


HAND = {
    "medicine": [
        (1, "A", "x", "c", D("12.00"), 10, D("1.00")),
        (2, "B", "x", "c", None, 10, D("1.00")),
        (3, "C", "x", "c", D("5.00"), 10, D("1.00")),
        (4, "D", "x", "c", D("0.00"), 10, D("1.00")),
    ],
    "supplier_dim": [(1, "S1", "Pune", 5)],
    "purchase_stock": [
        (1, 1, 1, "X", _d("2024-01-05"), _d("2024-01-10"), _d("2024-03-01"), 10, D("6.00"), 1),
        (2, 1, 2, "Y", _d("2024-01-20"), _d("2024-02-01"), _d("2024-04-30"), 10, D("15.00"), 0),
        (3, 2, 1, "Z", None, _d("2024-02-29"), _d("2024-05-01"), 5, D("8.00"), None),
    ],
    "pharmacy_sale": [
        (1, _ts("2024-01-31 23:59:59"), "Retail", "Cash", 501),
        (2, _ts("2024-02-01 00:00:00"), "Retail", "Card", 501),
        (3, _ts("2024-02-29 10:00:00"), "Walk-in", "Cash", None),
    ],
    "pharmacy_sale_item": [
        (1, 1, 1, "X", 2, D("10.00"), D("1.00"), False, _ts("2024-02-01 00:05:00")),
        (2, 2, 2, "Y", 2, D("20.00"), None, False, _ts("2024-02-01 00:10:00")),
        (3, 3, 3, "X", 1, D("100.00"), D("10.00"), True, _ts("2024-02-29 10:05:00")),
        (4, 3, 9, "Q", 1, D("50.00"), D("0.00"), None, _ts("2024-03-15 09:00:00")),
    ],
    "stock_move": [],
}


def tables_from_rows(spark, rows: dict) -> Tables:
    """Tables built from Python rows under the declared schemas (missing tables empty)."""
    return Tables(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
                     for name in TABLE_NAMES})


def hand_tables(spark, **changes) -> Tables:
    """The hand data set, with any table replaced by the rows given in ``changes``."""
    return tables_from_rows(spark, {**HAND, **changes})
