"""Per-line money measures and safe ratios.

Money stays decimal until the final projection so sums are exact; it is cast
to double once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def cent() -> Column:
    """One hundredth as an exact decimal: percentages are on a 0-100 scale."""
    return F.lit(Decimal("0.01"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross(price: str | Column = "selling_price", qty: str | Column = "sold_quantity") -> Column:
    """Selling price times units; null when either is null."""
    return col(price) * col(qty)


def tax_on(amount: str | Column, rate: str | Column = "gst_percentage") -> Column:
    """Sales tax charged on top of ``amount`` at a 0-100 ``rate``."""
    return col(amount) * (col(rate) * cent())


def tax_within(amount: str | Column, rate: str | Column = "gst_percentage") -> Column:
    """Sales tax contained in a tax-inclusive ``amount``: amount * p / (100 + p)."""
    r = col(rate)
    return col(amount).cast("double") * r.cast("double") / (F.lit(100.0) + r.cast("double"))


def local_time(value) -> Column:
    """A date, a datetime without zone or ISO text as a time without zone, whatever zone the driver runs in."""
    return F.lit(str(value)).cast("timestamp_ntz")


def unset_clock() -> Column:
    """The time that tills with an unset clock write on their sales."""
    return local_time("2000-01-01")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "month")


def dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` in double; null when ``den`` is 0 or null."""
    return F.try_divide(dbl(num), dbl(den)) * F.lit(100.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; null when ``den`` is 0 or null."""
    return F.try_divide(dbl(num), dbl(den))
