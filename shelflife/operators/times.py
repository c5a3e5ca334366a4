"""Time-zone normalisation of sale times before they are bucketed into days or months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.sources.tables import Tables


def normalize_sale_times(t: Tables, source_zone: str, target_zone: str) -> DataFrame:
    """Rewrite ``sale_datetime`` from wall-clock time in ``source_zone`` to ``target_zone``.

    Other columns are unchanged and nulls stay null. Wall times skipped or
    repeated by a daylight-saving change in the source zone take the offset in
    force before the change. Equal zones leave the table unchanged, skipped
    wall times included.
    """
    sales = t.pharmacy_sale
    if source_zone == target_zone:
        return sales
    moved = F.convert_timezone(F.lit(source_zone), F.lit(target_zone), F.col("sale_datetime"))
    return sales.select(*[moved.alias(c) if c == "sale_datetime" else F.col(c)
                          for c in sales.columns])
