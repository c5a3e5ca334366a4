"""What a stock rule would have done: past sales replayed day by day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.operators.planning import dated_lines, demand_levels
from shelflife.sources.tables import Tables


def _units(value: Column) -> Column:
    """Up to whole units, at least 0. Rounding first keeps 3.0000000001 from becoming 4."""
    return F.greatest(F.ceil(F.round(value, 6)), F.lit(0)).cast("bigint")


def reorder_policy_replay(t: Tables, start, end, lead_days: int = 14, cover_weeks: int = 4) -> DataFrame:
    """How each catalogue medicine would have fared from ``start`` to ``end`` under its reorder point.

    The rule knows only the weeks before ``start``. Stock begins at the target, which is the
    reorder point plus ``cover_weeks`` of mean demand. Each day, orders placed ``lead_days``
    before arrive, then sales take what is there and the rest is lost. If stock and open orders
    are down to the reorder point, what is missing to the target is ordered. A day with more
    returns than sales has no demand.

    Spark sums the sales per medicine and day. Each task then replays many medicines at once,
    so its memory depends on the number of days, not on the number of sales.
    """
    if lead_days < 1:
        raise ValueError("an order takes at least a day")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    levels = demand_levels(t, start).select("medicine_id", _units(F.col("reorder_point")).alias("reorder_level"),
                                            _units(F.lit(cover_weeks) * F.col("mean")).alias("cover"))
    sold = (dated_lines(t, first, F.date_add(last, 1)).groupBy("medicine_id", F.datediff("sale_date", first).alias("day"))
            .agg(F.sum("sold_quantity").alias("units")).where("units > 0")
            .groupBy("medicine_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("sold")))
    days = F.sequence(F.lit(0), F.datediff(last, first))
    demand = F.transform(days, lambda day: F.coalesce(F.try_element_at("sold", day), F.lit(0)))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            level, target = rows["reorder_level"].to_numpy(), (rows["reorder_level"] + rows["cover"]).to_numpy()
            demand = np.stack(rows["demand"].to_numpy(), axis=1) if len(rows) else np.zeros((1, 0), np.int64)
            ordered, lost, left = (np.zeros_like(demand) for _ in range(3))
            stock, coming = target.copy(), np.zeros_like(target)
            for day, wanted in enumerate(demand):
                if day >= lead_days:
                    stock += ordered[day - lead_days]
                    coming -= ordered[day - lead_days]
                lost[day] = np.maximum(wanted - stock, 0)
                stock -= wanted - lost[day]
                ordered[day] = np.where(stock + coming <= level, target - stock - coming, 0)
                coming += ordered[day]
                left[day] = stock
            yield pd.DataFrame({"medicine_id": rows["medicine_id"], "reorder_level": level, "demand_units": demand.sum(axis=0), "lost_units": lost.sum(axis=0),
                                "stockout_days": (lost > 0).sum(axis=0), "orders": (ordered > 0).sum(axis=0), "mean_stock": left.mean(axis=0)})

    return (levels.join(sold, "medicine_id", "left").select("medicine_id", "reorder_level", "cover", demand.alias("demand"))
            .mapInPandas(replay, "medicine_id bigint, reorder_level bigint, demand_units bigint, lost_units bigint, "
                                 "stockout_days int, orders int, mean_stock double"))
