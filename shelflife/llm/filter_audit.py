"""How filters overlap: what each one removes in every order of applying them."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["rows", "good", "toxic"]
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What every subset of ``filters`` filters leaves of ``counts``, one row per subset as a bit mask.

    ``fails`` gives the filters that each cell of rows fails, as a bit mask, and ``counts`` its
    rows. The subsets are visited in Gray-code order, so each differs from the last by one
    filter. A cell survives while no active filter fails it; only cells whose number of active
    failures leaves or reaches zero change the running sum.
    """
    active = np.zeros(len(fails), np.int64)
    left = counts.sum(axis=0)
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    states[0] = left
    subset = 0
    for visit in range(1, 1 << filters):
        toggled = visit & -visit
        subset ^= toggled
        hit = (fails & toggled) != 0
        if subset & toggled:
            left = left - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            left = left + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = left
    return states


def order_table(part: str, fails: np.ndarray, counts: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters ``names`` (a letter each) and step, from the states of all subsets."""
    states = survivors(fails, counts, len(names))
    rows, shapley = [], dict.fromkeys(names, 0)
    alone = {name: int(counts[fails == 1 << i, 0].sum()) for i, name in enumerate(names)}
    failing = {name: int(states[0, 0] - states[1 << i, 0]) for i, name in enumerate(names)}
    for order in itertools.permutations(names):
        subset = 0
        for step, name in enumerate(order, 1):
            before, subset = subset, subset | 1 << names.index(name)
            removed, good, toxic = (int(x) for x in states[before] - states[subset])
            shapley[name] += removed
            rows.append((part, "".join(order), step, int(states[subset, 0]), removed, failing[name] - removed, alone[name], good, toxic, name))
    table = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "name"])
    return table.assign(shapley=table.pop("name").map(shapley))


def filter_audit(docs: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Effect of ``filters`` on ``docs``, in every order of applying them and at every step.

    ``filters`` maps one letter to the condition under which a row fails that filter; a null
    condition is no failure. Rows are counted apart for each value of ``part`` (null: the empty
    string). Per part, order and step: rows ``kept`` after the step, ``removed`` by its filter
    there, ``redundant`` (fail it but went earlier), ``unique_fails`` (fail no other filter),
    removed rows that are ``good`` or ``toxic``, and ``shapley``: what the filter removes, summed
    over all orders. Repeated rows count each time. No rows give no parts.

    Spark counts the rows of each part by the filters they fail. At most 2 ** len(filters) such
    cells make up a part, and its orders are worked out from them in one task.
    """
    names = "".join(filters)
    mask = sum((F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(filters.values())), F.lit(0))
    cells = (docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("fails"),
                         F.lit(1).alias("rows"), F.coalesce(good, F.lit(False)).cast("int").alias("good"), F.coalesce(toxic, F.lit(False)).cast("int").alias("toxic"))
             .groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS]))

    def orders(own: pd.DataFrame) -> pd.DataFrame:
        return order_table(own["part"].iloc[0], own["fails"].to_numpy(), own[COUNTS].to_numpy(), names)

    return cells.groupBy("part").applyInPandas(orders, AUDIT_SCHEMA)


def text_counts(text: Column) -> Column:
    """A struct of counts over a text: words, distinct_words, capitals (A-Z), characters, signs (``#$%&*|``).

    Words are parted by space, tab, line feed, vertical tab, form feed and return. A null text
    counts as empty.
    """
    capitals, following, signs = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes(range(0x80, 0xC0)), b"#$%&*|"

    @F.pandas_udf("words long, distinct_words long, capitals long, characters long, signs long")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in map(bytes, texts):
            words = raw.split()
            rows.append((len(words), len(set(words)), len(raw) - len(raw.translate(None, capitals)),
                         len(raw.translate(None, following)), len(raw) - len(raw.translate(None, signs))))
        return pd.DataFrame(rows, columns=["words", "distinct_words", "capitals", "characters", "signs"])

    return count(F.coalesce(text, F.lit("")).cast("binary"))
