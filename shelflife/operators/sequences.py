"""Which medicines customers buy after which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.session import shared_root
from shelflife.sources.tables import Tables

# Baskets of one customer that one task compares with the customer's patterns.
SLICE_BASKETS = 20_000


def _customer_baskets(bought: DataFrame) -> DataFrame:
    """Baskets (customer_id, sold_at, items), those of busy customers spread over numbered slices."""
    slices = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / SLICE_BASKETS).cast("int").alias("slices"))
    return (bought.groupBy("customer_id", "sold_at").agg(F.array_sort(F.collect_set("medicine_id")).alias("items"))
            .join(slices, "customer_id").withColumn("slice", F.pmod(F.xxhash64("sold_at"), "slices").cast("int")))


def _longer(followed: DataFrame, baskets: DataFrame) -> DataFrame:
    """Every pattern that is one medicine longer than one in ``followed``, with the customers following it.

    The medicine either joins the last set, whose basket is then looked for anew after the set before
    it, or forms a set of its own in a later basket. The earliest such basket is enough to go on from.
    """
    last = F.element_at("pattern", -1)
    joining = F.when(F.size(F.array_except(last, "items")) == 0, F.filter("items", lambda m: m > F.element_at(last, -1)))
    following = F.when(F.col("sold_at") > F.col("ends_at"), F.col("items"))

    def steps(items, joins):
        return F.transform(F.coalesce(items, F.array().cast("array<bigint>")), lambda m: F.struct(F.lit(joins).alias("joins"), m.alias("medicine_id")))

    slices = baskets.select("customer_id", "slice").distinct()
    grown = (followed.join(slices, "customer_id").join(baskets.select("customer_id", "slice", "sold_at", "items"), ["customer_id", "slice"])
             .where("after is null or sold_at > after")
             .withColumn("step", F.explode(F.concat(steps(joining, True), steps(following, False))))
             .groupBy("customer_id", "pattern", "after", "ends_at", "step").agg(F.min("sold_at").alias("found_at")))
    own_set = F.array("step.medicine_id")
    kept_sets = F.slice("pattern", F.lit(1), F.size("pattern") - 1)
    return grown.select(
        "customer_id",
        F.when(F.col("step.joins"), F.concat(kept_sets, F.array(F.concat(last, own_set)))).otherwise(F.concat("pattern", F.array(own_set))).alias("pattern"),
        F.when(F.col("step.joins"), F.col("after")).otherwise(F.col("ends_at")).alias("after"),
        F.col("found_at").alias("ends_at"))


def purchase_sequences(t: Tables, min_support: float = 0.02) -> DataFrame:
    """Ordered sets of medicines that at least ``min_support`` of all customers bought one set after the other.

    A basket holds all that a customer bought at one time. Each set of a pattern lies wholly in one
    basket, later than that of the set before; other baskets may lie between. Sales without
    customer or time don't count. Returns pattern, customers (each counted once) and support.

    Patterns grow by one medicine a step, and only those with enough customers grow on. For each
    customer a pattern keeps one time, that of the earliest basket at which it can be complete.
    """
    shared_root(t.pharmacy_sale.sparkSession)
    sales = t.pharmacy_sale.where("customer_id is not null and sale_datetime is not null").select("sale_id", "customer_id", F.col("sale_datetime").alias("sold_at"))
    lines = t.pharmacy_sale_item.where("medicine_id is not null").select("sale_id", "medicine_id")
    bought = lines.join(sales, "sale_id").select("customer_id", "sold_at", "medicine_id").distinct().checkpoint()
    total = bought.select("customer_id").distinct().count()

    def frequent(followed: DataFrame) -> DataFrame:
        support = F.try_divide(F.col("customers").cast("double"), F.lit(float(total)))
        return (followed.groupBy("pattern").agg(F.count(F.lit(1)).alias("customers"))
                .withColumn("support", support).where(F.col("support") >= min_support).checkpoint())

    followed = (bought.groupBy("customer_id", "medicine_id").agg(F.min("sold_at").alias("ends_at"))
                .select("customer_id", F.array(F.array("medicine_id")).alias("pattern"), F.lit(None).cast("timestamp_ntz").alias("after"), "ends_at"))
    found = [frequent(followed)]
    medicines = found[0].select(F.col("pattern")[0][0].alias("medicine_id"))
    baskets = _customer_baskets(bought.join(medicines, "medicine_id", "left_semi")).checkpoint()
    while not found[-1].isEmpty():
        followed = _longer(followed.join(found[-1], "pattern", "left_semi"), baskets).checkpoint()
        found.append(frequent(followed))
    return reduce(DataFrame.unionByName, found)
