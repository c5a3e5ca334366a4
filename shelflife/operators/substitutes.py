"""Medicines in stock that can stand in for medicines running low."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.measures import ratio
from shelflife.operators.stock import stock_on_hand
from shelflife.sources.tables import Tables

LOW_STOCK = 100


def _name(part: Column) -> Column:
    return F.regexp_extract(part, "^[^0-9]*", 0)


def ingredient_sets(medicine: DataFrame) -> DataFrame:
    """(medicine_id, parts, names): the active ingredients of each medicine, with and without strength.

    A composition lists ingredients as ``name strength``, joined by ``+``; whatever follows a
    semicolon is leaflet text. Case and spaces don't count. All rows of one id count together,
    and medicines without any ingredient are left out.
    """
    part = F.explode(F.split("composition", r"\+"))
    parts = (medicine.where("medicine_id is not null").select("medicine_id", part.alias("part"))
             .select("medicine_id", F.lower(F.replace(F.substring_index("part", ";", 1), F.lit(" "), F.lit(""))).alias("part"))
             .where(_name(F.col("part")) != ""))
    return (parts.groupBy("medicine_id").agg(F.array_sort(F.collect_set("part")).alias("parts"))
            .withColumn("names", F.array_sort(F.array_distinct(F.transform("parts", _name)))))


def similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """(names, other_names, similarity) for all pairs of different or equal ``names`` sets that share enough.

    Similarity is the share of common names among all names of the two. With names ordered from
    rare to common, two sets that are similar enough share one of their first few, so only sets
    that meet in such a rare name are compared.
    """
    often = sets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    ordered = (sets.select("names", F.explode("names").alias("name")).join(often, "name")
               .groupBy("names").agg(F.array_sort(F.collect_list(F.struct("n", "name"))).alias("ordered")))
    # The small term keeps rounding from cutting a name off.
    first = F.size("ordered") - F.ceil(F.size("ordered") * F.lit(min_similarity) - 1e-9).cast("int") + 1
    rare = ordered.select("names", F.explode(F.slice("ordered", F.lit(1), F.least(first, F.size("ordered")))).alias("rare"))
    pairs = rare.join(rare.select(F.col("names").alias("other_names"), "rare"), "rare").select("names", "other_names").distinct()
    return (pairs.withColumn("similarity", ratio(F.size(F.array_intersect("names", "other_names")), F.size(F.array_union("names", "other_names"))))
            .where(F.col("similarity") >= min_similarity))


def substitute_medicines(t: Tables, as_of, min_similarity: float = 0.5) -> DataFrame:
    """For each medicine with under 100 units at ``as_of``, medicines in stock with similar ingredients.

    ``same_strength`` says whether both have the same ingredients in the same strengths. Many
    medicines share a composition, so compositions are compared, and their medicines joined after.
    """
    units = F.coalesce("stock_on_hand", F.lit(0)).cast("bigint")
    known = ingredient_sets(t.medicine).join(stock_on_hand(t, as_of), "medicine_id", "left").withColumn("stock", units)
    similar = similar_sets(known.select("names").distinct(), min_similarity)
    low = known.where(F.col("stock") < LOW_STOCK).select("medicine_id", "names", "parts")
    able = known.where("stock > 0").select(F.col("medicine_id").alias("substitute_id"), F.col("names").alias("other_names"),
                                           F.col("parts").alias("other_parts"), F.col("stock").alias("substitute_stock"))
    return (low.join(similar, "names").join(able, "other_names").where("medicine_id <> substitute_id")
            .select("medicine_id", "substitute_id", "similarity", (F.col("parts") == F.col("other_parts")).alias("same_strength"), "substitute_stock"))


# Plain SQL for cross-checking in DuckDB: every pair of medicines, by the names they share.
SUBSTITUTE_MEDICINES_SQL = """
WITH p AS (SELECT DISTINCT medicine_id, lower(replace(split_part(part, ';', 1), ' ', '')) AS part
           FROM (SELECT medicine_id, unnest(string_split(composition, '+')) AS part FROM medicine WHERE medicine_id IS NOT NULL)),
q AS (SELECT medicine_id, part, regexp_extract(part, '^[^0-9]*') AS name FROM p WHERE regexp_extract(part, '^[^0-9]*') <> ''),
m AS (SELECT medicine_id, count(DISTINCT name) AS names, string_agg(part, '+' ORDER BY part) AS parts FROM q GROUP BY 1),
n AS (SELECT DISTINCT medicine_id, name FROM q),
k AS (SELECT m.*, coalesce(b.u, 0) - coalesce(s.u, 0) AS stock FROM m
      LEFT JOIN (SELECT medicine_id, sum(purchase_quantity) AS u FROM purchase_stock
                 WHERE purchase_date <= DATE '{as_of}' GROUP BY 1) b USING (medicine_id)
      LEFT JOIN (SELECT medicine_id, sum(sold_quantity) AS u FROM pharmacy_sale_item JOIN pharmacy_sale USING (sale_id)
                 WHERE sale_datetime < DATE '{as_of}' + INTERVAL 1 DAY GROUP BY 1) s USING (medicine_id)),
c AS (SELECT x.medicine_id, y.medicine_id AS substitute_id, count(*) AS shared
      FROM n x JOIN n y ON x.name = y.name AND x.medicine_id <> y.medicine_id GROUP BY 1, 2)
SELECT c.medicine_id, substitute_id, shared::DOUBLE / (x.names + y.names - shared) AS similarity,
       x.parts = y.parts AS same_strength, y.stock::BIGINT AS substitute_stock
FROM c JOIN k x ON x.medicine_id = c.medicine_id JOIN k y ON y.medicine_id = c.substitute_id
WHERE x.stock < 100 AND y.stock > 0 AND shared::DOUBLE / (x.names + y.names - shared) >= 0.5
"""
