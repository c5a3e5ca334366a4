"""Market-basket analysis: frequent medicine sets, association rules, cross-sell picks.

Mining uses MLlib's parallel FP-growth. Baskets are built per sale with a
grouped ``collect_set``: one group holds one sale's lines, so no group grows
with the data. Recommendations match rules to baskets with an equi-join on
the antecedent's first item rather than pairing every basket with every rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.sources.tables import Tables


MOST_BROADCAST_RULES = 100_000


def baskets(t: Tables) -> DataFrame:
    """One row per sale_id with ``items``: its distinct non-null medicine ids, ascending."""
    return (t.pharmacy_sale_item.groupBy("sale_id")
            .agg(F.array_sort(F.collect_set("medicine_id")).alias("items")))


def fit_baskets(t: Tables, min_support: float = 0.004,
                min_confidence: float = 0.05) -> tuple[FPGrowthModel, DataFrame]:
    """Fit FP-growth on the baskets; returns the model and the basket frame it was fit on."""
    data = baskets(t).select("items")
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(data)
    return model, data


def frequent_itemsets(t: Tables, min_support: float = 0.004) -> DataFrame:
    """Every medicine set contained in at least ``min_support`` of all baskets."""
    model, data = fit_baskets(t, min_support)
    n = data.agg(F.count(F.lit(1))).scalar()
    return (model.freqItemsets
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"),
                    (F.col("freq") / n).alias("support"))
            .orderBy(F.desc("freq"), F.asc("items")))


def association_rules(t: Tables, min_support: float = 0.004,
                      min_confidence: float = 0.05) -> DataFrame:
    """Rules 'baskets holding the antecedent also hold the consequent' with their statistics."""
    model, _ = fit_baskets(t, min_support, min_confidence)
    return (model.associationRules
            .select(F.array_sort("antecedent").alias("antecedent"), "consequent",
                    "support", "confidence", "lift")
            .orderBy(F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")))


def cross_sell_recommendations(t: Tables, k: int = 3, min_support: float = 0.004,
                               min_confidence: float = 0.05) -> DataFrame:
    """Up to ``k`` medicines per sale from the most confident rules whose antecedent it holds."""
    rules = association_rules(t, min_support, min_confidence).select(
        "antecedent", F.col("consequent")[0].alias("candidate"), "confidence",
        F.col("antecedent")[0].alias("first_item"))
    # Rules are few at any support worth recommending by, but nothing bounds their number.
    rules = rules.cache()
    if rules.count() <= MOST_BROADCAST_RULES:
        rules = F.broadcast(rules)
    held = baskets(t)
    opened = held.select("sale_id", "items", F.explode("items").alias("first_item"))
    fits = (opened.join(rules, "first_item")
            .where((F.size(F.array_except("antecedent", "items")) == 0)
                   & ~F.array_contains("items", F.col("candidate"))))
    scored = (fits.groupBy("sale_id", "candidate")
              .agg(F.max("confidence").alias("confidence")))
    # Each partition is one sale's candidates, bounded by the number of rules.
    w = Window.partitionBy("sale_id").orderBy(F.desc("confidence"), F.asc("candidate"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("sale_id", F.col("candidate").alias("medicine_id"), "confidence", "rank"))


FREQUENT_ITEMSETS_SQL = """
WITH b AS (SELECT sale_id, list_sort(list_distinct(list(medicine_id))) AS items
           FROM pharmacy_sale_item GROUP BY 1),
n AS (SELECT count(*) AS n FROM b),
one AS (SELECT [i] AS items, count(*) AS freq
        FROM (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item
              WHERE medicine_id IS NOT NULL)
        GROUP BY i HAVING count(*) >= {min_support} * (SELECT n FROM n)),
two AS (SELECT [a.i, b.i] AS items, count(*) AS freq
        FROM (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item) a
        JOIN (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item) b
          ON a.sale_id = b.sale_id AND a.i < b.i
        WHERE a.i IN (SELECT items[1] FROM one) AND b.i IN (SELECT items[1] FROM one)
        GROUP BY a.i, b.i HAVING count(*) >= {min_support} * (SELECT n FROM n)),
three AS (SELECT [a.i, b.i, c.i] AS items, count(*) AS freq
          FROM (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item) a
          JOIN (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item) b
            ON a.sale_id = b.sale_id AND a.i < b.i
          JOIN (SELECT DISTINCT sale_id, medicine_id AS i FROM pharmacy_sale_item) c
            ON a.sale_id = c.sale_id AND b.i < c.i
          WHERE [a.i, b.i] IN (SELECT items FROM two) AND [b.i, c.i] IN (SELECT items FROM two)
          GROUP BY a.i, b.i, c.i HAVING count(*) >= {min_support} * (SELECT n FROM n))
SELECT items, freq, freq::double / (SELECT n FROM n) AS support FROM one
UNION ALL
SELECT items, freq, freq::double / (SELECT n FROM n) FROM two
UNION ALL
SELECT items, freq, freq::double / (SELECT n FROM n) FROM three
"""

ASSOCIATION_RULES_SQL = """
WITH f AS (""" + FREQUENT_ITEMSETS_SQL + """),
n AS (SELECT count(DISTINCT sale_id) AS n FROM pharmacy_sale_item),
r AS (
  SELECT [items[2]] AS antecedent, [items[1]] AS consequent, freq FROM f WHERE len(items) = 2
  UNION ALL SELECT [items[1]], [items[2]], freq FROM f WHERE len(items) = 2
  UNION ALL SELECT [items[2], items[3]], [items[1]], freq FROM f WHERE len(items) = 3
  UNION ALL SELECT [items[1], items[3]], [items[2]], freq FROM f WHERE len(items) = 3
  UNION ALL SELECT [items[1], items[2]], [items[3]], freq FROM f WHERE len(items) = 3)
SELECT r.antecedent, r.consequent, r.freq::double / (SELECT n FROM n) AS support,
       r.freq::double / fa.freq AS confidence,
       (r.freq::double / fa.freq) / (fc.freq::double / (SELECT n FROM n)) AS lift
FROM r JOIN f fa ON fa.items = r.antecedent JOIN f fc ON fc.items = r.consequent
WHERE r.freq::double / fa.freq >= {min_confidence}
"""

CROSS_SELL_RECOMMENDATIONS_SQL = """
WITH rules AS (""" + ASSOCIATION_RULES_SQL + """),
b AS (SELECT sale_id, list_sort(list_distinct(list(medicine_id))) AS items
      FROM pharmacy_sale_item GROUP BY 1),
c AS (SELECT b.sale_id, rules.consequent[1] AS medicine_id, max(rules.confidence) AS confidence
      FROM b JOIN rules ON list_has_all(b.items, rules.antecedent)
       AND NOT list_contains(b.items, rules.consequent[1])
      GROUP BY 1, 2)
SELECT sale_id, medicine_id, confidence, rank::int AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY confidence DESC, medicine_id) AS rank
  FROM c)
WHERE rank <= {k}
"""
