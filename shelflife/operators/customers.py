"""Customer features and the repeat-purchase classifier.

Features are per-customer aggregates over the sales before a cutoff. The
hospital-style accounts that buy everywhere only make their partial
aggregates larger, never a single group collected whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.measures import local_time
from shelflife.session import shared_root
from shelflife.sources.tables import Tables

NUMERIC_FEATURES = ["n_sales", "n_lines", "return_rate", "popularity_index", "engagement_score",
                    "days_since_last_sale"]


def _before(t: Tables, cutoff) -> DataFrame:
    return t.pharmacy_sale.where(F.col("sale_datetime") < local_time(cutoff))


def customer_features(t: Tables, cutoff) -> DataFrame:
    """Per identified customer with a sale before ``cutoff``: activity, returns, popularity
    of what they buy, engagement and recency.

    ``popularity_index`` averages, over the customer's lines, the share of all
    sales before the cutoff that include the line's medicine.
    ``engagement_score`` is active months over months from the first sale to
    the last day before the cutoff.
    """
    sales = _before(t, cutoff).select("sale_id", "customer_id", "sale_datetime")
    lines = t.pharmacy_sale_item.select("sale_id", "medicine_id", "is_returned")
    n_sales_all = sales.agg(F.count(F.lit(1))).scalar()
    share = (lines.where(F.col("medicine_id").isNotNull())
             .join(sales.select("sale_id"), "sale_id")
             .select("sale_id", "medicine_id").distinct()
             .groupBy("medicine_id")
             .agg((F.count(F.lit(1)) / n_sales_all).alias("share")))
    known = sales.where(F.col("customer_id").isNotNull())
    per_sale = (known.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("n_sales"),
                     F.min("sale_datetime").alias("first_ts"),
                     F.max("sale_datetime").alias("last_ts")))
    months = (known.select("customer_id", F.trunc(F.to_date("sale_datetime"), "month").alias("m"))
              .distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_months")))
    # Lines are summed per customer and medicine first, so a medicine on a tenth of all lines
    # meets its share as one row per customer.
    bought = (known.select("sale_id", "customer_id").join(lines, "sale_id")
              .groupBy("customer_id", "medicine_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_returned")).alias("returned")))
    shared_lines = F.sum(F.when(F.col("share").isNotNull(), F.col("n")))
    per_line = (bought.join(share, "medicine_id", "left").groupBy("customer_id")
                .agg(F.sum("n").alias("n_lines"), F.sum("returned").alias("returned"),
                     F.try_divide(F.sum(F.col("share") * F.col("n")), shared_lines).alias("popularity_index")))
    cut_date = F.to_date(local_time(cutoff))
    last_day = F.to_date(local_time(cutoff) - F.expr("INTERVAL 1 MICROSECOND"))
    span = (F.months_between(F.trunc(last_day, "month"),
                             F.trunc(F.to_date("first_ts"), "month")).cast("int") + 1)
    return (per_sale.join(months, "customer_id").join(per_line, "customer_id", "left")
            .select("customer_id", F.col("n_sales").cast("bigint"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.try_divide(F.col("returned").cast("double"), F.col("n_lines").cast("double"))
                    .alias("return_rate"),
                    "popularity_index",
                    (F.col("active_months") / span).alias("engagement_score"),
                    F.datediff(cut_date, F.to_date("last_ts")).alias("days_since_last_sale")))


def prepare_features(t: Tables, cutoff) -> DataFrame:
    """Customer features with numeric gaps filled by the column mean and the customer's
    most frequent customer_type encoded as an alphabetical index (nulls last)."""
    # The features are read three times below (output, column means, label lookup):
    # materialise them once in the session's checkpoint folder.
    shared_root(t.pharmacy_sale.sparkSession)
    feats = customer_features(t, cutoff).checkpoint()
    typed = (_before(t, cutoff).where(F.col("customer_id").isNotNull()
                                      & F.col("customer_type").isNotNull())
             .groupBy("customer_id", "customer_type").agg(F.count(F.lit(1)).alias("n")))
    # A partition holds one customer's distinct type spellings: a handful of rows.
    w = Window.partitionBy("customer_id").orderBy(F.desc("n"), F.asc("customer_type"))
    mode = (typed.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("customer_id", "customer_type"))
    # The label table has one row per distinct customer-type spelling, so the
    # unpartitioned window numbering it runs over a handful of rows.
    labels = (mode.select("customer_type").distinct()
              .withColumn("customer_type_index",
                          (F.row_number().over(Window.orderBy("customer_type")) - 1).cast("int")))
    n_labels = labels.agg(F.count(F.lit(1))).scalar()
    means = feats.agg(F.struct(*[F.avg(F.col(c).cast("double")).alias(c)
                                 for c in NUMERIC_FEATURES]).alias("m")).scalar()
    filled = [F.coalesce(F.col(c).cast("double"), means.getField(c)).alias(c)
              for c in NUMERIC_FEATURES]
    return (feats.join(mode, "customer_id", "left").join(labels, "customer_type", "left")
            .select("customer_id", *filled,
                    F.coalesce("customer_type_index", n_labels).cast("int")
                    .alias("customer_type_index")))


FEATURE_COLUMNS = [*NUMERIC_FEATURES, "customer_type_index"]


def repeat_labels(t: Tables, cutoff, horizon_days: int) -> DataFrame:
    """Customers with a sale in [cutoff, cutoff + horizon_days): label 1."""
    start = local_time(cutoff)
    end = local_time(cutoff) + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return (t.pharmacy_sale.where((F.col("sale_datetime") >= start) & (F.col("sale_datetime") < end)
                                  & F.col("customer_id").isNotNull())
            .select("customer_id").distinct().withColumn("label", F.lit(1.0)))


def _held_out(seed: int) -> Column:
    """A seeded fifth of customers, chosen by hash so reruns and retried tasks agree."""
    return F.pmod(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.lit(5)) == 0


def train_repeat_purchase(t: Tables, cutoff, horizon_days: int = 182, seed: int = 7,
                          model_path: str | None = None) -> DataFrame:
    """Train gradient-boosted trees on customers before ``cutoff`` and report held-out accuracy.

    Returns one row: n_customers, n_positive, test_rows, accuracy and the
    majority-label baseline on the held-out fifth. Saves the fitted pipeline
    to ``model_path`` when given.
    """
    # Features feed training, testing and the totals: computed once and written to
    # the session's checkpoint folder, which also cuts the lineage for retried tasks.
    shared_root(t.pharmacy_sale.sparkSession)
    data = (prepare_features(t, cutoff)
            .join(repeat_labels(t, cutoff, horizon_days), "customer_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumn("held_out", _held_out(seed))
            .checkpoint())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4,
                      seed=seed)])
    model = pipeline.fit(data.where(~F.col("held_out")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("held_out")))
    test = scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                      F.avg("label").alias("pos_share"))
    totals = data.agg(F.struct(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.sum("label").cast("bigint").alias("pos")).alias("t")).scalar()
    return test.select(
        totals.getField("n").alias("n_customers"),
        totals.getField("pos").alias("n_positive"),
        F.col("test_rows").cast("bigint"), F.col("acc").alias("accuracy"),
        F.greatest("pos_share", F.lit(1.0) - F.col("pos_share")).alias("baseline_accuracy"))


def score_repeat_purchase(t: Tables, score_date, model_path: str) -> DataFrame:
    """Probability that each known customer buys again within the horizon after ``score_date``."""
    model = PipelineModel.load(model_path)
    feats = prepare_features(t, dt.datetime.combine(score_date, dt.time())
                             if isinstance(score_date, dt.date)
                             and not isinstance(score_date, dt.datetime) else score_date)
    prob = vector_to_array(F.col("probability"))[1]
    return (model.transform(feats)
            .select("customer_id", prob.alias("probability"))
            .withColumn("predicted", F.col("probability") >= 0.5))


# Plain SQL for cross-checking in DuckDB; {cutoff} is a timestamp literal.
CUSTOMER_FEATURES_SQL = """
WITH s AS (SELECT * FROM pharmacy_sale WHERE sale_datetime < TIMESTAMP '{cutoff}'),
share AS (SELECT si.medicine_id,
                 count(DISTINCT si.sale_id)::double / (SELECT count(*) FROM s) AS share
          FROM pharmacy_sale_item si JOIN s ON s.sale_id = si.sale_id
          WHERE si.medicine_id IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, count(*) AS n_sales, min(sale_datetime) AS first_ts,
             max(sale_datetime) AS last_ts,
             count(DISTINCT date_trunc('month', sale_datetime)) AS active_months
      FROM s WHERE customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT s.customer_id, count(*) AS n_lines,
             count(*) FILTER (WHERE si.is_returned) AS returned, avg(share.share) AS pop
      FROM s JOIN pharmacy_sale_item si ON si.sale_id = s.sale_id
      LEFT JOIN share ON share.medicine_id = si.medicine_id
      WHERE s.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.n_sales, coalesce(l.n_lines, 0) AS n_lines,
       l.returned::double / nullif(l.n_lines, 0) AS return_rate,
       l.pop AS popularity_index,
       c.active_months::double / (date_diff('month', date_trunc('month', c.first_ts),
         date_trunc('month', (TIMESTAMP '{cutoff}' - INTERVAL 1 MICROSECOND)::date)) + 1)
         AS engagement_score,
       (TIMESTAMP '{cutoff}'::date - c.last_ts::date)::int AS days_since_last_sale
FROM c LEFT JOIN l ON l.customer_id = c.customer_id
"""

PREPARE_FEATURES_SQL = """
WITH f AS (""" + CUSTOMER_FEATURES_SQL + """),
t AS (SELECT customer_id, customer_type, count(*) AS n FROM pharmacy_sale
      WHERE sale_datetime < TIMESTAMP '{cutoff}' AND customer_id IS NOT NULL
        AND customer_type IS NOT NULL GROUP BY 1, 2),
mode AS (SELECT customer_id, customer_type FROM (
           SELECT *, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY n DESC, customer_type COLLATE C) AS r FROM t)
         WHERE r = 1),
labels AS (SELECT customer_type,
                  (row_number() OVER (ORDER BY customer_type COLLATE C) - 1)::int AS idx
           FROM (SELECT DISTINCT customer_type FROM mode))
SELECT f.customer_id,
  coalesce(f.n_sales::double, (SELECT avg(n_sales::double) FROM f)) AS n_sales,
  coalesce(f.n_lines::double, (SELECT avg(n_lines::double) FROM f)) AS n_lines,
  coalesce(f.return_rate, (SELECT avg(return_rate) FROM f)) AS return_rate,
  coalesce(f.popularity_index, (SELECT avg(popularity_index) FROM f)) AS popularity_index,
  coalesce(f.engagement_score, (SELECT avg(engagement_score) FROM f)) AS engagement_score,
  coalesce(f.days_since_last_sale::double, (SELECT avg(days_since_last_sale::double) FROM f))
    AS days_since_last_sale,
  coalesce(labels.idx, (SELECT count(*) FROM labels))::int AS customer_type_index
FROM f LEFT JOIN mode ON mode.customer_id = f.customer_id
LEFT JOIN labels ON labels.customer_type = mode.customer_type
"""
