"""Why sale lines miss their purchase batch, and which batch they probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.operators.checks import BATCH_KEY, unmatched_sale_items
from shelflife.sources.tables import Tables


def typed_form(batch_no: str) -> Column:
    """A batch number without the differences that typing makes: case and spaces."""
    return F.upper(F.replace(F.col(batch_no), F.lit(" "), F.lit("")))


def unmatched_line_causes(t: Tables) -> DataFrame:
    """Every row of ``unmatched_sale_items`` with the first cause that applies.

    In this order: ``missing_key`` (no batch number or medicine), ``missing_purchase_id`` (the
    batch was purchased under no id), ``text_form`` (the medicine has a batch whose number
    differs only in case or spaces), ``other_medicine`` (another medicine has such a batch),
    ``never_purchased`` (the medicine has no purchase at all), ``unknown_batch``. The second to
    fourth name the purchased batch that proves them, the lowest if there are several.

    Each looser key is looked up in purchases reduced to one row per key, and only for the
    different batch keys among the lines, so a batch on many lines is looked up once.
    """
    lines = unmatched_sale_items(t).select("sale_item_id", "sale_id", *reversed(BATCH_KEY))
    batches = t.purchase_stock.select(*BATCH_KEY).distinct().withColumn("form", typed_form("batch_no"))
    exact = batches.select(*BATCH_KEY, F.lit(True).alias("is_exact"))
    same_medicine = batches.groupBy("form", "medicine_id").agg(F.min("batch_no").alias("form_batch"))
    # Asked only where the line's own medicine has no such batch, so the lowest is another medicine's.
    any_medicine = (batches.where("medicine_id is not null").groupBy("form")
                    .agg(F.min(F.struct("medicine_id", "batch_no")).alias("other")))
    purchased = batches.select("medicine_id", F.lit(True).alias("is_purchased")).distinct()
    found = (lines.select(*BATCH_KEY).dropna().distinct().withColumn("form", typed_form("batch_no"))
             .join(exact, BATCH_KEY, "left")
             .join(same_medicine, ["form", "medicine_id"], "left")
             .join(any_medicine, "form", "left")
             .join(purchased, "medicine_id", "left"))
    link = (F.when(F.col("is_exact"), F.struct("medicine_id", "batch_no"))
            .when(F.col("form_batch").isNotNull(), F.struct("medicine_id", F.col("form_batch").alias("batch_no")))
            .otherwise(F.col("other")))
    cause = (F.when(F.col("is_exact"), "missing_purchase_id")
             .when(F.col("form_batch").isNotNull(), "text_form")
             .when(F.col("other").isNotNull(), "other_medicine")
             .when(F.col("is_purchased").isNull(), "never_purchased")
             .otherwise("unknown_batch"))
    found = found.select(*BATCH_KEY, cause.alias("cause"), link.alias("link"))
    return (lines.join(found, BATCH_KEY, "left")
            .select("sale_item_id", "sale_id", "medicine_id", "batch_no",
                    F.coalesce("cause", F.lit("missing_key")).alias("cause"),
                    F.col("link.batch_no").alias("linked_batch_no"),
                    F.col("link.medicine_id").alias("linked_medicine_id")))
