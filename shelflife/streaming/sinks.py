"""A keyed result table kept as an append-only change log, one append per micro-batch.

Each micro-batch appends the rows whose key changed, stamped with the batch id;
the current table is the newest row per key. A micro-batch therefore writes
only what it changed, however large the table grows, and a batch replayed
after a failure appends identical rows under the same id, which reads back
the same. ``compact`` folds the log into one snapshot when it grows long.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_batch_id"


def append_changes(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the changed rows of one micro-batch to the log at ``table``."""
    batch.withColumn(VERSION, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Every appended row with its batch id (none before the first batch)."""
    schema = f"{schema}, {VERSION} bigint"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row per key (empty with ``schema`` before the first batch).

    The newest row is picked with a grouped ``max_by``, a partial aggregate, so
    no key's history is collected whole.
    """
    log = read_log(spark, table, schema)
    columns = [c for c in log.columns if c != VERSION]
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def compact(spark: SparkSession, table: str, keys: list[str], schema: str, target: str) -> None:
    """Write the current rows of ``table`` as a one-version log at ``target``."""
    current = read_current(spark, table, keys, schema)
    last = spark.read.schema(f"{schema}, {VERSION} bigint").parquet(table) \
        .agg(F.max(VERSION)).first()[0]
    current.withColumn(VERSION, F.lit(last).cast("bigint")).write.mode("overwrite").parquet(target)
