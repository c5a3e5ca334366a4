"""Parallel JDBC reads of the catalogue from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflife.sources.schemas import MEDICINE


def load_from_database(spark: SparkSession, url: str, table: str, partitions: int = 8,
                       key: str = "medicine_id", properties: dict[str, str] | None = None
                       ) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``key`` and return it unchanged.

    The bounds come from one ``min``/``max`` query pushed to the database.
    Spark's range split leaves the first and last ranges open, and the first
    range also takes rows whose key is null, so no row is lost or read twice.
    Columns are cast to the declared catalogue types.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                             properties=props)
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[df[cols[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in MEDICINE.fields])
