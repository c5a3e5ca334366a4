"""Loading raw files into managed tables, and listing or previewing the tables."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.session import table_database
from shelflife.sources.schemas import SCHEMAS
from shelflife.sources.tables import TABLE_NAMES, Tables, table_path


LOG = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """Raised when a table's files do not carry exactly the declared columns and types."""


def _signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType) -> None:
    """Fail unless ``found`` has the declared columns of table ``name``, in order and type."""
    want, got = _signature(SCHEMAS[name]), _signature(found)
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{name}: missing or retyped {missing}; undeclared {extra}")


# Tables co-bucketed on the key most reports join them by: lines and their sales.
BUCKET_KEYS = {"pharmacy_sale": "sale_id", "pharmacy_sale_item": "sale_id"}
# A bucket of sale lines is then a few hundred megabytes.
BUCKET_ROWS = 8_000_000


def check_files(spark: SparkSession, name: str, location: str, fmt: str) -> None:
    """Fail unless every file of a table has the declared columns and types.

    A table's schema comes from one file, so each is asked for its own; that reads its footer
    alone, on an executor.
    """
    files = spark.read.schema(SCHEMAS[name]).format(fmt).load(location).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.format(fmt).load(f).schema, files)):
            try:
                check_schema(name, schema)
            except SchemaMismatch as exc:
                raise SchemaMismatch(f"{exc} (in {file})") from exc


def ingest_table(spark: SparkSession, path: str, name: str, database: str,
                 fmt: str = "parquet", buckets: int | None = None) -> tuple[str, int, int]:
    """Validate one table's files against its declared schema and replace its managed table.

    Rows are written exactly as stored. With ``buckets``, the sale and sale-line
    tables are bucketed and sorted by ``sale_id`` (same bucket count), so the
    reports' line-to-sale join reads co-located buckets without a shuffle.
    Returns (table_name, row_count, column_count), the count taken from the
    written table.
    """
    location = table_path(path, name, fmt)
    if fmt == "csv":
        # CSV carries names but no types: check the header, then parse under the
        # declared schema and fail on any value that does not fit its type.
        header = spark.read.option("header", True).csv(location).columns
        if header != SCHEMAS[name].fieldNames():
            raise SchemaMismatch(f"{name}: header {header}")
        source = (spark.read.schema(SCHEMAS[name]).option("header", True)
                  .option("mode", "FAILFAST").csv(location))
        try:
            source.write.format("noop").mode("overwrite").save()
        except Exception as exc:
            raise SchemaMismatch(f"{name}: {exc}") from exc
    else:
        check_files(spark, name, location, fmt)
        source = spark.read.schema(SCHEMAS[name]).format(fmt).load(location)
    bucketed = buckets and name in BUCKET_KEYS
    # Rows meet in their bucket first, so that each bucket is one file.
    writer = (source.repartition(buckets, BUCKET_KEYS[name]) if bucketed else source).write.mode("overwrite")
    if bucketed:
        writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
    writer.saveAsTable(f"{database}.{name}")
    written = spark.table(f"{database}.{name}")
    return name, written.count(), len(written.columns)


def ingest_tables(spark: SparkSession, path: str, database: str | None = None,
                  fmt: str = "parquet", parallel: int = 3,
                  buckets: int | None = None, bucketed: bool = False) -> DataFrame:
    """Load the six raw tables into managed tables, skipping any whose schema differs.

    Nothing is written for a mismatched table and the reason is logged; its earlier managed
    table stays as it was. The others still load. Reruns replace the tables. With ``bucketed``,
    the number of buckets follows the number of sale lines. Returns one row per
    loaded table: table_name, row_count, column_count.
    """
    db = database or table_database(spark)

    def load(name):
        try:
            return ingest_table(spark, path, name, db, fmt, buckets)
        except SchemaMismatch as exc:
            LOG.warning("not loaded, any earlier table is unchanged: %s", exc)
            return None

    if bucketed and buckets is None:
        buckets = spark.read.format(fmt).load(table_path(path, "pharmacy_sale_item", fmt)).count() // BUCKET_ROWS + 1

    # Tables load independently; they are submitted together as concurrent jobs.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        loaded = [row for row in pool.map(load, TABLE_NAMES) if row is not None]
    return spark.createDataFrame(loaded, "table_name string, row_count bigint, column_count int")


def load_managed_tables(spark: SparkSession, database: str) -> Tables:
    """The six tables as written by ``ingest_tables`` (bucketing, if any, is kept)."""
    return Tables(**{name: spark.table(f"{database}.{name}") for name in TABLE_NAMES})


def table_inventory(t: Tables) -> DataFrame:
    """Each table with its stored row count (repeats and nulls included) and column count."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in t.as_dict().items()]
    return reduce(DataFrame.unionByName, rows).orderBy("table_name")


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` stored rows of a table with all its columns, unchanged."""
    return df.limit(n)


# Plain SQL for cross-checking in DuckDB: the inventory of the six tables (column counts
# are those of the declared schemas).
TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"{len(SCHEMAS[name].fields)}::int AS column_count FROM {name}"
    for name in TABLE_NAMES) + "\nORDER BY table_name"
