"""The table bundle every report takes, and the file reader that builds it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelflife.sources.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table: ``<path>/<name>.<fmt>`` (a file or a folder)."""
    return f"{path.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table under its declared schema (no inference)."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(table_path(path, name, fmt))


@dataclass(frozen=True)
class Tables:
    """The six raw tables of one data set, as lazy DataFrames."""

    medicine: DataFrame
    supplier_dim: DataFrame
    purchase_stock: DataFrame
    pharmacy_sale: DataFrame
    pharmacy_sale_item: DataFrame
    stock_move: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Scan the six tables found under ``path`` under their declared schemas."""
    return Tables(**{name: read_table(spark, path, name, fmt) for name in TABLE_NAMES})
