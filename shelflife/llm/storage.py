"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelflife.session import run_folder, shared_root


def staged(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared checkpoint storage and read it back.

    Later steps read only the columns they need, and a lost executor costs no earlier step.
    The folder stays until the owner of the checkpoint storage clears it. Spark decodes some
    thousand rows of a file at once, so a table with rows of megabytes needs ``file_rows``, the
    most rows that a file may have.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a narrow result, for loops that would grow their lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()
