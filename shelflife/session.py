"""Session settings and shared storage locations for shelflife jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Shuffle partitions are left to the caller:
# AQE coalesces small shuffles, and large clusters size them to the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "shelflife", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session has none
    (a bare local session) does it fall back to a folder under the warehouse
    directory, and registers it as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_shelflife_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/shelflife/{job}/{uuid.uuid4().hex}"


def table_database(spark: SparkSession, name: str = "shelflife") -> str:
    """Database for the managed tables the jobs write, created when missing.

    With a persistent metastore this is ``name`` itself, so reruns replace the
    same tables. A session-scoped in-memory catalog forgets its tables when the
    session ends while their folders remain, so there the database is placed
    in a folder of its own for this application on the shared root.
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        return name
    app = "".join(ch if ch.isalnum() else "_" for ch in spark.sparkContext.applicationId)
    db = f"{name}_{app}"
    location = f"{shared_root(spark)}/shelflife/warehouse/{app}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
