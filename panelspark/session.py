"""Spark session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "panelspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session tuned for the panel jobs.

    Adaptive execution stays on: it coalesces the many tiny shuffle partitions
    of firm-year data, turns joins against small dimension tables into
    broadcasts only after measuring them, and splits skewed join partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints.

    It is the one named by ``spark.checkpoint.dir``, else a folder below the
    session's warehouse. Both are shared by the cluster, so a lost executor
    never takes intermediate results with it.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/intermediate"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table below the shared folder."""
    return f"{shared_dir(spark)}/panelspark-tables/{name}"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the newest version of the table ``name`` and return the written rows.

    Every version has a folder of its own, so results of earlier runs stay readable.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(table_path(spark, f"{name}-versions"))
    return spark.read.parquet(path)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of the table ``name``."""
    versions = spark.read.parquet(table_path(spark, f"{name}-versions"))
    return spark.read.parquet(versions.agg(F.max_by("path", "published_at")).first()[0])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several later steps: it cuts the
    lineage, so neither a lost executor nor a self-join recomputes the chain
    that produced it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
