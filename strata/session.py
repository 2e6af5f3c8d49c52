"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Flight times are UTC instants; days and hours in every report are UTC ones.
REPORT_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so day and hour boundaries are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", REPORT_TIME_ZONE)
    return spark


def accept_repeated_keys(spark: SparkSession) -> SparkSession:
    """Let a JSON object that repeats a key keep that key's last value, instead of not being parsed at all."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def compile_small_methods(spark: SparkSession) -> SparkSession:
    """Keep generated methods within the 8000 bytes of code that the JVM compiles.

    Reading a record's 38 typed fields makes a larger one otherwise, which is interpreted and takes twice as long.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where that is unset, a folder inside the session's warehouse serves, which
    every executor can reach as well; machine-local temporary folders are never used.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and read back from the checkpoint root, for work that goes over it many times."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
