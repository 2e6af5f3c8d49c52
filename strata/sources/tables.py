"""Reading the feed's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet carries its own schema; column pruning and filter pushdown reach
    the scan because everything downstream is declarative.
    """
    return spark.read.parquet(table_path(root, name))
