"""Grouped counts and means, top-k rankings and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per exact value of ``key`` (null is a group of its own)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Arithmetic mean of ``value`` per exact value of ``key``."""
    return df.groupBy(key).agg(F.avg(value).cast("double").alias(name))


def top_k(df: DataFrame, key: str, k: int, name: str = "count") -> DataFrame:
    """The ``k`` groups of ``key`` with the most rows; ties go to the smaller key.

    Counting is a partially aggregated group-by; ranking is a top-k over the
    groups (``TakeOrderedAndProject``), so no full sort happens.
    """
    counts = count_by(df, key, name)
    return counts.orderBy(F.col(name).desc(), F.col(key).asc_nulls_first()).limit(k)


def value_range(df: DataFrame, column: str) -> tuple | None:
    """(min, max) of the non-null values of ``column``, or None when there are none."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``column`` from its minimum to its maximum.

    Nulls are left out. With lo = hi the range widens by 0.5 each way. A value
    v lands in ``least(floor((v - lo) * bins / (hi - lo)), bins - 1)``, so the
    maximum falls in the last bin. Every bin is listed, empty ones with count
    0; an input without values gives no rows.

    Two passes: one global min/max aggregate (a single row reaches the
    driver), then one partially aggregated group-by on the bin number. The
    per-bin counts have at most ``bins`` rows, so broadcasting them onto the
    list of bins is bounded by construction.
    """
    spark = df.sparkSession
    rng = value_range(df, column)
    schema = "bin int, lower double, upper double, count bigint"
    if rng is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(rng[0]), float(rng[1])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    v = F.col(column).cast("double")
    b = F.least(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1))
    counts = (
        df.where(F.col(column).isNotNull())
        .select(b.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    width = (hi - lo) / bins
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
