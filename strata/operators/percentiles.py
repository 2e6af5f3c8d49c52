"""Exact nearest-rank percentiles per group, without sorting raw rows.

Rows are first reduced to a histogram of (group, value) -> count, which
combines map-side; the running counts are then taken over that histogram, not
over the rows. A group holding a large share of the rows therefore costs one
histogram row per distinct value, which keeps skewed groups cheap, and the
result stays exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(n: Column, percent: int) -> Column:
    """k = ceil(percent / 100 * n) in exact integer arithmetic."""
    return F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")


def group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Per group: ``rows``, ``reported`` (non-null values), ``mean`` and the
    nearest-rank percentiles named in ``percents`` (name -> percent, 1..100).

    The p-th percentile is the k-th smallest non-null value with
    k = ceil(p/100 * reported); all statistics are null when reported = 0.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    present = F.col(value).isNotNull()
    hist = hist.select(
        *keys,
        value,
        F.sum("_n").over(whole).alias("_rows"),
        F.sum(F.when(present, F.col("_n")).otherwise(0)).over(whole).alias("_reported"),
        F.sum(F.when(present, F.col(value) * F.col("_n"))).over(whole).alias("_total"),
        F.sum(F.when(present, F.col("_n")).otherwise(0)).over(running).alias("_cum"),
    )
    aggs = [
        F.first("_rows").alias("rows"),
        F.first("_reported").alias("reported"),
        F.try_divide(F.first("_total").cast("double"), F.first("_reported")).alias("mean"),
    ]
    for name, pct in percents.items():
        k = nearest_rank(F.col("_reported"), pct)
        aggs.append(F.min(F.when(present & (F.col("_cum") >= k), F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*aggs)
