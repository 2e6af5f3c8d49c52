"""Table profiling: counts, null reports, summaries, distinct values, previews.

Every profile is one aggregate pass (partial aggregation on each partition,
then a tiny final merge), so it scales with the data without moving rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row, one BIGINT column: the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row named like the input: the number of nulls in each column.

    An empty input gives one row of zeros. Empty strings are not null.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is null in the row."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_cells(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in the row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def has_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row, column ``has_nulls``: does any cell of any row hold a null?

    Every row is looked at, so the answer does not depend on row order; an
    empty input has no nulls.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.agg((F.count_if(any_null(cols)) > 0).alias("has_nulls"))


def summarize(
    df: DataFrame, columns: Sequence[str] | None = None, bounds_as_text: bool = True
) -> DataFrame:
    """count, mean, sample stddev, min and max per column, one row per column.

    Numeric columns get mean and stddev (null when fewer than two values);
    string columns get nulls there and code-point min/max. With
    ``bounds_as_text`` min and max are strings for every column (a table
    summary); otherwise they keep the columns' common type (a numeric summary
    of like-typed columns). Computed in a single aggregate pass and then
    unpivoted, so the cost is one scan whatever the number of columns.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.NumericType))
    ]
    aggs = []
    for i, c in enumerate(cols):
        numeric = isinstance(types[c], T.NumericType)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)

    def bound(name: str) -> Column:
        return F.col(name).cast("string") if bounds_as_text else F.col(name)

    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").cast("double").alias("mean"),
                F.col(f"s{i}").cast("double").alias("stddev"),
                bound(f"lo{i}").alias("min"),
                bound(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column; a null, if present, is one value."""
    return df.select(column).distinct()


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (all columns ascending, nulls first).

    Spark plans the sort plus limit as a per-partition top-n followed by one
    merge of ``n`` rows per partition, never a full sort.
    """
    keys = list(order) if order is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
