"""Row helpers shared by the corpus operators: carried columns, row keys, ranks over any number of tasks."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.session import checkpoint_root

# A side with at most this many rows of a few short columns (some MB) may be broadcast.
SMALL_TABLE_ROWS = 50_000
# Rows per window task when a group is spread out, and the fewest buckets it is spread over.
ROWS_PER_BUCKET = 20_000
LEAST_BUCKETS = 1024
# Most ranges an ordered column is cut into, and the values looked at for each cut.
MOST_RANGES = 20_000
LOOKED_AT = 10


def with_text_columns(
    df: DataFrame, text: str, fields: T.StructType, measure: Callable[[Sequence[bytes]], list[list]],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from its whole UTF-8 texts in Arrow batches on the executors.

    ``measure`` takes the texts of a batch as bytes (null: empty) and returns
    one list per new field. ``carry`` names the input columns to return
    (default all); an input column named like a new one is replaced.
    """
    kept = [c for c in (df.columns if carry is None else carry) if c not in fields.names]
    body = F.encode(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), "UTF-8")
    # Python functions take no input columns with dots in their names, but may return them.
    given = df.select(body.alias("_body"), *[F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(kept)])
    types = to_arrow_schema(fields)

    def run(batches):
        for batch in batches:
            # A few thousand texts may be long: measure them in slices of bounded size.
            for part in slices(batch, 0):
                new = measure(part.column(0).to_pylist())
                columns = [pa.array(v, f.type) for v, f in zip(new, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], names=[*kept, *fields.names])

    carried = [T.StructField(c, df.schema[c].dataType) for c in kept]
    schema = T.StructType([*carried, *fields.fields])
    return given.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4_000_000):
    """Consecutive parts of a batch whose values in ``column`` hold about ``most_bytes`` at most."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_buffer()) if value.is_valid else 0
        if size >= most_bytes:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str], Callable[[DataFrame], DataFrame]]:
    """``df`` with columns named by their number, the new names by the old ones, and a way back from any result.

    An operator then can't mistake a column for one of its own results.
    """
    names = {c: f"column{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names, lambda out: out.select(*[F.col(n).alias(c) for c, n in names.items()])


def group_key(*columns: str | Column) -> Column:
    """One non-null string per combination of values; a null is a value of its own."""
    return F.to_json(F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"k{i}") for i, c in enumerate(columns)]))


def content_hash(df: DataFrame) -> Column:
    """64-bit hash over all columns that can be hashed: only equal rows tie (but for rare collisions)."""
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in df.schema.fields if "map<" not in f.dataType.simpleString()])


def buckets_for(rows: int) -> int:
    return max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)


def running_sum(df: DataFrame, group: str | None, bucket: str, order: Sequence[str], value: str) -> DataFrame:
    """``df`` with ``_before``: the sum of ``value`` over the group's earlier rows, and ``_total``: over all of them.

    Rows are ordered by ``bucket``, then ``order``. Each task sorts single
    buckets only; the offsets between buckets come from one row per bucket, so
    a group holding most rows is still spread over many tasks.
    """
    keys = [group, bucket] if group else [bucket]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(*keys[:-1])
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"), F.sum("_sum").over(whole).alias("_total"),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn("_inside", F.sum(value).over(inside))
    return summed.join(offsets, keys).withColumn("_before", F.col("_offset") + F.col("_inside") - F.col(value)).drop(
        "_offset", "_inside"
    )


def small_or_shuffled(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its counted rows stay under the bound, else left to shuffle joins."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def range_bucket(df: DataFrame, column: str, rows: int, rows_per_range: int = ROWS_PER_BUCKET) -> Column:
    """The number of the range that ``column`` falls in: ranges ascend and hold about ``rows_per_range`` rows each.

    The cuts come from a bounded sample of values, drawn by their hash; they
    decide how even the ranges are, never the order of the rows. Numbers and
    texts can be cut; nulls are in the first range.
    """
    ranges = min(rows // rows_per_range + 1, MOST_RANGES)
    value = F.col(f"`{column}`")
    seen = df.select(value.alias("v")).where("v is not null").orderBy(F.xxhash64("v"), "v").limit(ranges * LOOKED_AT)
    values = sorted(r[0] for r in seen.collect()) if ranges > 1 else []
    cuts = sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []
    if not cuts:
        return F.lit(0)
    # Two short searches, first among every side-th cut, then between two of them.
    side, kind = math.isqrt(len(cuts)) + 1, df.schema[column].dataType.simpleString()
    parts = [cuts[i : i + side] for i in range(0, len(cuts), side)]
    coarse = F.from_json(F.lit(json.dumps([p[0] for p in parts])), f"array<{kind}>")
    fine = F.from_json(F.lit(json.dumps(parts)), f"array<array<{kind}>>")
    part = F.size(F.filter(coarse, lambda cut: cut <= value))
    inside = F.size(F.filter(F.element_at(fine, part), lambda cut: cut <= value))
    return F.when(part == 0, 0).otherwise((part - 1) * side + inside)
