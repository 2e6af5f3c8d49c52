"""Null filling by policy.

A :class:`FillPolicy` holds per-type and per-column replacement values; a
column rule takes precedence over the type rule. :func:`fill_nulls` resolves
the policy against the input schema once and emits one ``select`` of
``coalesce`` expressions, so filling is a single codegen'd projection however
many rules there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class FillPolicy:
    """Replacement values for nulls.

    ``by_type`` maps a Spark type name (``"string"``, ``"int"``, ...) to a
    value for every column of that type; ``by_column`` maps a column name to
    a value that wins over the type rule. Values may be Python literals,
    :class:`Instant` timestamps or Spark Columns.
    """

    by_type: Mapping[str, Any] = field(default_factory=dict)
    by_column: Mapping[str, Any] = field(default_factory=dict)

    def value_for(self, name: str, dtype: T.DataType) -> Any | None:
        if name in self.by_column:
            return self.by_column[name]
        return self.by_type.get(dtype.simpleString())


@dataclass(frozen=True)
class Instant:
    """A timestamp fill value given as text with its zone, e.g. ``1945-01-01 00:00:00+00:00``.

    Kept as text so policies can be declared without a running session; it
    becomes a TIMESTAMP literal when the policy is applied.
    """

    text: str


def _as_col(value: Any, dtype: T.DataType) -> Column:
    if isinstance(value, Column):
        c = value
    elif isinstance(value, Instant):
        c = F.lit(value.text).cast(T.TimestampType())
    else:
        c = F.lit(value)
    return c.cast(dtype)


def fill_nulls(df: DataFrame, policy: FillPolicy, columns=None) -> DataFrame:
    """Replace nulls as ``policy`` says; non-null values are never changed.

    ``columns`` limits filling to those columns; the others pass through.
    """
    unknown = set(policy.by_column) - set(df.columns)
    if unknown:
        raise ValueError(f"fill policy names columns not in the input: {sorted(unknown)}")
    cols = []
    for f in df.schema.fields:
        value = policy.value_for(f.name, f.dataType)
        if value is None or (columns is not None and f.name not in columns):
            cols.append(F.col(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name), _as_col(value, f.dataType)).alias(f.name))
    return df.select(*cols)
