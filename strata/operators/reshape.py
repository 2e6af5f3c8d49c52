"""Flattening nested records into flat columns, and the inverse.

Both directions are a single ``select`` of column expressions, so Catalyst
collapses them with neighbouring projections and prunes nested fields down to
the leaves a query actually reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_leaves(
    schema: T.StructType, prefixes: Mapping[str, str], keep: Sequence[str] | None = None
) -> list[tuple[str, str]]:
    """(flat name, dotted path) of every output column, in schema order.

    A struct whose path is in ``prefixes`` is replaced by its fields, each
    named prefix + field name; nested structs listed in ``prefixes`` expand in
    place. Other columns pass through under their own name. Raises on a name
    collision so that no column silently shadows another.
    """
    out: list[tuple[str, str]] = []

    def walk(field: T.StructField, path: str, name: str) -> None:
        dtype = field.dataType
        if isinstance(dtype, T.StructType) and path in prefixes:
            for child in dtype.fields:
                child_path = f"{path}.{child.name}"
                walk(child, child_path, prefixes[path] + child.name)
        else:
            out.append((name, path))

    for field in schema.fields:
        if keep is not None and field.name not in keep:
            continue
        walk(field, field.name, field.name)
    seen: set[str] = set()
    for name, _ in out:
        if name in seen:
            raise ValueError(f"flattening produces column {name!r} twice")
        seen.add(name)
    return out


def _path_col(path: str) -> Column:
    head, *rest = path.split(".")
    c = F.col(head)
    for part in rest:
        c = c.getField(part)
    return c


def flatten(
    df: DataFrame, prefixes: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per input row with the listed structs expanded to flat columns.

    ``keep`` restricts and orders nothing: it only drops top-level columns not
    named in it. A null struct yields nulls in all of its columns.
    """
    leaves = flat_leaves(df.schema, prefixes, keep)
    return df.select(*[_path_col(p).alias(n) for n, p in leaves])


def nest(df: DataFrame, schema: T.StructType, prefixes: Mapping[str, str]) -> DataFrame:
    """Rebuild ``schema``'s nested columns from flat columns named by ``prefixes``.

    The inverse of :func:`flatten` for the leaves: ``nest(flatten(x))`` has
    the same leaf values as ``x``. A struct whose leaves are all null comes
    back as a struct of nulls, not as a null struct.
    """

    def build(field: T.StructField, path: str, name: str) -> Column:
        dtype = field.dataType
        if isinstance(dtype, T.StructType) and path in prefixes:
            parts = [
                build(child, f"{path}.{child.name}", prefixes[path] + child.name).alias(child.name)
                for child in dtype.fields
            ]
            return F.struct(*parts)
        return F.col(name)

    return df.select(*[build(f, f.name, f.name).alias(f.name) for f in schema.fields])
