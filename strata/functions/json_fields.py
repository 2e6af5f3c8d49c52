"""Typed reads of JSON values held as VARIANT, with explicit type rules.

Each declared leaf type has one rule, used both to read a value and to report
values that break it:

* integer: a JSON integer within 32-bit range (``12``; not ``"12"``, ``12.0``
  or ``"late"``);
* timestamp: a JSON string holding an ISO-8601 date or date-time with an
  optional offset; an offset gives that instant, a date alone is midnight UTC;
* string: any JSON scalar, numbers and booleans as their text; never an
  object or array.

A value breaking its rule reads as null and the rest of the record is kept.
All of it is built-in expressions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date, or date-time with optional fraction and optional offset.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def at(v: Column, path: str) -> Column:
    """The VARIANT at a dotted ``path`` of ``v``; SQL null when absent."""
    return F.try_variant_get(v, "$." + path, "variant")


def present(x: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def is_container(x: Column) -> Column:
    k = _kind(x)
    return k.startswith("OBJECT") | k.startswith("ARRAY")


def read_int(x: Column) -> Column:
    return F.when(_kind(x).isin(_INTEGRAL), F.try_variant_get(x, "$", "int"))


def read_timestamp(x: Column) -> Column:
    text = F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_variant_get(x, "$", "timestamp"))


def read_string(x: Column) -> Column:
    return (
        F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
        .when(present(x) & ~is_container(x), F.to_json(x))
    )


def read_as(x: Column, dtype: T.DataType) -> Column:
    """Read ``x`` under the rule of ``dtype`` (string, int or timestamp)."""
    if isinstance(dtype, T.IntegerType):
        return read_int(x)
    if isinstance(dtype, T.TimestampType):
        return read_timestamp(x)
    if isinstance(dtype, T.StringType):
        return read_string(x)
    raise TypeError(f"no JSON read rule for {dtype.simpleString()}")


def breaks_rule(x: Column, dtype: T.DataType) -> Column:
    """A present, non-null value that its type's rule cannot read.

    Same verdict as ``read_as(x, dtype)`` being null for a present value, but
    without building the value: a string leaf only needs the container test.
    """
    if isinstance(dtype, T.StringType):
        return present(x) & is_container(x)
    if isinstance(dtype, T.IntegerType):
        return present(x) & F.coalesce(~(_kind(x).isin(_INTEGRAL) & F.try_variant_get(x, "$", "int").isNotNull()),
                                       F.lit(True))
    return present(x) & read_as(x, dtype).isNull()


def object_keys(x: Column) -> Column:
    """Keys of a JSON object (null when ``x`` is not an object)."""
    return F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))
