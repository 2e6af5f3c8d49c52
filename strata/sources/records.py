"""Raw flight records (JSON) read against the declared nested schema.

The same typed-read rules serve the bronze reader, the type-error report and
the schema-drift report, so a value is either read or reported, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema as S
from strata.functions.json_fields import ISO_TIMESTAMP_PATTERN, at, breaks_rule, object_keys, read_as, read_int, read_string


def leaf_values(df: DataFrame, element: str = "element", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and the raw VARIANT at each of the 38 declared leaf paths.

    Each path is resolved once here; the type rules then read these columns,
    so the record is not navigated again for every rule.
    """
    leaves = [at(F.col(element), S.FLAT_PATHS[n]).alias(f"_raw_{n}") for n in S.FLAT_COLUMNS]
    return df.select(*(keep or []), *leaves)


def flat_from_json(df: DataFrame, element: str = "element", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns followed by the 38 typed leaves of the ``element`` VARIANT."""
    raw = leaf_values(df, element, keep)
    return raw.select(*(keep or []), *[read_as(F.col(f"_raw_{n}"), S.FLAT_TYPES[n]).alias(n) for n in S.FLAT_COLUMNS])


def _as_written(dtype: T.DataType) -> T.DataType:
    """The declared schema with every leaf as its text, but integers as VARIANT: as text, 12 and "12" look the same."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_written(f.dataType)) for f in dtype.fields])
    return T.VariantType() if isinstance(dtype, T.IntegerType) else T.StringType()


# Texts that may stand for an object, an array or a number that the rule for strings writes in another way.
NOT_PLAIN_TEXT = r"(?m)^([\[{]|-0|-?\d+[.eE]|-?\d{18})"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def nested_from_lines(df: DataFrame, line: str, parsed: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and the declared nested columns of the record under ``record`` in each JSON ``line``.

    ``parsed`` is the line as VARIANT, null if it is not JSON. The values are those of :func:`nested_from_json`, but
    all leaves are read in one pass over the text; only records with a text that may not be a plain string are read again.
    """
    schema = T.StructType([T.StructField("record", _as_written(S.RECORD_SCHEMA))])
    whole = F.when(F.col(parsed).isNotNull(), F.from_json(line, schema, STRICT_JSON))
    written = df.select(*keep, parsed, whole.getField("record").alias("_written"))
    raw = {n: F.col(f"_written.{S.FLAT_PATHS[n]}") for n in S.FLAT_COLUMNS}
    odd = F.concat_ws("\n", *[raw[n] for n in S.STRING_COLUMNS]).rlike(NOT_PLAIN_TEXT)
    values = F.array(*[at(F.col(parsed), f"record.{S.FLAT_PATHS[n]}") for n in S.STRING_COLUMNS])
    texts = written.select(*keep, "_written", F.when(odd, F.transform(values, read_string)).alias("_again"))

    def read(name: str) -> Column:
        if isinstance(S.FLAT_TYPES[name], T.IntegerType):
            return read_int(raw[name])
        if isinstance(S.FLAT_TYPES[name], T.TimestampType):
            return F.when(raw[name].rlike(ISO_TIMESTAMP_PATTERN), raw[name].try_cast("timestamp"))
        return F.when(F.col("_again").isNull(), raw[name]).otherwise(F.col("_again")[S.STRING_COLUMNS.index(name)])

    return _nested(texts.select(*keep, *[read(n).alias(n) for n in S.FLAT_COLUMNS]), keep)


def nested_from_json(df: DataFrame, element: str = "element", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns followed by the record's declared nested columns."""
    return _nested(flat_from_json(df, element, keep), keep)


def _nested(flat: DataFrame, keep: list[str] | None) -> DataFrame:
    return flat.select(*(keep or []), *[_nest_expr(f.name).alias(f.name) for f in S.RECORD_SCHEMA.fields])


def _nest_expr(top: str) -> Column:
    if top in ("flight_date", "flight_status"):
        return F.col(top)
    if top in ("departure", "arrival"):
        prefix = S.FLAT_PREFIXES[top]
        return F.struct(*[F.col(prefix + n).alias(n) for n, _ in S.ENDPOINT_FIELDS])
    if top == "airline":
        return F.struct(*[F.col("airline_" + n).alias(n) for n, _ in S.AIRLINE_FIELDS])
    codeshared = F.struct(*[F.col("codeshared_" + n).alias(n) for n, _ in S.CODESHARED_FIELDS])
    return F.struct(
        F.col("flight_number").alias("number"),
        F.col("flight_iata").alias("iata"),
        F.col("flight_icao").alias("icao"),
        codeshared.alias("codeshared"),
    )


def type_errors(df: DataFrame, element: str = "element", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``field_path``, one row per present value that
    breaks its declared type."""
    raw = leaf_values(df, element, keep)
    checks = [
        F.when(breaks_rule(F.col(f"_raw_{n}"), S.FLAT_TYPES[n]), F.lit(S.FLAT_PATHS[n]))
        for n in S.FLAT_COLUMNS
    ]
    bad = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return raw.select(*(keep or []), F.explode(bad).alias("field_path"))


# Objects whose keys the declared schema fixes, and the keys it declares there.
DECLARED_KEYS = {
    "": [f.name for f in S.RECORD_SCHEMA.fields],
    "departure": [n for n, _ in S.ENDPOINT_FIELDS],
    "arrival": [n for n, _ in S.ENDPOINT_FIELDS],
    "airline": [n for n, _ in S.AIRLINE_FIELDS],
    "flight": [f.name for f in S.FLIGHT_SCHEMA.fields],
    "flight.codeshared": [n for n, _ in S.CODESHARED_FIELDS],
}


def _not_in(values: list[str]):
    return lambda k: ~k.isin(values)


def _prefixed(prefix: str):
    return lambda k: F.concat(F.lit(prefix), k)


def undeclared_keys(element: Column) -> Column:
    """Array of dotted key paths present in the record but not declared."""
    parts = []
    for path, declared in DECLARED_KEYS.items():
        obj = element if path == "" else at(element, path)
        keys = F.coalesce(object_keys(obj), F.array().cast("array<string>"))
        extra = F.filter(keys, _not_in(declared))
        prefix = "" if path == "" else path + "."
        parts.append(F.transform(extra, _prefixed(prefix)))
    return F.flatten(F.array(*parts))
