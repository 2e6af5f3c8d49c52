"""Declared schemas of the flight feed and the names derived from them.

Everything flight-specific that the generic operators need lives here as data:
the nested record schema the API promises, the prefix map that turns it into
flat column names, and the default null policy's values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Leaves of one airport endpoint (departure or arrival), in declared order.
ENDPOINT_FIELDS = [
    ("airport", T.StringType()),
    ("timezone", T.StringType()),
    ("iata", T.StringType()),
    ("icao", T.StringType()),
    ("terminal", T.StringType()),
    ("gate", T.StringType()),
    ("delay", T.IntegerType()),
    ("scheduled", T.TimestampType()),
    ("estimated", T.TimestampType()),
    ("actual", T.TimestampType()),
    ("estimated_runway", T.TimestampType()),
    ("actual_runway", T.TimestampType()),
]

AIRLINE_FIELDS = [("name", T.StringType()), ("iata", T.StringType()), ("icao", T.StringType())]

CODESHARED_FIELDS = [
    ("airline_name", T.StringType()),
    ("airline_iata", T.StringType()),
    ("airline_icao", T.StringType()),
    ("flight_number", T.StringType()),
    ("flight_iata", T.StringType()),
    ("flight_icao", T.StringType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENDPOINT_SCHEMA = _struct(ENDPOINT_FIELDS)
AIRLINE_SCHEMA = _struct(AIRLINE_FIELDS)
CODESHARED_SCHEMA = _struct(CODESHARED_FIELDS)
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("number", T.StringType(), True),
        T.StructField("iata", T.StringType(), True),
        T.StructField("icao", T.StringType(), True),
        T.StructField("codeshared", CODESHARED_SCHEMA, True),
    ]
)

# The nested flight record as the API declares it; all 38 leaves are nullable.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.TimestampType(), True),
        T.StructField("flight_status", T.StringType(), True),
        T.StructField("departure", ENDPOINT_SCHEMA, True),
        T.StructField("arrival", ENDPOINT_SCHEMA, True),
        T.StructField("airline", AIRLINE_SCHEMA, True),
        T.StructField("flight", FLIGHT_SCHEMA, True),
    ]
)

# Struct path -> prefix of its leaves in the flat layout.
FLAT_PREFIXES = {
    "departure": "dep_",
    "arrival": "arr_",
    "airline": "airline_",
    "flight": "flight_",
    "flight.codeshared": "codeshared_",
}


def _flat_fields() -> list[tuple[str, str, T.DataType]]:
    """(flat name, dotted source path, type) for the 38 leaves, in flat order."""
    out: list[tuple[str, str, T.DataType]] = [
        ("flight_date", "flight_date", T.TimestampType()),
        ("flight_status", "flight_status", T.StringType()),
    ]
    for struct, prefix in (("departure", "dep_"), ("arrival", "arr_")):
        out += [(prefix + n, f"{struct}.{n}", t) for n, t in ENDPOINT_FIELDS]
    out += [("airline_" + n, f"airline.{n}", t) for n, t in AIRLINE_FIELDS]
    out += [("flight_" + n, f"flight.{n}", T.StringType()) for n in ("number", "iata", "icao")]
    out += [("codeshared_" + n, f"flight.codeshared.{n}", t) for n, t in CODESHARED_FIELDS]
    return out


FLAT_FIELDS = _flat_fields()
FLAT_COLUMNS = [n for n, _, _ in FLAT_FIELDS]
FLAT_PATHS = {n: p for n, p, _ in FLAT_FIELDS}
FLAT_TYPES = {n: t for n, _, t in FLAT_FIELDS}

# The flat layout as produced from landed records: the ingest day leads.
FLATTEN_COLUMNS = ["ingest_date"] + FLAT_COLUMNS
# The stored silver layout: the partition column trails.
SILVER_COLUMNS = FLAT_COLUMNS + ["ingest_date"]

SILVER_SCHEMA = T.StructType(
    [T.StructField(n, FLAT_TYPES[n], True) for n in FLAT_COLUMNS]
    + [T.StructField("ingest_date", T.DateType(), True)]
)

STRING_COLUMNS = [n for n in FLAT_COLUMNS if isinstance(FLAT_TYPES[n], T.StringType)]
DELAY_COLUMNS = ["dep_delay", "arr_delay"]
# Event times that stay null until the event happens; filled with a sentinel.
EVENT_TIME_COLUMNS = [
    f"{p}_{n}" for p in ("dep", "arr") for n in ("actual", "estimated_runway", "actual_runway")
]
# Times the default policy never fills.
UNFILLED_COLUMNS = ["flight_date", "dep_scheduled", "dep_estimated", "arr_scheduled", "arr_estimated"]

# Statuses the feed documents.
STATUS_DOMAIN = ["scheduled", "active", "landed", "cancelled", "incident", "diverted"]

# Placeholder for unknown text, and the instant that stands for "no event yet".
UNKNOWN_TEXT = "Unknown"
SENTINEL_TIME = "1945-01-01 00:00:00+00:00"
