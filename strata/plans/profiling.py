"""Cleaning and profiling reports over the landed flight records.

Each function takes a session and the folder holding the feed's tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the same tables, as a cross-check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators import analytics, profile
from strata.plans import flights
from strata.plans.flat_sql import CLEAN_CTE, FLAT_CTE
from strata.session import use_utc
from strata.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "flight_records")


def flat(spark: SparkSession, root: str) -> DataFrame:
    """Landed records in the 39-column flat layout, one row per record."""
    return flights.flat_records(_records(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows under the default null policy."""
    return flights.clean(flat(spark, root))


# --- cleaning -----------------------------------------------------------------

def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    return flat(spark, root)


def fill_strings(spark: SparkSession, root: str, placeholder: str = S.UNKNOWN_TEXT) -> DataFrame:
    return flights.clean(flat(spark, root), flights.strings_policy(placeholder))


def fill_delays(spark: SparkSession, root: str) -> DataFrame:
    return flights.clean(flat(spark, root), flights.DELAYS_ONLY)


def fill_column_override(spark: SparkSession, root: str) -> DataFrame:
    return flights.clean(flat(spark, root), flights.TERMINAL_OVERRIDE)


def fill_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return flights.clean(flat(spark, root), flights.EVENT_TIMES_ONLY)


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root)


def select_day(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 12)) -> DataFrame:
    """Flat rows landed on one ingest day (a partition filter on a day-partitioned lake)."""
    return flat(spark, root).where(F.col("ingest_date") == F.lit(day))


_SQL_COLUMNS = ", ".join(S.FLATTEN_COLUMNS)
FLATTEN_SQL = f"WITH {FLAT_CTE}\nSELECT * FROM flat"
CLEAN_FLIGHTS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"
FILL_STRINGS_SQL = f"WITH {FLAT_CTE}\nSELECT " + ", ".join(
    f"coalesce({c}, '{S.UNKNOWN_TEXT}') AS {c}" if c in S.STRING_COLUMNS else c
    for c in S.FLATTEN_COLUMNS
) + " FROM flat"
FILL_DELAYS_SQL = f"WITH {FLAT_CTE}\nSELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" if c in S.DELAY_COLUMNS else c for c in S.FLATTEN_COLUMNS
) + " FROM flat"
FILL_COLUMN_OVERRIDE_SQL = f"WITH {FLAT_CTE}\nSELECT " + ", ".join(
    f"coalesce({c}, '{flights.TERMINAL_MARKER}') AS {c}" if c == "dep_terminal"
    else f"coalesce({c}, '{S.UNKNOWN_TEXT}') AS {c}" if c in S.STRING_COLUMNS
    else c
    for c in S.FLATTEN_COLUMNS
) + " FROM flat"
FILL_TIMESTAMPS_SQL = f"WITH {FLAT_CTE}\nSELECT " + ", ".join(
    f"coalesce({c}, TIMESTAMPTZ '{S.SENTINEL_TIME}') AS {c}" if c in S.EVENT_TIME_COLUMNS else c
    for c in S.FLATTEN_COLUMNS
) + " FROM flat"
SELECT_DAY_SQL = f"WITH {FLAT_CTE}\nSELECT * FROM flat WHERE ingest_date = DATE '2024-03-12'"


# --- profiles -----------------------------------------------------------------

def row_count(spark: SparkSession, root: str) -> DataFrame:
    return profile.row_count(_records(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(flat(spark, root))


def has_nulls(spark: SparkSession, root: str) -> DataFrame:
    return profile.has_nulls(cleaned(spark, root))


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    columns = S.STRING_COLUMNS + S.DELAY_COLUMNS
    cols = [c for c in S.FLAT_COLUMNS if c in columns]
    return profile.summarize(cleaned(spark, root), cols, bounds_as_text=True)


def describe_delays(spark: SparkSession, root: str) -> DataFrame:
    return profile.summarize(cleaned(spark, root), S.DELAY_COLUMNS, bounds_as_text=False)


def distinct_flight_dates(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(cleaned(spark, root), "flight_date")


def distinct_dep_terminals(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(cleaned(spark, root), "dep_terminal")


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return profile.preview(cleaned(spark, root), n, S.FLATTEN_COLUMNS)


PROJECTED = ("flight_date", "dep_terminal", "dep_delay", "arr_delay")


def project_columns(spark: SparkSession, root: str, columns=PROJECTED) -> DataFrame:
    """The named columns of the cleaned rows; only those leaves are read from the scan."""
    return cleaned(spark, root).select(*columns)


def describe_dep_delay(spark: SparkSession, root: str) -> DataFrame:
    return profile.summarize(cleaned(spark, root), ["dep_delay"], bounds_as_text=False)


def describe_arr_delay(spark: SparkSession, root: str) -> DataFrame:
    return profile.summarize(cleaned(spark, root), ["arr_delay"], bounds_as_text=False)


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM flight_records"
NULL_COUNTS_SQL = f"WITH {FLAT_CTE}\nSELECT " + ", ".join(
    f"count_if({c} IS NULL)::BIGINT AS {c}" for c in S.FLATTEN_COLUMNS
) + " FROM flat"
HAS_NULLS_SQL = f"WITH {CLEAN_CTE}\nSELECT coalesce(bool_or(" + " OR ".join(
    f"{c} IS NULL" for c in S.FLATTEN_COLUMNS
) + "), false) AS has_nulls FROM clean"
_DESCRIBE_PARTS = []
for _c in [c for c in S.FLAT_COLUMNS if c in S.STRING_COLUMNS + S.DELAY_COLUMNS]:
    if _c in S.DELAY_COLUMNS:
        _DESCRIBE_PARTS.append(
            f"SELECT '{_c}' AS column_name, count({_c})::BIGINT AS count, avg({_c})::DOUBLE AS mean, "
            f"stddev_samp({_c})::DOUBLE AS stddev, min({_c})::VARCHAR AS min, max({_c})::VARCHAR AS max FROM clean"
        )
    else:
        _DESCRIBE_PARTS.append(
            f"SELECT '{_c}' AS column_name, count({_c})::BIGINT AS count, NULL::DOUBLE AS mean, "
            f"NULL::DOUBLE AS stddev, min({_c}) AS min, max({_c}) AS max FROM clean"
        )
DESCRIBE_TABLE_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(_DESCRIBE_PARTS)
DESCRIBE_DELAYS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS stddev, min({c}) AS min, max({c}) AS max FROM clean"
    for c in S.DELAY_COLUMNS
)
PROJECT_COLUMNS_SQL = f"WITH {CLEAN_CTE}\nSELECT {', '.join(PROJECTED)} FROM clean"


def _describe_one_sql(c: str) -> str:
    return (
        f"WITH {CLEAN_CTE}\nSELECT '{c}' AS column_name, count({c})::BIGINT AS count, "
        f"avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, min({c}) AS min, "
        f"max({c}) AS max FROM clean"
    )


DESCRIBE_DEP_DELAY_SQL = _describe_one_sql("dep_delay")
DESCRIBE_ARR_DELAY_SQL = _describe_one_sql("arr_delay")
DISTINCT_FLIGHT_DATES_SQL = f"WITH {CLEAN_CTE}\nSELECT DISTINCT flight_date FROM clean"
DISTINCT_DEP_TERMINALS_SQL = f"WITH {CLEAN_CTE}\nSELECT DISTINCT dep_terminal FROM clean"


# --- grouped reports ----------------------------------------------------------

def flights_per_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.count_by(cleaned(spark, root), "airline_name")


def flights_per_status(spark: SparkSession, root: str) -> DataFrame:
    return analytics.count_by(cleaned(spark, root), "flight_status")


def flights_per_dep_airport(spark: SparkSession, root: str) -> DataFrame:
    return analytics.count_by(cleaned(spark, root), "dep_airport")


def avg_dep_delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.mean_by(cleaned(spark, root), "airline_name", "dep_delay", "avg_dep_delay")


def dep_delay_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return analytics.histogram(cleaned(spark, root), "dep_delay", bins)


def top_dep_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_k(cleaned(spark, root), "dep_airport", k)


def top_arr_airports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_k(cleaned(spark, root), "arr_airport", k)


def _count_sql(key: str) -> str:
    return f"WITH {CLEAN_CTE}\nSELECT {key}, count(*)::BIGINT AS count FROM clean GROUP BY {key}"


def _top_sql(key: str, k: int = 10) -> str:
    return (
        f"WITH {CLEAN_CTE}\nSELECT {key}, count(*)::BIGINT AS count FROM clean GROUP BY {key} "
        f"ORDER BY count DESC, {key} ASC LIMIT {k}"
    )


FLIGHTS_PER_AIRLINE_SQL = _count_sql("airline_name")
FLIGHTS_PER_STATUS_SQL = _count_sql("flight_status")
FLIGHTS_PER_DEP_AIRPORT_SQL = _count_sql("dep_airport")
AVG_DEP_DELAY_BY_AIRLINE_SQL = (
    f"WITH {CLEAN_CTE}\nSELECT airline_name, avg(dep_delay)::DOUBLE AS avg_dep_delay "
    "FROM clean GROUP BY airline_name"
)
TOP_DEP_AIRPORTS_SQL = _top_sql("dep_airport")
TOP_ARR_AIRPORTS_SQL = _top_sql("arr_airport")
DEP_DELAY_HISTOGRAM_SQL = f"""WITH {CLEAN_CTE},
vals AS (SELECT dep_delay::DOUBLE AS v FROM clean WHERE dep_delay IS NOT NULL),
r0 AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0 WHERE lo IS NOT NULL),
b AS (SELECT least(floor((v - lo) * 20 / (hi - lo)), 19)::INT AS bin FROM vals, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, r.lo + g.bin * ((r.hi - r.lo) / 20) AS lower,
       r.lo + (g.bin + 1) * ((r.hi - r.lo) / 20) AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM r, range(20) AS g(bin) LEFT JOIN c ON c.bin = g.bin"""
