"""Per-flight reports built on the latest snapshot of every flight.

A flight on a date is identified by (UTC date of ``flight_date``, flight ICAO
code). The feed fetches the same flight several times as its status evolves,
and codeshare copies repeat it under marketing numbers, so every per-flight
report starts from :func:`latest_flight_snapshot`: one row per flight and day,
the most recently fetched record. Operated-flight reports then drop codeshare
copies (``is_codeshare``).
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators.percentiles import group_percentiles
from strata.operators.snapshot import latest_by_key
from strata.plans import flights
from strata.plans.flat_sql import FLAT_CTE
from strata.session import use_utc
from strata.sources.tables import read_table

SNAPSHOT_COLUMNS = [
    "flight_day", "flight_icao", "fetched_at", "ingest_date", "flight_status", "airline_icao",
    "dep_iata", "arr_iata", "dep_timezone", "dep_delay", "arr_delay", "dep_scheduled",
    "arr_scheduled", "is_codeshare",
]
_PAYLOAD = SNAPSHOT_COLUMNS[4:]

# A landed flight is on time when it arrives at most this many minutes late.
ON_TIME_MINUTES = 15


def normalized_status(c: Column) -> Column:
    """Status with surrounding spaces removed and in lower case."""
    return F.lower(F.trim(c))


def snapshot_of(records: DataFrame) -> DataFrame:
    """Latest fetched record per (flight_day, flight_icao) of typed bronze records.

    Kept row: latest ``fetched_at``, then latest ``ingest_date``, then largest
    ``request_id``; remaining exact ties resolve to the greatest payload, so
    the result is deterministic.
    """
    rows = records.where(F.col("flight_date").isNotNull() & F.col("flight.icao").isNotNull()).select(
        F.to_date("flight_date").alias("flight_day"),
        F.col("flight.icao").alias("flight_icao"),
        "fetched_at",
        "ingest_date",
        "request_id",
        normalized_status(F.col("flight_status")).alias("flight_status"),
        F.col("airline.icao").alias("airline_icao"),
        F.col("departure.iata").alias("dep_iata"),
        F.col("arrival.iata").alias("arr_iata"),
        F.col("departure.timezone").alias("dep_timezone"),
        F.col("departure.delay").alias("dep_delay"),
        F.col("arrival.delay").alias("arr_delay"),
        F.col("departure.scheduled").alias("dep_scheduled"),
        F.col("arrival.scheduled").alias("arr_scheduled"),
        F.col("flight.codeshared.flight_number").isNotNull().alias("is_codeshare"),
    )
    latest = latest_by_key(
        rows, ["flight_day", "flight_icao"], ["fetched_at", "ingest_date", "request_id"], _PAYLOAD
    )
    return latest.select(*SNAPSHOT_COLUMNS)


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "flight_records")


def latest_flight_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_of(_records(spark, root))


def operated(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of operated flights (codeshare copies dropped)."""
    return latest_flight_snapshot(spark, root).where(~F.col("is_codeshare"))


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return operated(spark, root).where(F.col("flight_status") == "landed")


def _on_time(c: Column) -> Column:
    return c.isNull() | (c <= ON_TIME_MINUTES)


# --- codeshares ---------------------------------------------------------------

def operated_flights_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Distinct operated flights and records per operating airline and day.

    A codeshare copy resolves to the flight it names in ``codeshared``; the
    operating airline is the first three characters of that ICAO code. The
    distinct count is a two-level aggregate: first per operating flight (which
    combines map-side), then per airline.
    """
    rows = _records(spark, root).where(F.col("flight_date").isNotNull())
    op = F.coalesce(F.upper(F.col("flight.codeshared.flight_icao")), F.col("flight.icao"))
    per_flight = (
        rows.select(F.to_date("flight_date").alias("flight_day"), op.alias("operating_flight"))
        .where(F.col("operating_flight").isNotNull())
        .groupBy("flight_day", "operating_flight")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_flight.groupBy(
        "flight_day", F.substring("operating_flight", 1, 3).alias("operating_airline")
    ).agg(F.count(F.lit(1)).alias("flights"), F.sum("n").cast("long").alias("records"))


def codeshare_links(spark: SparkSession, root: str) -> DataFrame:
    rows = _records(spark, root).where(
        F.col("flight_date").isNotNull()
        & F.col("flight.icao").isNotNull()
        & F.col("flight.codeshared.flight_icao").isNotNull()
    )
    return rows.select(
        F.to_date("flight_date").alias("flight_day"),
        F.col("flight.icao").alias("marketing_flight_icao"),
        F.upper(F.col("flight.codeshared.flight_icao")).alias("operating_flight_icao"),
    ).distinct()


# --- operated-flight reports ----------------------------------------------------

def daily_airline_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = operated(spark, root).where(F.col("airline_icao").isNotNull())
    return rows.groupBy("flight_day", "airline_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("flight_status") == "landed").alias("landed"),
        F.count_if(F.col("flight_status") == "cancelled").alias("cancelled"),
        F.avg("dep_delay").cast("double").alias("avg_dep_delay"),
        F.avg("arr_delay").cast("double").alias("avg_arr_delay"),
    )


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    rows = _landed(spark, root).where(F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull())
    stats = group_percentiles(rows, ["dep_iata", "arr_iata"], "arr_delay", {"p50": 50, "p90": 90})
    return stats.select(
        "dep_iata",
        "arr_iata",
        F.col("rows").cast("long").alias("flights"),
        F.col("reported").cast("long").alias("reported"),
        F.col("mean").alias("avg_arr_delay"),
        F.col("p50").cast("int").alias("p50_arr_delay"),
        F.col("p90").cast("int").alias("p90_arr_delay"),
    )


def on_time_performance(spark: SparkSession, root: str) -> DataFrame:
    rows = _landed(spark, root).where(F.col("airline_icao").isNotNull())
    return rows.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(_on_time(F.col("arr_delay"))).alias("on_time")
    ).withColumn("on_time_share", F.col("on_time") / F.col("landed"))


def route_on_time_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of landed flights on time per route and scheduled UTC departure hour."""
    rows = _landed(spark, root).dropna(subset=["dep_iata", "arr_iata", "dep_scheduled"])
    return rows.groupBy("dep_iata", "arr_iata", F.hour("dep_scheduled").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(_on_time(F.col("arr_delay"))).alias("on_time")
    ).withColumn("on_time_share", F.col("on_time") / F.col("landed"))


def flight_timetable(spark: SparkSession, root: str) -> DataFrame:
    """When each flight leaves in local time, on which weekdays, and from when to when.

    A flight has a row for each local departure time and duration it was
    scheduled with. Rows in an unknown time zone are left out.
    """
    rows = operated(spark, root).dropna(subset=["dep_iata", "arr_iata", "dep_scheduled", "arr_scheduled"])
    rows = rows.where(F.col("dep_timezone").isin(sorted(zoneinfo.available_timezones())))
    local = F.from_utc_timestamp("dep_scheduled", F.col("dep_timezone"))
    timed = rows.select(
        "flight_icao", "dep_iata", "arr_iata", F.date_format(local, "HH:mm").alias("local_departure"),
        F.floor((F.unix_micros("arr_scheduled") - F.unix_micros("dep_scheduled")) / 60_000_000).alias("duration_minutes"),
        F.to_date(local).alias("day"),
    )
    weekday = (F.weekday("day") + 1).cast("string")
    return timed.groupBy("flight_icao", "dep_iata", "arr_iata", "local_departure", "duration_minutes").agg(
        F.array_join(F.sort_array(F.collect_set(weekday)), "").alias("weekdays"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("flights"),
    )


def cancellation_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return operated(spark, root).groupBy("flight_day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("flight_status") == "cancelled").alias("cancelled"),
    ).withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def delay_recovery_by_route(spark: SparkSession, root: str) -> DataFrame:
    rows = _landed(spark, root).where(
        F.col("dep_iata").isNotNull()
        & F.col("arr_iata").isNotNull()
        & F.col("dep_delay").isNotNull()
        & F.col("arr_delay").isNotNull()
    )
    return rows.groupBy("dep_iata", "arr_iata").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("dep_delay") - F.col("arr_delay")).cast("double").alias("avg_recovery"),
    )


def departures_per_hour(spark: SparkSession, root: str) -> DataFrame:
    rows = operated(spark, root).where(
        F.col("dep_iata").isNotNull()
        & F.col("dep_scheduled").isNotNull()
        & ~F.coalesce(F.col("flight_status") == "cancelled", F.lit(False))
    )
    return rows.groupBy("dep_iata", F.date_trunc("hour", "dep_scheduled").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights")
    )


# IANA zone names known to the time-zone database; pseudo-entries and a name that Java lacks (ROC) excluded.
KNOWN_ZONES = sorted(z for z in zoneinfo.available_timezones() if z not in ("Factory", "localtime", "ROC"))


def local_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Operated departures by hour of day in the departure airport's own zone.

    Unknown zone names are filtered with an IN-set of the zone database's
    names (a fixed list of a few hundred), so conversion never meets a name
    it cannot resolve; offsets and daylight rules apply per instant.
    """
    if not KNOWN_ZONES:
        raise RuntimeError("no time-zone database is installed; zone names cannot be checked")
    rows = operated(spark, root).where(
        F.col("dep_scheduled").isNotNull() & F.col("dep_timezone").isin(KNOWN_ZONES)
    )
    local = F.from_utc_timestamp(F.col("dep_scheduled"), F.col("dep_timezone"))
    return rows.groupBy(F.hour(local).alias("local_hour")).agg(F.count(F.lit(1)).alias("flights"))


def _day_number(c: str) -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rolling_delay_by_airline(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean departure delay per airline and flight day.

    Rows are first reduced to (airline, day) sums and counts; the calendar
    window then runs over those daily rows, so a busy airline costs one row
    per day in the window step.
    """
    rows = operated(spark, root).where(F.col("airline_icao").isNotNull() & F.col("dep_delay").isNotNull())
    daily = rows.groupBy("airline_icao", "flight_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("total")
    )
    w = Window.partitionBy("airline_icao").orderBy(_day_number("flight_day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline_icao",
        "flight_day",
        F.sum("n").over(w).cast("long").alias("flights_7d"),
        (F.sum("total").over(w).cast("double") / F.sum("n").over(w)).alias("avg_dep_delay_7d"),
    )


def airport_delay_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Airport-days whose mean departure delay is more than ``threshold``
    standard deviations above that airport's daily means of the previous week.

    The baseline needs at least three earlier daily means in days d-7..d-1.
    """
    rows = operated(spark, root).where(F.col("dep_iata").isNotNull() & F.col("dep_delay").isNotNull())
    daily = rows.groupBy("dep_iata", "flight_day").agg(F.avg("dep_delay").cast("double").alias("m"))
    w = Window.partitionBy("dep_iata").orderBy(_day_number("flight_day")).rangeBetween(-7, -1)
    scored = daily.select(
        "dep_iata",
        "flight_day",
        F.col("m").alias("avg_dep_delay"),
        F.count("m").over(w).alias("k"),
        F.avg("m").over(w).alias("baseline_mean"),
        F.stddev_samp("m").over(w).alias("baseline_std"),
    ).where((F.col("k") >= 3) & (F.col("baseline_std") > 0))
    z = (F.col("avg_dep_delay") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.select(
        "dep_iata", "flight_day", "avg_dep_delay", "baseline_mean", "baseline_std", z.alias("z")
    ).where(F.col("z") > threshold)


def airline_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    rows = _landed(spark, root).where(F.col("airline_icao").isNotNull())
    daily = rows.groupBy("flight_day", "airline_icao").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(_on_time(F.col("arr_delay"))).alias("on_time")
    ).withColumn("on_time_share", F.col("on_time") / F.col("landed"))
    w = Window.partitionBy("flight_day").orderBy(F.col("on_time_share").desc())
    return daily.select(
        "flight_day", "airline_icao", "landed", "on_time_share", F.dense_rank().over(w).cast("int").alias("rank")
    )


# --- status history ---------------------------------------------------------------

def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between successive fetches of the same flight.

    Observations are the distinct (fetch time, status) pairs of a flight, so
    repeated rows add nothing; a flight has one observation per fetch, which
    bounds the window's per-key work.
    """
    obs = (
        _records(spark, root)
        .where(
            F.col("flight_date").isNotNull()
            & F.col("flight.icao").isNotNull()
            & F.col("flight_status").isNotNull()
        )
        .select(
            F.to_date("flight_date").alias("flight_day"),
            F.col("flight.icao").alias("flight_icao"),
            "fetched_at",
            normalized_status(F.col("flight_status")).alias("status"),
        )
        .distinct()
    )
    w = Window.partitionBy("flight_day", "flight_icao").orderBy("fetched_at", "status")
    pairs = obs.select(
        "flight_day", "flight_icao", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status")
    ).where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    per_flight = pairs.groupBy("from_status", "to_status", "flight_day", "flight_icao").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_flight.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("flights")
    )


# --- record-level quality ---------------------------------------------------------

def late_record_lag(spark: SparkSession, root: str) -> DataFrame:
    rows = _records(spark, root).where(F.col("flight_date").isNotNull())
    lag = F.datediff(F.col("ingest_date"), F.to_date("flight_date")).cast("int")
    return rows.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("records"))


def _iata_bad(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~((F.length(col) == 3) & col.rlike("^[A-Z]{3}$"))


def validation_rules() -> list[tuple[str, Column]]:
    """(rule name, predicate over flat rows) for each basic validity rule."""
    return [
    ("missing_key", F.col("flight_date").isNull() | F.col("flight_icao").isNull()),
    (
        "status_domain",
        F.col("flight_status").isNotNull() & ~normalized_status(F.col("flight_status")).isin(S.STATUS_DOMAIN),
    ),
    (
        "status_format",
        F.col("flight_status").isNotNull() & (F.col("flight_status") != normalized_status(F.col("flight_status"))),
    ),
    ("same_airport", F.col("dep_iata") == F.col("arr_iata")),
    ("iata_format", _iata_bad("dep_iata") | _iata_bad("arr_iata")),
    ("arrives_before_departure", F.col("arr_scheduled") < F.col("dep_scheduled")),
    ("negative_dep_delay", F.col("dep_delay") < 0),
    ]


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each validity rule; one aggregate pass, one row per rule."""
    flat = flights.flat_records(_records(spark, root))
    rules = validation_rules()
    wide = flat.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in rules])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n, _ in rules])
    return wide.select(F.inline(rows))


def null_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of nulls per flat column and ingest day, from one grouped pass."""
    flat = flights.flat_records(_records(spark, root))
    cols = S.FLAT_COLUMNS
    per_day = flat.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return per_day.select("ingest_date", "_rows", F.inline(rows)).select(
        "ingest_date",
        "column_name",
        F.col("_rows").alias("rows"),
        "nulls",
        (F.col("nulls") / F.col("_rows")).alias("null_share"),
    )


# --- the same reports in plain SQL, as a cross-check -----------------------------

_SNAPSHOT_ORDER = "fetched_at DESC, ingest_date DESC, request_id DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in _PAYLOAD
)
SNAPSHOT_CTE = f"""raw AS (
  SELECT CAST(flight_date AS DATE) AS flight_day, flight.icao AS flight_icao, fetched_at, ingest_date,
         request_id, lower(trim(flight_status)) AS flight_status, airline.icao AS airline_icao,
         departure.iata AS dep_iata, arrival.iata AS arr_iata, departure.timezone AS dep_timezone,
         departure.delay AS dep_delay, arrival.delay AS arr_delay, departure.scheduled AS dep_scheduled,
         arrival.scheduled AS arr_scheduled, flight.codeshared.flight_number IS NOT NULL AS is_codeshare
  FROM flight_records WHERE flight_date IS NOT NULL AND flight.icao IS NOT NULL),
snap AS (
  SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_day, flight_icao ORDER BY {_SNAPSHOT_ORDER}) AS rn
    FROM raw) WHERE rn = 1),
op AS (SELECT * FROM snap WHERE NOT is_codeshare),
landed AS (SELECT * FROM op WHERE flight_status = 'landed')"""

LATEST_FLIGHT_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM snap"

OPERATED_FLIGHTS_PER_AIRLINE_SQL = """WITH o AS (
  SELECT CAST(flight_date AS DATE) AS flight_day,
         coalesce(upper(flight.codeshared.flight_icao), flight.icao) AS operating_flight
  FROM flight_records WHERE flight_date IS NOT NULL)
SELECT flight_day, substr(operating_flight, 1, 3) AS operating_airline,
       count(DISTINCT operating_flight)::BIGINT AS flights, count(*)::BIGINT AS records
FROM o WHERE operating_flight IS NOT NULL GROUP BY ALL"""

CODESHARE_LINKS_SQL = """SELECT DISTINCT CAST(flight_date AS DATE) AS flight_day, flight.icao AS marketing_flight_icao,
       upper(flight.codeshared.flight_icao) AS operating_flight_icao
FROM flight_records
WHERE flight_date IS NOT NULL AND flight.icao IS NOT NULL AND flight.codeshared.flight_icao IS NOT NULL"""

DAILY_AIRLINE_SUMMARY_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT flight_day, airline_icao, count(*)::BIGINT AS flights,
       count_if(flight_status = 'landed')::BIGINT AS landed, count_if(flight_status = 'cancelled')::BIGINT AS cancelled,
       avg(dep_delay)::DOUBLE AS avg_dep_delay, avg(arr_delay)::DOUBLE AS avg_arr_delay
FROM op WHERE airline_icao IS NOT NULL GROUP BY ALL"""

ROUTE_DELAY_STATS_SQL = f"""WITH {SNAPSHOT_CTE},
r AS (SELECT * FROM landed WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL),
s AS (SELECT dep_iata, arr_iata, count(*) AS flights, count(arr_delay) AS reported, avg(arr_delay)::DOUBLE AS avg_arr_delay
      FROM r GROUP BY ALL),
k AS (SELECT dep_iata, arr_iata, arr_delay,
             row_number() OVER (PARTITION BY dep_iata, arr_iata ORDER BY arr_delay) AS pos
      FROM r WHERE arr_delay IS NOT NULL)
SELECT s.dep_iata, s.arr_iata, s.flights::BIGINT AS flights, s.reported::BIGINT AS reported, s.avg_arr_delay,
       (SELECT arr_delay FROM k WHERE k.dep_iata = s.dep_iata AND k.arr_iata = s.arr_iata
          AND k.pos = (s.reported * 50 + 99) // 100)::INT AS p50_arr_delay,
       (SELECT arr_delay FROM k WHERE k.dep_iata = s.dep_iata AND k.arr_iata = s.arr_iata
          AND k.pos = (s.reported * 90 + 99) // 100)::INT AS p90_arr_delay
FROM s"""

ON_TIME_PERFORMANCE_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT airline_icao, count(*)::BIGINT AS landed,
       count_if(arr_delay IS NULL OR arr_delay <= 15)::BIGINT AS on_time,
       count_if(arr_delay IS NULL OR arr_delay <= 15) / count(*) AS on_time_share
FROM landed WHERE airline_icao IS NOT NULL GROUP BY ALL"""

ROUTE_ON_TIME_BY_HOUR_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT dep_iata, arr_iata, hour(dep_scheduled)::INT AS dep_hour, count(*)::BIGINT AS landed,
       count(*) FILTER (arr_delay IS NULL OR arr_delay <= 15)::BIGINT AS on_time, on_time / count(*) AS on_time_share
FROM landed WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_scheduled IS NOT NULL GROUP BY 1, 2, 3"""

FLIGHT_TIMETABLE_SQL = f"""WITH {SNAPSHOT_CTE},
t AS (SELECT *, timezone(dep_timezone, dep_scheduled) AS here FROM op
      WHERE dep_timezone IN (SELECT name FROM pg_timezone_names()) AND dep_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL
        AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL)
SELECT flight_icao, dep_iata, arr_iata, strftime(here, '%H:%M') AS local_departure,
       floor((epoch_us(arr_scheduled) - epoch_us(dep_scheduled)) / 60000000)::BIGINT AS duration_minutes,
       string_agg(DISTINCT isodow(here)::VARCHAR, '' ORDER BY isodow(here)::VARCHAR) AS weekdays,
       min(here::DATE) AS first_day, max(here::DATE) AS last_day, count(*)::BIGINT AS flights
FROM t GROUP BY 1, 2, 3, 4, 5"""

CANCELLATION_RATE_BY_DAY_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT flight_day, count(*)::BIGINT AS flights, count_if(flight_status = 'cancelled')::BIGINT AS cancelled,
       count_if(flight_status = 'cancelled') / count(*) AS cancel_rate
FROM op GROUP BY ALL"""

DELAY_RECOVERY_BY_ROUTE_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT dep_iata, arr_iata, count(*)::BIGINT AS pairs, avg(dep_delay - arr_delay)::DOUBLE AS avg_recovery
FROM landed WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ALL"""

DEPARTURES_PER_HOUR_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT dep_iata, date_trunc('hour', dep_scheduled) AS hour, count(*)::BIGINT AS flights
FROM op WHERE dep_iata IS NOT NULL AND dep_scheduled IS NOT NULL AND flight_status IS DISTINCT FROM 'cancelled'
GROUP BY ALL"""

ROLLING_DELAY_BY_AIRLINE_SQL = f"""WITH {SNAPSHOT_CTE},
d AS (SELECT airline_icao, flight_day, count(*) AS n, sum(dep_delay) AS total
      FROM op WHERE airline_icao IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL)
SELECT a.airline_icao, a.flight_day, sum(b.n)::BIGINT AS flights_7d, (sum(b.total) / sum(b.n))::DOUBLE AS avg_dep_delay_7d
FROM d a JOIN d b ON a.airline_icao = b.airline_icao AND b.flight_day BETWEEN a.flight_day - 6 AND a.flight_day
GROUP BY a.airline_icao, a.flight_day"""

AIRPORT_DELAY_ANOMALIES_SQL = f"""WITH {SNAPSHOT_CTE},
m AS (SELECT dep_iata, flight_day, avg(dep_delay)::DOUBLE AS m
      FROM op WHERE dep_iata IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL),
b AS (SELECT a.dep_iata, a.flight_day, a.m AS avg_dep_delay, count(p.m) AS k,
             avg(p.m) AS baseline_mean, stddev_samp(p.m) AS baseline_std
      FROM m a JOIN m p ON a.dep_iata = p.dep_iata AND p.flight_day BETWEEN a.flight_day - 7 AND a.flight_day - 1
      GROUP BY a.dep_iata, a.flight_day, a.m)
SELECT dep_iata, flight_day, avg_dep_delay, baseline_mean, baseline_std,
       (avg_dep_delay - baseline_mean) / baseline_std AS z
FROM b WHERE k >= 3 AND baseline_std > 0 AND (avg_dep_delay - baseline_mean) / baseline_std > 3"""

AIRLINE_DAILY_RANK_SQL = f"""WITH {SNAPSHOT_CTE},
d AS (SELECT flight_day, airline_icao, count(*)::BIGINT AS landed,
             count_if(arr_delay IS NULL OR arr_delay <= 15) / count(*) AS on_time_share
      FROM landed WHERE airline_icao IS NOT NULL GROUP BY ALL)
SELECT flight_day, airline_icao, landed, on_time_share,
       dense_rank() OVER (PARTITION BY flight_day ORDER BY on_time_share DESC)::INT AS rank
FROM d"""

STATUS_TRANSITIONS_SQL = """WITH o AS (
  SELECT DISTINCT CAST(flight_date AS DATE) AS flight_day, flight.icao AS flight_icao, fetched_at,
         lower(trim(flight_status)) AS status
  FROM flight_records WHERE flight_date IS NOT NULL AND flight.icao IS NOT NULL AND flight_status IS NOT NULL),
p AS (SELECT flight_day, flight_icao,
             lag(status) OVER (PARTITION BY flight_day, flight_icao ORDER BY fetched_at, status) AS from_status,
             status AS to_status FROM o)
SELECT from_status, to_status, count(*)::BIGINT AS transitions,
       count(DISTINCT (flight_day, flight_icao))::BIGINT AS flights
FROM p WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL"""

LATE_RECORD_LAG_SQL = """SELECT (ingest_date - CAST(flight_date AS DATE))::INT AS lag_days, count(*)::BIGINT AS records
FROM flight_records WHERE flight_date IS NOT NULL GROUP BY ALL"""

LOCAL_DEPARTURE_HOUR_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT hour(timezone(dep_timezone, dep_scheduled))::INT AS local_hour, count(*)::BIGINT AS flights
FROM op WHERE dep_scheduled IS NOT NULL AND dep_timezone IN (SELECT name FROM pg_timezone_names())
GROUP BY ALL"""

RECORD_VALIDATION_SQL = f"""WITH {FLAT_CTE},
v AS (SELECT
  count_if(flight_date IS NULL OR flight_icao IS NULL) AS missing_key,
  count_if(flight_status IS NOT NULL AND lower(trim(flight_status)) NOT IN ({", ".join(repr(s) for s in S.STATUS_DOMAIN)})) AS status_domain,
  count_if(flight_status IS NOT NULL AND flight_status <> lower(trim(flight_status))) AS status_format,
  count_if(dep_iata = arr_iata) AS same_airport,
  count_if((dep_iata IS NOT NULL AND NOT regexp_full_match(dep_iata, '[A-Z]{{3}}'))
        OR (arr_iata IS NOT NULL AND NOT regexp_full_match(arr_iata, '[A-Z]{{3}}'))) AS iata_format,
  count_if(arr_scheduled < dep_scheduled) AS arrives_before_departure,
  count_if(dep_delay < 0) AS negative_dep_delay
  FROM flat)
SELECT rule, violations::BIGINT AS violations FROM v
UNPIVOT (violations FOR rule IN ({", ".join(n for n in ("missing_key", "status_domain", "status_format", "same_airport", "iata_format", "arrives_before_departure", "negative_dep_delay"))}))"""

NULL_RATE_BY_DAY_SQL = f"""WITH {FLAT_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT ingest_date, '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls, "
    f"count_if({c} IS NULL) / count(*) AS null_share FROM flat GROUP BY ingest_date"
    for c in S.FLAT_COLUMNS
)


# --- further reports ---------------------------------------------------------------

def delay_by_departure_hour(spark: SparkSession, root: str) -> DataFrame:
    """Operated flights and their mean reported departure delay per scheduled UTC hour of day."""
    rows = operated(spark, root).where(F.col("dep_scheduled").isNotNull() & F.col("dep_delay").isNotNull())
    return rows.groupBy(F.hour("dep_scheduled").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").cast("double").alias("avg_dep_delay")
    )


def codeshare_share_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per selling airline: records, records that are codeshare copies, and their share."""
    rows = _records(spark, root).where(F.col("airline.icao").isNotNull())
    copy = F.col("flight.codeshared.flight_number").isNotNull()
    return rows.groupBy(F.col("airline.icao").alias("airline_icao")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(copy).alias("codeshare_records")
    ).withColumn("codeshare_share", F.col("codeshare_records") / F.col("records"))


def status_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Operated flights per flight day and latest known status (null status is a group)."""
    return operated(spark, root).groupBy("flight_day", "flight_status").agg(F.count(F.lit(1)).alias("flights"))


DELAY_BY_DEPARTURE_HOUR_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT hour(dep_scheduled)::INT AS dep_hour, count(*)::BIGINT AS flights, avg(dep_delay)::DOUBLE AS avg_dep_delay
FROM op WHERE dep_scheduled IS NOT NULL AND dep_delay IS NOT NULL GROUP BY ALL"""

CODESHARE_SHARE_BY_AIRLINE_SQL = """SELECT airline.icao AS airline_icao, count(*)::BIGINT AS records,
       count_if(flight.codeshared.flight_number IS NOT NULL)::BIGINT AS codeshare_records,
       count_if(flight.codeshared.flight_number IS NOT NULL) / count(*) AS codeshare_share
FROM flight_records WHERE airline.icao IS NOT NULL GROUP BY ALL"""

STATUS_MIX_BY_DAY_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT flight_day, flight_status, count(*)::BIGINT AS flights FROM op GROUP BY ALL"""
