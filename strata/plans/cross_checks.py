"""Reports that hold flights or sources against each other: the feed's view of each fetch, broken transfers, days fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators.asof import latest_before
from strata.operators.reshape import flatten
from strata.plans.api_reports import BRONZE_SCAN_SQL
from strata.plans.flat_sql import FLAT_CTE
from strata.plans.flight_reports import SNAPSHOT_CTE, normalized_status, snapshot_of
from strata.session import use_utc
from strata.sources import envelope, records
from strata.sources.tables import read_table

NO_MESSAGE = "no message"
# A transfer takes at least and at most this many minutes.
TRANSFER_MINUTES = (45, 240)


def feed_status_at_fetch(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Per ingest day, how often a fetched status met which status of the change feed at that moment.

    A record is matched by its operating flight with the latest message about
    it up to the fetch, whenever that message arrived.
    """
    operating = F.coalesce(F.upper("flight.codeshared.flight_icao"), F.col("flight.icao"))
    fetched = records.select(
        "ingest_date", F.to_date("flight_date").alias("flight_date"), operating.alias("flight_icao"), "fetched_at",
        normalized_status(F.col("flight_status")).alias("api_status"),
    ).dropna().groupBy("ingest_date", "flight_date", "flight_icao", "fetched_at", "api_status").agg(F.count("*").alias("n"))
    messages = updates.select(
        "flight_date", "flight_icao", "event_time", "update_id", normalized_status(F.col("flight_status")).alias("feed_status")
    ).dropna()
    matched = latest_before(
        fetched, messages, ["flight_date", "flight_icao"], "fetched_at", ["event_time", "update_id"], "feed_status"
    )
    return matched.groupBy("ingest_date", "api_status", F.coalesce("feed_status", F.lit(NO_MESSAGE)).alias("feed_status")).agg(
        F.sum("n").alias("records")
    )


def status_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return feed_status_at_fetch(read_table(spark, root, "flight_records"), read_table(spark, root, "status_updates"))


def transfers(flights: DataFrame, least: int = TRANSFER_MINUTES[0], most: int = TRANSFER_MINUTES[1]) -> DataFrame:
    """Possible transfers between flights of one airline at one airport, and how many of them delays broke.

    A transfer leads on to another airport than the one the first flight came
    from, and leaves ``least`` to ``most`` minutes after its scheduled arrival.
    Arrivals meet only departures of their own and the next span of ``most``
    minutes, so a hub's day is spread over many tasks. A transfer is missed when
    delays leave less than ``least`` minutes for it.
    """
    minute = 60_000_000

    def late(delay: str):
        return F.coalesce(delay, F.lit(0)).cast("long") * minute

    def span(time: str):
        return F.floor(F.col(time) / (most * minute))

    known = flights.where("not is_codeshare and flight_status = 'landed'").dropna(
        subset=["airline_icao", "dep_iata", "arr_iata", "dep_scheduled", "arr_scheduled"]
    )
    arrivals = known.select(
        "airline_icao", F.col("arr_iata").alias("airport"), F.col("dep_iata").alias("origin"),
        F.unix_micros("arr_scheduled").alias("due"), late("arr_delay").alias("arr_late"),
    ).withColumn("span", F.explode(F.array(span("due"), span("due") + 1)))
    departures = known.select(
        "airline_icao", F.col("dep_iata").alias("airport"), F.col("arr_iata").alias("target"),
        F.unix_micros("dep_scheduled").alias("leaves"), late("dep_delay").alias("dep_late"),
    ).withColumn("span", span("leaves"))
    gap = F.col("leaves") - F.col("due")
    met = arrivals.join(departures, ["airline_icao", "airport", "span"]).where(
        gap.between(least * minute, most * minute) & (F.col("target") != F.col("origin"))
    )
    return met.groupBy("airport", "airline_icao").agg(
        F.count("*").alias("connections"), F.count_if(gap + F.col("dep_late") - F.col("arr_late") < least * minute).alias("missed")
    ).withColumn("missed_share", F.col("missed") / F.col("connections"))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return transfers(snapshot_of(read_table(spark, root, "flight_records")))


# A flight of a landed day, and what may change about it between two fetches.
LANDED_FLIGHT = ["ingest_date", "flight_day", "flight_icao"]
COMPARED_COLUMNS = sorted(set(S.FLAT_COLUMNS) - {"flight_date", "flight_icao"})


def _last_fetched(flat: DataFrame) -> DataFrame:
    """Each flight's rows of its latest fetch, repeated rows once; rows that name no flight or day are left out.

    Ranks are cut down before the shuffle, so a flight fetched very often sends few rows.
    """
    known = flat.withColumn("flight_day", F.to_date("flight_date")).dropna(subset=LANDED_FLIGHT)
    ranked = known.withColumn("age", F.rank().over(Window.partitionBy(*LANDED_FLIGHT).orderBy(F.desc("fetched_at"))))
    return ranked.where("age = 1").groupBy(*LANDED_FLIGHT).agg(F.collect_set(F.struct(*COMPARED_COLUMNS)).alias("versions"))


def differing_flights(landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """What a second fetch of whole days says otherwise than the rows landed before.

    Both sides hold flat rows with ``ingest_date`` and ``fetched_at``; only days
    with fetched rows are compared. A flight is 'added', 'missing' or
    'changed'. One fetch can hold several records of a flight: a column has
    changed when no record of one side agrees with one of the other.
    """
    days = fetched.select("ingest_date").distinct()
    new = _last_fetched(fetched).withColumnRenamed("versions", "new")
    # One row a day: sent to every task, so the landed rows are not gathered by day.
    old = _last_fetched(landed.join(F.broadcast(days), "ingest_date", "left_semi")).withColumnRenamed("versions", "old")

    def differs(column: str):
        return ~F.exists("new", lambda a: F.exists("old", lambda b: a[column].eqNullSafe(b[column])))

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED_COLUMNS]))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    compared = new.join(old, LANDED_FLIGHT, "full_outer").select(
        *LANDED_FLIGHT, F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "missing").otherwise("changed").alias("change"),
        F.when(both, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.where("change != 'changed' or size(changed_columns) > 0")


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flights that API pages fetched for already landed days add, change or no longer hold."""
    use_utc(spark)
    committed = read_table(spark, root, "lake_commits").where("layer = 'bronze' and has_success").select("ingest_date")
    # The first good page of a request is found among all of its pages, then days are chosen.
    again = envelope.records(read_table(spark, root, "api_pages")).join(committed, "ingest_date", "left_semi")
    landed = flatten(
        read_table(spark, root, "flight_records"), S.FLAT_PREFIXES, keep=["ingest_date", "fetched_at", *[f.name for f in S.RECORD_SCHEMA.fields]]
    )
    return differing_flights(landed, records.flat_from_json(again, keep=["ingest_date", "fetched_at"]))


# --- the same reports in plain SQL, as a cross-check -----------------------------

STATUS_FEED_AUDIT_SQL = """WITH r AS (
  SELECT row_number() OVER () AS id, ingest_date, CAST(flight_date AS DATE) AS day, fetched_at,
         coalesce(upper(flight.codeshared.flight_icao), flight.icao) AS icao, lower(trim(flight_status)) AS api_status
  FROM flight_records WHERE flight_date IS NOT NULL AND flight_status IS NOT NULL),
m AS (SELECT r.id, max(struct_pack(t := event_time, u := update_id, s := lower(trim(u.flight_status)))) AS last
      FROM r JOIN status_updates u ON u.flight_date = r.day AND u.flight_icao = r.icao AND u.event_time <= r.fetched_at
      WHERE u.flight_status IS NOT NULL GROUP BY r.id)
SELECT ingest_date, api_status, coalesce(last.s, 'no message') AS feed_status, count(*)::BIGINT AS records
FROM r LEFT JOIN m USING (id) WHERE icao IS NOT NULL GROUP BY ALL"""

MISSED_CONNECTIONS_SQL = f"""WITH {SNAPSHOT_CTE},
f AS (SELECT *, dep_scheduled + to_minutes(coalesce(dep_delay, 0)) AS left_at, arr_scheduled + to_minutes(coalesce(arr_delay, 0)) AS came_at
      FROM snap WHERE NOT is_codeshare AND flight_status = 'landed')
SELECT a.arr_iata AS airport, a.airline_icao, count(*)::BIGINT AS connections,
       count(*) FILTER (b.left_at < a.came_at + INTERVAL 45 MINUTE)::BIGINT AS missed, missed / connections AS missed_share
FROM f a JOIN f b ON a.airline_icao = b.airline_icao AND a.arr_iata = b.dep_iata AND a.dep_iata <> b.arr_iata
  AND b.dep_scheduled BETWEEN a.arr_scheduled + INTERVAL 45 MINUTE AND a.arr_scheduled + INTERVAL 240 MINUTE
GROUP BY 1, 2"""

_SAME = ", ".join(f"bool_or(n.{c} IS NOT DISTINCT FROM o.{c}) AS {c}" for c in COMPARED_COLUMNS)
_CHANGED = ", ".join(f"CASE WHEN NOT {c} THEN '{c}' END" for c in COMPARED_COLUMNS)
_FLIGHT = "flight_date::DATE AS flight_day"
_LATEST = "QUALIFY rank() OVER (PARTITION BY ingest_date, flight_date::DATE, flight_icao ORDER BY fetched_at DESC) = 1"
REFETCH_CHANGES_SQL = f"""WITH scan AS ({BRONZE_SCAN_SQL}),
fresh AS (SELECT p.ingest_date, p.fetched_at, scan.* FROM scan JOIN api_pages p USING (page_id)
          WHERE p.ingest_date IN (SELECT ingest_date FROM lake_commits WHERE layer = 'bronze' AND has_success)),
{FLAT_CTE.replace("ingest_date", "ingest_date, fetched_at", 1)},
n AS (SELECT *, {_FLIGHT} FROM fresh WHERE flight_date IS NOT NULL AND flight_icao IS NOT NULL {_LATEST}),
o AS (SELECT *, {_FLIGHT} FROM flat WHERE flight_date IS NOT NULL AND flight_icao IS NOT NULL
      AND ingest_date IN (SELECT ingest_date FROM fresh) {_LATEST}),
pairs AS (SELECT n.ingest_date, n.flight_day, n.flight_icao, {_SAME}
          FROM n JOIN o ON n.ingest_date = o.ingest_date AND n.flight_day = o.flight_day AND n.flight_icao = o.flight_icao GROUP BY 1, 2, 3),
changed AS (SELECT ingest_date, flight_day, flight_icao, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns FROM pairs)
SELECT ingest_date, flight_day, flight_icao, 'changed' AS change, changed_columns FROM changed WHERE len(changed_columns) > 0
UNION ALL SELECT DISTINCT ingest_date, flight_day, flight_icao, 'added', []::VARCHAR[] FROM n ANTI JOIN o USING (ingest_date, flight_day, flight_icao)
UNION ALL SELECT DISTINCT ingest_date, flight_day, flight_icao, 'missing', []::VARCHAR[] FROM o ANTI JOIN n USING (ingest_date, flight_day, flight_icao)"""
