"""Batch reports over the flight status change feed.

Messages can be delivered twice (identical rows, same ``update_id``) and
arrive out of event order, so every report first keeps each update once and
then orders a flight's updates by event time, then update id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.flight_reports import normalized_status
from strata.session import use_utc
from strata.sources.tables import read_table

FLIGHT_KEY = ["flight_date", "flight_icao"]


def unique_updates(updates: DataFrame) -> DataFrame:
    """Each update_id once (redeliveries are identical rows)."""
    return updates.dropDuplicates(["update_id"])


def _updates(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return unique_updates(read_table(spark, root, "status_updates"))


def _in_event_order():
    return Window.partitionBy(*FLIGHT_KEY).orderBy("event_time", "update_id")


def gate_sequences(updates: DataFrame) -> DataFrame:
    """Flights whose departure gate changed, with the announced gates in order.

    Consecutive equal gates collapse; a return to an earlier gate counts as
    a change. A flight's gate announcements are few, so its sequence is
    gathered per flight after the collapse.
    """
    rows = updates.where(F.col("dep_gate").isNotNull())
    w = _in_event_order()
    starts = rows.withColumn("_prev", F.lag("dep_gate").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("dep_gate"))
    )
    seqs = starts.groupBy(*FLIGHT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("event_time", "update_id", "dep_gate"))).alias("_s")
    )
    gates = F.transform("_s", lambda s: s.getField("dep_gate"))
    return seqs.select(*FLIGHT_KEY, gates.alias("gates")).withColumn(
        "changes", (F.size("gates") - 1).cast("int")
    ).where(F.col("changes") >= 1)


def gate_changes(spark: SparkSession, root: str) -> DataFrame:
    return gate_sequences(_updates(spark, root))


def status_periods(updates: DataFrame) -> DataFrame:
    """Validity periods of each flight's status (type-2 history).

    Consecutive updates with the same status form one period from the event
    time of its first update to the start of the next period (open for the
    last one). Late updates simply take their place in event order.
    """
    rows = updates.where(F.col("flight_status").isNotNull()).withColumn(
        "flight_status", normalized_status(F.col("flight_status"))
    )
    w = _in_event_order()
    starts = rows.withColumn("_prev", F.lag("flight_status").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("flight_status"))
    )
    return starts.select(
        *FLIGHT_KEY,
        "flight_status",
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
    )


def status_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return status_periods(_updates(spark, root))


_UNIQUE = "u AS (SELECT DISTINCT * FROM status_updates)"
GATE_CHANGES_SQL = f"""WITH {_UNIQUE},
g AS (SELECT *, lag(dep_gate) OVER (PARTITION BY flight_date, flight_icao ORDER BY event_time, update_id) AS prev
      FROM u WHERE dep_gate IS NOT NULL),
s AS (SELECT flight_date, flight_icao, list(dep_gate ORDER BY event_time, update_id) AS gates
      FROM g WHERE prev IS NULL OR prev <> dep_gate GROUP BY ALL)
SELECT flight_date, flight_icao, gates, (len(gates) - 1)::INT AS changes FROM s WHERE len(gates) >= 2"""

STATUS_HISTORY_SCD2_SQL = f"""WITH {_UNIQUE},
r AS (SELECT flight_date, flight_icao, lower(trim(flight_status)) AS flight_status, event_time, update_id
      FROM u WHERE flight_status IS NOT NULL),
p AS (SELECT *, lag(flight_status) OVER (PARTITION BY flight_date, flight_icao ORDER BY event_time, update_id) AS prev FROM r),
s AS (SELECT * FROM p WHERE prev IS NULL OR prev <> flight_status)
SELECT flight_date, flight_icao, flight_status, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY flight_date, flight_icao ORDER BY event_time, update_id) AS valid_to
FROM s"""
