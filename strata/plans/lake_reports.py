"""Read-only queries over the lake's tables and commit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema as S
from strata.plans.jobs import ready_days_from_log
from strata.session import use_utc
from strata.sources.lake import BRONZE_COLUMNS, LAYERS, read_silver
from strata.sources.tables import read_table, table_path


def silver_scan(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 5)) -> DataFrame:
    """One published silver day, checked against the declared flat schema."""
    use_utc(spark)
    return read_silver(spark, table_path(root, "silver_flights"), day)


def read_layer(spark: SparkSession, layer: str, day: dt.date, bronze_path: str, silver_path: str) -> DataFrame:
    """One day of a named layer from typed tables; any other layer name is an error.

    The name must match exactly, so 'Silver' or 'gold' raise before any read.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    if layer == "silver":
        return read_silver(spark, silver_path, day)
    return spark.read.parquet(bronze_path).select(*BRONZE_COLUMNS).where(F.col("ingest_date") == F.lit(day))


def layer_read(spark: SparkSession, root: str, layer: str = "silver", day: dt.date = dt.date(2024, 3, 5)) -> DataFrame:
    use_utc(spark)
    return read_layer(spark, layer, day, table_path(root, "flight_records"), table_path(root, "silver_flights"))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Page requests whose run day has no committed bronze write yet.

    The committed days come from the commit log (one row per layer-day), so
    the anti-join's small side grows with days, not with data.
    """
    log = read_table(spark, root, "lake_commits")
    landed = log.where((F.col("layer") == "bronze") & F.col("has_success")).select("ingest_date").distinct()
    return read_table(spark, root, "fetch_requests").join(landed, "ingest_date", "left_anti").select(
        "request_id", "ingest_date", "page_offset", "page_limit"
    )


def ready_days(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ready_days_from_log(read_table(spark, root, "lake_commits"))


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze and silver row counts per ingest day, and whether they agree."""
    bronze = read_table(spark, root, "flight_records").groupBy("ingest_date").agg(F.count(F.lit(1)).alias("b"))
    silver = read_table(spark, root, "silver_flights").groupBy("ingest_date").agg(F.count(F.lit(1)).alias("s"))
    both = bronze.join(silver, "ingest_date", "full_outer")
    return both.select(
        "ingest_date",
        F.coalesce("b", F.lit(0)).alias("bronze_rows"),
        F.coalesce("s", F.lit(0)).alias("silver_rows"),
        (F.coalesce("b", F.lit(0)) == F.coalesce("s", F.lit(0))).alias("matched"),
    )


SILVER_SCAN_SQL = f"SELECT {', '.join(S.SILVER_COLUMNS)} FROM silver_flights WHERE ingest_date = DATE '2024-03-05'"
LAYER_READ_SQL = SILVER_SCAN_SQL
PENDING_REQUESTS_SQL = """SELECT request_id, ingest_date, page_offset, page_limit FROM fetch_requests
WHERE ingest_date NOT IN (SELECT ingest_date FROM lake_commits WHERE layer = 'bronze' AND has_success)"""
READY_DAYS_SQL = """SELECT ingest_date, max(committed_at) AS bronze_committed_at FROM lake_commits
WHERE layer = 'bronze' AND has_success
  AND ingest_date NOT IN (SELECT ingest_date FROM lake_commits WHERE layer = 'silver' AND has_success)
GROUP BY ingest_date"""
RECONCILE_LAYERS_SQL = """WITH b AS (SELECT ingest_date, count(*) AS n FROM flight_records GROUP BY ingest_date),
s AS (SELECT ingest_date, count(*) AS n FROM silver_flights GROUP BY ingest_date)
SELECT coalesce(b.ingest_date, s.ingest_date) AS ingest_date, coalesce(b.n, 0)::BIGINT AS bronze_rows,
       coalesce(s.n, 0)::BIGINT AS silver_rows, coalesce(b.n, 0) = coalesce(s.n, 0) AS matched
FROM b FULL OUTER JOIN s ON b.ingest_date = s.ingest_date"""
