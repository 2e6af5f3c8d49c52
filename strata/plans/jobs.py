"""The lake's jobs: land API pages into bronze, refine bronze into silver,
publish gated days, quarantine bad rows, store gold marts, merge updates.

Every job takes a :class:`~strata.sources.lake.Lake` and input DataFrames and
returns a small report DataFrame (one row per day or per record). Jobs are
idempotent per day: they replace whole days and append a commit row only
after the day's data is written, so rerunning after a stop at any point
leaves the same stored data. The lists of days a run touches are
collected to the driver; they hold one entry per day and stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators.clean import FillPolicy
from strata.operators.snapshot import latest_by_key
from strata.plans import flights
from strata.session import accept_repeated_keys
from strata.sources import envelope
from strata.sources.lake import Lake, null_gate

LAND_REPORT = "ingest_date date, action string, records bigint"
REFINE_REPORT = "ingest_date date, input_rows bigint, null_cells bigint, published boolean, silver_rows bigint"


def _days(df: DataFrame, col: str = "ingest_date") -> list[dt.date]:
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _pending_days(spark: SparkSession, lake: Lake, pages: DataFrame) -> tuple[list[dt.date], list[dt.date]]:
    days = _days(pages)
    committed = {r[0] for r in lake.committed_days(spark, "bronze").select("ingest_date").collect()}
    return [d for d in days if d not in committed], [d for d in days if d in committed]


# --- bronze -------------------------------------------------------------------

def land_pages(spark: SparkSession, lake: Lake, pages: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Land the good records of every day of ``pages`` (or one ``day``) not yet committed in bronze.

    Committed days are skipped and never rewritten. Pending days are written
    in one job and then committed; a day whose pages hold no records is
    committed empty. A request fetched on several days lands once, with its
    first good page. Report: one row per day with its action and the number
    of unwrapped records, written or not.
    """
    wanted = pages
    if day is not None:
        wanted = pages.where(F.col("ingest_date") == F.lit(day))
        pages = pages.join(wanted.select("request_id").distinct(), "request_id", "left_semi")
    pending, skipped = _pending_days(spark, lake, wanted)
    unwrapped = envelope.records_with_text(pages).where(F.col("ingest_date").isin(pending + skipped)).select(
        "ingest_date", "request_id", "page_id", "record_pos", "fetched_at", "record"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending:
            lake.write_bronze_days(unwrapped.where(F.col("ingest_date").isin(pending)), pending)
            lake.log_commits(spark, "bronze", pending)
        counts = {r[0]: r[1] for r in unwrapped.groupBy("ingest_date").count().collect()}
    finally:
        unwrapped.unpersist()
    rows = [(d, "landed", counts.get(d, 0)) for d in pending] + [(d, "skipped", counts.get(d, 0)) for d in skipped]
    return spark.createDataFrame(rows, LAND_REPORT)


def quarantine_pages(spark: SparkSession, lake: Lake, pages: DataFrame) -> None:
    """Store rejected pages with their reason under quarantine/pages; a day of ``pages`` without any has none left there."""
    judged = envelope.judge(pages).where(F.col("reason").isNotNull())
    lake.replace_days(
        judged.select("page_id", "request_id", "ingest_date", "http_status", "reason", "body"), "quarantine/pages", days=_days(pages)
    )


def landed_records(spark: SparkSession, lake: Lake, days: Sequence[dt.date]) -> DataFrame:
    """Records stored in bronze for ``days``, as landed: ids, position and JSON text."""
    lines = lake.bronze_text(accept_repeated_keys(spark), days)
    v = F.try_parse_json(F.col("value"))
    raw = F.from_json(F.col("value"), "record string").getField("record")
    return lines.select(
        "ingest_date",
        F.try_variant_get(v, "$.request_id", "bigint").alias("request_id"),
        F.try_variant_get(v, "$.page_id", "bigint").alias("page_id"),
        F.try_variant_get(v, "$.record_pos", "int").alias("record_pos"),
        envelope.element_text(F.try_variant_get(v, "$.record", "variant"), raw).alias("record"),
    )


def ingest(spark: SparkSession, lake: Lake, pages: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Quarantine rejected pages, land uncommitted days (or one ``day``), return the records landed now."""
    quarantine_pages(spark, lake, pages if day is None else pages.where(F.col("ingest_date") == F.lit(day)))
    report = land_pages(spark, lake, pages, day)
    landed = [r[0] for r in report.where(F.col("action") == "landed").collect()]
    if not landed:
        return spark.createDataFrame([], "ingest_date date, request_id bigint, page_id bigint, "
                                         "record_pos int, record string")
    return landed_records(spark, lake, landed)


# --- silver -------------------------------------------------------------------

def publish_gated(
    spark: SparkSession,
    lake: Lake,
    cleaned: DataFrame,
    required: Sequence[str] = tuple(S.FLAT_COLUMNS),
) -> DataFrame:
    """Publish each day of ``cleaned`` whose rows have no null in ``required``.

    The gate runs over all rows before anything is written; passing days
    replace their silver partitions and are committed, failing days leave
    their stored silver as it was. Report: ingest_date, rows, bad_rows, passed.
    """
    rows = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = null_gate(rows, list(required)).collect()
        passing = sorted(r["ingest_date"] for r in report if r["passed"])
        if passing:
            lake.overwrite_silver(rows.where(F.col("ingest_date").isin(passing)))
            lake.log_commits(spark, "silver", passing)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(r["ingest_date"], r["rows"], r["bad_rows"], r["passed"]) for r in report],
        "ingest_date date, rows bigint, bad_rows bigint, passed boolean",
    )


def refine(
    spark: SparkSession,
    lake: Lake,
    bronze: DataFrame,
    policy: FillPolicy = flights.DEFAULT_POLICY,
    days: Sequence[dt.date] = (),
) -> DataFrame:
    """Flatten, fill, report and gate typed bronze rows, publishing clean days.

    A day named in ``days`` that has no rows is reported, and published empty.

    The cleaned rows are persisted (memory, spilling to disk) so the raw
    records are parsed once for the report, the gate and the write; a lost
    executor's blocks are recomputed from the same deterministic lineage.
    One grouped pass yields both the per-column null report (stored under
    reports/null_counts) and each day's total of null cells; a day is
    published only when no cell of any of its rows is null.
    """
    cleaned = flights.clean(flights.flat_records(bronze), policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_day = cleaned.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("input_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in S.FLAT_COLUMNS],
        ).persist(StorageLevel.MEMORY_AND_DISK)
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in S.FLAT_COLUMNS])
        lake.overwrite_table_days(per_day.select("ingest_date", F.inline(columns)), "reports", "null_counts")
        summary = per_day.select(
            "ingest_date", "input_rows", sum((F.col(c) for c in S.FLAT_COLUMNS), F.lit(0)).alias("null_cells")
        ).collect()
        per_day.unpersist()
        empty = set(days) - {r["ingest_date"] for r in summary}
        passing = sorted(empty | {r["ingest_date"] for r in summary if r["null_cells"] == 0})
        if passing:
            lake.overwrite_silver(cleaned.where(F.col("ingest_date").isin(passing)), passing)
            lake.log_commits(spark, "silver", passing)
    finally:
        cleaned.unpersist()
    rows = [
        (r["ingest_date"], r["input_rows"], r["null_cells"], r["null_cells"] == 0,
         r["input_rows"] if r["null_cells"] == 0 else 0)
        for r in summary
    ]
    return spark.createDataFrame(rows + [(d, 0, 0, True, 0) for d in sorted(empty)], REFINE_REPORT)


def ready_days(spark: SparkSession, lake: Lake) -> DataFrame:
    """Days whose bronze is committed and whose silver is not."""
    return ready_days_from_log(lake.commits(spark))


def ready_days_from_log(log: DataFrame) -> DataFrame:
    ok = log.where(F.col("has_success"))
    bronze = ok.where(F.col("layer") == "bronze").groupBy("ingest_date").agg(
        F.max("committed_at").alias("bronze_committed_at")
    )
    silver = ok.where(F.col("layer") == "silver").select("ingest_date")
    return bronze.join(silver, "ingest_date", "left_anti")


def refine_days(spark: SparkSession, lake: Lake, days: Sequence[dt.date], days_at_once: int = 7) -> DataFrame:
    """Refine committed bronze ``days``, ``days_at_once`` at a time.

    Each group is committed before the next begins, so only one group's rows
    are held at a time and a restart after a stop redoes one group at most.
    """
    report = spark.createDataFrame([], REFINE_REPORT)
    for i in range(0, len(days), days_at_once):
        group = days[i : i + days_at_once]
        report = report.union(refine(spark, lake, lake.read_bronze(spark, group), days=group))
    return report


def backfill(spark: SparkSession, lake: Lake, days_at_once: int = 7) -> DataFrame:
    """Refine every ready day, by groups of days."""
    return refine_days(spark, lake, _days(ready_days(spark, lake)), days_at_once)


def refine_committed(spark: SparkSession, lake: Lake, days_at_once: int = 7) -> DataFrame:
    """Refine every day whose bronze is committed, by groups of days."""
    return refine_days(spark, lake, _days(lake.committed_days(spark, "bronze")), days_at_once)


def null_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Nulls per refined day and flat column, as stored before the gate decided."""
    return lake.read_table(spark, "reports", "null_counts").select("ingest_date", "column_name", "nulls")


def daily_run(spark: SparkSession, lake: Lake, pages: DataFrame, day: dt.date) -> DataFrame:
    """One run day: land it if its bronze is not committed, then refine it.

    The day's bronze always goes through the strict gate; a passing day
    replaces its silver partition with the same rows on every run and a
    refused day leaves silver as it was, so a rerun, or a restart after a
    stop, leaves the same stored data and reports the same row.
    """
    def committed(layer: str) -> bool:
        return lake.committed_days(spark, layer).where(F.col("ingest_date") == F.lit(day)).count() > 0

    schema = "run_day date, bronze_committed boolean, bronze_rows bigint, silver_published boolean, silver_rows bigint"
    if not committed("bronze"):
        ingest(spark, lake, pages, day)
    if not committed("bronze"):
        return spark.createDataFrame([(day, False, 0, False, 0)], schema)
    r = refine(spark, lake, lake.read_bronze(spark, [day]), days=[day]).first()
    return spark.createDataFrame(
        [(day, True, r["input_rows"], r["published"], r["silver_rows"])], schema
    )


def quarantine_invalid(spark: SparkSession, lake: Lake, bronze: DataFrame) -> DataFrame:
    """Publish per day the rows holding their required fields; set the others aside.

    A row is invalid when, before cleaning, flight_date, flight_icao,
    dep_scheduled or arr_scheduled is null; its reason is the first of these
    that is null. Valid rows replace their silver days; invalid rows go to
    quarantine/rows with their reason. Report: ingest_date, valid, quarantined.
    """
    required = ["flight_date", "flight_icao", "dep_scheduled", "arr_scheduled"]
    flat = flights.flat_records(bronze)
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
    marked = flights.clean(flat.withColumn("reason", reason)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = marked.groupBy("ingest_date").agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        ).collect()
        days = [r["ingest_date"] for r in counts]
        lake.replace_days(marked.where(F.col("reason").isNotNull()), "quarantine/rows", days=days)
        lake.overwrite_silver(marked.where(F.col("reason").isNull()), days)
    finally:
        marked.unpersist()
    return spark.createDataFrame([tuple(r) for r in counts], "ingest_date date, valid bigint, quarantined bigint")


# --- gold -------------------------------------------------------------------------

GOLD_MARTS = ["flights_per_airline", "flights_per_status", "flights_per_dep_airport",
              "avg_dep_delay_by_airline", "top_dep_airports"]


def gold_groups(silver: DataFrame) -> DataFrame:
    """Silver rows and departure delays counted by everything the marts group by."""
    return silver.groupBy("ingest_date", "airline_name", "flight_status", "dep_airport").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("dep_delay").alias("delay"), F.count("dep_delay").alias("delays")
    )


def gold_marts(groups: DataFrame, top: int = 10) -> dict[str, DataFrame]:
    """Per-day chart data from :func:`gold_groups`: (ingest_date, group_value, value) per mart."""
    def counts(col: str) -> DataFrame:
        return groups.groupBy("ingest_date", F.col(col).alias("group_value")).agg(
            F.sum("rows").cast("double").alias("value")
        )

    ranked = counts("dep_airport")
    w = Window.partitionBy("ingest_date").orderBy(F.col("value").desc(), F.col("group_value").asc())
    return {
        "flights_per_airline": counts("airline_name"),
        "flights_per_status": counts("flight_status"),
        "flights_per_dep_airport": counts("dep_airport"),
        "avg_dep_delay_by_airline": groups.groupBy("ingest_date", F.col("airline_name").alias("group_value")).agg(
            F.try_divide(F.sum("delay"), F.sum("delays")).alias("value")
        ),
        "top_dep_airports": ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r"),
    }


def publish_gold(spark: SparkSession, lake: Lake, silver: DataFrame) -> DataFrame:
    """Write each mart as its own gold table by ingest_date, replacing only the days recomputed.

    Silver is read once: all marts come from the same grouped counts.
    Returns the stored rows of those days as (mart, ingest_date, group_value, value).
    """
    groups = gold_groups(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = _days(groups)
        for name, rows in gold_marts(groups).items():
            lake.overwrite_table_days(rows, "gold", name)
    finally:
        groups.unpersist()
    out = None
    for name in GOLD_MARTS:
        stored = lake.read_table(spark, "gold", name).where(F.col("ingest_date").isin(days)).select(
            F.lit(name).alias("mart"), "ingest_date", "group_value", "value"
        )
        out = stored if out is None else out.unionByName(stored)
    return out


def gold_history(marts: DataFrame) -> DataFrame:
    """Stored gold marts of any days with ``change``: the value less that of the same group on the calendar day before."""
    group = Window.partitionBy("mart", "group_value").orderBy("ingest_date")
    follows = F.date_diff("ingest_date", F.lag("ingest_date").over(group)) == 1
    return marts.withColumn("change", F.when(follows, F.col("value") - F.lag("value").over(group)))


# --- merge -----------------------------------------------------------------------

def upsert_latest(spark: SparkSession, lake: Lake, bronze: DataFrame) -> DataFrame:
    """Merge each flight's latest record into silver by (UTC flight day, flight ICAO).

    Target rows whose key has a source row are replaced by that one row;
    source keys without a target row are inserted; all other rows stay as
    they are (target rows with flight_icao 'Unknown' never match). Only the
    days that lose or gain a row are rewritten, and all of them become
    current in one step. A merge does not mark days as refined.
    """
    keys = ["_day", "_icao"]
    src = _latest_clean_rows(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        src_keys = src.select(F.to_date("flight_date").alias("_day"), F.col("flight_icao").alias("_icao")).distinct()
        target = lake.read_silver(spark).select(
            "*", F.to_date("flight_date").alias("_day"), F.col("flight_icao").alias("_icao")
        )
        never_matches = F.col("flight_icao") == S.UNKNOWN_TEXT
        replaced = target.where(~never_matches).join(src_keys, keys, "left_semi")
        touched = _days(replaced.select("ingest_date").union(src.select("ingest_date")))
        in_touched = target.where(F.col("ingest_date").isin(touched))
        kept = in_touched.where(never_matches).unionByName(
            in_touched.where(~never_matches).join(src_keys, keys, "left_anti")
        )
        lake.overwrite_silver(kept.select(*S.SILVER_COLUMNS).unionByName(src.select(*S.SILVER_COLUMNS)), touched)
    finally:
        src.unpersist()
    return lake.read_silver(spark)


def _latest_clean_rows(bronze: DataFrame) -> DataFrame:
    """Each (UTC flight day, flight ICAO)'s latest fetched record, flattened and cleaned."""
    rows = bronze.where(F.col("flight_date").isNotNull() & F.col("flight.icao").isNotNull())
    keyed = rows.select(
        F.to_date("flight_date").alias("_day"),
        F.col("flight.icao").alias("_icao"),
        "fetched_at",
        "request_id",
        "ingest_date",
        *[F.col(S.FLAT_PATHS[c]).alias(c) for c in S.FLAT_COLUMNS],
    )
    latest = latest_by_key(keyed, ["_day", "_icao"], ["fetched_at", "ingest_date", "request_id"], S.FLAT_COLUMNS)
    return flights.clean(latest.select(*S.FLATTEN_COLUMNS))
