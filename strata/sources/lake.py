"""The layered store: raw bronze days, flat silver days, gold marts, a commit log.

Layout under one root folder::

    bronze/version=V/ingest_date=D/  JSON Lines, one landed record per line
    silver/version=V/ingest_date=D/  Parquet, the flat cleaned rows
    quarantine/rows/version=V/...    invalid rows, with a reason
    quarantine/pages/ingest_date=D/  rejected pages, with a reason
    gold/<mart>/ingest_date=D/       Parquet, one table per mart
    reports/<name>/ingest_date=D/    per-day reports (e.g. null counts)
    _versions/                       which version of each table's day is current, append-only
    _commits/                        Parquet commit log, append-only

A layer-day is *committed* when the commit log holds a row for it with
``has_success`` true; data files without such a row do not count.

Bronze, silver and quarantined rows are versioned: a write puts its files in a
new folder, then one appended file in ``_versions`` makes them current for all
its days at once, days left without rows included. A write that stops before
that changes nothing, and its files are never read. Files of replaced versions
stay until an operator removes them. The other tables replace whole day
partitions. One writer per lake is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata import schema as S
from strata.session import accept_repeated_keys, compile_small_methods
from strata.sources import records as raw_records

LAYERS = ("bronze", "silver")

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("ingest_date", T.DateType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("has_success", T.BooleanType(), False),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("ingest_date", T.DateType(), False),
        T.StructField("version", T.StringType(), True),  # null: the day has no rows
    ]
)

# Typed bronze rows: provenance columns, then the declared nested record.
BRONZE_COLUMNS = ["ingest_date", "request_id", "fetched_at"] + [f.name for f in S.RECORD_SCHEMA.fields]


def _overwrite_days(df: DataFrame, path: str, fmt: str, day: str = "ingest_date") -> None:
    """Replace exactly the partitions by ``day`` present in ``df``.

    The rows are first rebalanced by day: adaptive execution splits a large
    day into advisory-sized tasks and merges small ones, so each day gets a
    few right-sized files instead of one small file per input task. Text is
    compressed, as Parquet is anyway.
    """
    (
        df.hint("rebalance", day)
        .write.mode("overwrite")
        .options(**({"compression": "gzip"} if fmt == "text" else {}))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .format(fmt)
        .save(path)
    )


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise unless every declared column is stored under the declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name} missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError("stored table does not match the declared schema: " + "; ".join(problems))


def read_silver(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """Silver rows (all days, or one ``day``) in the declared flat layout.

    The stored schema is checked against the declared one first, so a
    missing or retyped column is an error rather than a column of nulls. A
    day filter on a day-partitioned folder prunes to that day's files.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, S.SILVER_SCHEMA)
    df = df.select(*S.SILVER_COLUMNS)
    if day is not None:
        df = df.where(F.col("ingest_date") == F.lit(day))
    return df


def bronze_lines(landed: DataFrame) -> DataFrame:
    """Landed records -> (ingest_date, value) JSON Lines with provenance.

    Input columns: ingest_date, request_id, page_id, record_pos, fetched_at
    and ``record`` (JSON text). Each line is an object holding where the
    record came from and, under ``record``, the record's own text unchanged.
    """
    provenance = F.to_json(
        F.struct(
            "request_id",
            "page_id",
            "record_pos",
            F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetched_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    head = F.expr("substring(_p, 1, length(_p) - 1)")
    line = F.concat(head, F.lit(',"record":'), F.coalesce(F.col("record"), F.lit("null")), F.lit("}"))
    return landed.select("ingest_date", provenance.alias("_p"), "record").select("ingest_date", line.alias("value"))


def parse_bronze_lines(lines: DataFrame) -> DataFrame:
    """(ingest_date, value) JSON Lines -> typed bronze rows (``BRONZE_COLUMNS`` + page_id, record_pos).

    A line that is not JSON (e.g. cut short) reads as a row of nulls, which
    the null gate then refuses, instead of failing the whole read.
    """
    compile_small_methods(accept_repeated_keys(lines.sparkSession))
    v = F.col("_line")
    parsed = lines.select("ingest_date", "value", F.try_parse_json(F.col("value")).alias("_line")).select(
        "ingest_date",
        F.try_variant_get(v, "$.request_id", "bigint").alias("request_id"),
        F.try_variant_get(v, "$.page_id", "bigint").alias("page_id"),
        F.try_variant_get(v, "$.record_pos", "int").alias("record_pos"),
        F.try_variant_get(v, "$.fetched_at", "timestamp").alias("fetched_at"),
        "value",
        "_line",
    )
    return raw_records.nested_from_lines(
        parsed, "value", "_line", keep=["ingest_date", "request_id", "fetched_at", "page_id", "record_pos"]
    )


@dataclass(frozen=True)
class Lake:
    """A lake rooted at ``root`` (any Hadoop-compatible path every executor can reach)."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def day_path(self, layer: str, day: dt.date) -> str:
        return self.path(layer, f"ingest_date={day.isoformat()}")

    # --- commit log ---------------------------------------------------------

    def read_log(self, spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
        """Rows appended to the log ``name``, none while it doesn't exist."""
        try:
            return spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def commits(self, spark: SparkSession) -> DataFrame:
        return self.read_log(spark, "_commits", COMMIT_SCHEMA)

    def committed_days(self, spark: SparkSession, layer: str) -> DataFrame:
        """Days of ``layer`` with a successful commit, with the latest commit time."""
        log = self.commits(spark).where((F.col("layer") == layer) & F.col("has_success"))
        return log.groupBy("ingest_date").agg(F.max("committed_at").alias("committed_at"))

    def log_commits(self, spark: SparkSession, layer: str, days: Iterable[dt.date], success: bool = True) -> None:
        """Append one commit row per day; call only after the day's write finished."""
        days = sorted(set(days))
        if not days:
            return
        start = self.commits(spark).agg(F.max("commit_id")).first()[0]
        start = 0 if start is None else start + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (start + i, layer, d, self.day_path(layer, d), success, now if success else None)
            for i, d in enumerate(days)
        ]
        spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("_commits"))

    def seed_commits(self, log: DataFrame) -> None:
        """Append existing commit rows (same columns as the commit log)."""
        log.select(*[F.col(f.name).cast(f.dataType) for f in COMMIT_SCHEMA.fields]).write.mode("append").parquet(
            self.path("_commits")
        )

    # --- versioned tables -------------------------------------------------------

    def replace_days(self, rows: DataFrame, table: str, fmt: str = "parquet", days: Iterable[dt.date] = ()) -> None:
        """Replace the days present in ``rows``, and all of ``days``, in one atomic step.

        A day of ``days`` that has no rows is empty afterwards.
        """
        spark, version = rows.sparkSession, f"v{uuid.uuid4().hex}"
        path = self.path(table, f"version={version}")
        _overwrite_days(rows, path, fmt)
        # Only the folder names matter here, so no file's columns are read.
        stored = spark.read.format("binaryFile").load(path)
        filled = {r[0] for r in stored.select("ingest_date").distinct().collect()} if "ingest_date" in stored.columns else set()
        seq = (self.read_log(spark, "_versions", VERSION_SCHEMA).agg(F.max("seq")).first()[0] or 0) + 1
        log = [(seq, table, d, version if d in filled else None) for d in sorted(filled | set(days))]
        if log:
            spark.createDataFrame(log, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("_versions"))

    def read_current(self, spark: SparkSession, table: str, fmt: str, days: Sequence[dt.date] | None = None) -> DataFrame | None:
        """Current rows of a versioned table (all days, or ``days``), or None when it has none.

        Only the current folder of each day is listed and opened, however many versions were replaced.
        """
        log = self.read_log(spark, "_versions", VERSION_SCHEMA).where(F.col("table") == table)
        if days is not None:
            log = log.where(days_in("ingest_date", days))
        latest = log.groupBy("ingest_date").agg(F.max_by("version", "seq").alias("version")).where("version is not null")
        folders = [self.path(table, f"version={v}", f"ingest_date={d}") for d, v in sorted(latest.collect())]  # one per day
        return spark.read.format(fmt).option("basePath", self.path(table)).load(folders) if folders else None

    # --- bronze ---------------------------------------------------------------

    def write_bronze_days(self, landed: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Write the days present in ``landed`` as JSON Lines, replacing those days and ``days`` only."""
        self.replace_days(bronze_lines(landed), "bronze", "text", days)

    def bronze_text(self, spark: SparkSession, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Current JSON Lines (ingest_date, value), of committed days or not."""
        stored = self.read_current(spark, "bronze", "text", days)
        if stored is None:
            return spark.createDataFrame([], "ingest_date date, value string")
        return stored.select("ingest_date", "value")

    def read_bronze(self, spark: SparkSession, days: Sequence[dt.date] | None = None,
                    committed_only: bool = True) -> DataFrame:
        """Typed bronze rows of committed days (optionally only ``days``)."""
        lines = self.bronze_text(spark, days)
        if committed_only:
            lines = lines.join(self.committed_days(spark, "bronze").select("ingest_date"), "ingest_date", "left_semi")
        return parse_bronze_lines(lines)

    # --- silver ---------------------------------------------------------------

    def overwrite_silver(self, rows: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Replace the silver days present in ``rows`` (flat cleaned rows with ingest_date), and ``days``."""
        self.replace_days(rows.select(*S.SILVER_COLUMNS), "silver", days=days)

    def read_silver(self, spark: SparkSession, day: dt.date | None = None) -> DataFrame:
        stored = self.read_current(spark, "silver", "parquet", None if day is None else [day])
        if stored is None:
            return spark.createDataFrame([], S.SILVER_SCHEMA)
        check_schema(stored.schema, S.SILVER_SCHEMA)
        return stored.select(*S.SILVER_COLUMNS)

    # --- other tables ---------------------------------------------------------

    def overwrite_table_days(self, rows: DataFrame, *parts: str, day: str = "ingest_date") -> None:
        _overwrite_days(rows, self.path(*parts), "parquet", day)

    def read_table(self, spark: SparkSession, *parts: str) -> DataFrame:
        return spark.read.parquet(self.path(*parts))

    def read(self, spark: SparkSession, layer: str, day: dt.date) -> DataFrame:
        """One day of a named layer; only 'bronze' and 'silver' exist."""
        if layer == "bronze":
            return self.read_bronze(spark, [day]).select(*BRONZE_COLUMNS)
        if layer == "silver":
            return self.read_silver(spark, day)
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


def null_gate(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per ingest_date: rows, bad_rows (a null in any required column), passed.

    One grouped pass over every row, so the verdict never depends on which
    row comes first.
    """
    from strata.operators.profile import any_null

    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null(required)).alias("bad_rows")
    ).withColumn("passed", F.col("bad_rows") == 0)


def days_in(col: str, days: Iterable[dt.date]) -> Column:
    return F.col(col).isin(list(days))
