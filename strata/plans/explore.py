"""One silver day profiled end to end, as a single long report table.

Rows are (section, item, value, text): the row count, null counts per column,
the table summary, distinct flight dates and departure terminals with their
counts, the departure-delay histogram, counts per airline, status and
departure airport, the top departure airports, mean departure delay per
airline, and a five-row preview.

The day is read three times, however many sections there are: one wide
aggregate (row count, null counts, summary, delay range; a single row that
the driver turns into report rows), one grouping-sets aggregate for every
grouped section including the histogram bins (combined map-side), and the
bounded top-n preview. The sections drawn from the grouping-sets result
share its shuffle (Spark reuses the identical exchange).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators import profile
from strata.session import use_utc
from strata.sources.lake import read_silver
from strata.sources.tables import table_path

REPORT_SCHEMA = "section string, item string, value double, text string"

# Grouped sections: (section name, grouping column).
GROUPED = [
    ("flights_per_airline", "airline_name"),
    ("flights_per_status", "flight_status"),
    ("flights_per_dep_airport", "dep_airport"),
    ("dep_terminal", "dep_terminal"),
    ("flight_date", "flight_date"),
    ("dep_delay_histogram", "bin"),
]


def _whole_day_stats(day_rows: DataFrame, summary_cols: list[str]) -> dict:
    numeric = set(S.DELAY_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null.{c}") for c in S.FLAT_COLUMNS]
    for c in summary_cols:
        aggs += [F.count(c).alias(f"{c}.count"), F.min(c).cast("string").alias(f"{c}.min"),
                 F.max(c).cast("string").alias(f"{c}.max")]
        if c in numeric:
            aggs += [F.avg(c).alias(f"{c}.mean"), F.stddev_samp(c).alias(f"{c}.stddev")]
    aggs += [F.min("dep_delay").alias("lo"), F.max("dep_delay").alias("hi")]
    return day_rows.agg(*aggs).first().asDict()


def explore_day(day_rows: DataFrame, bins: int = 20, top: int = 10, preview_rows: int = 5) -> DataFrame:
    """The profile of one day's cleaned flat rows (see the module docstring)."""
    spark = day_rows.sparkSession
    summary_cols = [c for c in S.FLAT_COLUMNS if c in S.STRING_COLUMNS + S.DELAY_COLUMNS]
    stats = _whole_day_stats(day_rows, summary_cols)
    rows = [("rows", "", float(stats["rows"]), None)]
    rows += [("null_count", c, float(stats[f"null.{c}"]), None) for c in S.FLAT_COLUMNS]
    for c in summary_cols:
        rows.append(("summary", f"{c}.count", float(stats[f"{c}.count"]), None))
        if c in S.DELAY_COLUMNS:
            rows += [("summary", f"{c}.mean", stats[f"{c}.mean"], None),
                     ("summary", f"{c}.stddev", stats[f"{c}.stddev"], None)]
        rows += [("summary", f"{c}.min", None, stats[f"{c}.min"]), ("summary", f"{c}.max", None, stats[f"{c}.max"])]
    head = spark.createDataFrame(rows, REPORT_SCHEMA)

    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        bin_col = F.lit(None).cast("int")
        lo = hi = 0.0
    else:
        lo, hi = (float(lo) - 0.5, float(hi) + 0.5) if lo == hi else (float(lo), float(hi))
        v = F.col("dep_delay").cast("double")
        bin_col = F.least(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    keyed = day_rows.select(
        "airline_name", "flight_status", "dep_airport", "dep_terminal",
        F.col("flight_date").cast("string").alias("flight_date"), bin_col.alias("bin"), "dep_delay",
    )
    keys = [k for _, k in GROUPED]
    grouped = keyed.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("dep_delay").alias("avg_delay"),
        *[F.grouping(k).alias(f"g_{k}") for k in keys],
    )
    section = F.lit(None).cast("string")
    item = F.lit(None).cast("string")
    for name, k in reversed(GROUPED):
        section = F.when(F.col(f"g_{k}") == 0, F.lit(name)).otherwise(section)
        item = F.when(F.col(f"g_{k}") == 0, F.col(k).cast("string")).otherwise(item)
    sections = grouped.select(section.alias("section"), item.alias("item"), "n", "avg_delay").where(
        ~((F.col("section") == "dep_delay_histogram") & F.col("item").isNull())
    )

    counts = sections.where(F.col("section") != "dep_delay_histogram").select(
        "section", "item", F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
    means = sections.where(F.col("section") == "flights_per_airline").select(
        F.lit("avg_dep_delay_by_airline").alias("section"), "item", F.col("avg_delay").alias("value"),
        F.lit(None).cast("string").alias("text"))
    top_airports = sections.where(F.col("section") == "flights_per_dep_airport").orderBy(
        F.col("n").desc(), F.col("item").asc_nulls_first()).limit(top).select(
        F.lit("top_dep_airports").alias("section"), "item", F.col("n").cast("double").alias("value"),
        F.lit(None).cast("string").alias("text"))
    width = (hi - lo) / bins
    hist_counts = sections.where(F.col("section") == "dep_delay_histogram").select(
        F.col("item").cast("int").alias("bin"), "n")
    hist = spark.range(bins if stats["lo"] is not None else 0).select(F.col("id").cast("int").alias("bin")).join(
        F.broadcast(hist_counts), "bin", "left").select(
        F.lit("dep_delay_histogram").alias("section"),
        F.format_string("%d: [%.3f, %.3f)", F.col("bin"), F.lit(lo) + F.col("bin") * F.lit(width),
                        F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("item"),
        F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
    preview = profile.preview(day_rows, preview_rows).select(
        F.lit("preview").alias("section"), F.lit("").alias("item"), F.lit(None).cast("double").alias("value"),
        F.to_json(F.struct(*day_rows.columns)).alias("text"))
    return head.unionByName(counts).unionByName(means).unionByName(top_airports).unionByName(hist).unionByName(preview)


def explore_day_report(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 5)) -> DataFrame:
    use_utc(spark)
    return explore_day(read_silver(spark, table_path(root, "silver_flights"), day))
