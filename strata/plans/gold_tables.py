"""Gold tables for reporting: airports and airlines, and daily delay summaries that answer any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import flights
from strata.plans.flight_reports import normalized_status
from strata.sources.lake import Lake

ATTRIBUTES = ["name", "other_code", "timezone"]
# Sketch sizes: distinct counts are off by 0.8 % and ranks by 0.3 % on the usual, however many days are merged.
DISTINCT_BITS = 14
RANK_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def most_frequent(rows: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """Per key the most frequent non-null value of each attribute on its own (ties: the smallest), and the number of rows.

    All attributes are counted in one pass: equal rows are added up first, so a
    key that most rows share costs a row for each of its different values.
    """
    counted = rows.groupBy(*keys, *attributes).agg(F.count("*").alias("n"))
    listed = F.array(F.struct(F.lit("").alias("attribute"), F.lit(None).cast("string").alias("value")), *[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes
    ])
    values = counted.select(*keys, "n", F.inline(listed)).groupBy(*keys, "attribute", "value").agg(F.sum("n").alias("n"))

    def winner(attribute: str) -> Column:
        counts = F.when((F.col("attribute") == attribute) & F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value")))
        return F.min(counts)["value"].alias(attribute)

    return values.groupBy(*keys).agg(*[winner(a) for a in attributes], F.sum(F.when(F.col("attribute") == "", F.col("n"))).alias("mentions"))


def dimensions(records: DataFrame) -> DataFrame:
    """One row per airport and per airline code in typed bronze records, with the names and codes most often given for it."""
    flat = flights.flat_records(records)

    def mention(dimension: str, code: str, *attributes: str) -> Column:
        values = [F.col(a) if a else F.lit(None).cast("string") for a in attributes]
        return F.struct(F.lit(dimension).alias("dimension"), F.col(code).alias("code"), *[v.alias(a) for v, a in zip(values, ATTRIBUTES)])

    mentions = flat.select(F.inline(F.array(
        mention("airport", "dep_iata", "dep_airport", "dep_icao", "dep_timezone"),
        mention("airport", "arr_iata", "arr_airport", "arr_icao", "arr_timezone"),
        mention("airline", "airline_icao", "airline_name", "airline_iata", ""),
    ))).where("code is not null")
    return most_frequent(mentions, ["dimension", "code"], ATTRIBUTES)


def publish_dimensions(spark: SparkSession, lake: Lake, records: DataFrame, day: dt.date) -> DataFrame:
    """Store the gold tables ``airports`` and ``airlines`` as of ``day`` and return both as stored.

    Each day keeps its own edition; publishing a day again replaces that one only.
    """
    found = dimensions(records).withColumn("ingest_date", F.lit(day)).persist()
    try:
        stored = None
        for dimension, table in (("airport", "airports"), ("airline", "airlines")):
            lake.overwrite_table_days(found.where(F.col("dimension") == dimension), "gold", table)
            rows = lake.read_table(spark, "gold", table).where(F.col("ingest_date") == F.lit(day)).drop("ingest_date")
            stored = rows if stored is None else stored.unionByName(rows)
    finally:
        found.unpersist()
    return stored


FACT_VALUES = ["dep_iata", "arr_iata", "dep_scheduled", "arr_scheduled", "flight_status", "dep_delay", "arr_delay"]


def flight_facts(records: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per operated flight and day, each value as last known from the daily records or the status feed.

    A value is the non-null one seen latest in either source (ties: the
    greatest), so a source that doesn't know it never blanks it, and repeated
    rows change nothing. A flight's rows are combined before the shuffle.
    """
    operating = F.coalesce(F.upper("flight.codeshared.flight_icao"), F.col("flight.icao"))
    status = normalized_status(F.col("flight_status")).alias("flight_status")
    fetched = records.select(
        F.to_date("flight_date").alias("flight_day"), operating.alias("flight_icao"), F.col("fetched_at").alias("seen"),
        F.lit("records").alias("source"), F.col("departure.iata").alias("dep_iata"), F.col("arrival.iata").alias("arr_iata"),
        F.col("departure.scheduled").alias("dep_scheduled"), F.col("arrival.scheduled").alias("arr_scheduled"), status,
        F.col("departure.delay").alias("dep_delay"), F.col("arrival.delay").alias("arr_delay"),
        F.when(F.col("flight.codeshared.flight_icao").isNotNull(), F.col("flight.icao")).alias("sold_as"),
    )
    told = updates.select(
        F.col("flight_date").alias("flight_day"), "flight_icao", F.col("event_time").alias("seen"), F.lit("feed").alias("source"),
        "dep_iata", "arr_iata", status, "dep_delay", "arr_delay",
    )
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("seen", c)))[c].alias(c) for c in FACT_VALUES]
    facts = fetched.unionByName(told, allowMissingColumns=True).dropna(subset=["flight_day", "flight_icao"]).groupBy(
        "flight_day", "flight_icao"
    ).agg(
        *last, F.size(F.collect_set("sold_as")).cast("long").alias("codeshares"), F.max("seen").alias("last_seen"),
        F.min("source").alias("first"), F.max("source").alias("source"),
    )
    return facts.select(
        "flight_day", "flight_icao", F.left("flight_icao", F.lit(3)).alias("airline_icao"), *FACT_VALUES, "codeshares", "last_seen",
        F.when(F.col("first") != F.col("source"), "both").otherwise(F.col("source")).alias("source"),
    )


def publish_flight_facts(spark: SparkSession, lake: Lake, records: DataFrame, updates: DataFrame) -> DataFrame:
    """Store the facts by flight day, replacing only the flight days found here, and return the stored table."""
    facts = flight_facts(records, updates)
    lake.overwrite_table_days(facts, "gold", "flight_facts", day="flight_day")
    return lake.read_table(spark, "gold", "flight_facts").select(facts.columns)


def daily_summaries(records: DataFrame) -> DataFrame:
    """One small row per ingest day and airline that can be merged over any days: counts, sums, extremes and sketches."""
    delay = F.col("departure.delay")
    flight = F.when(F.col("flight_date").isNotNull() & F.col("flight.icao").isNotNull(), F.struct(F.to_date("flight_date"), "flight.icao"))
    return records.where("airline.icao is not null").groupBy("ingest_date", F.col("airline.icao").alias("airline_icao")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.to_json(flight), DISTINCT_BITS).alias("flights"),
        F.count(delay).alias("delays"), F.sum(delay).alias("delay_sum"), F.sum(delay.cast("long") * delay).alias("delay_squares"),
        F.min(delay).alias("min_dep_delay"), F.max(delay).alias("max_dep_delay"),
        F.kll_sketch_agg_bigint(delay.cast("long"), RANK_SIZE).alias("delay_ranks"),
    )


def store_daily_summaries(lake: Lake, records: DataFrame) -> None:
    """Summarise the ingest days of ``records``; only these days' stored summaries are replaced."""
    lake.overwrite_table_days(daily_summaries(records), "gold", "daily_delays")


def merged_summaries(summaries: DataFrame, *groups: str) -> DataFrame:
    """Flight counts and departure delay figures per group, from stored daily summaries alone.

    ``flights`` and the percentiles are estimates, everything else is exact.
    """
    n, total = F.col("delays"), F.col("delay_sum").cast("double")
    variance = (F.col("delay_squares") - total * total / n) / (n - 1)
    merged = summaries.groupBy(*groups).agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("flights")).alias("flights"),
        *[F.sum(c).alias(c) for c in ("delays", "delay_sum", "delay_squares")],
        F.min("min_dep_delay").alias("min_dep_delay"), F.max("max_dep_delay").alias("max_dep_delay"),
        F.kll_merge_agg_bigint("delay_ranks").alias("ranks"),
    )
    return merged.select(
        *groups, "records", "flights", "delays", F.when(n > 0, total / n).alias("mean_dep_delay"),
        F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("stddev_dep_delay"), "min_dep_delay", "max_dep_delay",
        *[F.when(n > 0, F.kll_sketch_get_quantile_bigint("ranks", F.lit(q))).cast("int").alias(name) for name, q in QUANTILES.items()],
    )


def period_report(summaries: DataFrame) -> DataFrame:
    """:func:`merged_summaries` per airline for every calendar week (from Monday) and month."""
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("ingest_date", p).alias("first_day")) for p in ("week", "month")
    ])
    return merged_summaries(summaries.select("*", F.inline(periods)), "period", "first_day", "airline_icao")
