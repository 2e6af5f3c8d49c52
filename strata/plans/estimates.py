"""Approximate statistics and sampling over the landed flight records.

These trade a bounded error for a fixed-size state per group: HyperLogLog++
sketches for distinct counts and Greenwald-Khanna summaries for quantiles,
both merged map-side, so a very large or skewed group costs no more memory
than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import flights
from strata.session import use_utc
from strata.sources.tables import read_table


COPIES_PER_BLOCK = 10_000


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "flight_records")


def approx_distinct_flights_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flight ICAO codes per UTC flight day (relative std. error ``rsd``)."""
    rows = _records(spark, root).where(F.col("flight_date").isNotNull() & F.col("flight.icao").isNotNull())
    return rows.groupBy(F.to_date("flight_date").alias("flight_day")).agg(
        F.approx_count_distinct(F.col("flight.icao"), rsd).alias("approx_flights")
    )


def approx_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of departure delay per airline.

    ``accuracy`` bounds the rank error at n / accuracy per airline.
    """
    rows = _records(spark, root).where(F.col("airline.icao").isNotNull() & F.col("departure.delay").isNotNull())
    q = F.percentile_approx(F.col("departure.delay"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("airline.icao").alias("airline_icao")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "airline_icao", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest (departure, arrival) routes by record count.

    Routes are few next to records, so a partially aggregated count per
    route holds one small row per route and gives exact counts (zero counting
    error) at the cost of a sketch; the top-k then runs over those counts.
    """
    rows = _records(spark, root).where(F.col("departure.iata").isNotNull() & F.col("arrival.iata").isNotNull())
    counts = rows.groupBy(
        F.col("departure.iata").alias("dep_iata"), F.col("arrival.iata").alias("arr_iata")
    ).agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), "dep_iata", "arr_iata").limit(k)


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of ``rows`` independently with probability ``fraction``, whatever their order and partitions.

    Rows have no identity but their content, so the copies of each distinct
    row are counted, and every copy is drawn by a hash of the seed, the
    content and the copy's number. Only digests and counts are shuffled to
    decide; the few drawn digests are then joined back.
    """
    # Hashes skip nulls; the flags tell a null before a value from one after it.
    digest = F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])
    marked = rows.withColumn("_digest", digest)
    # Copies are numbered in blocks, so a row repeated billions of times needs no array of that length.
    blocks = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).select(
        "_digest", "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_PER_BLOCK))).alias("_from")
    )
    copies = F.sequence("_from", F.least(F.col("_from") + COPIES_PER_BLOCK, "_n") - 1)
    drawn = F.size(F.filter(copies, lambda k: F.pmod(F.xxhash64(F.lit(seed), "_digest", k), F.lit(10**9)) < fraction * 10**9))
    drawn = blocks.withColumn("_drawn", drawn).where("_drawn > 0").groupBy("_digest").agg(F.sum("_drawn").cast("int").alias("_drawn"))
    one_each = marked.join(drawn, "_digest").dropDuplicates(["_digest"])
    return one_each.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_drawn"))).select(*rows.columns)


def stratified_flight_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the flat rows of every airline, the same ones for the same seed."""
    return sample_rows(flights.flat_records(_records(spark, root)), fraction, seed)


APPROX_TOP_ROUTES_SQL = """SELECT departure.iata AS dep_iata, arrival.iata AS arr_iata, count(*)::BIGINT AS approx_count
FROM flight_records WHERE departure.iata IS NOT NULL AND arrival.iata IS NOT NULL
GROUP BY ALL ORDER BY approx_count DESC, dep_iata, arr_iata LIMIT 20"""
