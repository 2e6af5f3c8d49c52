"""A table of each flight's current state, kept up to date by the status change feed.

Flights are dealt into buckets by a hash of their key. A micro-batch merges its
updates into the buckets it touches and writes these anew under its own number;
then a small index says which batch holds a bucket's current rows. So reading
the table costs one row per flight, however many batches ran, and a batch reads
and writes only the buckets it touches. A batch that is replayed after a stop
starts from the index before it and writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from strata.operators.snapshot import latest_by_key
from strata.streaming.status import FLIGHT_KEY, STATE_FIELDS

BUCKETS = 64


def _index(spark: SparkSession, path: str, before: int | None) -> dict[int, int]:
    """The batch that holds the current rows of each bucket (one entry per bucket)."""
    try:
        log = spark.read.schema("bucket int, batch_id long").parquet(f"{path}/index")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    log = log if before is None else log.where(F.col("batch_id") < before)
    return {r[0]: r[1] for r in log.groupBy("bucket").agg(F.max("batch_id")).collect()}


def current_state(spark: SparkSession, path: str, buckets: list[int] | None = None, before: int | None = None) -> DataFrame | None:
    """The current row of every flight, or only of some ``buckets``; None while there is none."""
    index = _index(spark, path, before)
    folders = [f"{path}/rows/batch_id={b}/bucket={k}" for k, b in index.items() if buckets is None or k in buckets]
    return spark.read.parquet(*folders) if folders else None


def state_writer(path: str, buckets: int = BUCKETS):
    """foreachBatch function merging a batch of updates: the latest event of a flight wins (ties: the larger update id)."""

    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, FLIGHT_KEY, STATE_FIELDS[:2], STATE_FIELDS[2:])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, bucket = batch.sparkSession, F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(buckets)).cast("int").alias("bucket")
        news = latest(batch).persist()
        try:
            touched = [r[0] for r in news.select(bucket).distinct().collect()]
            known = current_state(spark, path, touched, before=batch_id)
            merged = news if known is None else latest(news.unionByName(known))
            numbered = merged.select("*", bucket, F.lit(batch_id).cast("long").alias("batch_id"))
            for rows, table, parts in (
                (numbered.repartition("bucket"), "rows", ["batch_id", "bucket"]),
                (spark.createDataFrame([(b, batch_id) for b in touched], "bucket int, batch_id long").coalesce(1), "index", ["batch_id"]),
            ):
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{path}/{table}")
        finally:
            news.unpersist()

    return write


def start_state_table(updates: DataFrame, path: str, checkpoint: str, once: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the state table at ``path`` up to date from a stream of status updates."""
    writer = updates.writeStream.foreachBatch(state_writer(path, buckets)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
