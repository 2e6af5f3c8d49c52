"""Incremental type-2 status history maintained from the status change feed.

Each micro-batch:

1. appends its updates to an update log (``log/flight_date=<day>/batch_id=<n>``);
2. finds the flights it touches and reads their logged updates from the
   folders of their flight dates only, so a late update takes its place by
   event time and can reopen or split a period;
3. recomputes those flights' periods and writes them under
   ``history/batch_id=<n>``.

A flight's current history is its periods from the latest batch that
touched it. Every write replaces exactly its batch's partition, so a replay
after a failure rewrites the same files. Work per batch grows with the
flights it touches and their dates, not with the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.plans.status_feed import FLIGHT_KEY, status_periods, unique_updates


def _overwrite_batch(df: DataFrame, path: str, *folders: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch_id").parquet(path)


def logged_updates(spark: SparkSession, log: str, schema: StructType, dates: list, until: int) -> DataFrame:
    """The updates that batches up to ``until`` logged for flights of some ``dates``; other dates' files are not opened."""
    rows = spark.read.schema(schema).parquet(log)
    return rows.where(F.col("flight_date").isin(dates) & (F.col("batch_id") <= until)).drop("batch_id")


def history_writer(log: str, history: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _overwrite_batch(numbered.repartition("flight_date"), log, "flight_date")
        touched = batch.select(*FLIGHT_KEY).distinct()
        # A batch has updates of a few flight dates.
        dates = [d for (d,) in batch.select("flight_date").distinct().collect() if d is not None]
        logged = logged_updates(spark, log, numbered.schema, dates, batch_id)
        updates = unique_updates(logged.join(touched, FLIGHT_KEY, "left_semi"))
        periods = status_periods(updates).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _overwrite_batch(periods, history)

    return write


def start_history(updates: DataFrame, log: str, history: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = updates.writeStream.foreachBatch(history_writer(log, history)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def current_history(spark: SparkSession, history: str) -> DataFrame:
    """Each flight's periods from the latest batch that recomputed it."""
    rows = spark.read.parquet(history)
    latest = rows.groupBy(*FLIGHT_KEY).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [*FLIGHT_KEY, "batch_id"], "left_semi").select(
        *FLIGHT_KEY, "flight_status", "valid_from", "valid_to"
    )
