"""Streaming landing of fetched API pages into bronze.

Each micro-batch judges its pages, sets rejected ones aside in a quarantine
table, and appends the records of each request's first good page to bronze,
partitioned by ingest day. A request already landed by an earlier batch is
skipped, so a retry arriving later adds nothing. Every output is written
under ``batch_id=<n>`` with a dynamic partition overwrite, and requests are
marked as landed only after their records are written, so replaying a batch
after a failure rewrites the same files: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from strata.sources import envelope


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _landed_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    try:
        seen = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], "request_id bigint")
    return seen.where(F.col("batch_id") < batch_id).select("request_id")


def land_batch(bronze: str, quarantine: str, landed: str):
    """foreachBatch function landing one micro-batch of pages."""

    def land(pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        judged = envelope.judge(pages).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        _overwrite_batch(
            judged.where(F.col("reason").isNotNull()).select(
                "page_id", "request_id", "ingest_date", "http_status", "reason", "body", "batch_id"
            ),
            quarantine,
            ["batch_id"],
        )
        first = envelope.first_good(judged)
        fresh = first.join(_landed_before(spark, landed, batch_id), "request_id", "left_anti")
        exploded = fresh.select(
            "page_id", "request_id", "ingest_date", "batch_id",
            F.posexplode(envelope.paired_elements()).alias("record_pos", "_pair"),
        )
        text = envelope.element_text(F.col("_pair").getField("element"), F.col("_pair").getField("raw"))
        records = exploded.select(
            "page_id", "request_id", "ingest_date", F.col("record_pos").cast("int").alias("record_pos"),
            text.alias("record"), "batch_id",
        )
        _overwrite_batch(records, bronze, ["ingest_date", "batch_id"])
        _overwrite_batch(fresh.select("request_id", "page_id", "batch_id"), landed, ["batch_id"])
        judged.unpersist()

    return land


def start_landing(pages: DataFrame, bronze: str, quarantine: str, landed: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    writer = pages.writeStream.foreachBatch(land_batch(bronze, quarantine, landed)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def landed_records(spark: SparkSession, bronze: str) -> DataFrame:
    """Records landed by the stream: page_id, request_id, ingest_date, record_pos, record."""
    return spark.read.parquet(bronze).select("page_id", "request_id", "ingest_date", "record_pos", "record")
