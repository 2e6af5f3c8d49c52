"""Cutting a corpus into training shards that all show the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import buckets_for, content_hash, group_key, running_sum
from strata.sources.tables import read_table

SHARDS = 40


def interleave(docs: DataFrame, shards: int, source: str = "source", doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Rows are shuffled within each source by a seeded hash and ranked. Sorting
    all rows by fractional rank, (rank + phase) / rows of the source,
    interleaves the sources in proportion, and equal cuts of that order give
    shards whose row counts differ by one at most and whose mixture is the
    corpus's. The phase, from 0 to 1, is drawn for each source by its name, so
    the rows of many rare sources are spread evenly too.

    A null source is a source of its own; rows without an id are shuffled by
    their content; equal rows take neighbouring places in any order. An empty
    input gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.count()
    buckets = buckets_for(rows)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        group_key(f"`{source}`").alias("source"),
        F.xxhash64(F.lit(seed), F.col(doc_id), content_hash(docs)).alias("h"),
        content_hash(docs).alias("tie"),
        F.lit(1).cast("long").alias("one"),
    ).withColumn("bucket", F.pmod("h", F.lit(buckets)))
    ranked = running_sum(keyed, "source", "bucket", ["h", "tie"], "one")
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    placed = ranked.select(
        "row", "source", "h", "tie", "one", ((F.col("_before") + phase) / F.col("_total")).alias("fraction"),
    ).withColumn("slice", F.floor(F.col("fraction") * buckets))
    position = running_sum(placed, None, "slice", ["fraction", "source", "h", "tie"], "one")
    shard = F.expr(f"_before * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return position.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("_before") - first).alias("slot")
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with its stored size (UTF-8 bytes plus a 16-byte header) and checksum."""
    text = F.col("text")
    return interleave(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
