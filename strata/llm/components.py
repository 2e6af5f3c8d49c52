"""Connected components of a link table of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import settled


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction: hang the neighbours of every node on the least node among them.

    With ``both_ways`` nodes look at all neighbours and move the greater ones;
    otherwise they look at the lesser ones and move those and themselves.
    """
    seen = links.union(links.select("b", "a")) if both_ways else links
    seen = seen.toDF("node", "near")
    least = seen.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    moved = seen.join(least, "node")
    if both_ways:
        moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns): root is the least node it is connected to.

    Large- and small-star steps alternate until nothing changes, which takes a
    number of rounds logarithmic in the longest chain. A node with very many
    links is reduced in partial aggregates. Each round is stored in the shared
    checkpoint folder; only a count and a checksum reach the driver. Links
    with a null end and links to oneself are ignored.
    """
    a, b = links.columns
    ends = links.where(f"`{a}` != `{b}`").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars, before = settled(ends.distinct()), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        stars = settled(_to_least(_to_least(stars, True), False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
