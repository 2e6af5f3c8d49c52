"""Iterative graph algorithms as DataFrame joins.

Vertices and edges stay distributed; each round is a join of the edge list
with the current vertex state followed by a group-by, and only one scalar per
round (a change count or a residual) reaches the driver to decide whether to
stop. The vertex state is checkpointed each round to the session's shared
checkpoint folder, which keeps plans and lineage short. Loops run until they
converge; a given ``max_rounds`` that is too small raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _rounds(most: int | None) -> Iterator[int]:
    """1, 2, ...; raises when more than ``most`` rounds are asked for."""
    for n in count(1):
        if most is not None and n > most:
            raise RuntimeError(f"not converged after {most} rounds")
        yield n


def _settle(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Materialise one round's state and release the previous one."""
    checkpoint_root(df.sparkSession)
    out = df.checkpoint(eager=True)
    if previous is not None:
        previous.unpersist()
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once so that later uses do not recompute it."""
    return _settle(df)


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids (column ``node``) of an edge list (src, dst)."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component): the smallest vertex id reachable ignoring edge direction.

    Minimum-label propagation: every round each vertex takes the smallest
    label among itself and its neighbours; it stops when no label changes.
    """
    edges = _settle(edges.select("src", "dst"))
    links = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _settle(links.distinct())
    labels = _settle(vertices(edges).select("node", F.col("node").alias("label")))
    for _ in _rounds(max_rounds):
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        nxt = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        nxt = _settle(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).count()
        labels.unpersist()
        labels = nxt
        if changed == 0:
            break
    links.unpersist()
    return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int | None = None
) -> DataFrame:
    """(node, rank) of a weighted directed graph; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over in-edges u->v of rank(u) * w(u, v) / W(u)
    + D / N), where W(u) is u's total out-weight and D the rank held by
    vertices without out-edges, spread evenly. Power iteration stops when the
    L1 change of a round falls below ``tol``.
    """
    edges = _settle(edges.select("src", "dst", "w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = _settle(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    info = vertices(edges).join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("out_w").isNull().alias("dangling")
    )
    n = info.count()
    state = _settle(info.withColumn("rank", F.lit(1.0 / n)))
    dangling = state.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0]
    for _ in _rounds(max_rounds):
        flow = norm.join(state.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        nxt = state.join(flow, "node", "left").select(
            "node",
            "dangling",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank"),
            F.col("rank").alias("_old"),
        )
        nxt = _settle(nxt, None)
        stats = nxt.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        state.unpersist()
        state = nxt.drop("_old")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    norm.unpersist()
    return state.select("node", "rank")


def bfs_hops(edges: DataFrame, source, max_rounds: int | None = None) -> DataFrame:
    """(node, hops): fewest directed edges from ``source`` to each reachable vertex.

    Each round expands only the newest frontier and drops vertices already
    reached; the reached set is the union of the materialised frontiers, so a
    round costs one join and one materialisation.
    """
    links = _settle(edges.select("src", "dst").distinct())
    spark = links.sparkSession
    node_type = edges.schema["src"].dataType.simpleString()
    frontier = _settle(spark.createDataFrame([(source, 0)], f"node {node_type}, hops int"))
    reached = frontier
    for depth in _rounds(max_rounds):
        step = frontier.select(F.col("node").alias("src")).join(links, "src").select(
            F.col("dst").alias("node")
        ).distinct().join(reached.select("node"), "node", "left_anti").withColumn("hops", F.lit(depth))
        step = _settle(step)
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    links.unpersist()
    return reached
