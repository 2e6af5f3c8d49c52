"""The route network: airports linked by operated flights.

Edges come from the latest snapshot of operated flights with known,
different departure and arrival airports; an edge's weight is its number of
flights. The edge list has one row per route, far fewer than flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import graph
from strata.plans.flight_reports import SNAPSHOT_CTE, operated


def route_edges(spark: SparkSession, root: str) -> DataFrame:
    """(src, dst, w): flights per directed route."""
    rows = operated(spark, root).where(
        F.col("dep_iata").isNotNull() & F.col("arr_iata").isNotNull() & (F.col("dep_iata") != F.col("arr_iata"))
    )
    return rows.groupBy(F.col("dep_iata").alias("src"), F.col("arr_iata").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def route_graph_components(spark: SparkSession, root: str) -> DataFrame:
    comps = graph.connected_components(route_edges(spark, root))
    return comps.select(F.col("node").alias("iata"), "component")


def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    ranks = graph.pagerank(route_edges(spark, root))
    return ranks.select(F.col("node").alias("iata"), "rank")


def busiest_departure_airport(edges: DataFrame):
    """The airport with the most departures; ties go to the smaller code."""
    top = edges.groupBy("src").agg(F.sum("w").alias("n")).orderBy(F.col("n").desc(), "src").first()
    return None if top is None else top["src"]


def hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    edges = graph.materialize(route_edges(spark, root))
    hub = busiest_departure_airport(edges)
    if hub is None:
        return spark.createDataFrame([], "iata string, hops int")
    return graph.bfs_hops(edges, hub).select(F.col("node").alias("iata"), "hops")


HOPS_FROM_HUB_SQL = f"""WITH RECURSIVE {SNAPSHOT_CTE},
e AS (SELECT DISTINCT dep_iata AS src, arr_iata AS dst FROM op
      WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_iata <> arr_iata),
hub AS (SELECT dep_iata AS h FROM op WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_iata <> arr_iata
        GROUP BY dep_iata ORDER BY count(*) DESC, dep_iata LIMIT 1),
walk(node, hops) AS (
  SELECT h, 0 FROM hub
  UNION
  SELECT e.dst, walk.hops + 1 FROM walk JOIN e ON e.src = walk.node WHERE walk.hops < 64)
SELECT node AS iata, min(hops)::INT AS hops FROM walk GROUP BY node"""

ROUTE_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {SNAPSHOT_CTE},
e AS (SELECT DISTINCT dep_iata AS a, arr_iata AS b FROM op
      WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL AND dep_iata <> arr_iata),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT a, a FROM u
  UNION
  SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.other)
SELECT node AS iata, min(other) AS component FROM reach GROUP BY node"""
