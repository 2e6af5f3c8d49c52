"""Approximate, sampled, iterative and learned results against brute force
or their stated error bounds, on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import graph
from strata.plans import estimates, flight_reports, models, route_graph
from strata.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, medium):
    got = {r[0]: r[1] for r in estimates.approx_distinct_flights_per_day(spark, medium).collect()}
    exact = read_table(spark, medium, "flight_records").where("flight_date is not null and flight.icao is not null")
    exact = {r[0]: r[1] for r in exact.groupBy(F.to_date("flight_date")).agg(F.countDistinct("flight.icao")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_error(spark, medium):
    got = {r["airline_icao"]: r for r in estimates.approx_delay_quantiles(spark, medium).collect()}
    rows = read_table(spark, medium, "flight_records").where("airline.icao is not null and departure.delay is not null")
    vals = {}
    for r in rows.select("airline.icao", "departure.delay").collect():
        vals.setdefault(r[0], []).append(r[1])
    for icao, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[icao]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            k = math.ceil(p * n)
            lo, hi = max(1, math.floor(k - 0.01 * n)), min(n, math.ceil(k + 0.01 * n))
            assert vs[lo - 1] <= got[icao][name] <= vs[hi - 1]


def test_sample_rate_per_airline_and_repeatable(spark, medium):
    a = estimates.stratified_flight_sample(spark, medium, seed=7)
    b = estimates.stratified_flight_sample(spark, medium, seed=7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    total = read_table(spark, medium, "flight_records").groupBy(F.col("airline.icao").alias("g")).count().collect()
    kept = {r[0]: r[1] for r in a.groupBy("airline_icao").count().collect()}
    for g, n in total:
        assert abs(kept.get(g, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") % 7000).alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b"))
    same = spark.range(25_000).select(F.lit(-1).cast("long").alias("a"), F.lit("y").alias("b"))  # one row, often repeated
    rows = rows.union(same)
    first = estimates.sample_rows(rows.repartition(3), 0.1, 5).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, estimates.sample_rows(rows.coalesce(1), 0.1, 5).collect()))
    assert sorted(map(repr, first)) != sorted(map(repr, estimates.sample_rows(rows, 0.1, 6).collect()))
    for n, kept in ((20_000, sum(r["a"] >= 0 for r in first)), (25_000, sum(r["a"] < 0 for r in first))):
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def _small_edges(spark):
    rows = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("D", "E", 1), ("B", "F", 1)]
    return spark.createDataFrame(rows, "src string, dst string, w long")


def test_components_and_hops_on_a_small_graph(spark):
    edges = _small_edges(spark)
    comps = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "F": "A", "D": "D", "E": "D"}
    hops = {r["node"]: r["hops"] for r in graph.bfs_hops(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "F": 2}


def test_pagerank_matches_dense_solution(spark):
    edges = _small_edges(spark)
    got = {r["node"]: r["rank"] for r in graph.pagerank(edges).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    rows = edges.collect()
    out = {}
    for s, _, w in rows:
        out[s] = out.get(s, 0) + w
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in rows:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([n not in out for n in nodes])
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9


def test_route_pagerank_sums_to_one(spark, medium):
    ranks = route_graph.airport_pagerank(spark, medium).agg(F.sum("rank"), F.count("*")).first()
    assert math.isclose(ranks[0], 1.0, rel_tol=1e-9) and ranks[1] > 10


@pytest.mark.parametrize("day", ["2024-03-21"])
def test_arrival_delay_model_beats_the_mean(spark, medium, day):
    pred = models.arrival_delay_model(spark, medium)
    base = models.arrival_delay_baseline(spark, medium)
    truth = flight_reports.operated(spark, medium).where("flight_status = 'landed' and arr_delay is not null")
    j = pred.join(truth.select("flight_day", "flight_icao", "arr_delay"), ["flight_day", "flight_icao"])
    r = j.agg(F.avg(F.abs(F.col("predicted_arr_delay") - F.col("arr_delay"))).alias("mae"),
              F.avg(F.abs(F.lit(base) - F.col("arr_delay"))).alias("base"), F.min("flight_day").alias("d")).first()
    assert str(r["d"]) > day and r["mae"] <= 0.8 * r["base"]


def test_cancellation_probabilities_are_calibrated(spark, medium):
    p = models.cancellation_model(spark, medium)
    truth = flight_reports.operated(spark, medium).where("flight_status is not null").select(
        "flight_day", "flight_icao", (F.col("flight_status") == "cancelled").cast("double").alias("y"))
    r = p.join(truth, ["flight_day", "flight_icao"]).agg(
        F.avg("p_cancel").alias("p"), F.avg("y").alias("r"), F.count("*").alias("n"),
        F.min("p_cancel").alias("lo"), F.max("p_cancel").alias("hi")).first()
    assert 0 <= r["lo"] and r["hi"] <= 1
    assert abs(r["p"] - r["r"]) <= 0.01 + 2 * math.sqrt(r["r"] * (1 - r["r"]) / r["n"])


def test_airport_clusters_are_complete_and_repeatable(spark, medium):
    a = models.delay_cluster_airports(spark, medium, k=4, seed=3)
    b = models.delay_cluster_airports(spark, medium, k=4, seed=3)
    rows = {r["iata"]: r["cluster"] for r in a.collect()}
    assert rows == {r["iata"]: r["cluster"] for r in b.collect()}
    profiles = models.airport_delay_profiles(spark, medium)
    assert set(rows) == {r["iata"] for r in profiles.collect()}
    assert set(rows.values()) <= {0, 1, 2, 3} and len(set(rows.values())) > 1
