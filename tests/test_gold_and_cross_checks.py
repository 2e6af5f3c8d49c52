"""As-of matches, transfers, dimensions and daily summaries on made-up rows with hot keys and ties."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators.asof import latest_before
from strata.plans import cross_checks, gold_tables
from strata.session import fresh_dir
from strata.sources.lake import Lake
from strata.sources.tables import read_table

START = dt.datetime(2024, 3, 1)


def test_latest_event_matches_brute_force_for_a_hot_key(spark):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["a", "b"]
    rows = [(rng.choice(keys), i, START + dt.timedelta(minutes=10 * rng.randint(0, 900))) for i in range(600)]
    events = [(rng.choice(keys[:9]), START + dt.timedelta(minutes=10 * rng.randint(300, 700)), i, f"v{i}") for i in range(500)]
    found = latest_before(
        spark.createDataFrame(rows, "k string, id int, at timestamp"),
        spark.createDataFrame(events, "k string, time timestamp, no int, value string"), ["k"], "at", ["time", "no"], "value",
    ).collect()
    want = {i: max(((t, n, v) for key, t, n, v in events if key == k and t <= at), default=(None,))[-1] for k, i, at in rows}
    assert {r["id"]: r["value"] for r in found} == want and len(found) == len(rows)


def test_transfers_match_brute_force_at_a_hub(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        ends = ["HUB", rng.choice(["AAA", "BBB", "CCC"])]
        rng.shuffle(ends)
        leaves = START + dt.timedelta(minutes=15 * rng.randint(0, 200))
        rows.append((rng.choice("XY"), *ends, leaves, leaves + dt.timedelta(minutes=15 * rng.randint(2, 20)),
                     rng.choice([None, -5, 0, 30, 90]), rng.choice([None, 0, 45, 200]), "landed", rng.random() < 0.1))
    names = "airline_icao string, dep_iata string, arr_iata string, dep_scheduled timestamp, arr_scheduled timestamp, dep_delay int, arr_delay int, flight_status string, is_codeshare boolean"
    want = defaultdict(lambda: [0, 0])
    for a in rows:
        for b in rows:
            gap = (b[3] - a[4]).total_seconds() / 60
            if not a[8] and not b[8] and a[0] == b[0] and a[2] == b[1] and b[2] != a[1] and 45 <= gap <= 240:
                want[a[2], a[0]][0] += 1
                want[a[2], a[0]][1] += gap + (b[5] or 0) - (a[6] or 0) < 45
    got = cross_checks.transfers(spark.createDataFrame(rows, names)).collect()
    assert {(r["airport"], r["airline_icao"]): [r["connections"], r["missed"]] for r in got} == want


def test_most_frequent_values_are_settled_one_by_one(spark):
    rows = [("x", "b", None), ("x", "a", "q"), ("x", "b", None), ("x", "a", "p"), ("x", None, None), ("y", None, None)]
    got = gold_tables.most_frequent(spark.createDataFrame(rows, "k string, u string, v string"), ["k"], ["u", "v"])
    assert {tuple(r) for r in got.collect()} == {("x", "a", "p", 5), ("y", None, None, 1)}


def test_merged_days_answer_for_any_period(spark, medium):
    records, lake = read_table(spark, medium, "flight_records"), Lake(fresh_dir(spark, "summaries"))
    gold_tables.store_daily_summaries(lake, records)
    first = records.agg(F.min("ingest_date")).first()[0]
    gold_tables.store_daily_summaries(lake, records.where(F.col("ingest_date") == F.lit(first)))  # again: nothing doubles
    got = gold_tables.period_report(lake.read_table(spark, "gold", "daily_delays")).collect()
    groups = defaultdict(list)
    for r in records.select("ingest_date", F.to_date("flight_date").alias("day"), "flight.icao", F.col("airline.icao").alias("airline"),
                            "departure.delay").where("airline is not null").collect():
        day = r["ingest_date"]
        groups["week", day - dt.timedelta(days=day.weekday()), r["airline"]].append(r)
        groups["month", day.replace(day=1), r["airline"]].append(r)
    assert len(got) == len(groups)
    for r in got:
        rows = groups[r["period"], r["first_day"], r["airline_icao"]]
        delays = sorted(x["delay"] for x in rows if x["delay"] is not None)
        flights = len({(x["day"], x["icao"]) for x in rows if x["day"] and x["icao"]})
        assert r["records"] == len(rows) and r["delays"] == len(delays) and abs(r["flights"] - flights) <= max(1, 0.05 * flights)
        if len(delays) > 1:
            mean = sum(delays) / len(delays)
            spread = math.sqrt(sum((d - mean) ** 2 for d in delays) / (len(delays) - 1))
            assert (r["mean_dep_delay"], r["stddev_dep_delay"]) == pytest.approx((mean, spread))
            assert (r["min_dep_delay"], r["max_dep_delay"]) == (delays[0], delays[-1])
            counts = Counter(delays)
            for name, q in gold_tables.QUANTILES.items():
                low = sum(n for d, n in counts.items() if d < r[name]) + 1
                rank, high = math.ceil(q * len(delays)), low + counts[r[name]] - 1
                assert max(low - rank, rank - high, 0) <= max(1, 0.01 * len(delays)), (name, r)


def test_landed_rows_are_not_gathered_by_day_to_find_days_fetched_again(spark):
    fields = ", ".join(f"{c} {S.FLAT_TYPES[c].simpleString()}" for c in S.FLAT_COLUMNS)
    rows = spark.createDataFrame([(None,) * (2 + len(S.FLAT_COLUMNS))], f"ingest_date date, fetched_at timestamp, {fields}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent whole
    try:
        plan = cross_checks.differing_flights(rows, rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"BroadcastHashJoin \[ingest_date#\d+\], \[ingest_date#\d+\], LeftSemi", plan)
