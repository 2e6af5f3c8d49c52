"""Operator behaviour on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schema as S
from strata.operators import analytics, profile
from strata.operators.clean import FillPolicy, Instant, fill_nulls
from strata.operators.percentiles import group_percentiles
from strata.operators.reshape import flatten, nest
from strata.operators.snapshot import latest_by_key
from strata.plans import flights

UTC = dt.timezone.utc


def _flat_rows(spark, rows):
    """Flat flight rows from dicts; missing columns are null."""
    schema = T.StructType(
        [T.StructField("ingest_date", T.DateType())] + [T.StructField(c, S.FLAT_TYPES[c]) for c in S.FLAT_COLUMNS]
    )
    data = [tuple(r.get(c) for c in S.FLATTEN_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema)


def test_fill_policy_fills_only_nulls_and_is_idempotent(spark):
    df = _flat_rows(spark, [
        {"ingest_date": dt.date(2024, 3, 1), "flight_status": "", "dep_terminal": None, "dep_delay": None},
        {"ingest_date": dt.date(2024, 3, 1), "flight_status": " landed ", "dep_terminal": "2", "dep_delay": -5},
    ])
    once = flights.clean(df)
    twice = flights.clean(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = sorted(once.collect(), key=lambda r: r["flight_status"])
    assert rows[0]["flight_status"] == ""  # empty strings are not filled
    assert rows[0]["dep_terminal"] == S.UNKNOWN_TEXT
    assert rows[0]["dep_delay"] == 0
    assert rows[1]["flight_status"] == " landed " and rows[1]["dep_delay"] == -5
    assert rows[0]["dep_actual"] is not None and rows[0]["dep_scheduled"] is None
    assert profile.has_nulls(once, S.STRING_COLUMNS + S.DELAY_COLUMNS + S.EVENT_TIME_COLUMNS).first()[0] is False


def test_column_rule_beats_type_rule(spark):
    df = _flat_rows(spark, [{"ingest_date": dt.date(2024, 3, 1)}])
    row = flights.clean(df, flights.TERMINAL_OVERRIDE).first()
    assert row["dep_terminal"] == "AZERTY" and row["arr_terminal"] == S.UNKNOWN_TEXT


def test_sentinel_is_the_same_instant_in_any_session_zone(spark):
    df = _flat_rows(spark, [{"ingest_date": dt.date(2024, 3, 1)}])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        micros = flights.clean(df).select(F.unix_micros("dep_actual")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(1945, 1, 1, tzinfo=UTC).timestamp()) * 1_000_000


def test_fill_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    try:
        fill_nulls(df, FillPolicy(by_column={"b": 0}))
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def test_instant_fill_value(spark):
    df = spark.createDataFrame([(None,)], "t timestamp")
    out = fill_nulls(df, FillPolicy(by_type={"timestamp": Instant("2000-01-01 00:00:00+00:00")}))
    assert out.select(F.unix_micros("t")).first()[0] == 946684800 * 1_000_000


def test_flatten_then_nest_gives_back_the_leaves(spark):
    inner = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.StringType())])
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("s", T.StructType([T.StructField("a", T.StringType()), T.StructField("inner", inner)])),
    ])
    rows = [(1, ("p", (1, "q"))), (2, None), (3, ("r", None))]
    df = spark.createDataFrame(rows, schema)
    prefixes = {"s": "s_", "s.inner": "in_"}
    flat = flatten(df, prefixes)
    assert flat.columns == ["id", "s_a", "in_x", "in_y"]
    back = nest(flat, schema, prefixes).orderBy("id").collect()
    assert back[0]["s"]["inner"]["y"] == "q"
    assert back[1]["s"]["a"] is None and back[1]["s"]["inner"]["x"] is None
    assert back[2]["s"]["a"] == "r"


def test_flatten_rejects_name_collisions(spark):
    schema = T.StructType([
        T.StructField("s_a", T.StringType()),
        T.StructField("s", T.StructType([T.StructField("a", T.StringType())])),
    ])
    df = spark.createDataFrame([("x", ("y",))], schema)
    try:
        flatten(df, {"s": "s_"})
    except ValueError:
        return
    raise AssertionError("expected ValueError")


def test_flat_layout_keeps_both_airports(spark):
    rec = spark.createDataFrame(
        [(dt.date(2024, 3, 1), None, None, None, None, ("Dep Field",) + (None,) * 11, ("Arr Field",) + (None,) * 11,
          None, None)],
        T.StructType([T.StructField("ingest_date", T.DateType()), T.StructField("request_id", T.LongType()),
                      T.StructField("fetched_at", T.TimestampType())] + list(S.RECORD_SCHEMA.fields)),
    )
    row = flights.flat_records(rec).first()
    assert row["dep_airport"] == "Dep Field" and row["arr_airport"] == "Arr Field"
    assert row["codeshared_flight_icao"] is None


def test_null_report_and_gate_look_at_every_row(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert profile.null_counts(empty).collect()[0].asDict() == {"a": 0, "b": 0}
    assert profile.has_nulls(empty).first()[0] is False
    rows = [("x", 1)] * 50 + [("y", None)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(4)
    assert profile.has_nulls(df).first()[0] is True
    assert profile.null_counts(df).first()["b"] == 1


def test_summary_types_and_stddev(spark):
    df = spark.createDataFrame([("b", 1), ("a", 3), ("C", None)], "s string, n int")
    rows = {r["column_name"]: r for r in profile.summarize(df).collect()}
    assert rows["s"]["min"] == "C" and rows["s"]["max"] == "b" and rows["s"]["mean"] is None
    assert rows["n"]["count"] == 2 and rows["n"]["mean"] == 2.0 and math.isclose(rows["n"]["stddev"], math.sqrt(2))
    one = spark.createDataFrame([(5,)], "n int")
    assert profile.summarize(one).first()["stddev"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 5, 10, None]], "v int")
    hist = {r["bin"]: r for r in analytics.histogram(df, "v", 20).collect()}
    assert len(hist) == 20 and hist[19]["count"] == 1 and hist[0]["count"] == 1 and hist[10]["count"] == 1
    assert sum(r["count"] for r in hist.values()) == 3
    const = spark.createDataFrame([(3,), (3,)], "v int")
    h = {r["bin"]: r for r in analytics.histogram(const, "v", 20).collect()}
    assert h[10]["count"] == 2 and math.isclose(h[0]["lower"], 2.5) and math.isclose(h[19]["upper"], 3.5)
    nulls = spark.createDataFrame([(None,)], "v int")
    assert analytics.histogram(nulls, "v", 20).count() == 0


def test_top_k_ties_go_to_the_smaller_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "k string")
    got = [tuple(r) for r in analytics.top_k(df, "k", 2).collect()]
    assert got == [("c", 2), ("a", 1)]


def test_preview_total_order(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "a"), (1, None)], "x int, y string")
    assert [tuple(r) for r in profile.preview(df, 3).collect()] == [(None, "z"), (1, None), (1, "a")]


def test_latest_by_key_prefers_latest_then_is_deterministic(spark):
    rows = [("k", 1, "old"), ("k", 3, "new"), ("k", 3, "newer"), ("j", 1, None)]
    df = spark.createDataFrame(rows, "key string, t int, v string").repartition(3)
    got = {r["key"]: r["v"] for r in latest_by_key(df, ["key"], ["t"], ["v"]).collect()}
    assert got == {"k": "newer", "j": None}


def test_nearest_rank_percentiles_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(g, rnd.choice([None, rnd.randint(-30, 200)])) for g in "abc" for _ in range(rnd.randint(1, 60))]
    rows += [("z", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r for r in group_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}).collect()}
    for g in "abcz":
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        assert got[g]["rows"] == sum(1 for gg, _ in rows if gg == g) and got[g]["reported"] == n
        if n == 0:
            assert got[g]["p50"] is None and got[g]["mean"] is None
            continue
        assert got[g]["p50"] == vals[math.ceil(0.5 * n) - 1] or got[g]["p50"] == vals[(n * 50 + 99) // 100 - 1]
        assert got[g]["p90"] == vals[(n * 90 + 99) // 100 - 1]
        assert math.isclose(got[g]["mean"], sum(vals) / n)


def test_day_report_sections_agree_with_the_operators(spark, medium):
    import datetime as _dt

    from strata.plans import explore
    from strata.sources.lake import read_silver

    day = read_silver(spark, f"{medium}/silver_flights.parquet", _dt.date(2024, 3, 5))
    rep = explore.explore_day(day).collect()
    by = {}
    for r in rep:
        by.setdefault(r["section"], []).append(r)
    assert by["rows"][0]["value"] == day.count()
    assert {r["item"]: r["value"] for r in by["flights_per_status"]} == {
        r[0]: r[1] for r in analytics.count_by(day, "flight_status").collect()}
    assert [r["value"] for r in sorted(by["dep_delay_histogram"], key=lambda r: int(r["item"].split(":")[0]))] == [
        r["count"] for r in analytics.histogram(day, "dep_delay", 20).orderBy("bin").collect()]
    assert len(by["top_dep_airports"]) == 10 and len(by["preview"]) == 5


def test_components_follow_a_long_chain_or_raise(spark):
    from strata.operators.graph import connected_components

    chain = spark.createDataFrame([(i, i + 1) for i in range(6)], "src int, dst int")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=2)
