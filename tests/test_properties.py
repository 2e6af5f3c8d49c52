"""Laws of the operators, checked on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from strata.operators import analytics, profile
from strata.operators.clean import FillPolicy, fill_nulls
from strata.operators.reshape import flatten, nest
from strata.operators.snapshot import latest_by_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=500))
texts = st.one_of(st.none(), st.text(alphabet="aB é", max_size=3))


@SETTINGS
@given(st.lists(small_ints, max_size=40))
def test_histogram_counts_sum_to_non_null_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    hist = analytics.histogram(df, "v", 20).collect()
    present = [v for v in values if v is not None]
    assert sum(r["count"] for r in hist) == len(present)
    assert len(hist) == (20 if present else 0)


@SETTINGS
@given(st.lists(st.tuples(texts, small_ints), max_size=30))
def test_fill_is_idempotent_and_keeps_values(spark, rows):
    df = spark.createDataFrame(rows, "s string, n int")
    policy = FillPolicy(by_type={"string": "Unknown"}, by_column={"n": 0})
    once = fill_nulls(df, policy)
    filled = sorted(map(tuple, once.collect()))
    assert filled == sorted(("Unknown" if s is None else s, 0 if n is None else n) for s, n in rows)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, fill_nulls(once, policy).collect()))


@SETTINGS
@given(st.lists(st.tuples(texts, small_ints), min_size=1, max_size=30), st.randoms())
def test_null_verdict_does_not_depend_on_row_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = profile.has_nulls(spark.createDataFrame(rows, "s string, n int")).first()[0]
    b = profile.has_nulls(spark.createDataFrame(shuffled, "s string, n int").repartition(3)).first()[0]
    assert a == b == any(s is None or n is None for s, n in rows)


@SETTINGS
@given(st.lists(st.tuples(small_ints, st.one_of(st.none(), st.tuples(texts, small_ints))), max_size=20))
def test_nest_after_flatten_gives_back_the_leaves(spark, rows):
    schema = T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("s", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])),
    ])
    df = spark.createDataFrame(rows, schema)
    back = nest(flatten(df, {"s": "s_"}), schema, {"s": "s_"}).collect()
    leaves = sorted(((i, None, None) if s is None else (i, s[0], s[1]) for i, s in rows), key=repr)
    assert sorted(((r["id"], r["s"]["a"], r["s"]["b"]) for r in back), key=repr) == leaves


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5), st.integers(0, 9)), min_size=1, max_size=40))
def test_latest_by_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_by_key(df, ["k"], ["t"], ["v"]).collect()}
    want = {}
    for k, t, v in rows:
        if k not in want or (t, v) > want[k]:
            want[k] = (t, v)
    assert got == want
