"""Envelope judging, typed JSON reads and lake storage semantics."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import schema as S
from strata.plans import flights, jobs
from strata.sources import records
from strata.sources.lake import Lake, check_schema, read_silver

# Response bodies below are made up for the test.
BODIES = [
    (1, 10, '{"pagination": {"offset": 0}, "data": [{"flight_status": "active"}, {"flight_status": "landed"}]}'),
    (2, 11, '{"data": []}'),
    (3, 12, "{}"),
    (4, 13, '{"error": {"code": "x"}}'),
    (5, 14, "<html><body>bad gateway</body></html>"),
    (6, 15, '{"data": null}'),
    (7, 16, '{"data": 5}'),
    (8, 17, "[1, 2]"),
    (9, 18, '{"data": [{"flight_status": "x"}'),
    (10, 10, '{"data": [{"flight_status": "retry"}]}'),
]


def _pages(spark):
    rows = [(p, r, dt.date(2024, 3, 22), 200, b) for p, r, b in BODIES]
    return spark.createDataFrame(rows, "page_id bigint, request_id bigint, ingest_date date, http_status int, body string")


def _typed(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(F.parse_json("t").alias("element"))
    return records.flat_from_json(df).first()


def test_typed_reads_follow_declared_types(spark):
    # A made-up record with one odd value per leaf type.
    row = _typed(spark, '{"flight_date": "2024-01-02", "flight_status": 7, "departure": {"delay": "late", '
                        '"scheduled": "2024-01-02T10:00:00+02:00", "actual": "N/A", "gate": {"x": 1}}, '
                        '"arrival": {"delay": 12, "estimated": "2024-01-02T10:00:00Z"}, "flight": {"number": 101},'
                        '"aircraft": {"reg": "X"}}')
    assert row["flight_date"] == dt.datetime(2024, 1, 2, 0, 0)
    assert row["flight_status"] == "7" and row["flight_number"] == "101"
    assert row["dep_delay"] is None and row["arr_delay"] == 12
    assert row["dep_scheduled"] == dt.datetime(2024, 1, 2, 8, 0)
    assert row["dep_actual"] is None and row["dep_gate"] is None
    assert _typed(spark, '{"departure": {"delay": "12"}}')["dep_delay"] is None
    assert _typed(spark, '{"departure": {"delay": 2147483648}}')["dep_delay"] is None


def test_type_errors_and_drift(spark):
    df = spark.createDataFrame(
        [('{"departure": {"delay": "late", "baggage": 1}, "flight_date": "N/A", "aircraft": null, '
          '"flight": {"codeshared": {"extra": 1}}}',)], "t string",
    ).select(F.parse_json("t").alias("e"))
    bad = [r["field_path"] for r in records.type_errors(df, "e").collect()]
    assert sorted(bad) == ["departure.delay", "flight_date"]
    row = df.select(records.undeclared_keys(F.col("e")).alias("new")).first()
    assert sorted(row["new"]) == ["aircraft", "departure.baggage", "flight.codeshared.extra"]


@pytest.fixture()
def lake(spark):
    return Lake(tempfile.mkdtemp(prefix="strata-lake-"))


def _landed(spark, day, n):
    rows = [(day, 1, i, i, dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc),
             '{"flight_status": "landed", "flight": {"icao": "F%d"}}' % i) for i in range(n)]
    return spark.createDataFrame(rows, "ingest_date date, request_id bigint, page_id bigint, record_pos int, "
                                       "fetched_at timestamp, record string")


def test_bronze_is_written_once_per_day(spark, lake):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    pages = spark.createDataFrame(
        [(1, 1, d1, dt.datetime(2024, 3, 1, 8), 200, '{"data": [{"flight_status": "a"}]}'),
         (2, 2, d2, dt.datetime(2024, 3, 2, 8), 200, '{"data": [{"flight_status": "b"}, {}]}')],
        "page_id bigint, request_id bigint, ingest_date date, fetched_at timestamp, http_status int, body string",
    )
    first = {r["ingest_date"]: (r["action"], r["records"]) for r in jobs.land_pages(spark, lake, pages).collect()}
    assert first == {d1: ("landed", 1), d2: ("landed", 2)}
    again = {r["ingest_date"]: r["action"] for r in jobs.land_pages(spark, lake, pages).collect()}
    assert again == {d1: "skipped", d2: "skipped"}
    assert lake.read_bronze(spark).count() == 3


def test_uncommitted_bronze_day_does_not_count(spark, lake):
    day = dt.date(2024, 3, 3)
    lake.write_bronze_days(_landed(spark, day, 2))
    assert lake.read_bronze(spark).count() == 0
    lake.log_commits(spark, "bronze", [day])
    assert lake.read_bronze(spark, [day]).count() == 2


def test_silver_overwrite_replaces_only_its_days(spark, lake):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    def rows(day, n):
        landed = _landed(spark, day, n).select(
            "ingest_date", "request_id", "fetched_at", F.parse_json("record").alias("element"))
        return flights.clean(flights.flat_records(
            records.nested_from_json(landed, keep=["ingest_date", "request_id", "fetched_at"])))

    lake.overwrite_silver(rows(d1, 3).unionByName(rows(d2, 2)))
    lake.overwrite_silver(rows(d2, 4))
    lake.overwrite_silver(rows(d2, 4))
    counts = {r["ingest_date"]: r["count"] for r in lake.read_silver(spark).groupBy("ingest_date").count().collect()}
    assert counts == {d1: 3, d2: 4}


def test_gate_refuses_a_day_with_one_late_null(spark, lake):
    day = dt.date(2024, 3, 5)
    base = flights.clean(flights.flat_records(records.nested_from_json(
        _landed(spark, day, 5).select("ingest_date", "request_id", "fetched_at", F.parse_json("record").alias("element")),
        keep=["ingest_date", "request_id", "fetched_at"])))
    report = jobs.publish_gated(spark, lake, base, required=["flight_status"]).first()
    assert report["passed"] and report["rows"] == 5
    bad = base.withColumn("flight_status", F.when(F.col("flight_icao") == "F4", None).otherwise(F.col("flight_status")))
    report = jobs.publish_gated(spark, lake, bad, required=["flight_status"]).first()
    assert not report["passed"] and report["bad_rows"] == 1
    assert lake.read_silver(spark, day).where(F.col("flight_status").isNull()).count() == 0


def test_layer_names_are_exact(spark, lake):
    for name in ("gold", "Silver", " silver"):
        with pytest.raises(ValueError):
            lake.read(spark, name, dt.date(2024, 3, 1))


def test_silver_schema_is_checked(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-silver-"), "t")
    spark.createDataFrame([(1, dt.date(2024, 3, 1))], "flight_status int, ingest_date date").write.parquet(path)
    with pytest.raises(ValueError):
        read_silver(spark, path)
    with pytest.raises(ValueError):
        check_schema(spark.read.parquet(path).schema, S.SILVER_SCHEMA)


def test_a_cut_short_bronze_line_reads_as_nulls_and_is_refused(spark, lake):
    from strata.sources.lake import parse_bronze_lines

    day = dt.date(2024, 3, 7)
    # Lines made up for the test; the second one is cut short.
    lines = spark.createDataFrame(
        [(day, '{"request_id": 1, "record": {"flight_status": "landed"}}'), (day, '{"request_id": 2, "rec')],
        "ingest_date date, value string",
    )
    rows = parse_bronze_lines(lines).orderBy(F.col("request_id").asc_nulls_last()).collect()
    assert rows[0]["flight_status"] == "landed" and rows[1]["request_id"] is None and rows[1]["flight_date"] is None
    cleaned = flights.clean(flights.flat_records(parse_bronze_lines(lines)))
    report = jobs.publish_gated(spark, lake, cleaned).first()
    assert not report["passed"] and report["rows"] == 2


def test_landed_lines_are_read_by_the_rules_for_json_values(spark):
    from strata.session import accept_repeated_keys
    from strata.sources.lake import parse_bronze_lines

    # Made-up values, each put where text, a number, a time and an object are expected.
    values = ['"x"', '""', "12", '"12"', "-0", "1.50", '"1.50"', "1e3", "true", "null", '{"a": 1}', '"{}"', "[1, 2]", "123456789012345678901234567890",
              "2147483648", '"2024-03-01"', '"2024-03-01T10:00:00+02:00"', '"2024-02-31"', "NaN", "'q'", "01"]
    record = '{"record":{"flight_date":%s,"flight_status":%s,"departure":{"gate":%s,"delay":%s},"arrival":%s,"airline":{"name":"a","name":%s}}}'
    lines = [record % ((v,) * 6) for v in values] + ['{"record":%s}' % v for v in values] + ['{"record":{"departure":{"gate":"A1","delay"', "", None]
    df = spark.createDataFrame(list(enumerate(lines)), "ingest_date int, value string")
    element = F.try_variant_get(F.try_parse_json("value"), "$.record", "variant").alias("element")
    accept_repeated_keys(spark)
    want = flights.flat_records(records.nested_from_json(df.select("ingest_date", element), keep=["ingest_date"]))
    got = flights.flat_records(parse_bronze_lines(df))
    assert got.orderBy("ingest_date").collect() == want.orderBy("ingest_date").collect()
    assert "from_json" in got._jdf.queryExecution().optimizedPlan().toString()  # all fields in one pass over the text


def test_fetch_answers_each_request_on_the_executors(spark, tmp_path):
    import json

    from strata.sources.api import FileTransport, fetch

    # Recorded responses made up for the test: request 2 has none.
    for req, status, body in [(1, 200, '{"data": []}'), (3, 502, "<html>bad gateway</html>")]:
        folder = tmp_path / f"request_id={req}"
        folder.mkdir()
        (folder / "part-0.json").write_text(json.dumps({"http_status": status, "body": body}) + "\n")
    requests = spark.createDataFrame(
        [(r, dt.date(2024, 3, 25), 100 * r, 100) for r in (1, 2, 3)],
        "request_id bigint, ingest_date date, page_offset int, page_limit int",
    )
    got = {r["request_id"]: (r["http_status"], r["body"]) for r in fetch(requests, FileTransport(str(tmp_path)), 2).collect()}
    assert got == {1: (200, '{"data": []}'), 2: (404, ""), 3: (502, "<html>bad gateway</html>")}


def _bronze(spark, lake, day, n):
    """Typed rows of ``n`` made-up flights of one day."""
    lake.write_bronze_days(_landed(spark, day, n))
    lake.log_commits(spark, "bronze", [day])
    return lake.read_bronze(spark, [day]).withColumn("flight_date", F.lit(dt.datetime(2024, 3, 1)))


def _days_stored(spark, lake):
    return {r["ingest_date"]: r["count"] for r in lake.read_silver(spark).groupBy("ingest_date").count().collect()}


def test_a_merge_that_empties_a_day_leaves_each_flight_once(spark, lake):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    lake.overwrite_silver(flights.clean(flights.flat_records(_bronze(spark, lake, d1, 2))))
    newer = _bronze(spark, lake, d2, 2)
    jobs.upsert_latest(spark, lake, newer)
    assert _days_stored(spark, lake) == {d2: 2}
    jobs.upsert_latest(spark, lake, newer)
    assert _days_stored(spark, lake) == {d2: 2}
    # A merge is no refinement: both days still wait for one.
    assert {r["ingest_date"] for r in jobs.ready_days(spark, lake).collect()} == {d1, d2}


def test_a_day_whose_rows_all_turn_invalid_keeps_no_old_rows(spark, lake):
    day = dt.date(2024, 3, 1)
    rows = _bronze(spark, lake, day, 2)
    lake.overwrite_silver(flights.clean(flights.flat_records(rows)))
    report = jobs.quarantine_invalid(spark, lake, rows).first()  # the rows have no scheduled times
    assert (report["valid"], report["quarantined"]) == (0, 2)
    assert _days_stored(spark, lake) == {}


def test_rows_of_a_stopped_landing_never_count(spark, lake):
    day = dt.date(2024, 3, 1)
    lake.write_bronze_days(_landed(spark, day, 3))  # stopped before its commit
    pages = spark.createDataFrame(
        [(1, 1, day, dt.datetime(2024, 3, 1, 8), 200, '{"data": []}')],
        "page_id bigint, request_id bigint, ingest_date date, fetched_at timestamp, http_status int, body string",
    )
    assert jobs.land_pages(spark, lake, pages).first()["records"] == 0
    assert lake.read_bronze(spark).count() == 0


def test_a_write_stopped_before_it_is_published_changes_nothing(spark, lake, monkeypatch):
    day = dt.date(2024, 3, 1)
    rows = flights.clean(flights.flat_records(_bronze(spark, lake, day, 3)))
    lake.overwrite_silver(rows)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(type(lake), "read_log", stop)
        with pytest.raises(RuntimeError):
            lake.overwrite_silver(rows.limit(1))
    assert _days_stored(spark, lake) == {day: 3}


def test_backfill_resumes_after_the_last_finished_group(spark, lake, monkeypatch):
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    for day in days[:2]:
        lake.write_bronze_days(_landed(spark, day, 2))
    lake.log_commits(spark, "bronze", days)  # the third day has no rows
    # The made-up rows lack most fields; fill those that the default policy leaves null.
    when = dt.datetime(2024, 3, 1)
    whole = lambda df: df.withColumns({
        "flight_date": F.lit(when),
        **{end: F.col(end).withField("scheduled", F.lit(when)).withField("estimated", F.lit(when)) for end in ("departure", "arrival")},
    })
    read, refine, done = type(lake).read_bronze, jobs.refine, []
    monkeypatch.setattr(type(lake), "read_bronze", lambda self, spark, days: whole(read(self, spark, days)))

    def refine_once(*args, **kwargs):
        if done:
            raise RuntimeError("stopped")
        done.append(kwargs["days"])
        return refine(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(jobs, "refine", refine_once)
        with pytest.raises(RuntimeError):
            jobs.backfill(spark, lake, days_at_once=1)

    def files():
        return lake.read_silver(spark, days[0]).select(F.input_file_name()).distinct().collect()

    before = files()
    report = {r["ingest_date"]: (r["published"], r["silver_rows"]) for r in jobs.backfill(spark, lake, days_at_once=1).collect()}
    assert report == {days[1]: (True, 2), days[2]: (True, 0)}
    assert files() == before
    assert jobs.ready_days(spark, lake).count() == 0


def test_landed_records_are_stored_compressed(spark, tmp_path):
    record = json.dumps({"flight_status": "active", "departure": {"airport": "Zürich"}}, ensure_ascii=False)
    landed = spark.range(2000).selectExpr(
        "date'2024-03-01' as ingest_date", "id as request_id", "id as page_id", "0 as record_pos", "timestamp'2024-03-01 06:00:00' as fetched_at"
    ).withColumn("record", F.lit(record))
    lake = Lake(str(tmp_path))
    lake.write_bronze_days(landed)
    files = [p for p in (tmp_path / "bronze").rglob("part-*") if p.is_file()]
    assert sum(p.stat().st_size for p in files) < 2000 * len(record) / 4
    stored = lake.read_bronze(spark, committed_only=False)
    assert stored.where("departure.airport = 'Zürich'").select("request_id").distinct().count() == 2000
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000  # the JVM compiles no larger method
