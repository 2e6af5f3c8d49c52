"""Streams fed in several micro-batches, with a restart from the checkpoint,
end with the same result as the batch computation over all the input."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import _norm
from strata.operators.snapshot import latest_by_key
from strata.plans.status_feed import status_periods, unique_updates
from strata.streaming import history as H
from strata.streaming import state_table
from strata.streaming import status as S


def _rows(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark, medium):
    """status_updates split by receive time into 4 files, plus a folder to stream from."""
    table = pq.read_table(os.path.join(medium, "status_updates.parquet")).sort_by("received_at")
    src = tempfile.mkdtemp(prefix="strata-feed-")
    chunks = 4
    step = (table.num_rows + chunks - 1) // chunks
    paths = []
    for i in range(chunks):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return src, paths, spark.read.parquet(os.path.join(medium, "status_updates.parquet"))


def _stream(spark, src, batch_df):
    return spark.readStream.schema(batch_df.schema).option("maxFilesPerTrigger", 1).parquet(src)


def _run_in_two_goes(spark, feed, start, *paths):
    """Run on the first two files, stop, then restart from the checkpoint with all four."""
    src, files, batch = feed
    staging = tempfile.mkdtemp(prefix="strata-stream-")
    live = os.path.join(staging, "in")
    os.makedirs(live)
    for f in files[:2]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    start(_stream(spark, live, batch), *[os.path.join(staging, p) for p in paths]).awaitTermination()
    for f in files[2:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    start(_stream(spark, live, batch), *[os.path.join(staging, p) for p in paths]).awaitTermination()
    return staging


def test_small_files_share_a_batch_and_large_ones_do_not(spark, feed, tmp_path):
    root = tmp_path / "tables"
    shutil.copytree(feed[0], root / "status_updates.parquet")
    size = os.path.getsize(feed[1][0])
    for name, limit, batches in (("default", {}, 1), ("by bytes", {"bytes_per_batch": size + 1}, len(feed[1]))):
        src = S.read_table_stream(spark, str(root), "status_updates", **limit)
        S.start_append(src, str(tmp_path / name), str(tmp_path / f"{name} ck")).awaitTermination()
        assert len([f for f in os.listdir(tmp_path / f"{name} ck" / "commits") if f.isdigit()]) == batches
        assert spark.read.parquet(str(tmp_path / name)).count() == feed[2].count()


def test_dedup_across_batches_and_restart(spark, feed):
    out = _run_in_two_goes(spark, feed, lambda s, o, c: S.start_append(S.unique(s), o, c), "out", "ck")
    got = spark.read.parquet(os.path.join(out, "out"))
    assert got.count() == got.select("update_id").distinct().count() == feed[2].select("update_id").distinct().count()


def test_state_table_matches_batch_and_reads_current_rows_only(spark, feed):
    out = _run_in_two_goes(spark, feed, state_table.start_state_table, "state", "ck")
    got = state_table.current_state(spark, os.path.join(out, "state"))
    want = latest_by_key(feed[2], S.FLIGHT_KEY, S.STATE_FIELDS[:2], S.STATE_FIELDS[2:])
    assert _rows(got.select(*want.columns)) == _rows(want)
    folders = {os.path.dirname(f) for f in got.inputFiles()}
    assert len(folders) <= state_table.BUCKETS < len(os.listdir(os.path.join(out, "state", "rows"))) * state_table.BUCKETS
    # A batch replayed after a stop leaves the same table.
    state_table.state_writer(os.path.join(out, "state"))(spark.read.parquet(feed[1][3]), 3)
    again = state_table.current_state(spark, os.path.join(out, "state"))
    assert _rows(again.select(*want.columns)) == _rows(want)


def test_alerts_are_raised_once_per_flight(spark, feed):
    out = _run_in_two_goes(spark, feed, lambda s, o, c: S.start_append(S.cancellation_alerts(s), o, c), "alerts", "ck")
    got = spark.read.parquet(os.path.join(out, "alerts"))
    cancelled = feed[2].where(F.lower(F.trim("flight_status")) == "cancelled")
    first = cancelled.groupBy(*S.FLIGHT_KEY).agg(F.min(F.struct("received_at", "update_id"))["update_id"].alias("update_id"))
    assert _rows(got.select(*first.columns)) == _rows(first)


def test_alerted_flights_are_kept_in_a_bounded_number_of_groups(spark, tmp_path):
    # Made-up cancellations, two of every flight; the second file repeats the flights of the first and adds as many.
    message = ("date'2024-03-01' as flight_date", "concat('F', id div 2) as flight_icao", "'Cancelled ' as flight_status", "'AAA' as dep_iata",
               "id as update_id", "timestamp_seconds(1709251200) as event_time", "timestamp_seconds(1709251200 - id % 2) as received_at")
    flights, live = 2 * S.FLIGHT_GROUPS, str(tmp_path / "in")
    for n in (flights, 2 * flights):
        spark.range(2 * n).selectExpr(*message).coalesce(1).write.mode("append").parquet(live)
        stream = _stream(spark, live, spark.read.parquet(live))
        query = S.start_append(S.cancellation_alerts(stream), str(tmp_path / "out"), str(tmp_path / "ck"))
        query.awaitTermination()
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= S.FLIGHT_GROUPS
        got = spark.read.parquet(str(tmp_path / "out"))
        assert got.count() == got.select("flight_icao").distinct().count() == n
        assert got.where("update_id % 2 = 0").count() == 0  # the odd one of each two was received first


# Made-up messages in receive order: flight, status, hours after the start.
SILENCE_FEED = [
    ("ends", "active", 0), ("quiet", "scheduled", 0), ("quiet", "active", 1), ("late end", "Active ", 1), ("ended before", "landed", 1),
    ("ended before", "active", 2), ("just in time", "active", 3), ("quiet", "active", 5), ("ends", "landed", 9), ("just in time", "cancelled", 27),
    ("late end", "landed", 28), ("too early to tell", "active", 30), ("last", "active", 30), ("other", "scheduled", 54),
]


@pytest.mark.parametrize("per_file", [1, 3, 14])
def test_silent_flights_are_reported_once_however_the_feed_is_cut(spark, per_file):
    staging = tempfile.mkdtemp(prefix="strata-silence-")
    start, day = dt.datetime(2024, 3, 1), dt.date(2024, 3, 1)
    names = ["flight_date", "flight_icao", "flight_status", "received_at", "event_time", "update_id", "dep_iata", "arr_iata"]
    rows = [(day, f, s, start + dt.timedelta(hours=h), start, i, "AAA", None) for i, (f, s, h) in enumerate(SILENCE_FEED)]
    table = pa.table(dict(zip(names, map(list, zip(*rows))))).cast(pa.schema([
        ("flight_date", pa.date32()), ("flight_icao", pa.string()), ("flight_status", pa.string()), ("received_at", pa.timestamp("us", "UTC")),
        ("event_time", pa.timestamp("us", "UTC")), ("update_id", pa.int64()), ("dep_iata", pa.string()), ("arr_iata", pa.string()),
    ]))
    live = os.path.join(staging, "in")
    os.makedirs(live)
    for i in range(0, len(rows), per_file):
        path = os.path.join(live, f"part-{i:02}.parquet")
        pq.write_table(table.slice(i, per_file), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = os.path.join(staging, "out"), os.path.join(staging, "ck")
    for _ in range(2):  # the second run finds nothing new
        S.start_append(S.silent_flights(_stream(spark, live, spark.read.parquet(live))), out, ck).awaitTermination()
    got = spark.read.parquet(out).select("flight_icao", "update_id", F.unix_timestamp("deadline") - F.unix_timestamp("event_time")).collect()
    assert sorted(map(tuple, got)) == [("late end", 3, 25 * 3600), ("quiet", 2, 25 * 3600)]


def test_incremental_history_matches_batch(spark, feed):
    out = _run_in_two_goes(spark, feed, lambda s, lg, h, c: H.start_history(s, lg, h, c), "log", "history", "ck")
    got = H.current_history(spark, os.path.join(out, "history"))
    want = status_periods(unique_updates(feed[2]))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_late_quarantine_matches_batch(spark, feed):
    out = _run_in_two_goes(spark, feed, lambda s, o, c: S.start_append(S.late_updates(s), o, c), "late", "ck")
    got = spark.read.parquet(os.path.join(out, "late"))
    want = feed[2].dropDuplicates(["update_id"]).where(
        (F.unix_micros("received_at") - F.unix_micros("event_time")) > 6 * 3600 * 1_000_000)
    assert got.count() == want.count()


def test_final_windows_are_emitted_once_with_final_values(spark, feed):
    out = _run_in_two_goes(spark, feed, lambda s, o, c: S.start_final_windows(s, o, c), "final", "ck")
    got = spark.read.parquet(os.path.join(out, "final"))
    keys = got.groupBy("dep_iata", "window_start").count()
    assert keys.where("count > 1").count() == 0 and got.count() > 0
    want = S.delay_windows(feed[2])
    joined = got.join(want.withColumnRenamed("departures", "d2").withColumnRenamed("avg_dep_delay", "a2"),
                      ["dep_iata", "window_start"])
    assert joined.count() == got.count()
    assert joined.where("departures <> d2 or not (avg_dep_delay <=> a2)").count() == 0


def test_history_reads_only_the_touched_flight_dates(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = spark.range(6).selectExpr("date_add(date'2024-03-01', cast(id % 3 as int)) as flight_date", "id as update_id", "0L as batch_id")
    rows.write.partitionBy("flight_date", "batch_id").parquet(log)
    first = H.logged_updates(spark, log, rows.schema, [dt.date(2024, 3, 1)], until=0)
    assert sorted(r["update_id"] for r in first.collect()) == [0, 3]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*flight_date", plan)
