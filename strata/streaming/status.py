"""Structured Streaming jobs over the flight status change feed.

The feed delivers some messages twice (identical rows, same ``update_id``)
and some hours or days after the event. Every job here is a streaming
DataFrame plan; the ``start_*`` functions attach a checkpointed sink, so a
restart resumes from the last committed micro-batch without losing or
repeating output.

Sinks are either Spark's file sink (append, exactly-once through its commit
log) or a *changelog*: each micro-batch's updated rows are written under
``batch_id=<n>`` with a dynamic partition overwrite, so replaying a batch
after a failure rewrites exactly its own files; the current state of a key
is its row from the highest batch.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.plans.flight_reports import normalized_status
from strata.sources.tables import table_path

FLIGHT_KEY = ["flight_date", "flight_icao"]
LATENESS_LIMIT = "6 hours"
LATENESS_LIMIT_SECONDS = 6 * 3600


# Every micro-batch opens and commits the whole streaming state, so its size is set by data, not by how many files hold it.
BYTES_PER_BATCH = 256 * 1024 * 1024


def read_table_stream(spark: SparkSession, root: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet`` as a stream of its files, oldest first, about ``bytes_per_batch`` at a time."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("basePath", root)
        .parquet(f"{root.rstrip('/')}/{name}*.parquet")
    )


def unique(updates: DataFrame) -> DataFrame:
    """Each update_id once. Redeliveries may come arbitrarily late, so the
    seen ids are kept in streaming state (one small entry per update)."""
    return updates.dropDuplicates(["update_id"])


def lateness_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def lateness_seconds() -> F.Column:
    return F.floor(lateness_micros() / F.lit(1_000_000)).cast("long")


def late_updates(updates: DataFrame) -> DataFrame:
    """Updates received more than six hours after their event."""
    return unique(updates).where(lateness_micros() > LATENESS_LIMIT_SECONDS * 1_000_000).select(
        "update_id", "flight_date", "flight_icao", "event_time", "received_at",
        lateness_seconds().alias("lateness_seconds"),
    )


def delay_windows(updates: DataFrame) -> DataFrame:
    """Hourly 'active' updates and mean departure delay per departure airport.

    Updates later than the limit are left out; the event-time watermark with
    the same limit lets Spark drop the state of windows that can no longer
    change.
    """
    on_time = unique(updates).where(
        (normalized_status(F.col("flight_status")) == "active") & (lateness_micros() <= LATENESS_LIMIT_SECONDS * 1_000_000)
    )
    return (
        on_time.withWatermark("event_time", LATENESS_LIMIT)
        .groupBy("dep_iata", F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("departures"), F.avg("dep_delay").alias("avg_dep_delay"))
        .select("dep_iata", F.col("window.start").alias("window_start"), "departures", "avg_dep_delay")
    )


# A flight's state: the event's time and id decide which update is the latest.
STATE_FIELDS = ["event_time", "update_id", "flight_iata", "flight_status", "dep_delay", "arr_delay", "dep_gate"]

ALERT_SCHEMA = (
    "flight_date date, flight_icao string, dep_iata string, update_id bigint, "
    "event_time timestamp, received_at timestamp"
)


# Flights are judged in so many groups, a whole group at a time: calling Python for each flight costs far more than its work.
FLIGHT_GROUPS = 2048


def flight_group() -> F.Column:
    return F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(FLIGHT_GROUPS)).alias("flight_group")


def _first_cancellations(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first cancellation of each flight that has no alert yet; the state lists the flights that have one."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["received_at", "update_id"])
    alerted = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
    flights = pd.concat([*alerted, rows[FLIGHT_KEY]], ignore_index=True)
    fresh = ~flights.duplicated()
    first = rows[fresh.to_numpy()[len(flights) - len(rows):]]
    if len(first):
        flights[fresh].reset_index(drop=True).to_feather(kept := io.BytesIO())
        state.update((kept.getvalue(),))
        yield first[[*FLIGHT_KEY, "dep_iata", "update_id", "event_time", "received_at"]]


def cancellation_alerts(updates: DataFrame) -> DataFrame:
    """One alert per flight, raised by the first micro-batch holding a
    cancellation for it, from the first such message in receive order. So the
    alerts don't depend on how the feed is cut into batches.

    The state holds the keys of the flights alerted so far, nothing else of
    them; a flight already alerted is never alerted again.
    """
    cancelled = updates.where(normalized_status(F.col("flight_status")) == "cancelled").select(
        flight_group(), *FLIGHT_KEY, "dep_iata", "update_id", "event_time", "received_at"
    )
    return cancelled.groupBy("flight_group").applyInPandasWithState(
        _first_cancellations, ALERT_SCHEMA, "flights binary", "append", GroupStateTimeout.NoTimeout
    )


# Statuses that end a flight, and how long after its departure one of them is due.
END_STATUSES = ["landed", "diverted", "incident", "cancelled"]
SILENCE_LIMIT_MICROS = 24 * 3600 * 1_000_000
# A flight's first departure message; times are microseconds since 1970.
DEPARTURE = ["received", "update_id", "dep_iata", "arr_iata", "event"]
DEPARTURE_SCHEMA = "received long, update_id long, dep_iata string, arr_iata string, event long"


FLIGHT_STATE = {"received": "Int64", "update_id": "Int64", "event": "Int64", "ended": "Int64", "settled": "boolean"}


def _silence(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep each flight's first departure message and first end; alert once the deadline between them has passed."""
    parts = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
    for rows in filter(len, batches):  # a timeout comes with an empty one
        ends = rows.loc[rows["ends"], [*FLIGHT_KEY, "received"]].rename(columns={"received": "ended"})
        parts += [rows.loc[rows["active"], [*FLIGHT_KEY, *DEPARTURE]], ends]
    parts = [p.astype({c: kind for c, kind in FLIGHT_STATE.items() if c in p}) for p in parts if len(p)]
    if not parts:
        return
    flights = pd.concat(parts, ignore_index=True).reindex(columns=[*FLIGHT_KEY, *DEPARTURE, "ended", "settled"]).astype(FLIGHT_STATE)
    flights["settled"] = flights["settled"].fillna(False)
    same = flights.groupby(FLIGHT_KEY, dropna=False, sort=False)
    flights["ended"], flights["settled"] = same["ended"].transform("min"), same["settled"].transform("max")
    flights = flights.sort_values(["received", "update_id"]).drop_duplicates(FLIGHT_KEY, ignore_index=True)
    deadline = flights["received"] + SILENCE_LIMIT_MICROS
    # Spark keeps its clock in whole milliseconds, one behind the latest message.
    due = deadline // 1000 - 1
    waiting = flights["received"].notna() & ~flights["settled"] & ~(flights["ended"] <= deadline).fillna(False)
    silent = waiting & (due < state.getCurrentWatermarkMs()).fillna(False)
    flights["settled"] |= flights["received"].notna() & ~(waiting & ~silent)
    if (waiting & ~silent).any():
        state.setTimeoutTimestamp(int(due[waiting & ~silent].min()))
    flights.to_feather(kept := io.BytesIO())
    state.update((kept.getvalue(),))
    if silent.any():
        yield flights[silent].assign(deadline=deadline[silent])[[*FLIGHT_KEY, *DEPARTURE, "deadline"]]


def silent_flights(updates: DataFrame) -> DataFrame:
    """One alert per flight that departed and whose end the feed has not reported 24 hours later.

    Time is the feed's own: an alert is raised when a message about any flight
    is received after the deadline, and stands even if the missing message
    still comes. The feed must come in receive order; then the alerts don't
    depend on how it is cut into batches. A flight's state is one message and
    one time, however many messages it has; redelivered ones change nothing.
    """
    status = F.coalesce(normalized_status(F.col("flight_status")), F.lit(""))
    # Every message moves the clock, so none is filtered out before the state.
    messages = updates.withWatermark("received_at", "1 millisecond").select(
        flight_group(), *FLIGHT_KEY, "received_at", F.unix_micros("received_at").alias("received"), "update_id", "dep_iata", "arr_iata",
        F.unix_micros("event_time").alias("event"), (status == "active").alias("active"), status.isin(END_STATUSES).alias("ends"),
    )
    alerts = messages.groupBy("flight_group").applyInPandasWithState(
        _silence, f"flight_date date, flight_icao string, {DEPARTURE_SCHEMA}, deadline long",
        "flights binary", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select(
        *FLIGHT_KEY, "dep_iata", "arr_iata", "update_id", F.timestamp_micros("event").alias("event_time"), F.timestamp_micros("deadline").alias("deadline")
    )


# --- sinks --------------------------------------------------------------------

def changelog_writer(path: str):
    """foreachBatch function writing each batch under batch_id=<n>, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def current_from_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch of a changelog."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return best.select(*keys, *[F.col("_r").getField(c).alias(c) for c in cols])


def start_append(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet file sink (exactly-once via its commit log)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(path)


def start_final_windows(updates: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each hourly delay window to a Parquet sink once it can no longer change.

    Append mode emits a window only after the event-time watermark (latest
    event time minus the lateness limit) has passed its end, so every row in
    the sink is final; windows still open when a bounded input ends stay in
    state until later data moves the watermark on.
    """
    return start_append(delay_windows(updates), path, checkpoint, once)


def start_changelog(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write an aggregating stream's updated rows to a changelog at ``path``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(changelog_writer(path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
