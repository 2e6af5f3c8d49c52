"""As-of join: what was known at each row's moment, from a table of timed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_HOURS = 6


def latest_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, order: Sequence[str], value: str,
    span_hours: int = SPAN_HOURS,
) -> DataFrame:
    """``rows`` with ``value`` of the latest event of their key that is not later than ``at``; null when there is none.

    ``order`` names the event's time and what breaks its ties, the greatest
    last. Nothing is paired: rows and events of a key are sorted together, cut
    into spans of ``span_hours``. The last event of each span is carried over to
    later spans as a single row, so a key with very many events or rows is
    spread over many tasks. Keys and times must not be null.
    """
    def span(time: str):
        return F.floor(F.unix_seconds(time) / (span_hours * 3600)).alias("_span")

    event = F.struct(*[F.col(c) for c in order], F.col(value))
    row = F.struct(*[F.col(c) for c in rows.columns])
    both = events.select(*keys, span(order[0]), F.col(order[0]).alias("_at"), event.alias("_event")).unionByName(
        rows.select(*keys, span(at), F.col(at).alias("_at"), row.alias("_row")), allowMissingColumns=True
    )
    part = [*keys, "_span"]
    so_far = Window.partitionBy(*part).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*part).agg(F.max("_event").alias("_last")).select(*part, F.max("_last").over(earlier).alias("_carried"))
    inside = both.withColumn("_latest", F.max("_event").over(so_far)).where("_row is not null")
    found = inside.join(carried, part).select("_row", F.coalesce("_latest", "_carried").alias("_latest"))
    return found.select("_row.*", F.col("_latest")[value].alias(value))
