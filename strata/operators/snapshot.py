"""Latest row per key, chosen by an ordering, as a partially aggregated group-by.

``max(struct(order..., payload...))`` compares structs field by field, so the
winner is the row with the greatest ordering, and among exact ties the
greatest payload, which makes the choice deterministic. Unlike a
``row_number`` window it combines map-side: a hot key is reduced to one row
per input partition before the shuffle, so a key holding a large share of the
data never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the ``payload`` of the row with the greatest ``order``.

    All arguments are column names. Output columns: the keys, then the
    ``order`` and ``payload`` columns of the kept row.
    """
    fields = [c for c in dict.fromkeys(list(order) + list(payload)) if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in fields])
