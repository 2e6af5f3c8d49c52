"""SQL text of the flat and cleaned flight rows, for checking queries in DuckDB.

The per-query reference statements in the plan modules start from these
common table expressions over ``flight_records``.
"""

from __future__ import annotations

from strata import schema as S

_STRING_COLUMNS = set(S.STRING_COLUMNS)


def _flat_select() -> str:
    cols = ["ingest_date"] + [f"{S.FLAT_PATHS[c]} AS {c}" for c in S.FLAT_COLUMNS]
    return ",\n    ".join(cols)


def _clean_select() -> str:
    out = ["ingest_date"]
    for c in S.FLAT_COLUMNS:
        if c in _STRING_COLUMNS:
            out.append(f"coalesce({c}, '{S.UNKNOWN_TEXT}') AS {c}")
        elif c in S.DELAY_COLUMNS:
            out.append(f"coalesce({c}, 0) AS {c}")
        elif c in S.EVENT_TIME_COLUMNS:
            out.append(f"coalesce({c}, TIMESTAMPTZ '{S.SENTINEL_TIME}') AS {c}")
        else:
            out.append(c)
    return ",\n    ".join(out)


# flat: the 39 flatten columns of flight_records.
FLAT_CTE = f"flat AS (\n  SELECT\n    {_flat_select()}\n  FROM flight_records)"
# clean: flat with the default null policy applied.
CLEAN_CTE = FLAT_CTE + f",\nclean AS (\n  SELECT\n    {_clean_select()}\n  FROM flat)"
