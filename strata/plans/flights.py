"""The flight feed's own transforms: flat layout, null policies, cleaned rows.

These bind the generic operators to the declared flight schema. Every
function takes and returns a DataFrame and stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schema as S
from strata.operators.clean import FillPolicy, Instant, fill_nulls
from strata.operators.reshape import flatten

# Strings -> placeholder, delays -> 0, event times -> sentinel; nothing else.
DEFAULT_POLICY = FillPolicy(
    by_type={"string": S.UNKNOWN_TEXT},
    by_column={
        **{c: 0 for c in S.DELAY_COLUMNS},
        **{c: Instant(S.SENTINEL_TIME) for c in S.EVENT_TIME_COLUMNS},
    },
)
STRINGS_ONLY = FillPolicy(by_type={"string": S.UNKNOWN_TEXT})
DELAYS_ONLY = FillPolicy(by_column={c: 0 for c in S.DELAY_COLUMNS})
EVENT_TIMES_ONLY = FillPolicy(
    by_column={c: Instant(S.SENTINEL_TIME) for c in S.EVENT_TIME_COLUMNS}
)
# Unknown departure terminals get their own marker, other strings the placeholder.
TERMINAL_MARKER = "AZERTY"
TERMINAL_OVERRIDE = FillPolicy(
    by_type={"string": S.UNKNOWN_TEXT}, by_column={"dep_terminal": TERMINAL_MARKER}
)


def strings_policy(placeholder: str = S.UNKNOWN_TEXT) -> FillPolicy:
    return FillPolicy(by_type={"string": placeholder})


def flat_records(records: DataFrame) -> DataFrame:
    """Typed bronze records (ingest_date + nested record) -> the 39-column flat layout.

    Both airports are kept: ``dep_airport`` comes from ``departure.airport``
    and ``arr_airport`` from ``arrival.airport``. Values are copied as they
    are, no trimming, case change or filling.
    """
    keep = ["ingest_date"] + [f.name for f in S.RECORD_SCHEMA.fields]
    return flatten(records, S.FLAT_PREFIXES, keep=keep).select(*S.FLATTEN_COLUMNS)


def clean(flat: DataFrame, policy: FillPolicy = DEFAULT_POLICY) -> DataFrame:
    """Flat rows with nulls filled by ``policy`` (the default one unless given).

    Only the 38 flat columns are filled; any other column passes through.
    """
    return fill_nulls(flat, policy, columns=S.FLAT_COLUMNS)


def cleaned_records(records: DataFrame) -> DataFrame:
    """Flatten then apply the default null policy."""
    return clean(flat_records(records))


def utc_day(ts_col: str = "flight_date"):
    """The UTC calendar date of a timestamp column (session zone is UTC)."""
    return F.to_date(F.col(ts_col))
