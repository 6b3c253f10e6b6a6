"""Broadcast only what has a checked size.

Code tables and the zone registry are small by nature, but their size is
still checked before they are broadcast: a bounded ``limit(n + 1).count()``
reads at most ``n + 1`` rows. Beyond the bound the frame is returned as is
and Spark plans a shuffle join (or AQE converts it at runtime when the
measured side turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds of the lookup tables that may be broadcast.
ROW_BOUNDS = {
    "zone_registry": 5_000,
    "production_types": 1_000,
    "condition_codes": 1_000,
    "public_holidays": 50_000,
    "dimension": 2_000_000,
}


def bounded_broadcast(df: DataFrame, kind: str, max_rows: int | None = None,
                      known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most the bound's rows, else ``df`` unchanged.

    ``known_rows`` is an upper bound already established (for example the row
    count of the dimension ``df`` was derived from); then no counting job runs.
    """
    bound = max_rows if max_rows is not None else ROW_BOUNDS[kind]
    rows = known_rows if known_rows is not None else df.limit(bound + 1).count()
    if rows <= bound:
        return F.broadcast(df)
    return df


def row_bound(df: DataFrame) -> int | None:
    """The row bound recorded on a frame by :func:`with_row_bound`, if any."""
    return getattr(df, "_voltstack_rows", None)


def with_row_bound(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` has at most ``rows`` rows (kept on the frame object)."""
    df._voltstack_rows = rows
    return df
