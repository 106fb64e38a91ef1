"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A dimension is broadcast only when its row count is known to be at most this.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows.

    The row count is measured (one small job over the dimension), so what is
    broadcast never grows unchecked with the data.  Larger sides are left to
    the planner, which shuffles both sides (sort-merge join) or lets AQE switch
    to a broadcast at run time when the shuffled side turns out small.
    """
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df
