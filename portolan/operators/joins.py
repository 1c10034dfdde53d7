"""Join helpers with an explicit bound on what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast sides are capped by row count. A per-file layout row is a few
# hundred bytes, so the cap keeps a broadcast near 150 MB; code sheets and file
# catalogues stay far below it. Beyond it the planner's shuffle join is used,
# and adaptive execution splits a partition that one large file makes skewed.
DEFAULT_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default ``DEFAULT_BROADCAST_ROWS``)."""
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, max_rows: int | None = None,
                      bound: DataFrame | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is proven below ``max_rows``.

    ``bound`` is a cheaper DataFrame whose row count is an upper bound for
    ``df`` (for example the file catalogue for a table of one row per file);
    it is counted instead of ``df``. Above the limit ``df`` is returned as it
    is and the planner picks a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(bound if bound is not None else df, max_rows) else df
