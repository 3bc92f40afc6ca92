"""Join helpers: broadcast a side only when its measured size allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor. Dimension rows are a few
# tens of bytes, so this keeps a broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS_CONF = "crease.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# What Spark knows to be smaller than this is broadcast without counting its rows.
KNOWN_SMALL_BYTES = 8 << 20


def _known_bytes(df: DataFrame) -> int:
    """Size by the statistics of the plan: that of the files read, or of rows already cached."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``df`` should be materialised (a written table or a checkpoint), so that
    its size is known or counting it is cheap. A larger side is left to an ordinary shuffle join,
    which adaptive execution may still turn into a broadcast at run time.
    """
    decided = getattr(df, "_crease_sized", None)
    if decided is not None:
        return decided
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))
    small = max_rows > 0 and _known_bytes(df) <= KNOWN_SMALL_BYTES
    out = F.broadcast(df) if small or df.limit(max_rows + 1).count() <= max_rows else df
    # Remember the decision on both frames, so a dimension joined under
    # several roles is counted once.
    df._crease_sized = out
    out._crease_sized = out
    return out
