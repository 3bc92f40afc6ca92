"""Samples of bounded size that no single task or machine has to choose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 2**40


def chance(id_col: str, seed: int) -> Column:
    """A fixed number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(SCALE)) / F.lit(float(SCALE))


def hash_sample(rows: DataFrame, size: int, id_col: str, by: str | None = None) -> DataFrame:
    """About ``size`` rows, or so many of each value of ``by``, chosen by a hash of their ids; all if there are fewer.

    ``by`` must have few values: they are counted first, and each task then
    decides on its own rows.
    """
    if by is None:
        share = F.lit(size / max(1, rows.count()))
    else:
        counts = rows.groupBy(by).count().collect()
        share = F.lit(0.0)
        for value, n in counts:
            share = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(size / n)).otherwise(share)
    return rows.where(chance(id_col, 13) < share)
