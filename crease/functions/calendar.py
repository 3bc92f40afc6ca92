"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7 (``dayofweek`` would make Sunday 1)."""
    return (F.weekday(d) + 1).cast("int")


def calendar_attributes(d: Column) -> list[Column]:
    """The ten calendar columns of the date dimension, in declared order."""
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        iso_day_of_week(d).alias("dayofweek"),
        F.dayofmonth(d).alias("dayofmonth"),
        F.dayofyear(d).alias("dayofyear"),
        F.date_format(d, "EEE").alias("dayofweekname"),
        (F.weekday(d) >= 5).alias("isweekend"),
    ]
