"""Trailing time windows over stored rows.

``now() - INTERVAL n DAY`` becomes an ``as_of`` argument: a fixed time, or the
query's current time when ``as_of`` is None. The lower bound is inclusive and
there is no upper bound, so future-dated events are kept. Besides the
``event_time`` bound the filter adds an ``event_month`` bound: on a stored,
month-partitioned table that bound is a partition filter, so months before the
cutoff's month are never listed or read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.event_time import month_key, timestamp_literal


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return timestamp_literal(as_of)


def cutoff(as_of: dt.datetime | str | None, days: int) -> Column:
    """``as_of`` minus ``days`` x 24 hours."""
    return as_of_column(as_of) - F.make_dt_interval(F.lit(days))


def trailing_window(df: DataFrame, as_of: dt.datetime | str | None = None, days: int = 1) -> DataFrame:
    """Rows with ``event_time >= as_of - days``, pruning earlier months."""
    c = cutoff(as_of, days)
    return df.where((F.col("event_month") >= month_key(c)) & (F.col("event_time") >= c))
