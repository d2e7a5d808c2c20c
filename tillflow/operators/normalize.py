"""Map accepted wire lines to the stored table schemas.

``event_time`` is the parsed UTC time, money fields are truncated to
``decimal(9,2)``, ``event_month`` is the ``yyyyMM`` partition key and
``processing_time`` stamps when the row was made, cut to the whole second.
There is no time window: late, old and future events are all kept, as are
repeated messages and re-sent events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.event_time import month_key, timestamp_literal
from tillflow.functions.money import to_money
from tillflow.schemas import MOVEMENTS_TABLE_SCHEMA, SALES_TABLE_SCHEMA



def processing_time(clock: dt.datetime | str | None = None) -> Column:
    """The write time cut to the second; ``clock`` fixes it (tests, replays)."""
    now = F.current_timestamp() if clock is None else timestamp_literal(clock)
    return F.date_trunc("second", now)


def _accepted(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("outcome") == "accepted")


def normalize_sales(
    lines: DataFrame,
    clock: dt.datetime | str | None = None,
    fill_defaults: bool = True,
    rounding: str = "truncate",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted sale lines as rows of the stored ``sales`` table.

    With ``fill_defaults=False`` (strict mode) a sale whose line carried no
    price, or a null one, is dropped instead of being stored at 0.00.
    """
    rows = _accepted(lines)
    if not fill_defaults:
        rows = rows.where(F.col("price_sent"))
    ts = F.col("event_time_ts")
    out = rows.select(
        "event_id",
        "event_type",
        ts.alias("event_time"),
        "product_id",
        "product_name",
        "category",
        "quantity",
        to_money(F.col("price"), rounding).alias("price"),
        to_money(F.col("discount"), rounding).alias("discount"),
        to_money(F.col("total"), rounding).alias("total"),
        "store_id",
        "cashier_id",
        "customer_id",
        processing_time(clock).alias("processing_time"),
        month_key(ts).alias("event_month"),
        *keep,
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SALES_TABLE_SCHEMA.fields], *keep)


def normalize_stock_movements(
    lines: DataFrame, clock: dt.datetime | str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Accepted movement lines as rows of the stored ``stock_movements`` table."""
    ts = F.col("event_time_ts")
    out = _accepted(lines).select(
        "event_id",
        "event_type",
        ts.alias("event_time"),
        "product_id",
        "product_name",
        "category",
        "warehouse",
        "quantity",
        "movement_type",
        "source",
        "responsible",
        processing_time(clock).alias("processing_time"),
        month_key(ts).alias("event_month"),
        *keep,
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in MOVEMENTS_TABLE_SCHEMA.fields], *keep)
