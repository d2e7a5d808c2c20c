"""Serialise stored rows back into one-line UTF-8 JSON wire messages.

``to_json`` writes non-ASCII text as itself (no ``\\uXXXX`` escapes), escapes
control characters, so every message is a single line, and writes decimals
as JSON numbers with their exact digits. Event times go out in the producers'
``yyyy-MM-dd HH:mm:ss`` UTC spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.labels import wire_time
from tillflow.schemas import MOVEMENT_WIRE_FIELDS, SALE_WIRE_FIELDS


def _wire_struct(fields: tuple[str, ...]) -> Column:
    return F.struct(*[wire_time(F.col(f)).alias(f) if f == "event_time" else F.col(f) for f in fields])


def encode_sales(rows: DataFrame) -> DataFrame:
    """Stored sales as wire messages with the 13 sale fields."""
    return rows.select(F.to_json(_wire_struct(SALE_WIRE_FIELDS)).alias("value"))


def encode_stock_movements(rows: DataFrame) -> DataFrame:
    """Stored movements as wire messages with the 11 movement fields."""
    return rows.select(F.to_json(_wire_struct(MOVEMENT_WIRE_FIELDS)).alias("value"))
