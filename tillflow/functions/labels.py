"""Text shapes of results: chart labels, wire times and product labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_LABEL_FORMAT = "HH:mm"
# Bar-chart label: the word for "product" followed by the numeric id.
PRODUCT_LABEL_PREFIX = "Товар "


def wire_time(ts: Column) -> Column:
    return F.date_format(ts, WIRE_TIME_FORMAT)


def hour_label(ts: Column) -> Column:
    return F.date_format(ts, HOUR_LABEL_FORMAT)


def product_label(product_id: Column) -> Column:
    return F.concat(F.lit(PRODUCT_LABEL_PREFIX), product_id.cast("string"))


def money_as_double(x: Column) -> Column:
    """A decimal amount as a double rounded half up to two places."""
    return F.round(x, 2).cast("double")
