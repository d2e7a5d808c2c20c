"""Running aggregates over the message streams.

These are the stateful counterparts of the batch reports: the same decode and
normalise functions feed a streaming ``groupBy`` whose state holds one row per
key (hour, product, table, outcome). No watermark is set, so an event of any
age still updates its own key, which is what the reports need; state grows
with the number of keys, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import decode as D
from tillflow.operators.movements import flow_sums
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements
from tillflow.schemas import MOVEMENTS_TABLE, REVENUE, SALES_TABLE, SALES_TOPIC, WAREHOUSE_TOPIC


def hourly_windows(sales_messages: DataFrame) -> DataFrame:
    """Whole-hour units and revenue per tumbling one-hour window of event time."""
    rows = normalize_sales(D.decode_sale_lines(sales_messages))
    return rows.groupBy(F.window("event_time", "1 hour")).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total").cast(REVENUE).alias("revenue"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_quantity",
        "revenue",
    )


def product_flows(warehouse_messages: DataFrame) -> DataFrame:
    """All-time incoming and outgoing units per product."""
    rows = normalize_stock_movements(D.decode_movement_lines(warehouse_messages))
    return rows.groupBy("product_id").agg(*flow_sums())


def table_row_counts(sales_messages: DataFrame, warehouse_messages: DataFrame) -> DataFrame:
    """Running stored-row counts of both tables."""
    sales = normalize_sales(D.decode_sale_lines(sales_messages)).select(F.lit(SALES_TABLE).alias("table_name"))
    moves = normalize_stock_movements(D.decode_movement_lines(warehouse_messages)).select(
        F.lit(MOVEMENTS_TABLE).alias("table_name")
    )
    return sales.unionByName(moves).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def _outcomes(messages: DataFrame, lines: DataFrame, topic: str) -> DataFrame:
    nulls = messages.where(F.col("value").isNull()).select(F.lit("null_value").alias("outcome"))
    return lines.select("outcome").unionByName(nulls).select(F.lit(topic).alias("topic"), "outcome")


def outcome_counts(sales_messages: DataFrame, warehouse_messages: DataFrame) -> DataFrame:
    """Running counts of accepted, rejected, blank and null lines per topic."""
    sales = _outcomes(sales_messages, D.decode_sale_lines(sales_messages), SALES_TOPIC)
    moves = _outcomes(warehouse_messages, D.decode_movement_lines(warehouse_messages), WAREHOUSE_TOPIC)
    return sales.unionByName(moves).groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def newest_sales_candidates(sales_messages: DataFrame) -> DataFrame:
    """Stored sales rows with the columns the latest-sales list needs."""
    rows = normalize_sales(D.decode_sale_lines(sales_messages))
    return rows.select("event_time", "event_id", "product_id", "quantity", "price")
