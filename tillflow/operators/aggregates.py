"""Aggregates over the stored sales and stock movement rows.

Each is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
hot product or hour (one product carries about a tenth of all events) only
sends one partial row per task across the network. Rankings are global top-k
(``orderBy(...).limit(k)``, planned as a per-partition top-k and a merge), and
the rank column is numbered after the limit, over at most k rows.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.operators.movements import flow_sums
from tillflow.operators.windows import trailing_window
from tillflow.schemas import REVENUE


def _revenue() -> Column:
    return F.sum("total").cast(REVENUE).alias("revenue")


def _units() -> Column:
    return F.sum("quantity").cast("bigint").alias("total_quantity")


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hourly_sales(sales: DataFrame, as_of: dt.datetime | str | None = None, days: int = 1) -> DataFrame:
    """Units and revenue per clock hour since ``as_of - days``, oldest hour first.

    The cutoff is not aligned to an hour, so the first bucket is partial; future
    events count. Revenue is the exact sum of the stored ``total``.
    """
    recent = trailing_window(sales, as_of, days)
    return (
        recent.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
        .agg(_units(), _revenue())
        .orderBy("hour")
    )


def hourly_sales_history(sales: DataFrame) -> DataFrame:
    """Rows, units and revenue for every clock hour with a sale, all time."""
    return sales.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), _units(), _revenue()
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """All-time row count, units and revenue; zeros when there are no rows."""
    return sales.agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def stock_flow(movements: DataFrame, as_of: dt.datetime | str | None = None, days: int = 7) -> DataFrame:
    """Incoming and outgoing units per product since ``as_of - days``."""
    return trailing_window(movements, as_of, days).groupBy("product_id").agg(*flow_sums())


def top_stock_movers(
    movements: DataFrame, as_of: dt.datetime | str | None = None, days: int = 7, k: int = 5
) -> DataFrame:
    """The k products with the largest incoming plus outgoing units."""
    flow = stock_flow(movements, as_of, days)
    order = [(F.col("incoming") + F.col("outgoing")).desc(), F.col("product_id").asc()]
    return ranked(flow, order, k).select("rank", "product_id", "incoming", "outgoing")


def recent_sales(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k newest sales by event time, ties by event id descending."""
    order = [F.col("event_time").desc(), F.col("event_id").desc()]
    return ranked(sales.select("event_time", "event_id", "product_id", "quantity", "price"), order, k).select(
        "rank", "product_id", "quantity", "price", "event_time"
    )


def daily_stock_flow(movements: DataFrame) -> DataFrame:
    """Incoming and outgoing units per UTC day and product, all time."""
    return movements.groupBy(F.to_date("event_time").alias("day"), "product_id").agg(*flow_sums())


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """A name's spelling folded for grouping: trimmed, NFC, lower case."""
    return names.fillna("").str.strip().str.normalize("NFC").str.lower()


def warehouse_stock_flow(
    movements: DataFrame, as_of: dt.datetime | str | None = None, days: int = 7
) -> DataFrame:
    """Flows per warehouse and product, with warehouse spellings merged.

    The sums are first taken per sent spelling (a partial aggregate that
    shrinks the rows to distinct spellings x products); only those rows go
    through the Python folding function, and a second aggregate merges them.
    """
    per_spelling = trailing_window(movements, as_of, days).groupBy("warehouse", "product_id").agg(*flow_sums())
    return (
        per_spelling.withColumn("warehouse", folded_name(F.col("warehouse")))
        .groupBy("warehouse", "product_id")
        .agg(
            F.sum("incoming").cast("bigint").alias("incoming"),
            F.sum("outgoing").cast("bigint").alias("outgoing"),
        )
    )


def sales_by_store_and_category(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per month, store and category, with subtotals on every level above.

    ``level`` names the level: ``category``, ``store``, ``month`` or ``all``; columns it doesn't group by are null.
    Spellings of a category that differ in padding, case or composition are one. Rows are first summed per spelling,
    so that only those sums are folded and multiplied by the four levels.
    """
    per_spelling = sales.groupBy("event_month", "store_id", "category").agg(
        F.count(F.lit(1)).alias("sales"), _units(), F.sum("total").alias("revenue")
    )
    folded = per_spelling.withColumn("category", folded_name(F.col("category")))
    levels = {0: "category", 1: "store", 3: "month", 7: "all"}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    return (
        folded.rollup("event_month", "store_id", "category")
        .agg(
            level.alias("level"),
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("total_quantity").cast("bigint").alias("total_quantity"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
        .select("level", "event_month", "store_id", "category", "sales", "total_quantity", "revenue")
    )


def product_ledger(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Units sold, incoming and outgoing per product and day, and the net change in stock since the product's first day.

    Both feeds are summed by day before they meet. The running sum then sorts one row for each day of a product, so
    a product with a third of all events is no more work than any other.
    """
    day, none = F.to_date("event_time").alias("day"), F.lit(0).cast("bigint")
    sold = sales.groupBy("product_id", day).agg(F.sum("quantity").cast("bigint").alias("sold"))
    moved = movements.groupBy("product_id", day).agg(*flow_sums())
    both = sold.select("*", none.alias("incoming"), none.alias("outgoing")).unionByName(moved.withColumn("sold", none))
    units = ["sold", "incoming", "outgoing"]
    ledger = both.groupBy("product_id", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in units])
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    net = F.sum(F.col("incoming") - F.col("outgoing") - F.col("sold")).over(so_far)
    return ledger.withColumn("running_net", net.cast("bigint"))


def month_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per ``event_month`` of one stored table."""
    return df.groupBy("event_month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "event_month", "row_count"
    )
