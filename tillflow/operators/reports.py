"""Dashboard result shapes: aligned chart arrays, the latest-sales feed, status.

The chart payloads are built on Spark from results whose size is bounded by
the report itself (hours in the window, five movers, ten sales), so gathering
them into one array row never gathers table data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.event_time import timestamp_literal
from tillflow.functions.labels import hour_label, money_as_double, product_label, wire_time
from tillflow.operators.aggregates import hourly_sales, hourly_sales_history, recent_sales, top_stock_movers
from tillflow.operators.windows import as_of_column
from tillflow.schemas import MOVEMENTS_TABLE, SALES_TABLE


def sales_series(hourly: DataFrame) -> DataFrame:
    """Hourly sales as three aligned arrays, in hour order: labels, units, revenue."""
    rows = F.sort_array(
        F.collect_list(
            F.struct(
                F.col("hour"),
                hour_label(F.col("hour")).alias("label"),
                F.col("total_quantity").alias("quantity"),
                money_as_double(F.col("revenue")).alias("revenue"),
            )
        )
    )
    return hourly.agg(rows.alias("_r")).select(
        F.transform("_r", lambda r: r["label"]).alias("labels"),
        F.transform("_r", lambda r: r["quantity"]).alias("quantity"),
        F.transform("_r", lambda r: r["revenue"]).alias("revenue"),
    )


def stock_series(movers: DataFrame) -> DataFrame:
    """Top movers as aligned arrays in rank order: product labels, incoming, outgoing."""
    rows = F.sort_array(
        F.collect_list(
            F.struct(
                F.col("rank"),
                product_label(F.col("product_id")).alias("product"),
                F.col("incoming"),
                F.col("outgoing"),
            )
        )
    )
    return movers.agg(rows.alias("_r")).select(
        F.transform("_r", lambda r: r["product"]).alias("products"),
        F.transform("_r", lambda r: r["incoming"]).alias("incoming"),
        F.transform("_r", lambda r: r["outgoing"]).alias("outgoing"),
    )


def recent_sales_feed(recent: DataFrame) -> DataFrame:
    """Latest sales for the dashboard table: price as a double, time as text."""
    return recent.select(
        "rank",
        "product_id",
        "quantity",
        F.col("price").cast("double").alias("price"),
        wire_time(F.col("event_time")).alias("event_time"),
    )


def recent_sales_payload(feed: DataFrame) -> DataFrame:
    """The feed as one JSON array of objects, in rank order."""
    rows = F.sort_array(
        F.collect_list(
            F.struct(
                F.col("rank"),
                F.struct("product_id", "quantity", "price", "event_time").alias("item"),
            )
        )
    )
    return feed.agg(F.to_json(F.transform(rows, lambda r: r["item"])).alias("payload"))


def dashboard_payloads(
    sales: DataFrame | None, movements: DataFrame | None, as_of, spark: SparkSession
) -> DataFrame:
    """The three dashboard results at one ``as_of``, as JSON payload rows.

    Rows: ``result`` (``sales``, ``stock``, ``recent_sales``), ``as_of`` and
    ``payload``. Unless both tables exist every payload is empty.
    """
    as_of_col = as_of_column(as_of)
    if sales is None or movements is None:
        empty = spark.createDataFrame(
            [("sales", '{"labels":[],"quantity":[],"revenue":[]}'),
             ("stock", '{"products":[],"incoming":[],"outgoing":[]}'),
             ("recent_sales", "[]")],
            "result string, payload string",
        )
        return empty.select("result", as_of_col.alias("as_of"), "payload")
    chart = sales_series(hourly_sales(sales, as_of)).select(
        F.lit("sales").alias("result"), F.to_json(F.struct("labels", "quantity", "revenue")).alias("payload")
    )
    stock = stock_series(top_stock_movers(movements, as_of)).select(
        F.lit("stock").alias("result"), F.to_json(F.struct("products", "incoming", "outgoing")).alias("payload")
    )
    recent = recent_sales_payload(recent_sales_feed(recent_sales(sales))).select(
        F.lit("recent_sales").alias("result"), "payload"
    )
    return chart.unionByName(stock).unionByName(recent).select("result", as_of_col.alias("as_of"), "payload")


def dashboard_snapshot(sales: DataFrame, movements: DataFrame, as_of) -> DataFrame:
    """The three dashboard results at one ``as_of``, as the arrays of a single row; those without rows are empty."""
    feed = recent_sales_feed(recent_sales(sales))
    newest = F.sort_array(F.collect_list(F.struct("rank", "product_id", "event_time")))
    recent = feed.agg(newest.alias("_r")).select(
        F.transform("_r", lambda r: r["product_id"]).alias("recent_product_id"),
        F.transform("_r", lambda r: r["event_time"]).alias("recent_event_time"),
    )
    parts = sales_series(hourly_sales(sales, as_of)), stock_series(top_stock_movers(movements, as_of)), recent
    rows = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    columns = [F.first(c, ignorenulls=True).alias(c) for part in parts for c in part.columns]
    return rows.agg(*columns).select(as_of_column(as_of).alias("as_of"), "*")


def table_counts(spark: SparkSession, sales: DataFrame | None, movements: DataFrame | None) -> DataFrame:
    """Row count of each stored table; 0 for a missing table."""

    def count_of(df: DataFrame | None, name: str) -> DataFrame:
        if df is None:
            return spark.createDataFrame([(name, 0)], "table_name string, row_count bigint")
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return count_of(sales, SALES_TABLE).unionByName(count_of(movements, MOVEMENTS_TABLE))


def empty_if_missing(
    spark: SparkSession, sales: DataFrame | None, movements: DataFrame | None, as_of=None
) -> DataFrame:
    """Row counts of the three dashboard results, all 0 unless both tables exist."""
    if sales is None or movements is None:
        return spark.createDataFrame(
            [("sales", 0), ("stock", 0), ("recent_sales", 0)], "result string, row_count bigint"
        )

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count")

    return (
        n(hourly_sales(sales, as_of), "sales")
        .unionByName(n(top_stock_movers(movements, as_of), "stock"))
        .unionByName(n(recent_sales(sales), "recent_sales"))
    )


def dashboard_replay(
    sales: DataFrame, start: dt.datetime, end: dt.datetime, days: int = 1
) -> DataFrame:
    """Hourly sales as they looked at every full hour from ``start`` to ``end``.

    With hour-aligned ``as_of`` values the window ``event_time >= as_of - days``
    covers whole hour buckets, so each as_of's result is the set of all-time
    hourly totals from ``as_of - days`` on. The totals are computed once; each
    hour is then expanded to the as_of values whose window holds it
    (``as_of <= hour + days``), so there is no join and the output rows are
    exactly the result rows.
    """
    for t in (start, end):
        if t.minute or t.second or t.microsecond:
            raise ValueError("replay times must be whole hours")
    hist = hourly_sales_history(sales)
    lo = timestamp_literal(start)
    hi = F.least(timestamp_literal(end), F.col("hour") + F.make_dt_interval(F.lit(days)))
    steps = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR")))
    return hist.select(F.explode(steps).alias("as_of"), "hour", "total_quantity", "revenue")
