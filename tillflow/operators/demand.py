"""Weekly demand of products: what was sold, and what the coming week will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _week(time: str) -> Column:
    """The Monday on or before a time."""
    return F.date_trunc("week", time).cast("date")


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Sales per product, week of the event, week of the message and quantity. ``sales`` are stored rows with ``sent_at``."""
    return sales.groupBy("product_id", _week("event_time").alias("week"), _week("sent_at").alias("sent_week"), "quantity").agg(
        F.count(F.lit(1)).alias("sales")
    )


def forecast_demand(demand: DataFrame, products: DataFrame, weeks: list[dt.date], history: int = 8) -> DataFrame:
    """Forecast the units of each product for each of ``weeks`` (Mondays), beside the units that were sold in the end.

    ``demand`` comes from ``weekly_demand``. The forecast is the product's mean over up to ``history`` weeks before, from the
    first whole week of messages on. It uses only messages sent before the week, so later ones never change it. Orders
    beyond the 99th percentile of quantities count as that percentile: a single one won't come again.
    """
    starts = F.explode(F.array(*map(F.lit, weeks))).alias("week_start")
    seen = demand.select("*", starts)
    known = F.col("sent_week") < F.col("week_start")
    limits = seen.where(known).groupBy("week_start").agg(
        F.min("sent_week").alias("first_sent"), F.percentile("quantity", F.lit(0.99), F.col("sales")).alias("usual")
    )
    last, earliest = F.date_sub("week_start", 7), F.date_sub("week_start", 7 * history)
    # The week of the first message is only partly covered; it counts if there is no other.
    since = F.greatest(earliest, F.least(F.date_add("first_sent", 7), last))
    units = F.when(known & F.col("week").between(since, last), F.least("quantity", "usual") * F.col("sales"))
    sold = F.when(F.col("week") == F.col("week_start"), F.col("quantity") * F.col("sales"))
    per_product = (
        seen.join(limits, "week_start", "left")
        .groupBy("week_start", "product_id")
        .agg(
            F.sum(units / (F.datediff("week_start", since) / 7)).alias("predicted"),
            F.sum(sold).alias("actual"),
        )
    )
    return (
        products.select("product_id").distinct().select("product_id", starts)
        .join(per_product, ["week_start", "product_id"], "left")
        .select(
            "week_start",
            "product_id",
            F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
        )
    )
