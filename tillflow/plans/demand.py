"""Forecast jobs, to plan supplies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow import session
from tillflow.operators.demand import forecast_demand, weekly_demand
from tillflow.operators.normalize import normalize_sales
from tillflow.plans.catalog import products
from tillflow.plans.feed import sale_lines


def forecast_product_demand(spark: SparkSession, tables_dir: str, first_week: dt.date, weeks: int = 8) -> DataFrame:
    """Forecasts for ``weeks`` weeks from ``first_week`` (a Monday) on, each made with what was known before it began.

    Weekly sums are written to a table first, so the messages are decoded once.
    """
    catalogue = products(spark, tables_dir)
    folder = session.fresh_dir(spark, "weekly-demand")
    weekly_demand(normalize_sales(sale_lines(spark, tables_dir), keep=("sent_at",))).write.parquet(folder)
    starts = [first_week + dt.timedelta(7 * i) for i in range(weeks)]
    return forecast_demand(spark.read.parquet(folder), catalogue, starts)
