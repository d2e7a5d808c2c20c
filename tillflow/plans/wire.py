"""Wire jobs: encode stored rows, publish them to topics, build synthetic feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import session
from tillflow.operators import encode as E
from tillflow.operators import synthetic as S
from tillflow.operators.catalog import current_catalog
from tillflow.plans.catalog import products
from tillflow.plans.feed import sales_messages, stored_movements, stored_sales, warehouse_messages
from tillflow.schemas import SALES_TOPIC, WAREHOUSE_TOPIC
from tillflow.sources.sinks import publish_to_folder, read_published


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales serialised back into one-line JSON wire messages."""
    return E.encode_sales(stored_sales(spark, tables_dir))


def outgoing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales and movements encoded, tagged with their topic."""
    sales = E.encode_sales(stored_sales(spark, tables_dir)).select(F.lit(SALES_TOPIC).alias("topic"), "value")
    moves = E.encode_stock_movements(stored_movements(spark, tables_dir)).select(
        F.lit(WAREHOUSE_TOPIC).alias("topic"), "value"
    )
    return sales.unionByName(moves)


def publish_events(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Publish every stored row to its topic folder and read the messages back."""
    path = destination or session.fresh_dir(spark, "published")
    publish_to_folder(outgoing_messages(spark, tables_dir), path)
    return read_published(spark, path)


def _feed_span(messages: DataFrame) -> tuple[int, dt.datetime, dt.datetime]:
    """Message count and send-time span of a topic table (one small aggregate)."""
    row = messages.agg(F.count(F.lit(1)).alias("n"), F.min("sent_at").alias("lo"), F.max("sent_at").alias("hi")).first()
    utc = dt.timezone.utc
    lo = row["lo"].astimezone(utc) if row["lo"] else dt.datetime(2026, 1, 1, tzinfo=utc)
    hi = row["hi"].astimezone(utc) if row["hi"] else lo
    start = lo.replace(minute=0, second=0, microsecond=0)
    end = hi.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return int(row["n"]), start, end


def build_sales(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Synthetic sales over the current catalogue; by default as many as the sales topic holds, over its span."""
    catalog = current_catalog(products(spark, tables_dir))
    if n is None or start is None or end is None:
        count, lo, hi = _feed_span(sales_messages(spark, tables_dir))
        n = count if n is None else n
        start, end = start or lo, end or hi
    return S.build_sales(spark, catalog, n, seed, start, end)


def build_stock_movements(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    warehouses: tuple[str, ...] = S.DEFAULT_WAREHOUSES,
) -> DataFrame:
    """Synthetic movements over the current catalogue; by default sized like the warehouse topic."""
    catalog = current_catalog(products(spark, tables_dir))
    if n is None or start is None or end is None:
        count, lo, hi = _feed_span(warehouse_messages(spark, tables_dir))
        n = count if n is None else n
        start, end = start or lo, end or hi
    return S.build_stock_movements(spark, catalog, n, seed, start, end, warehouses)


def route_events(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime,
    end: dt.datetime,
    n: int = 86_400,
    seed: int = 42,
    destination: str | None = None,
) -> DataFrame:
    """Mixed synthetic traffic over the current catalogue, 70% sales, each message published to its own topic.

    One message a second for a day by default. The result is what was sent, with the number of each message.
    """
    catalog = current_catalog(products(spark, tables_dir))
    records = {
        SALES_TOPIC: S.build_sales(spark, catalog, n, seed, start, end),
        WAREHOUSE_TOPIC: S.build_stock_movements(spark, catalog, n, seed, start, end, S.DEFAULT_WAREHOUSES),
    }
    sales, moves = (
        S.route_events(S.wire_messages(rows), "key", seed).where(F.col("topic") == topic) for topic, rows in records.items()
    )
    sent = sales.unionByName(moves).select("key", "topic", "value")
    publish_to_folder(sent, destination or session.fresh_dir(spark, "routed"))
    return sent
