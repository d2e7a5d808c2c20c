"""Synthetic sale and movement records for load tests, built on Spark.

Every value is a fixed function of ``(seed, key, field)``: a uniform draw
``u = first 32 bits of md5(seed:key:field) / 2^32``. Draws therefore do not
depend on partitioning or on which executor computes a row, and a rerun with
the same seed rebuilds the same table. Records copy the attributes of a
product drawn from the catalogue, as the producer does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_time import timestamp_literal
from tillflow.functions.labels import wire_time
from tillflow.operators.joins import join_small

# Warehouse names the producer picks from.
DEFAULT_WAREHOUSES = ("Москва", "Волгоград", "Санкт-Петербург", "Казань", "Новосибирск", "Екатеринбург")
# Movement types the producer picks from.
MOVEMENT_TYPES = ("supply", "relocation", "write_off")
# Invented name parts for counterparties and staff.
COMPANY_FORMS = ("ООО", "АО", "ПАО", "ЗАО", "ИП")
COMPANY_WORDS = ("Вектор", "Заря", "Север", "Гранит", "Ладога", "Орбита", "Восход", "Кедр", "Сфера", "Тайга")
FIRST_NAMES = ("Анна", "Борис", "Вера", "Глеб", "Дарья", "Егор", "Зоя", "Илья", "Кира", "Лев")
LAST_NAMES = ("Белов", "Волков", "Гусев", "Зайцев", "Котов", "Лебедев", "Морозов", "Орлов", "Соколов", "Титов")

_TWO_POW_32 = 4294967296.0


def draw(seed: int, key: Column, field: str) -> Column:
    """A uniform draw in [0, 1) from ``(seed, key, field)``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field)))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def pick(values: tuple[str, ...], u: Column) -> Column:
    """One of ``values`` chosen by a draw."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def uuid_text(seed: int, key: Column, field: str, unique: bool = False) -> Column:
    """A lower-case 8-4-4-4-12 hex id; with ``unique`` the last 16 digits are the key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field)))
    tail = F.lpad(F.lower(F.hex(key.cast("bigint"))), 16, "0") if unique else F.substring(h, 17, 16)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(tail, 1, 4),
        F.substring(tail, 5, 12),
    )


def _numbered_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue rows numbered 0..n-1 by product id (the catalogue is small)."""
    w = Window.orderBy("product_id")
    return catalog.select((F.row_number().over(w) - 1).alias("_pick"), "product_id", "name", "category", "price")


def _with_products(spark: SparkSession, n: int, seed: int, catalog: DataFrame) -> DataFrame:
    numbered = _numbered_catalog(catalog)
    size = numbered.count()
    if size == 0:
        raise ValueError("the catalogue is empty")
    keys = spark.range(n).select(F.col("id").alias("key"))
    keys = keys.withColumn("_pick", F.floor(draw(seed, F.col("key"), "product") * size).cast("int"))
    return join_small(keys, numbered, ["_pick"]).drop("_pick")


def _event_time(seed: int, start: dt.datetime, end: dt.datetime) -> Column:
    span = int((end - start).total_seconds())
    if span <= 0:
        raise ValueError("empty time range")
    offset = F.floor(draw(seed, F.col("key"), "event_time") * span).cast("bigint")
    return wire_time(F.timestamp_seconds(F.unix_seconds(timestamp_literal(start)) + offset))


def build_sales(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """``n`` sale records over ``catalog`` (one row per product) in the sales wire shape."""
    base = _with_products(spark, n, seed, catalog)
    key = F.col("key")
    price_cents = F.round(F.col("price") * 100).cast("bigint")
    total_cents = F.round(price_cents * (F.lit(1.0) - F.lit(0.3) * draw(seed, key, "total"))).cast("bigint")
    return base.select(
        "key",
        uuid_text(seed, key, "event_id", unique=True).alias("event_id"),
        F.lit("sale").alias("event_type"),
        _event_time(seed, start, end).alias("event_time"),
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        (F.floor(draw(seed, key, "quantity") * 5) + 1).cast("bigint").alias("quantity"),
        (price_cents / F.lit(100.0)).alias("price"),
        (F.floor(draw(seed, key, "discount") * 31) / F.lit(100.0)).alias("discount"),
        (total_cents / F.lit(100.0)).alias("total"),
        (F.floor(draw(seed, key, "store_id") * 10) + 1).cast("bigint").alias("store_id"),
        (F.floor(draw(seed, key, "cashier_id") * 20) + 1).cast("bigint").alias("cashier_id"),
        uuid_text(seed, key, "customer_id").alias("customer_id"),
    )


def build_stock_movements(
    spark: SparkSession,
    catalog: DataFrame,
    n: int,
    seed: int,
    start: dt.datetime,
    end: dt.datetime,
    warehouses: tuple[str, ...] = DEFAULT_WAREHOUSES,
) -> DataFrame:
    """``n`` movement records over ``catalog`` in the warehouse wire shape."""
    base = _with_products(spark, n, seed, catalog)
    key = F.col("key")
    company = F.concat(
        pick(COMPANY_FORMS, draw(seed, key, "source_form")),
        F.lit(" «"),
        pick(COMPANY_WORDS, draw(seed, key, "source_word")),
        F.lit("»"),
    )
    person = F.concat_ws(
        " ", pick(FIRST_NAMES, draw(seed, key, "first_name")), pick(LAST_NAMES, draw(seed, key, "last_name"))
    )
    return base.select(
        "key",
        uuid_text(seed, key, "event_id", unique=True).alias("event_id"),
        F.lit("stock_movement").alias("event_type"),
        _event_time(seed, start, end).alias("event_time"),
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        pick(warehouses, draw(seed, key, "warehouse")).alias("warehouse"),
        (F.floor(draw(seed, key, "quantity") * 100) + 1).cast("int").alias("quantity"),
        pick(MOVEMENT_TYPES, draw(seed, key, "movement_type")).alias("movement_type"),
        company.alias("source"),
        person.alias("responsible"),
    )


def route_events(df: DataFrame, key: str, seed: int, sales_share: float = 0.7) -> DataFrame:
    """Add ``topic``: ``sales`` for a ``sales_share`` of keys, else ``warehouse``."""
    u = draw(seed, F.col(key), "topic")
    return df.withColumn("topic", F.when(u < sales_share, F.lit("sales")).otherwise(F.lit("warehouse")))


def wire_messages(records: DataFrame) -> DataFrame:
    """Records as JSON wire messages (the ``key`` column is not sent)."""
    fields = [c for c in records.columns if c != "key"]
    return records.select("key", F.to_json(F.struct(*fields)).alias("value"))
