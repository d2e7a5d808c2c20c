"""Declared schemas of the feed: raw messages, wire events and stored tables.

Nothing in the library infers a schema; every read and every decode uses one
of these constants.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(9, 2)
REVENUE = DecimalType(19, 2)

# Topic names and the stored tables they feed.
SALES_TOPIC = "sales"
WAREHOUSE_TOPIC = "warehouse"
SALES_TABLE = "sales"
MOVEMENTS_TABLE = "stock_movements"

# A message as a consumer receives it from a topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# The product catalogue, one row per product per catalogue draw.
PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("base_cost", DoubleType()),
        StructField("drawn_at", TimestampType()),
    ]
)

# Consumer-group offset commits.
COMMITS_SCHEMA = StructType(
    [
        StructField("group_name", StringType()),
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_time", TimestampType()),
    ]
)

# Wire fields of a sale message, in declared order, by JSON kind.
SALE_TEXT_FIELDS = ("event_id", "event_type", "event_time", "product_name", "category", "customer_id")
SALE_INT_FIELDS = ("product_id", "quantity", "store_id", "cashier_id")
SALE_MONEY_FIELDS = ("price", "discount", "total")
SALE_WIRE_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "price",
    "discount",
    "total",
    "store_id",
    "cashier_id",
    "customer_id",
)

MOVEMENT_TEXT_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "product_name",
    "category",
    "warehouse",
    "movement_type",
    "source",
    "responsible",
)
MOVEMENT_INT_FIELDS = ("product_id", "quantity")
MOVEMENT_WIRE_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "product_id",
    "product_name",
    "category",
    "warehouse",
    "quantity",
    "movement_type",
    "source",
    "responsible",
)

SALE_WIRE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", StringType()),
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("total", DoubleType()),
        StructField("store_id", LongType()),
        StructField("cashier_id", LongType()),
        StructField("customer_id", StringType()),
    ]
)

MOVEMENT_WIRE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", StringType()),
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("warehouse", StringType()),
        StructField("quantity", IntegerType()),
        StructField("movement_type", StringType()),
        StructField("source", StringType()),
        StructField("responsible", StringType()),
    ]
)

SALES_TABLE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("discount", MONEY),
        StructField("total", MONEY),
        StructField("store_id", LongType()),
        StructField("cashier_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("processing_time", TimestampType()),
        StructField("event_month", IntegerType()),
    ]
)

MOVEMENTS_TABLE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_time", TimestampType()),
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("warehouse", StringType()),
        StructField("quantity", IntegerType()),
        StructField("movement_type", StringType()),
        StructField("source", StringType()),
        StructField("responsible", StringType()),
        StructField("processing_time", TimestampType()),
        StructField("event_month", IntegerType()),
    ]
)

# Lines set aside by ingest, with the reason they could not be stored.
REJECTS_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("line_no", IntegerType()),
        StructField("sent_at", TimestampType()),
        StructField("line", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

TABLE_SCHEMAS = {SALES_TABLE: SALES_TABLE_SCHEMA, MOVEMENTS_TABLE: MOVEMENTS_TABLE_SCHEMA}

STATUS_SCHEMA = StructType(
    [
        StructField("tables_exist", BooleanType()),
        StructField("existing_tables", ArrayType(StringType())),
        StructField("sales_count", LongType()),
        StructField("stock_count", LongType()),
        StructField("status", StringType()),
    ]
)
