"""Stored-table jobs: batch ingest, table writes and the clustered rewrite.

Working tables go under the session's shared folder (``spark.checkpoint.dir``),
in a new folder per run, so a job never writes over data it did not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import session
from tillflow.functions import json_fields as J
from tillflow.operators.copies import fill_from, reconcile, repeat_rows
from tillflow.operators.decode import KEY, decode_movement_lines, decode_sale_lines
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements, processing_time
from tillflow.operators.quality import first_copy_per_event
from tillflow.plans.feed import stored_movements, stored_sales
from tillflow.schemas import MOVEMENTS_TABLE, SALES_TABLE
from tillflow.sources.messages import read_messages, spread, table_path
from tillflow.sources.tables import TableStore, read_table, rewrite_clustered


#: Message table of each stored table, and how its messages become rows.
TOPICS = {
    SALES_TABLE: ("sales_messages", decode_sale_lines, normalize_sales),
    MOVEMENTS_TABLE: ("warehouse_messages", decode_movement_lines, normalize_stock_movements),
}


def new_store(spark: SparkSession, label: str = "store") -> TableStore:
    """An empty table store in a fresh folder with its own catalog database."""
    root = session.fresh_dir(spark, label)
    return TableStore(spark, root, database=f"retail_{uuid.uuid4().hex[:12]}")


def ingest_batch(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    tables: tuple[str, ...] = (SALES_TABLE, MOVEMENTS_TABLE),
) -> TableStore:
    """Decode, normalise and append the topic tables to a store (a new one by default)."""
    session.configure(spark)
    store = store or new_store(spark)
    if SALES_TABLE in tables:
        store.append(SALES_TABLE, stored_sales(spark, tables_dir))
    if MOVEMENTS_TABLE in tables:
        store.append(MOVEMENTS_TABLE, stored_movements(spark, tables_dir))
    return store


def write_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the normalised sales to a new sales table and read it back."""
    store = ingest_batch(spark, tables_dir, tables=(SALES_TABLE,))
    return store.scan(SALES_TABLE)


def write_stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the normalised movements to a new movements table and read it back."""
    store = ingest_batch(spark, tables_dir, tables=(MOVEMENTS_TABLE,))
    return store.scan(MOVEMENTS_TABLE)


def cluster_store(spark: SparkSession, store: TableStore, target_root: str) -> dict[str, str]:
    """Rewrite both tables of a store, clustered by time, under ``target_root``."""
    out = {}
    for name in (SALES_TABLE, MOVEMENTS_TABLE):
        rows = store.scan(name)
        if rows is None:
            continue
        path = f"{target_root.rstrip('/')}/{name}"
        rewrite_clustered(rows, path)
        out[name] = path
    return out


def cluster_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both tables, rewrite them sorted by time, and read back the sales table."""
    store = ingest_batch(spark, tables_dir)
    paths = cluster_store(spark, store, session.fresh_dir(spark, "clustered"))
    return read_table(spark, paths[SALES_TABLE], SALES_TABLE)


def staged(rows: DataFrame) -> DataFrame:
    """``rows``, written to a new folder and read from there. For rows that are used more than once and costly to decode."""
    folder = session.fresh_dir(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_sales_month(spark: SparkSession, tables_dir: str, month: int = 202610) -> DataFrame:
    """Store all sales, then rebuild one month of them without repeated events; the table as it is afterwards."""
    session.configure(spark)
    store, arrival = new_store(spark), ("sent_at", *KEY)
    messages = read_messages(spark, table_path(tables_dir, "sales_messages"))
    rows = staged(normalize_sales(decode_sale_lines(spread(messages)), keep=arrival))
    store.append(SALES_TABLE, rows)
    rebuild_month(store, rows.drop(*arrival), first_copy_per_event(rows, arrival), month)
    return store.scan(SALES_TABLE)


def rebuild_month(store: TableStore, sales: DataFrame, first_copies: DataFrame, month: int) -> None:
    """Replace a month of the sales table by its first copies, and its sales without an id, which can't be told apart.

    The files of other months aren't touched.
    """
    unnamed = sales.where(F.col("event_id") == "")
    rows = first_copies.withColumn("processing_time", processing_time()).unionByName(unnamed)
    loads = store.loads(SALES_TABLE)
    store.replace_loads(SALES_TABLE, {month: loads.get(month, [])}, rows.where(F.col("event_month") == month))


def merge_small_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both topics in a load per day, as ingest does, then fold each month into one sorted load.

    One row per table and month: the loads before and after, and the rows and units read afterwards.
    """
    session.configure(spark)
    store, results = new_store(spark), []
    for table, (name, decode, normalize) in TOPICS.items():
        messages = read_messages(spark, table_path(tables_dir, name))
        rows = normalize(decode(spread(messages)), keep=("sent_at",)).withColumn("load_id", F.date_format("sent_at", "'day'yyyyMMdd"))
        store.append_loads(table, rows)
        before = store.loads(table)
        store.merge_loads(table)
        after = store.loads(table)
        counts = spark.createDataFrame(
            [(month, len(loads), len(after[month])) for month, loads in before.items()],
            "event_month int, loads_before bigint, loads_after bigint",
        )
        found = store.scan(table).groupBy("event_month").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("quantity").cast("bigint").alias("total_quantity")
        )
        results.append(counts.join(found, "event_month").select(F.lit(table).alias("table_name"), "*"))
    return results[0].unionByName(results[1])


def repair_table(spark: SparkSession, store: TableStore, name: str, expected: DataFrame) -> DataFrame:
    """Make a stored table hold the rows of ``expected``, as often as they are there; processing times aside.

    Months that are right aren't touched. One row per month of the repaired table: the rows stored before, the copies
    that were missing or surplus, and the rows found afterwards.
    """
    folder, copies = session.fresh_dir(spark, f"repair-{name}"), reconcile(store.scan(name), expected)
    copies.write.partitionBy("event_month").parquet(folder)
    rows = spark.read.schema(copies.schema).parquet(folder)
    change = F.col("final") - F.col("stored")
    changes = rows.groupBy("event_month").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(change, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-change, F.lit(0))).alias("surplus_rows"),
    )
    wrong = [r["event_month"] for r in changes.where("missing_rows + surplus_rows > 0").select("event_month").collect()]
    if wrong:
        loads = store.loads(name)
        right = repeat_rows(rows.where(F.col("event_month").isin(wrong)).drop("stored"), "final")
        store.replace_loads(name, {month: loads.get(month, []) for month in wrong}, right)
    after = store.scan(name).groupBy("event_month").agg(F.count(F.lit(1)).alias("final_rows"))
    return changes.join(after, "event_month").select(
        F.lit(name).alias("table_name"), "event_month", "stored_rows", "missing_rows", "surplus_rows", "final_rows"
    )


#: The load that begins to store the channel. It is named like that of a stream, so merges leave it apart.
CHANNEL_LOAD = "sales-with-channel-0"


def sales_with_channel(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded sale lines as stored rows, with the text of their field ``channel``; null if it isn't a text."""
    # Few lines have the field, and only those are parsed once more. Its name may be written with escapes.
    may_have = F.col("line").contains("channel") | F.col("line").contains("\\u")
    parsed = F.when(may_have, J.wrapped_json(F.col("line")))
    channel = F.when(J.is_text(J.type_name(parsed, "channel")), J.text_value(parsed, "channel"))
    return normalize_sales(lines.withColumn("channel", channel), keep=("channel", *keep))


def add_sales_channel(store: TableStore, stored: DataFrame, new: DataFrame) -> None:
    """Widen the sales table by the channel, fill it in for the rows already there, and append new sales with theirs.

    ``stored`` and ``new`` are rows of ``sales_with_channel``: those of the messages loaded before, and the later ones.
    It can be run again after a failure, with the same rows.
    """
    store.add_column(SALES_TABLE, "channel", "string")
    loads = {month: [load for load in ids if load != CHANNEL_LOAD] for month, ids in store.loads(SALES_TABLE).items()}
    loads = {month: ids for month, ids in loads.items() if ids}
    if loads:
        store.replace_loads(SALES_TABLE, loads, fill_from(store.scan_loads(SALES_TABLE, loads), stored, "channel"))
    store.append(SALES_TABLE, new, CHANNEL_LOAD)
