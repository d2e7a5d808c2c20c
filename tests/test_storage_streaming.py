import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tillflow.operators.aggregates import hourly_sales_history, recent_sales, stock_flow
from tillflow.operators.normalize import normalize_sales
from tillflow.operators.windows import trailing_window
from tillflow.plans import dashboard, feed, storage
from tillflow.schemas import MESSAGE_SCHEMA, SALES_TABLE
from tillflow.sources.tables import TableStore, read_table
from tillflow.streaming import aggregates as SA
from tests.helpers import  sale

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 11, 30, 23, 30, tzinfo=UTC)


def _content(df):
    cols = [c for c in df.columns if c != "processing_time"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_write_round_trip_and_append(spark, workdir, sf0001):
    store = TableStore(spark, f"{workdir}/store", database="round_trip_db")
    rows = feed.stored_sales(spark, sf0001)
    store.append(SALES_TABLE, rows)
    assert store.list_tables() == ["sales"]
    assert _content(store.scan(SALES_TABLE)) == _content(rows)
    store.append(SALES_TABLE, rows)
    assert store.scan(SALES_TABLE).count() == 2 * rows.count()


def test_trailing_window_prunes_months(spark, workdir, sf0001):
    store = storage.ingest_batch(spark, sf0001, storage.new_store(spark, "prune"), tables=(SALES_TABLE,))
    window = trailing_window(store.scan(SALES_TABLE), AS_OF, 1)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan and "202611" in plan
    expected = feed.stored_sales(spark, sf0001).where(F.col("event_time") >= F.lit("2026-11-29 23:30:00").cast("timestamp"))
    assert _content(window) == _content(expected)


def test_cluster_keeps_rows_and_orders_files(spark, workdir, sf0001):
    store = storage.ingest_batch(spark, sf0001, storage.new_store(spark, "cluster"))
    paths = storage.cluster_store(spark, store, f"{workdir}/clustered")
    for name, path in paths.items():
        assert _content(read_table(spark, path, name)) == _content(store.scan(name))
        for root, _dirs, files in os.walk(path):
            for f in files:
                if f.endswith(".parquet"):
                    t = pq.read_table(os.path.join(root, f), columns=["event_time", "product_id"]).to_pylist()
                    keys = [(r["event_time"], r["product_id"]) for r in t]
                    assert keys == sorted(keys)


def _landing(spark, workdir, values_per_file, folder="sales_messages", start=0):
    offset = start
    for values in values_per_file:
        rows = [(0, offset + i, dt.datetime(2024, 1, 31, tzinfo=UTC), v) for i, v in enumerate(values)]
        offset += len(values)
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/landing/{folder}")
    return offset


BATCH_ONE = [sale(event_id="a"), "{bad", sale(event_id="b", event_time="2020-05-01 00:00:00")]
BATCH_TWO = [sale(event_id="c") + "\n" + sale(event_id="d"), sale(event_id="a"), "  "]
