"""Dashboard jobs: hourly sales, stock movers, latest sales, their shapes and status.

The figures are computed from the rows the stored tables hold after ingest of
the topic tables in ``tables_dir``; the same operators run unchanged on a
``TableStore`` scan in production (see ``dashboard_from_store``).
``as_of`` defaults to the query's current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow import session
from tillflow.operators import aggregates as A
from tillflow.operators import reports as R
from tillflow.operators.windows import trailing_window as _trailing_window
from tillflow.plans.feed import stored_movements, stored_sales
from tillflow.plans.storage import ingest_batch
from tillflow.schemas import MOVEMENTS_TABLE, SALES_TABLE
from tillflow.sources.tables import TableStore

AsOf = dt.datetime | str | None


def trailing_window(spark: SparkSession, tables_dir: str, as_of: AsOf = None, days: int = 1) -> DataFrame:
    """Stored sales of the last ``days`` before ``as_of``, read from the month-partitioned table.

    The sales are first written to a fresh table so that the window is a
    pruned scan: months before the cutoff's month are never read.
    """
    store = ingest_batch(spark, tables_dir, tables=(SALES_TABLE,))
    return _trailing_window(store.scan(SALES_TABLE), as_of, days)


def hourly_sales(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return A.hourly_sales(stored_sales(spark, tables_dir), as_of)


def stock_flow(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return A.stock_flow(stored_movements(spark, tables_dir), as_of)


def top_stock_movers(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return A.top_stock_movers(stored_movements(spark, tables_dir), as_of)


def recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recent_sales(stored_sales(spark, tables_dir))


def hourly_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_sales_history(stored_sales(spark, tables_dir))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_totals(stored_sales(spark, tables_dir))


def daily_stock_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_stock_flow(stored_movements(spark, tables_dir))


def warehouse_stock_flow(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return A.warehouse_stock_flow(stored_movements(spark, tables_dir), as_of)


def sales_by_store_and_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_by_store_and_category(stored_sales(spark, tables_dir))


def product_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_ledger(stored_sales(spark, tables_dir), stored_movements(spark, tables_dir))


def sales_series(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return R.sales_series(A.hourly_sales(stored_sales(spark, tables_dir), as_of))


def stock_series(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return R.stock_series(A.top_stock_movers(stored_movements(spark, tables_dir), as_of))


def recent_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recent_sales_feed(A.recent_sales(stored_sales(spark, tables_dir)))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.table_counts(spark, stored_sales(spark, tables_dir), stored_movements(spark, tables_dir))


def empty_if_missing(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, existing: tuple[str, ...] = (SALES_TABLE, MOVEMENTS_TABLE)
) -> DataFrame:
    """Dashboard result sizes, all zero unless both stored tables exist."""
    sales = stored_sales(spark, tables_dir) if SALES_TABLE in existing else None
    moves = stored_movements(spark, tables_dir) if MOVEMENTS_TABLE in existing else None
    return R.empty_if_missing(spark, sales, moves, as_of)


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status row of the store after a batch ingest of both topics."""
    store = ingest_batch(spark, tables_dir)
    return status_of_store(spark, store)


def status_of_store(spark: SparkSession, store: TableStore) -> DataFrame:
    """Table presence, counts and ``ready``/``waiting_for_data``; ``error`` if unlistable."""
    from pyspark.sql import functions as F

    from tillflow.schemas import STATUS_SCHEMA

    try:
        names = store.list_tables()
    except Exception:
        return spark.createDataFrame([(False, [], 0, 0, "error")], STATUS_SCHEMA)
    counts = R.table_counts(spark, store.scan(SALES_TABLE), store.scan(MOVEMENTS_TABLE))
    pivot = counts.agg(
        F.coalesce(F.max(F.when(F.col("table_name") == SALES_TABLE, F.col("row_count"))), F.lit(0)).alias("sales_count"),
        F.coalesce(F.max(F.when(F.col("table_name") == MOVEMENTS_TABLE, F.col("row_count"))), F.lit(0)).alias(
            "stock_count"
        ),
    )
    both = SALES_TABLE in names and MOVEMENTS_TABLE in names
    return pivot.select(
        F.lit(both).alias("tables_exist"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("existing_tables"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
        F.col("stock_count").cast("bigint").alias("stock_count"),
        F.when(F.col("sales_count") > 0, F.lit("ready")).otherwise(F.lit("waiting_for_data")).alias("status"),
    )


def dashboard_from_store(spark: SparkSession, store: TableStore, as_of: AsOf = None) -> DataFrame:
    """The three dashboard payloads read from stored tables at one ``as_of``."""
    session.configure(spark)
    return R.dashboard_payloads(store.scan(SALES_TABLE), store.scan(MOVEMENTS_TABLE), as_of, spark)


def dashboard_replay(
    spark: SparkSession,
    tables_dir: str,
    *,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """Hourly sales as seen at every full hour from ``start`` to ``end`` (UTC)."""
    return R.dashboard_replay(stored_sales(spark, tables_dir), start, end)


# Expected-result SQL (DuckDB dialect, input tables registered as views under their
# names) stating what the dashboard jobs return at as_of 2026-11-30 23:30:00 UTC.
from tillflow.plans.feed import STORED_MOVEMENTS_SQL_CTE, STORED_SALES_SQL_CTE  # noqa: E402

_AS_OF_SQL = "TIMESTAMPTZ '2026-11-30 23:30:00+00'"

HOURLY_SALES_SQL = STORED_SALES_SQL_CTE + f"""
SELECT date_trunc('hour', event_time) AS hour,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total) AS DECIMAL(19,2)) AS revenue
FROM accepted
WHERE event_time >= {_AS_OF_SQL} - INTERVAL 1 DAY
GROUP BY 1 ORDER BY 1
"""

STOCK_FLOW_SQL = STORED_MOVEMENTS_SQL_CTE + f"""
SELECT product_id,
       CAST(sum(CASE WHEN movement_type = 'supply' THEN quantity ELSE 0 END) AS BIGINT) AS incoming,
       CAST(sum(CASE WHEN movement_type IN ('relocation', 'write_off') THEN quantity ELSE 0 END) AS BIGINT) AS outgoing
FROM accepted
WHERE event_time >= {_AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY product_id
"""

TOP_STOCK_MOVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incoming + outgoing DESC, product_id) AS INTEGER) AS rank,
       product_id, incoming, outgoing
FROM ({STOCK_FLOW_SQL})
ORDER BY rank LIMIT 5
"""

RECENT_SALES_SQL = STORED_SALES_SQL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, event_id DESC) AS INTEGER) AS rank,
       product_id, quantity, price, event_time
FROM accepted
ORDER BY rank LIMIT 10
"""

HOURLY_SALES_HISTORY_SQL = STORED_SALES_SQL_CTE + """
SELECT date_trunc('hour', event_time) AS hour, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total) AS DECIMAL(19,2)) AS revenue
FROM accepted GROUP BY 1
"""

SALES_TOTALS_SQL = STORED_SALES_SQL_CTE + """
SELECT count(*) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(total), 0) AS DECIMAL(19,2)) AS revenue
FROM accepted
"""

DAILY_STOCK_FLOW_SQL = STORED_MOVEMENTS_SQL_CTE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, product_id,
       CAST(sum(CASE WHEN movement_type = 'supply' THEN quantity ELSE 0 END) AS BIGINT) AS incoming,
       CAST(sum(CASE WHEN movement_type IN ('relocation', 'write_off') THEN quantity ELSE 0 END) AS BIGINT) AS outgoing
FROM accepted GROUP BY 1, 2
"""

TABLE_COUNTS_SQL = (
    "SELECT * FROM (" + STORED_SALES_SQL_CTE + " SELECT 'sales' AS table_name, count(*) AS row_count FROM accepted)"
    + " UNION ALL SELECT * FROM ("
    + STORED_MOVEMENTS_SQL_CTE
    + " SELECT 'stock_movements' AS table_name, count(*) AS row_count FROM accepted)"
)

WAREHOUSE_STOCK_FLOW_SQL = STORED_MOVEMENTS_SQL_CTE + f"""
SELECT lower(nfc_normalize(regexp_replace(warehouse, '^\\s+|\\s+$', '', 'g'))) AS warehouse, product_id,
       CAST(sum(CASE WHEN movement_type = 'supply' THEN quantity ELSE 0 END) AS BIGINT) AS incoming,
       CAST(sum(CASE WHEN movement_type IN ('relocation', 'write_off') THEN quantity ELSE 0 END) AS BIGINT) AS outgoing
FROM accepted
WHERE event_time >= {_AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY 1, 2
"""

RECENT_SALES_FEED_SQL = STORED_SALES_SQL_CTE + """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, event_id DESC) AS INTEGER) AS rank,
       product_id, quantity, CAST(price AS DOUBLE) AS price,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') AS event_time
FROM accepted
ORDER BY rank LIMIT 10
"""

EMPTY_IF_MISSING_SQL = (
    "SELECT 'sales' AS result, count(*) AS row_count FROM (" + HOURLY_SALES_SQL + ")"
    + " UNION ALL SELECT 'stock' AS result, count(*) AS row_count FROM (" + TOP_STOCK_MOVERS_SQL + ")"
    + " UNION ALL SELECT 'recent_sales' AS result, count(*) AS row_count FROM (" + RECENT_SALES_SQL + ")"
)

# Expected-result SQL (DuckDB dialect).
_MONTH_SQL = "CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER)"

SALES_BY_STORE_AND_CATEGORY_SQL = STORED_SALES_SQL_CTE + f""",
folded AS (
    SELECT {_MONTH_SQL} AS event_month, store_id, lower(nfc_normalize(trim(category))) AS category, quantity, total
    FROM accepted
)
SELECT CASE grouping(event_month, store_id, category) WHEN 0 THEN 'category' WHEN 1 THEN 'store' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       event_month, store_id, category,
       count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total) AS DECIMAL(19,2)) AS revenue
FROM folded
GROUP BY ROLLUP (event_month, store_id, category)
HAVING count(*) > 0
"""

PRODUCT_LEDGER_SQL = (
    "WITH days AS (SELECT * FROM ("
    + STORED_SALES_SQL_CTE
    + """ SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS day, quantity AS sold, 0 AS incoming, 0 AS outgoing FROM accepted)
UNION ALL SELECT * FROM ("""
    + STORED_MOVEMENTS_SQL_CTE
    + """ SELECT product_id, CAST(timezone('UTC', event_time) AS DATE), 0,
       CASE WHEN movement_type = 'supply' THEN quantity ELSE 0 END,
       CASE WHEN movement_type IN ('relocation', 'write_off') THEN quantity ELSE 0 END FROM accepted)),
summed AS (
    SELECT product_id, day, CAST(sum(sold) AS BIGINT) AS sold, CAST(sum(incoming) AS BIGINT) AS incoming,
           CAST(sum(outgoing) AS BIGINT) AS outgoing
    FROM days GROUP BY product_id, day
)
SELECT *, CAST(sum(incoming - outgoing - sold) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS running_net
FROM summed
"""
)
