import datetime as dt
import decimal

import duckdb
import pytest

from tillflow.plans import catalog, consumers, feed

TABLES = ("sales_messages", "warehouse_messages", "products", "offset_commits")

CASES = [
    ("resume_from_commits", consumers.resume_from_commits, consumers.RESUME_FROM_COMMITS_SQL),
    ("consumer_lag", consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    ("commit_gaps", consumers.commit_gaps, consumers.COMMIT_GAPS_SQL),
    ("offset_rewinds", consumers.offset_rewinds, consumers.OFFSET_REWINDS_SQL),
    ("current_catalog", catalog.current_catalog, catalog.CURRENT_CATALOG_SQL),
    ("duplicate_messages", feed.duplicate_messages, feed.DUPLICATE_MESSAGES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_expected_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.sql(sql)
    got = job(spark, folder)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())


from tillflow.plans import dashboard  # noqa: E402

AS_OF = dt.datetime(2026, 11, 30, 23, 30, tzinfo=dt.timezone.utc)

DASHBOARD_CASES = [
    ("hourly_sales", lambda s, d: dashboard.hourly_sales(s, d, as_of=AS_OF), dashboard.HOURLY_SALES_SQL),
    ("stock_flow", lambda s, d: dashboard.stock_flow(s, d, as_of=AS_OF), dashboard.STOCK_FLOW_SQL),
    ("top_stock_movers", lambda s, d: dashboard.top_stock_movers(s, d, as_of=AS_OF), dashboard.TOP_STOCK_MOVERS_SQL),
    ("recent_sales", dashboard.recent_sales, dashboard.RECENT_SALES_SQL),
    ("hourly_sales_history", dashboard.hourly_sales_history, dashboard.HOURLY_SALES_HISTORY_SQL),
    ("sales_totals", dashboard.sales_totals, dashboard.SALES_TOTALS_SQL),
    ("daily_stock_flow", dashboard.daily_stock_flow, dashboard.DAILY_STOCK_FLOW_SQL),
    ("product_ledger", dashboard.product_ledger, dashboard.PRODUCT_LEDGER_SQL),
    (
        "sales_by_store_and_category",
        dashboard.sales_by_store_and_category,
        dashboard.SALES_BY_STORE_AND_CATEGORY_SQL,
    ),
    ("table_counts", dashboard.table_counts, dashboard.TABLE_COUNTS_SQL),
    ("month_partition_counts", feed.month_partition_counts, feed.MONTH_PARTITION_COUNTS_SQL),
    ("decode_sales", feed.decode_sales, feed.DECODE_SALES_SQL),
    ("decode_stock_movements", feed.decode_stock_movements, feed.DECODE_STOCK_MOVEMENTS_SQL),
    ("split_sales_rejects", feed.split_sales_rejects, feed.SPLIT_SALES_REJECTS_SQL),
    ("split_movement_rejects", feed.split_movement_rejects, feed.SPLIT_MOVEMENT_REJECTS_SQL),
    ("reject_summary", feed.reject_summary, feed.REJECT_SUMMARY_SQL),
    ("classify_movement", feed.classify_movement, feed.CLASSIFY_MOVEMENT_SQL),
    ("late_events", feed.late_events, feed.LATE_EVENTS_SQL),
    ("parse_event_time", feed.parse_event_time, feed.PARSE_EVENT_TIME_SQL),
    ("recent_sales_feed", dashboard.recent_sales_feed, dashboard.RECENT_SALES_FEED_SQL),
    (
        "empty_if_missing",
        lambda s, d: dashboard.empty_if_missing(s, d, as_of=AS_OF),
        dashboard.EMPTY_IF_MISSING_SQL,
    ),
    ("repeated_event_ids", feed.repeated_event_ids, feed.REPEATED_EVENT_IDS_SQL),
    ("event_time_spellings", feed.event_time_spellings, feed.EVENT_TIME_SPELLINGS_SQL),
    ("to_money", feed.to_money, feed.TO_MONEY_SQL),
    ("dedupe_sales", feed.dedupe_sales, feed.DEDUPE_SALES_SQL),
    (
        "stamp_processing_time",
        lambda s, d: feed.stamp_processing_time(s, d, clock=dt.datetime(2026, 12, 1, 0, 0, 0, 750000, tzinfo=dt.timezone.utc)),
        feed.STAMP_PROCESSING_TIME_SQL,
    ),
    ("enrich_with_product", catalog.enrich_with_product, catalog.ENRICH_WITH_PRODUCT_SQL),
    ("price_mismatches", catalog.price_mismatches, catalog.PRICE_MISMATCHES_SQL),
    ("rebuild_catalog", catalog.rebuild_catalog, catalog.REBUILD_CATALOG_SQL),
    (
        "warehouse_stock_flow",
        lambda s, d: dashboard.warehouse_stock_flow(s, d, as_of=AS_OF),
        dashboard.WAREHOUSE_STOCK_FLOW_SQL,
    ),
]


@pytest.mark.parametrize("name, job, sql", DASHBOARD_CASES, ids=[c[0] for c in DASHBOARD_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_dashboard_job_matches_expected_sql(spark, data_root, scale, name, job, sql):
    test_job_matches_expected_sql(spark, data_root, scale, name, job, sql)
