import collections
import datetime as dt

import duckdb
from tillflow.plans import catalog, feed
from tests.helpers import naive_utc


def test_entry_in_effect_matches_brute_force(spark, sf0001):
    got = {
        (r.topic_partition, r.msg_offset, r.line_no): naive_utc(r.drawn_at)
        for r in catalog.enrich_with_product(spark, sf0001).collect()
    }
    products = [
        (p, naive_utc(d)) for p, d in duckdb.sql(f"select product_id, drawn_at from '{sf0001}/products.parquet'").fetchall()
    ]
    lines = feed.sale_lines(spark, sf0001).where("outcome = 'accepted'").select(
        "topic_partition", "msg_offset", "line_no", "sent_at", "product_id"
    ).collect()
    expected = {}
    for r in lines:
        draws = [d for p, d in products if p == r.product_id and d <= naive_utc(r.sent_at)]
        if draws:
            expected[(r.topic_partition, r.msg_offset, r.line_no)] = max(draws)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == v


def test_current_catalog_is_latest_draw(spark, sf0001):
    got = {r.product_id: naive_utc(r.drawn_at) for r in catalog.current_catalog(spark, sf0001).collect()}
    rows = duckdb.sql(f"select product_id, max(drawn_at) from '{sf0001}/products.parquet' group by 1").fetchall()
    assert got == {p: naive_utc(d) for p, d in rows}


def test_duplicate_payloads_match_brute_force(spark, sf0001):
    got = sorted(tuple(r) for r in feed.duplicate_messages(spark, sf0001).collect())
    expected = []
    for topic, table in (("sales", "sales_messages"), ("warehouse", "warehouse_messages")):
        groups = collections.defaultdict(list)
        for p, o, v in duckdb.sql(f"select topic_partition, msg_offset, value from '{sf0001}/{table}.parquet'").fetchall():
            if v is not None:
                groups[v].append((p, o))
        expected += [(topic, *min(g), len(g)) for g in groups.values() if len(g) >= 2]
    assert got == sorted(expected)


def test_mismatch_rates_add_up(spark, sf0001):
    rates = catalog.catalog_mismatch_rates(spark, sf0001).collect()
    assert sum(r.sales for r in rates) == catalog.enrich_with_product(spark, sf0001).count()
    assert sum(r.mismatched for r in rates) == catalog.price_mismatches(spark, sf0001).count()
    assert all(0.0 <= r.mismatch_share <= 1.0 and r.price_mismatched <= r.mismatched for r in rates)
