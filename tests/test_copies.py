"""Stored tables put right, and widened by a column, with each row as often as it should be there."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import messages, sale
from tillflow.operators import decode as D
from tillflow.operators.normalize import normalize_sales
from tillflow.plans.storage import add_sales_channel, new_store, repair_table, sales_with_channel
from tillflow.schemas import SALES_TABLE


def lines(spark, values):
    return D.decode_sale_lines(messages(spark, values))


def sales(spark, ids, month=1, clock="2024-05-01 00:00:00"):
    values = [sale(event_id=i, event_time=f"2024-{month:02}-05 10:00:00") for i in ids]
    return normalize_sales(lines(spark, values), clock=clock)


def counts(rows, *columns):
    return Counter(tuple(r) for r in rows.select(*columns).collect())


def test_a_table_is_repaired_once(spark):
    store = new_store(spark)
    store.append(SALES_TABLE, sales(spark, ["twice", "kept", "kept", "often", "often", "unknown"]))
    store.append(SALES_TABLE, sales(spark, ["often"], clock="2024-06-01 00:00:00"))
    store.append(SALES_TABLE, sales(spark, ["right"], month=2))
    untouched = store.loads(SALES_TABLE)[202402]
    expected = sales(spark, ["twice", "twice", "kept", "kept", "often"]).unionByName(sales(spark, ["right"], month=2))
    expected = expected.unionByName(sales(spark, ["new"], month=3))
    report = repair_table(spark, store, SALES_TABLE, expected)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(202401, 7, 1, 3, 5), (202402, 1, 0, 0, 1), (202403, 0, 1, 0, 1)]
    found = store.scan(SALES_TABLE)
    assert counts(found, "event_id") == counts(expected, "event_id")
    # The copy stored first stays.
    assert found.where("event_id = 'often'").select(F.month("processing_time")).first()[0] == 5
    assert store.loads(SALES_TABLE)[202402] == untouched
    loads = store.loads(SALES_TABLE)
    again = repair_table(spark, store, SALES_TABLE, expected)
    assert {(r["missing_rows"], r["surplus_rows"]) for r in again.collect()} == {(0, 0)} and store.loads(SALES_TABLE) == loads


def test_a_month_with_surplus_rows_only_becomes_empty(spark):
    store = new_store(spark)
    store.append(SALES_TABLE, sales(spark, ["stray"]))
    store.append(SALES_TABLE, sales(spark, ["a"], month=2))
    report = repair_table(spark, store, SALES_TABLE, sales(spark, ["a"], month=2))
    assert [tuple(r)[1:] for r in report.collect()] == [(202402, 1, 0, 0, 1)]
    assert counts(store.scan(SALES_TABLE), "event_id") == {("a",): 1}


def test_the_channel_is_added_to_stored_sales(spark):
    escaped = sale(event_id="escaped", channel="app").replace('"channel"', '"\\u0063hannel"')
    earlier = [sale(event_id="web", channel=" Web "), sale(event_id="web", channel=" Web "), sale(event_id="web"), sale(event_id="none"), escaped]
    later = [sale(event_id="number", channel=7), sale(event_id="other", Channel="app"), sale(event_id="shop", channel="shop")]
    old, new = (sales_with_channel(lines(spark, values)) for values in (earlier, later))
    store = new_store(spark)
    store.append(SALES_TABLE, old.drop("channel"))
    names = f"SELECT event_id, price, event_month FROM {store.qualified(SALES_TABLE)}"
    before = Counter(map(tuple, spark.sql(names).collect()))
    expected = {
        ("web", " Web "): 2, ("web", None): 1, ("none", None): 1, ("escaped", "app"): 1,
        ("number", None): 1, ("other", None): 1, ("shop", "shop"): 1,
    }
    for _ in range(2):
        add_sales_channel(store, old, new)
        assert counts(store.scan(SALES_TABLE), "event_id", "channel") == expected
        assert before <= Counter(map(tuple, spark.sql(names).collect()))
    # Loads that know nothing of the channel can still be added.
    store.append(SALES_TABLE, sales(spark, ["plain"]))
    store.merge_loads(SALES_TABLE)
    assert counts(store.scan(SALES_TABLE), "event_id", "channel") == expected | {("plain", None): 1}
