"""Loads that are merged or replaced while others read the table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import messages, sale
from tillflow.operators import decode as D
from tillflow.operators.normalize import normalize_sales
from tillflow.plans.storage import merge_small_loads, new_store, rebuild_month, replace_sales_month
from tillflow.schemas import SALES_TABLE

NAME = SALES_TABLE


def sales(spark, month, ids, day=5):
    values = [sale(event_id=i, event_time=f"2024-{month:02}-{day:02} 10:{n % 60:02}:00") for n, i in enumerate(ids)]
    return normalize_sales(D.decode_sale_lines(messages(spark, values)))


def stored(store):
    by_name = store.spark.sql(f"SELECT event_id FROM {store.qualified(NAME)}")
    assert Counter(map(tuple, by_name.collect())) == Counter((r["event_id"],) for r in store.scan(NAME).collect())
    return sorted(r["event_id"] for r in by_name.collect())


def test_loads_are_merged_and_later_ones_appended(spark):
    store = new_store(spark)
    for i in range(3):
        store.append(NAME, sales(spark, 1, [f"a{i}", "same"], 9 - i).unionByName(sales(spark, 2, [f"b{i}"])))
    for batch in range(2):
        store.append(NAME, sales(spark, 1, [f"s{batch}"]), f"query-{batch}")
    before = stored(store)
    assert {month: len(x) for month, x in store.loads(NAME).items()} == {202401: 5, 202402: 3}
    store.merge_loads(NAME)
    # The newest load of the stream may be written again, and stays apart.
    assert {month: len(x) for month, x in store.loads(NAME).items()} == {202401: 2, 202402: 1} and stored(store) == before
    store.append(NAME, sales(spark, 1, ["s1"]), "query-1")
    assert stored(store) == before
    loads = store.loads(NAME)
    store.merge_loads(NAME)
    assert store.loads(NAME) == loads and stored(store) == before
    store.append(NAME, sales(spark, 3, ["c"]))
    assert stored(store) == sorted([*before, "c"])


@pytest.mark.parametrize("step", ["_insert", "_drop_hidden"])
def test_a_merge_that_breaks_off_leaves_the_table_whole(spark, monkeypatch, step):
    store = new_store(spark)
    store.append(NAME, sales(spark, 1, ["a", "b"]))
    store.append(NAME, sales(spark, 1, ["c"]))
    whole, calls = getattr(store, step), []

    def broken(*args):
        calls.append(stored(store))
        if step == "_insert" or len(calls) > 1:
            if step == "_insert":
                whole(*args)
            raise RuntimeError("lost")
        whole(*args)

    monkeypatch.setattr(store, step, broken)
    with pytest.raises(RuntimeError):
        store.merge_loads(NAME)
    monkeypatch.undo()
    assert calls[-1] == stored(store) == ["a", "b", "c"]
    store.append(NAME, sales(spark, 1, ["d"]))
    store.merge_loads(NAME)
    assert stored(store) == ["a", "b", "c", "d"] and len(store.loads(NAME)[202401]) == 1


def test_merged_months_are_sorted(spark):
    store = new_store(spark)
    for day in (7, 3, 5):
        store.append(NAME, sales(spark, 1, map(str, range(300)), day))
    store.merge_loads(NAME)
    files = store.scan(NAME).select(F.input_file_name().alias("file"), "event_time", F.monotonically_increasing_id().alias("at"))
    rows = files.orderBy("at").collect()
    for name in {r["file"] for r in rows}:
        times = [r["event_time"] for r in rows if r["file"] == name]
        assert times == sorted(times)


def test_one_month_is_replaced(spark):
    store = new_store(spark)
    rows = sales(spark, 1, ["a", "a", "", ""]).unionByName(sales(spark, 2, ["b", "b"]))
    store.append(NAME, rows)
    kept = store.loads(NAME)[202402]
    for _ in range(2):
        rebuild_month(store, rows, rows.dropDuplicates(["event_id"]).where("event_id <> ''").drop("processing_time"), 202401)
        assert stored(store) == ["", "", "a", "b", "b"] and store.loads(NAME)[202402] == kept
    rebuild_month(store, rows, rows.drop("processing_time"), 202407)
    assert stored(store) == ["", "", "a", "b", "b"]


def test_jobs_on_the_feed(spark, sf0001):
    merged = merge_small_loads(spark, sf0001).collect()
    assert {r["loads_after"] for r in merged} == {1} and max(r["loads_before"] for r in merged) > 20
    rebuilt = replace_sales_month(spark, sf0001)
    october = rebuilt.where("event_month = 202610 and event_id <> ''")
    assert october.count() == october.select("event_id").distinct().count()
    total = sum(r["row_count"] for r in merged if r["table_name"] == NAME and r["event_month"] != 202610)
    assert rebuilt.where("event_month <> 202610").count() == total
