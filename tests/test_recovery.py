"""Rejected lines read again, field profiles and ledgers on small hand-made feeds."""

import json

import pytest

from tests.helpers import messages, movement, sale
from tillflow.operators import decode as D
from tillflow.operators.recovery import mended_line
from tillflow.plans.recovery import recover_quarantine
from tillflow.plans.storage import new_store
from tillflow.sources.quarantine import Quarantine

FIELDS = (("event_id", "event_time"), ("quantity",), ("price",))


@pytest.mark.parametrize(
    "sent, mended",
    [
        ('{"event_id": 12.50}', {"event_id": "12.50"}),
        ('{"event_id": 1e3, "event_id": 7}', {"event_id": "7"}),
        ('{"price": " 19.90\\n"}', {"price": 19.9}),
        ('{"price": "1,5"}', {"price": "1,5"}),
        ('{"price": "NaN"}', {"price": "NaN"}),
        ('{"quantity": 2.0}', {"quantity": 2}),
        ('{"quantity": "3e2"}', {"quantity": 300}),
        ('{"quantity": "-0.0"}', {"quantity": 0}),
        ('{"quantity": 2.5}', {"quantity": 2.5}),
        ('{"quantity": 1e-999999999}', {"quantity": 0.0}),
        ('{"quantity": 1e999999999}', {"quantity": int("9" * 40)}),
        ('{"quantity": "٣"}', {"quantity": "٣"}),
        ('{"quantity": true, "event_id": [1], "price": {"a": 1}}', {"quantity": True, "event_id": [], "price": {}}),
        ('{"quantity": null, "other": "1"}', {"quantity": None}),
        ('{"event_id": "a\\nb\\ud800"}', {"event_id": "a\nb\ud800"}),
    ],
)
def test_values_that_survive_are_mended(sent, mended):
    assert json.loads(mended_line(sent, *FIELDS)) == mended


def recovered(spark, store, quarantine, table="sales"):
    rows = recover_quarantine(store, table, quarantine).collect()
    return {(r["msg_offset"], r["line_no"]): r for r in rows}


def test_recovered_lines_are_stored_once(spark, workdir):
    values = [
        sale(price="19.90", event_id="quoted") + "\n" + sale(quantity=2.0, event_id="whole"),
        sale(customer_id=17, event_time="never"),
        sale(quantity="99999999999"),
        sale(quantity=[1]),
        "{bad",
        sale(price=99999999.0),
        sale(),
    ]
    store, quarantine = new_store(spark), Quarantine(spark, f"{workdir}/rejects")
    assert quarantine.lines().count() == 0 and recovered(spark, store, quarantine) == {}
    quarantine.replace(D.rejects(D.decode_sale_lines(messages(spark, values))))
    first = recovered(spark, store, quarantine)
    assert {k: r["reject_reason"] for k, r in first.items()} == {
        (0, 1): None, (0, 2): None, (1, 1): "bad_time", (2, 1): "out_of_range", (3, 1): "wrong_type", (4, 1): "malformed", (5, 1): "overflow",
    }
    assert [(r["event_id"], float(r["price"]), r["quantity"]) for k, r in sorted(first.items()) if r["recovered"]] == [
        ("quoted", 19.89, 2), ("whole", 100.5, 2),
    ]
    stored = sorted(r["event_id"] for r in store.scan("sales").collect())
    assert stored == ["quoted", "whole"]
    kept = {(r["msg_offset"], r["line_no"]): r["line"] for r in quarantine.lines().collect()}
    assert len(kept) == 5 and kept[1, 1] == values[1]
    again = recovered(spark, store, quarantine)
    assert set(again) == set(kept) and not any(r["recovered"] for r in again.values())
    assert sorted(r["event_id"] for r in store.scan("sales").collect()) == stored


def test_recovered_movements(spark, workdir):
    store, quarantine = new_store(spark), Quarantine(spark, f"{workdir}/rejects")
    quarantine.replace(D.rejects(D.decode_movement_lines(messages(spark, [movement(quantity=" 7 "), movement(quantity="x")]))))
    rows = recovered(spark, store, quarantine, "stock_movements")
    assert [(r["recovered"], r["quantity"], r["price"]) for _, r in sorted(rows.items())] == [(True, 7, None), (False, None, None)]
