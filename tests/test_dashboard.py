import datetime as dt
import json
import unicodedata

from tillflow.operators import aggregates as A
from tillflow.operators import decode as D
from tillflow.operators import reports as R
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements
from tests.helpers import messages, movement, naive_utc, sale

AS_OF = dt.datetime(2024, 1, 30, 23, 30, 0, tzinfo=dt.timezone.utc)

# Hand-worked sales around the one-day cutoff 2024-01-29 23:30:00.
SALES = [
    ("s0", "2023-12-31 23:59:59", 1, 2, 100.0, 95.0),
    ("s1", "2024-01-29 23:29:59", 1, 9, 100.0, 90.0),
    ("s2", "2024-01-29 23:30:00", 1, 1, 100.0, 80.0),
    ("s3", "2024-01-30 10:00:00", 2, 2, 200.0, 150.5),
    ("s4", "2024-01-30 10:59:59", 2, 3, 200.0, 149.5),
    ("s5", "2024-01-30 23:10:00", 3, 4, 300.0, 270.0),
    ("s6", "2024-01-30 23:10:00", 1, 5, 100.0, 75.25),
    ("s7", "2024-01-31 01:00:00", 3, 1, 300.0, 300.0),
]
# Hand-worked movements around the seven-day cutoff 2024-01-23 23:30:00.
MOVES = [
    ("m1", "2024-01-23 23:29:59", 1, "supply", 100),
    ("m2", "2024-01-23 23:30:00", 1, "supply", 10),
    ("m3", "2024-01-25 08:00:00", 2, "supply", 40),
    ("m4", "2024-01-26 08:00:00", 2, "write_off", 20),
    ("m5", "2024-01-26 09:00:00", 3, "relocation", 60),
    ("m6", "2024-01-27 08:00:00", 4, "supply", 30),
    ("m7", "2024-01-28 08:00:00", 5, "write_off", 20),
    ("m8", "2024-01-29 08:00:00", 6, "audit", 99),
    ("m9", "2024-01-29 09:00:00", 7, "supply", -5),
]


def _sales(spark):
    values = [
        sale(event_id=e, event_time=t, product_id=p, quantity=q, price=pr, total=tot) for e, t, p, q, pr, tot in SALES
    ]
    return normalize_sales(D.decode_sale_lines(messages(spark, values)))


def _moves(spark):
    values = [
        movement(event_id=e, event_time=t, product_id=p, movement_type=mt, quantity=q) for e, t, p, mt, q in MOVES
    ]
    return normalize_stock_movements(D.decode_movement_lines(messages(spark, values)))


def test_hourly_sales_window_and_buckets(spark):
    rows = A.hourly_sales(_sales(spark), AS_OF).collect()
    got = [(naive_utc(r.hour).isoformat(), r.total_quantity, str(r.revenue)) for r in rows]
    assert got == [
        ("2024-01-29T23:00:00", 1, "80.00"),
        ("2024-01-30T10:00:00", 5, "300.00"),
        ("2024-01-30T23:00:00", 9, "345.25"),
        ("2024-01-31T01:00:00", 1, "300.00"),
    ]


def test_sales_series_arrays(spark):
    row = R.sales_series(A.hourly_sales(_sales(spark), AS_OF).repartition(3)).first()
    assert row.labels == ["23:00", "10:00", "23:00", "01:00"]
    assert row.quantity == [1, 5, 9, 1]
    assert row.revenue == [80.0, 300.0, 345.25, 300.0]


def test_recent_sales_order_and_feed(spark):
    recent = A.recent_sales(_sales(spark))
    assert [r.rank for r in recent.collect()] == list(range(1, 9))
    feed = R.recent_sales_feed(recent).collect()
    assert [r.event_time for r in feed][:3] == ["2024-01-31 01:00:00", "2024-01-30 23:10:00", "2024-01-30 23:10:00"]
    assert feed[1].product_id == 1 and feed[2].product_id == 3
    assert [r.price for r in feed][:2] == [300.0, 100.0]


def test_stock_flow_and_top_movers(spark):
    flow = {r.product_id: (r.incoming, r.outgoing) for r in A.stock_flow(_moves(spark), AS_OF).collect()}
    assert flow == {1: (10, 0), 2: (40, 20), 3: (0, 60), 4: (30, 0), 5: (0, 20), 6: (0, 0), 7: (-5, 0)}
    series = R.stock_series(A.top_stock_movers(_moves(spark), AS_OF)).first()
    assert series.products == ["Товар 2", "Товар 3", "Товар 4", "Товар 5", "Товар 1"]
    assert series.incoming == [40, 0, 30, 0, 10]
    assert series.outgoing == [20, 60, 0, 20, 0]


def test_empty_results_and_status_rules(spark):
    empty = R.empty_if_missing(spark, _sales(spark), None, AS_OF)
    assert {r.result: r.row_count for r in empty.collect()} == {"sales": 0, "stock": 0, "recent_sales": 0}
    both = R.empty_if_missing(spark, _sales(spark), _moves(spark), AS_OF)
    assert {r.result: r.row_count for r in both.collect()} == {"sales": 4, "stock": 5, "recent_sales": 8}
    payloads = {r.result: r.payload for r in R.dashboard_payloads(_sales(spark), None, AS_OF, spark).collect()}
    assert json.loads(payloads["recent_sales"]) == []
    counts = {r.table_name: r.row_count for r in R.table_counts(spark, None, _moves(spark)).collect()}
    assert counts == {"sales": 0, "stock_movements": 9}


def test_dashboard_payloads_are_json(spark):
    rows = {r.result: json.loads(r.payload) for r in R.dashboard_payloads(_sales(spark), _moves(spark), AS_OF, spark).collect()}
    assert rows["sales"]["quantity"] == [1, 5, 9, 1]
    assert rows["stock"]["products"][0] == "Товар 2"
    assert rows["recent_sales"][0] == {"product_id": 3, "quantity": 1, "price": 300.0, "event_time": "2024-01-31 01:00:00"}


def test_replay_equals_hourly_sales_at_each_hour(spark):
    sales = _sales(spark)
    start = dt.datetime(2024, 1, 29, 20, 0, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 1, 31, 3, 0, tzinfo=dt.timezone.utc)
    replay = R.dashboard_replay(sales, start, end).collect()
    by_as_of = {}
    for r in replay:
        by_as_of.setdefault(naive_utc(r.as_of), []).append((naive_utc(r.hour), r.total_quantity, r.revenue))
    t = start
    while t <= end:
        expected = [(naive_utc(r.hour), r.total_quantity, r.revenue) for r in A.hourly_sales(sales, t).collect()]
        assert sorted(by_as_of.get(naive_utc(t), [])) == expected
        t += dt.timedelta(hours=1)


def test_warehouse_spellings_merge(spark):
    values = [
        movement(event_id="a", warehouse="Казань", quantity=1, event_time="2024-01-29 10:00:00"),
        movement(event_id="b", warehouse=" казань ", quantity=2, event_time="2024-01-29 10:00:00"),
        movement(event_id="c", warehouse="Йошкар-Ола", quantity=4, event_time="2024-01-29 10:00:00"),
        movement(event_id="d", warehouse=unicodedata.normalize("NFD", "ЙОШКАР-ОЛА"), quantity=8, event_time="2024-01-29 10:00:00"),
    ]
    moves = normalize_stock_movements(D.decode_movement_lines(messages(spark, values)))
    got = {(r.warehouse, r.product_id): r.incoming for r in A.warehouse_stock_flow(moves, AS_OF).collect()}
    assert got == {("казань", 7): 3, ("йошкар-ола", 7): 12}
