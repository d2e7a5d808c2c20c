import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions.money import to_money
from tillflow.operators import decode as D
from tillflow.operators import encode as E
from tillflow.operators import synthetic as S
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements
from tillflow.plans import catalog, feed, wire
from tests.helpers import messages

UTC = dt.timezone.utc


def _content(df):
    return sorted(tuple(r) for r in df.drop("processing_time").collect())


def _stable_money(df):
    """Rows whose money survives a truncating round trip (the double is not below the decimal)."""
    ok = F.lit(True)
    for c in ("price", "discount", "total"):
        ok = ok & (to_money(F.col(c).cast("double")) == F.col(c))
    return df.where(ok)


def test_encode_decode_round_trip(spark, sf0001):
    stored = _stable_money(feed.stored_sales(spark, sf0001))
    encoded = E.encode_sales(stored)
    assert encoded.where(F.col("value").contains("\\u04")).count() == 0
    back = normalize_sales(D.decode_sale_lines(messages(spark, [r.value for r in encoded.collect()])))
    assert _content(back) == _content(stored)
    moves = feed.stored_movements(spark, sf0001)
    back_moves = normalize_stock_movements(
        D.decode_movement_lines(messages(spark, [r.value for r in E.encode_stock_movements(moves).collect()]))
    )
    assert _content(back_moves) == _content(moves)


def test_publish_writes_each_row_once(spark, sf0001, workdir):
    published = wire.publish_events(spark, sf0001, destination=f"{workdir}/topics")
    counts = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    assert counts == {"sales": feed.stored_sales(spark, sf0001).count(), "warehouse": feed.stored_movements(spark, sf0001).count()}


def test_synthetic_sales_properties(spark, sf0001):
    cat = catalog.current_catalog(spark, sf0001)
    start = dt.datetime(2026, 9, 1, tzinfo=UTC)
    end = dt.datetime(2026, 9, 2, tzinfo=UTC)
    built = S.build_sales(spark, cat, 500, 7, start, end)
    rows = built.collect()
    assert [r.key for r in sorted(rows)] == list(range(500))
    assert len({r.event_id for r in rows}) == 500
    prices = {r.product_id: r.price for r in cat.collect()}
    for r in rows:
        assert 1 <= r.quantity <= 5 and 1 <= r.store_id <= 10 and 1 <= r.cashier_id <= 20
        assert 0.0 <= r.discount <= 0.3 and r.price == prices[r.product_id]
        assert r.price * 0.7 - 0.01 <= r.total <= r.price + 0.01
        assert "2026-09-01 00:00:00" <= r.event_time < "2026-09-02 00:00:00"
    again = S.build_sales(spark, cat, 500, 7, start, end).repartition(7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    decoded = D.decode_sales(messages(spark, [r.value for r in S.wire_messages(built).collect()]))
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0


def test_synthetic_movements_properties(spark, sf0001):
    cat = catalog.current_catalog(spark, sf0001)
    built = S.build_stock_movements(
        spark, cat, 300, 3, dt.datetime(2026, 9, 1, tzinfo=UTC), dt.datetime(2026, 9, 8, tzinfo=UTC)
    ).collect()
    assert len({r.event_id for r in built}) == 300
    assert {r.movement_type for r in built} <= set(S.MOVEMENT_TYPES)
    assert {r.warehouse for r in built} <= set(S.DEFAULT_WAREHOUSES)
    assert all(1 <= r.quantity <= 100 and r.source and r.responsible for r in built)
