import datetime as dt

import pytest

from tests.helpers import messages, movement, sale
from tillflow.operators import decode as D
from tillflow.operators.normalize import normalize_sales
from tillflow.plans import dashboard, wire
from tillflow.schemas import WAREHOUSE_TOPIC
from tillflow.sources.tables import read_table

UTC = dt.timezone.utc


def _sales(spark, *ids):
    return normalize_sales(D.decode_sale_lines(messages(spark, [sale(event_id=i) for i in ids])))


def _ids(df):
    return sorted(r["event_id"] for r in df.collect())


@pytest.fixture
def empty_topics(spark, workdir):
    for name in ("sales_messages", "warehouse_messages"):
        messages(spark, []).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_feed_status_counts_both_tables(spark, workdir):
    messages(spark, [sale(), sale()]).write.parquet(f"{workdir}/sales_messages.parquet")
    messages(spark, [movement()]).write.parquet(f"{workdir}/warehouse_messages.parquet")
    row = dashboard.feed_status(spark, workdir).first()
    assert (row["tables_exist"], row["sales_count"], row["stock_count"], row["status"]) == (True, 2, 1, "ready")


def test_long_numbers_are_told_by_their_digits(spark):
    def reasons(lines):
        return [r["reject_reason"] for r in D.rejects(lines).orderBy("msg_offset").collect()]

    # Made-up values no producer sends: 40 digits, and 20 digits with a fraction of zero.
    numbers = ["1" * 40, "1" * 20 + ".0", "1" * 20, "2.5"]
    expected = ["out_of_range", "wrong_type", "out_of_range", "wrong_type"]
    sales = [sale(quantity=987654).replace("987654", n) for n in numbers]
    moves = [movement(quantity=987654).replace("987654", n) for n in numbers]
    assert reasons(D.decode_sale_lines(messages(spark, sales))) == expected
    assert reasons(D.decode_movement_lines(messages(spark, moves))) == expected


def test_routed_events_reach_their_topics_and_decode(spark, sf0001, workdir):
    start = dt.datetime(2026, 12, 1, tzinfo=UTC)
    sent = wire.route_events(spark, sf0001, start, start + dt.timedelta(days=1), n=5000, destination=f"{workdir}/out")
    rows = sent.collect()
    assert sorted(r["key"] for r in rows) == list(range(5000))
    assert 0.67 < sum(r["topic"] == "sales" for r in rows) / 5000 < 0.73
    published = wire.read_published(spark, f"{workdir}/out")
    assert sorted(map(tuple, published.collect())) == sorted((r["topic"], r["value"]) for r in rows)
    moves = [r["value"] for r in rows if r["topic"] == WAREHOUSE_TOPIC]
    sales = [r["value"] for r in rows if r["topic"] != WAREHOUSE_TOPIC]
    assert D.rejects(D.decode_movement_lines(messages(spark, moves))).count() == 0
    assert D.rejects(D.decode_sale_lines(messages(spark, sales))).count() == 0
