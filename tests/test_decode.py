import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from tillflow.operators import decode as D
from tillflow.operators.normalize import normalize_sales, normalize_stock_movements
from tillflow.plans import feed
from tests import plain_decoder as ref
from tests.helpers import DROP, messages, movement, naive_utc, sale


def _by_key(df):
    return {(r.msg_offset, r.line_no): r for r in df.collect()}


def test_sale_reject_reasons_and_defaults(spark):
    # Made-up payloads, one change each from a valid sale.
    values = [
        sale(),
        sale(price=DROP, discount=None),
        sale(price="1.5"),
        sale(quantity=2.0),
        sale(quantity=-1),
        sale(quantity=2**32),
        sale(product_id=18446744073709551615),
        sale(customer_id=123),
        sale(price=1e7),
        sale(event_time="garbage"),
        sale(event_time=DROP),
        "{bad",
        "[1, 2]",
        sale() + " " + sale(),
        sale() + "\n" + sale(event_id="s-2"),
        "   ",
        None,
        sale(channel="web", note="long " * 2000),
        sale() + "\n",
        '{"event_id": "s-5", "event_time": "2024-01-15 10:00:00", "product_id": 1, "price": 5, "quantity": 1}',
    ]
    decoded = _by_key(D.decode_sales(messages(spark, values)))
    reasons = {k: r.reject_reason for k, r in decoded.items()}
    assert reasons == {
        (0, 1): None,
        (1, 1): None,
        (2, 1): "wrong_type",
        (3, 1): "wrong_type",
        (4, 1): "out_of_range",
        (5, 1): "out_of_range",
        (6, 1): "out_of_range",
        (7, 1): "wrong_type",
        (8, 1): "overflow",
        (9, 1): "bad_time",
        (10, 1): "bad_time",
        (11, 1): "malformed",
        (12, 1): "malformed",
        (13, 1): "malformed",
        (14, 1): None,
        (14, 2): None,
        (17, 1): None,
        (18, 1): None,
        (19, 1): None,
    }
    missing_price = decoded[(1, 1)]
    assert missing_price.price == 0.0 and missing_price.discount == 0.0
    short = decoded[(19, 1)]
    assert (short.product_name, short.category, short.store_id, short.customer_id) == ("", "", 0, "")
    assert decoded[(0, 1)].product_name == "Чайник"
    rejected = decoded[(2, 1)]
    assert rejected.event_id is None and rejected.price is None


def test_rejects_keep_raw_line_and_law_holds(spark):
    values = ["{bad", sale(), sale(quantity=-3) + "\n" + sale(), "", None, "  "]
    msgs = messages(spark, values)
    lines = D.decode_sale_lines(msgs)
    rejects = D.rejects(lines).collect()
    assert [(r.msg_offset, r.line_no, r.line, r.reject_reason) for r in sorted(rejects)] == [
        (0, 1, "{bad", "malformed"),
        (2, 1, sale(quantity=-3), "out_of_range"),
    ]
    non_blank = lines.where(~F.col("is_blank")).count()
    accepted = lines.where(F.col("outcome") == "accepted").count()
    assert accepted + len(rejects) == non_blank
    counts = {(r.topic, r.outcome): r.lines for r in D.outcome_counts(msgs, lines, "sales").collect()}
    assert counts == {
        ("sales", "malformed"): 1,
        ("sales", "out_of_range"): 1,
        ("sales", "accepted"): 2,
        ("sales", "blank"): 2,
        ("sales", "null_value"): 1,
    }


def test_movement_rules(spark):
    values = [
        movement(quantity=-5),
        movement(quantity="10"),
        movement(quantity=2**31),
        movement(movement_type=" Supply "),
        movement(warehouse=DROP, batch={"id": 3, "quantity": "x"}),
    ]
    decoded = _by_key(D.decode_stock_movements(messages(spark, values)))
    assert decoded[(0, 1)].reject_reason is None and decoded[(0, 1)].quantity == -5
    assert decoded[(1, 1)].reject_reason == "wrong_type"
    assert decoded[(2, 1)].reject_reason == "out_of_range"
    assert decoded[(3, 1)].movement_type == " Supply "
    assert decoded[(4, 1)].reject_reason is None and decoded[(4, 1)].warehouse == ""


def test_normalize_maps_to_stored_schema(spark):
    values = [sale(price=19.99, discount=0.29, event_time="2020-01-02T03:04:05.9Z")]
    lines = D.decode_sale_lines(messages(spark, values))
    row = normalize_sales(lines, clock="2026-12-01 00:00:00.750").first()
    assert str(row.price) == "19.98" and str(row.discount) == "0.28"
    assert row.event_month == 202001
    assert naive_utc(row.event_time).isoformat() == "2020-01-02T03:04:05"
    assert naive_utc(row.processing_time).isoformat() == "2026-12-01T00:00:00"
    strict = normalize_sales(D.decode_sale_lines(messages(spark, [sale(price=DROP), sale(price=0)])), fill_defaults=False)
    assert [str(r.price) for r in strict.collect()] == ["0.00"]
    moves = normalize_stock_movements(D.decode_movement_lines(messages(spark, [movement()])))
    assert moves.first().quantity == 10


def _plain_rows(path, sales):
    rows = duckdb.sql(f"select topic_partition, msg_offset, sent_at, value from '{path}'").fetchall()
    return ref.decode_messages(rows, sales)


@pytest.mark.parametrize("table, sales", [("sales_messages", True), ("warehouse_messages", False)])
def test_decode_matches_plain_decoder(spark, sf0001, table, sales):
    path = f"{sf0001}/{table}.parquet"
    fn = feed.decode_sales if sales else feed.decode_stock_movements
    got = {(r.topic_partition, r.msg_offset, r.line_no): r for r in fn(spark, sf0001).collect()}
    expected = _plain_rows(path, sales)
    assert len(got) == len(expected)
    reasons = collections.Counter()
    for tp, off, ln, reason, row, _line, _sent in expected:
        g = got[(tp, off, ln)]
        reasons[reason] += 1
        assert g.reject_reason == reason
        if row:
            for field, value in row.items():
                if field != "_ts":
                    assert getattr(g, field) == value, (tp, off, ln, field)


def test_parsed_times_match_plain_decoder(spark, sf0001):
    expected = {}
    for topic, table, sales in (("sales", "sales_messages", True), ("warehouse", "warehouse_messages", False)):
        for tp, off, ln, reason, row, _line, _sent in _plain_rows(f"{sf0001}/{table}.parquet", sales):
            if row:
                expected[(topic, tp, off, ln)] = row["_ts"]
    got = {
        (r.topic, r.topic_partition, r.msg_offset, r.line_no): naive_utc(r.event_time)
        for r in feed.parse_event_time(spark, sf0001).collect()
    }
    for key, value in expected.items():
        assert got[key] == value


def test_lines_next_to_the_plain_form(spark):
    # Made-up lines, some of them damaged: each differs a little from a flat object of wire fields without escapes.
    plain = sale()
    cut = plain[:-1]
    values = [
        plain,
        " " + plain + "\t",
        plain.replace(": ", ":").replace(", ", ","),
        plain.replace("Чайник", "\\u0427\\\"айник\\n"),
        plain.replace('"s-1"', '"s {1}, \\\\"'),
        cut + ', "quantity": 5}',
        cut + ', "quantity": "5"}',
        cut + ', "quantity": null}',
        cut + ', "price": 7}',
        cut + ",}",
        cut + " }",
        cut,
        plain + "}",
        "{}",
        "{,}",
        sale(quantity=0, price=-0.0, product_id=999999999999999999),
        sale(product_id=9223372036854775807),
        sale(price=9999999.99, discount=0.0000001, total=12345678901),
        plain.replace('"quantity": 2', '"quantity": 02'),
        plain.replace('"quantity": 2', '"quantity": -0'),
        plain.replace("100.5", "100."),
        plain.replace("100.5", "1.005e2"),
        sale(quantity=True),
        sale(channel="web"),
    ]
    wire = [r.asDict() for r in D.decode_sales(messages(spark, values)).orderBy("msg_offset").collect()]
    # An unknown field keeps a line from being read as a plain one, and must change nothing else.
    other = [v.replace("{", '{"note": 1, ', 1) if v.strip().startswith('{"') else v for v in values]
    assert wire == [r.asDict() for r in D.decode_sales(messages(spark, other)).orderBy("msg_offset").collect()]
    assert [r["msg_offset"] for r in wire if r["reject_reason"] == "malformed"] == [9, 11, 12, 14, 18, 20]
    assert wire[5]["quantity"] == 5 and wire[6]["reject_reason"] == "wrong_type" and wire[7]["quantity"] == 0


def test_storing_keeps_the_text_of_rejected_lines_only(spark):
    lines = D.storable(D.decode_sale_lines(messages(spark, [sale(), "{bad"])))
    assert [r["line"] for r in lines.orderBy("msg_offset").collect()] == [None, "{bad"]
    assert [r["line"] for r in D.rejects(lines).collect()] == ["{bad"] and normalize_sales(lines).count() == 1


@pytest.mark.parametrize("decode", [D.decode_sale_lines, D.decode_movement_lines])
def test_no_decoding_step_is_too_long_for_the_jvm_to_compile(spark, tmp_path, decode):
    messages(spark, [sale()]).write.parquet(f"{tmp_path}/messages")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Only plans that don't adapt know their code before they run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = D.storable(decode(spark.read.parquet(f"{tmp_path}/messages")))
        stages = lines._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
