import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.functions.event_time import event_time_spelling, parse_event_time, spelling_form, with_event_time
from tillflow.functions.money import to_money
from tests.helpers import naive_utc

EXPECTED = dt.datetime(2024, 1, 15, 10, 0, 0)

ACCEPTED = [
    "2024-01-15 10:00:00",
    "2024-01-15T10:00:00",
    "2024-01-15 10:00:00.789",
    "2024-01-15T10:00:00Z",
    "2024-01-15T13:00:00+03:00",
    "2024-01-15T07:30:00-02:30",
    "2024-01-15 10:00:00.5+00:00",
    "1705312800",
    "15/01/2024 10:00:00",
    "15.01.2024 10:00:00",
    "20240115100000",
    "  2024-01-15 10:00:00\t",
]

REJECTED = [
    "garbage",
    "10:00:00",
    "2024-02-30 10:00:00",
    "2024-01-15 24:00:00",
    "2024-01-15 10:00:60",
    "",
    "   ",
    "15/01.2024 10:00:00",
    "2024-01-15",
    "12345678",
    "170531280000",
    "2024-01-15 10:00:00+25:00",
    "0000-01-15 10:00:00",
    "2024-1-15 10:00:00",
    *[text + end for text in ("2024-01-15 10:00:00", "1705312800", "20240115100000") for end in ("\u0085", "\u2028", "\u00a0")],
]


@pytest.mark.parametrize("text", ACCEPTED)
def test_accepted_spellings_parse_to_utc(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    single = df.select(parse_event_time(F.col("t")).alias("ts")).first().ts
    layered = with_event_time(df, "t", "ts").first().ts
    assert naive_utc(single) == EXPECTED
    assert naive_utc(layered) == EXPECTED


@pytest.mark.parametrize("text", REJECTED)
def test_other_text_gives_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_event_time(F.col("t")).alias("ts")).first().ts is None
    assert with_event_time(df, "t", "ts").first().ts is None


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert with_event_time(df, "t", "ts").first().ts is None


def test_spelling_names(spark):
    cases = {
        "2024-01-15 10:00:00": "plain",
        "2024-01-15T10:00:00": "iso_t",
        "2024-01-15 10:00:00.1": "fraction",
        "2024-01-15T10:00:00Z": "zoned",
        "1705312800": "epoch",
        "15/01/2024 10:00:00": "day_first_slash",
        "15.01.2024 10:00:00": "day_first_dot",
        "20240115100000": "compact",
        "2024-02-30 10:00:00": "unparsed",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    parsed = with_event_time(df, "t", "ts", form_out="form")
    got = {
        r.t: r.s
        for r in parsed.select("t", event_time_spelling(F.col("t"), F.col("form"), F.col("ts")).alias("s")).collect()
    }
    assert got == cases


def test_spelling_form_is_null_for_unknown(spark):
    df = spark.createDataFrame([("nope",)], "t string")
    assert df.select(spelling_form(F.col("t")).alias("f")).first().f is None


@pytest.mark.parametrize(
    "x, truncated, half_up",
    [
        (19.99, "19.98", "19.99"),
        (0.29, "0.28", "0.29"),
        (100.0, "100.00", "100.00"),
        (-19.99, "-19.98", "-19.99"),
        (0.0, "0.00", "0.00"),
        (9999999.99, "9999999.99", "9999999.99"),
        (1.13, "1.12", "1.13"),
        (10_000_000.0, None, None),
        (1e20, None, None),
        (None, None, None),
    ],
)
def test_money_truncates_and_rejects_overflow(spark, x, truncated, half_up):
    df = spark.createDataFrame([(x,)], "x double")
    row = df.select(to_money(F.col("x")).alias("t"), to_money(F.col("x"), "half_up").alias("h")).first()
    assert (None if row.t is None else str(row.t)) == truncated
    assert (None if row.h is None else str(row.h)) == half_up
