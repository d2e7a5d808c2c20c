"""Forecasts are compared with a plain calculation over a few sales."""

import datetime as dt

from tests.helpers import UTC
from tillflow.operators.demand import forecast_demand, weekly_demand

MONDAY = dt.date(2024, 3, 4)


def at(week, day=2):
    return dt.datetime.combine(MONDAY + dt.timedelta(7 * week + day), dt.time(12), UTC)


def forecasts(spark, rows, products=(1, 2, 3), **options):
    sales = spark.createDataFrame(rows, "product_id bigint, event_time timestamp, sent_at timestamp, quantity bigint")
    catalogue = spark.createDataFrame([(p,) for p in (*products, *products)], "product_id bigint")
    found = forecast_demand(weekly_demand(sales), catalogue, [MONDAY, MONDAY + dt.timedelta(7)], **options).collect()
    assert len(found) == 2 * len(products)
    return {((r["week_start"] - MONDAY).days // 7, r["product_id"]): (round(r["predicted"], 6), r["actual"]) for r in found}


def test_forecasts_are_means_of_known_weeks(spark):
    rows = [
        (1, at(-3), at(-3), 9),  # the first week of messages is only partly covered
        (1, at(-2), at(-2), 4),
        (1, at(-1), at(-1), 2),
        (1, at(-1), at(0), 5),  # known a week later
        (1, at(0), at(0), 7),
        (2, at(0), at(1), 3),
        (9, at(0), at(0), 1),  # not in the catalogue
    ]
    found = forecasts(spark, rows)
    assert found[0, 1] == (3.0, 7) and found[0, 2] == (0.0, 3) and found[0, 3] == (0.0, 0)
    assert found[1, 1] == (round((4 + 2 + 5 + 7) / 3, 6), 0) and found[1, 2] == (0.0, 0)
    assert forecasts(spark, rows, history=1)[1, 1][0] == 7


def test_later_messages_never_change_a_forecast(spark):
    rows = [(1, at(-2), at(-2), 4), (1, at(-1), at(-1), 2)]
    late = [(1, at(-1), at(0), 50), (2, at(-2), at(3), 8)]
    assert {k: v[0] for k, v in forecasts(spark, rows).items() if k[0] == 0} == {
        k: v[0] for k, v in forecasts(spark, rows + late).items() if k[0] == 0
    }


def test_a_single_large_order_is_no_trend(spark):
    rows = [(1, at(-1), at(-1), 3)] * 300 + [(1, at(-1), at(-1), 2**32 - 1), (1, at(-2), at(-2), 3)]
    assert forecasts(spark, rows)[0, 1][0] == 903


def test_no_sales_at_all(spark):
    assert set(forecasts(spark, []).values()) == {(0.0, 0)}
