import datetime as dt
import json

from tillflow.schemas import MESSAGE_SCHEMA

UTC = dt.timezone.utc
SENT = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=UTC)


def messages(spark, values, sent_at=SENT, partition=0):
    """A message table with one message per value, offsets 0, 1, 2, ..."""
    rows = [(partition, i, sent_at, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def sale(**overrides):
    """A valid sale payload, with fields replaced or removed (value None drops it)."""
    body = {
        "event_id": "s-1",
        "event_type": "sale",
        "event_time": "2024-01-15 10:00:00",
        "product_id": 7,
        "product_name": "Чайник",
        "category": "Бытовая техника",
        "quantity": 2,
        "price": 100.5,
        "discount": 0.1,
        "total": 90.25,
        "store_id": 3,
        "cashier_id": 4,
        "customer_id": "c-1",
    }
    for k, v in overrides.items():
        if v is _DROP:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body, ensure_ascii=False)


def movement(**overrides):
    body = {
        "event_id": "m-1",
        "event_type": "stock_movement",
        "event_time": "2024-01-15 10:00:00",
        "product_id": 7,
        "product_name": "Чайник",
        "category": "Бытовая техника",
        "warehouse": "Казань",
        "quantity": 10,
        "movement_type": "supply",
        "source": "ООО «Вектор»",
        "responsible": "Анна Белова",
    }
    for k, v in overrides.items():
        if v is _DROP:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body, ensure_ascii=False)


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive_utc(value):
    """A timestamp collected from Spark as a naive UTC datetime."""
    if value is None:
        return None
    if value.tzinfo is None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value.astimezone(UTC).replace(tzinfo=None)
