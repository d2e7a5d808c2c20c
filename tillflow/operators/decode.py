"""Decode topic messages into typed wire rows, one per JSON line.

A message value may hold several JSON objects on separate lines; each non-blank
line becomes one row, keyed by ``(topic_partition, msg_offset, line_no)`` with
``line_no`` the 1-based position in the split (blank lines counted). Every line
is either accepted, with missing or null fields defaulted to ``''`` or ``0``,
or rejected with the first reason that applies:

``malformed``     the line is not exactly one JSON object;
``wrong_type``    a present, non-null field has the wrong JSON kind (text fields
                  need strings, integer fields need integers written without
                  fraction or exponent, money fields need numbers);
``out_of_range``  an integer outside the range of its stored type;
``overflow``      a money field whose truncated cents do not fit ``decimal(9,2)``;
``bad_time``      the event time is missing or has no accepted spelling.

Rejected lines keep no wire values. Text is kept exactly as sent. Decoding is a
narrow, per-line transformation: no shuffle, and the same function serves a
batch table and a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import json_fields as J
from tillflow.functions.event_time import with_event_time
from tillflow.functions.money import overflows
from tillflow.schemas import (
    MOVEMENT_TEXT_FIELDS,
    MOVEMENT_WIRE_FIELDS,
    MOVEMENT_WIRE_SCHEMA,
    SALE_MONEY_FIELDS,
    SALE_TEXT_FIELDS,
    SALE_WIRE_FIELDS,
    SALE_WIRE_SCHEMA,
)

KEY = ("topic_partition", "msg_offset", "line_no")
REASONS = ("malformed", "wrong_type", "out_of_range", "overflow", "bad_time")

_U32 = 2**32 - 1
_I64 = 2**63 - 1
_I32_MIN, _I32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class WireSpec:
    """The wire fields of one topic and the checks each field gets."""

    fields: tuple[str, ...]
    text: tuple[str, ...]
    ints: dict[str, tuple[int, int]]
    money: tuple[str, ...]
    schema: object


SALE_SPEC = WireSpec(
    fields=SALE_WIRE_FIELDS,
    text=SALE_TEXT_FIELDS,
    ints={"product_id": (0, _I64), "quantity": (0, _U32), "store_id": (0, _U32), "cashier_id": (0, _U32)},
    money=SALE_MONEY_FIELDS,
    schema=SALE_WIRE_SCHEMA,
)

MOVEMENT_SPEC = WireSpec(
    fields=MOVEMENT_WIRE_FIELDS,
    text=MOVEMENT_TEXT_FIELDS,
    ints={"product_id": (0, _I64), "quantity": (_I32_MIN, _I32_MAX)},
    money=(),
    schema=MOVEMENT_WIRE_SCHEMA,
)


def message_lines(messages: DataFrame) -> DataFrame:
    """One row per line of every non-null message value, blank lines included."""
    exploded = messages.where(F.col("value").isNotNull()).select(
        "topic_partition",
        "msg_offset",
        "sent_at",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    )
    return exploded.select(
        "topic_partition",
        "msg_offset",
        "sent_at",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        F.col("line").rlike(r"^\s*\z").alias("is_blank"),
    )


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def decode_lines(messages: DataFrame, spec: WireSpec) -> DataFrame:
    """All lines with their outcome, parsed event time and typed wire fields.

    Columns: the line key, ``sent_at``, ``line``, ``is_blank``, ``is_object``,
    ``outcome`` (``blank``, ``accepted`` or a reject reason), ``reject_reason``,
    ``event_time_text`` (the field when it is a string), ``event_time_ts``
    (its parsed UTC time), ``price_sent`` (a price field with a non-null value
    was present), ``sent_<money field>`` (the number sent, on any object line)
    and the wire fields, null on rejected and blank lines.
    """
    return decode_split(message_lines(messages), spec)


def decode_split(lines: DataFrame, spec: WireSpec) -> DataFrame:
    """``decode_lines`` for messages already split, as ``message_lines`` returns them."""
    # Nearly all lines are plain: flat objects of wire fields, each of its own kind. Their kinds needn't be looked up
    # field by field, so they are read in one step; ``_p`` is null on all others, and ``_w`` on them.
    is_plain = F.col("line").rlike(J.plain_object(spec.text, tuple(spec.ints), spec.money))
    plain_schema = ", ".join(
        f"{f} {kind}" for kind, names in (("string", spec.text), ("bigint", spec.ints), ("double", spec.money)) for f in names
    )
    plain = lines.select(*KEY, "sent_at", "line", "is_blank", F.when(is_plain, F.from_json("line", plain_schema)).alias("_p"))
    parsed = plain.select("*", F.when(~F.col("is_blank") & F.col("_p").isNull(), J.wrapped_json(F.col("line"))).alias("_w"))
    one_object = F.col("_p").isNotNull() | J.is_one_object(F.col("line"), F.col("_w"))
    objects = parsed.select(
        *KEY, "sent_at", "line", "is_blank", "_p", (~F.col("is_blank") & one_object).alias("is_object"), "_w"
    )
    obj = F.when(F.col("is_object"), F.col("_w")).alias("_o")
    objects = objects.select(*[c for c in objects.columns if c != "_w"], obj)
    obj = F.col("_o")

    def kind(f: str) -> Column:
        plain_kind = "STRING" if f in spec.text else "BIGINT" if f in spec.ints else "DOUBLE"
        return F.when(F.col(f"_p.{f}").isNotNull(), plain_kind).otherwise(J.type_name(obj, f))

    def value(f: str, read: Callable[[Column, str], Column]) -> Column:
        return F.coalesce(F.col(f"_p.{f}"), read(obj, f))

    typed = objects.select(
        *KEY,
        "sent_at",
        "line",
        "is_blank",
        "is_object",
        "_p",
        "_o",
        *[kind(f).alias(f"_t_{f}") for f in spec.fields],
        value("event_time", J.text_value).alias("_v_event_time"),
        *[value(f, J.long_value).alias(f"_v_{f}") for f in spec.ints],
        *[value(f, J.double_value).alias(f"_v_{f}") for f in spec.money],
    )

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    def v(f: str) -> Column:
        return F.col(f"_v_{f}")

    def long_int(f: str) -> Column:
        return J.is_int_overflow(t(f), F.col("line"), f)

    wrong = [~(J.is_absent(t(f)) | J.is_text(t(f))) for f in spec.text]
    wrong += [~(J.is_absent(t(f)) | J.is_int(t(f)) | long_int(f)) for f in spec.ints]
    wrong += [~(J.is_absent(t(f)) | J.is_number(t(f))) for f in spec.money]
    out_of_range = [
        long_int(f) | (J.is_int(t(f)) & ((v(f) < lo) | (v(f) > hi))) for f, (lo, hi) in spec.ints.items()
    ]
    overflow = [J.is_number(t(f)) & overflows(v(f)) for f in spec.money]

    def any_of(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return out

    event_time_text = F.when(J.is_text(t("event_time")), v("event_time"))
    with_text = typed.select("*", event_time_text.alias("event_time_text"))
    with_time = with_event_time(with_text, "event_time_text", "event_time_ts", form_out="event_time_form")
    checks = [
        ("malformed", ~F.col("is_object")),
        ("wrong_type", any_of(wrong)),
        ("out_of_range", any_of(out_of_range)),
    ]
    if overflow:
        checks.append(("overflow", any_of(overflow)))
    checks.append(("bad_time", F.col("event_time_ts").isNull()))
    with_reason = with_time.select("*", F.when(~F.col("is_blank"), _first_reason(checks)).alias("reject_reason"))
    accepted = F.col("reject_reason").isNull() & ~F.col("is_blank")

    def wire(f: str) -> Column:
        dtype = spec.schema[f].dataType
        if f in spec.text:
            sent, default = value(f, J.text_value), F.lit("")
        elif f in spec.money:
            sent, default = v(f), F.lit(0.0)
        else:
            sent, default = v(f), F.lit(0)
        return F.when(F.col("outcome") == "accepted", F.coalesce(sent, default).cast(dtype)).alias(f)

    price_sent = ~J.is_absent(t("price")) if "price" in spec.money else F.lit(True)
    decided = with_reason.select(
        *KEY,
        "sent_at",
        "line",
        "is_blank",
        "is_object",
        F.when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .otherwise(F.lit("accepted"))
        .alias("outcome"),
        "reject_reason",
        "event_time_text",
        "event_time_ts",
        "event_time_form",
        F.when(accepted, price_sent).alias("price_sent"),
        *[F.when(J.is_number(t(f)), v(f)).alias(f"sent_{f}") for f in spec.money],
        "_p",
        "_o",
        *[v(f) for f in (*spec.ints, *spec.money)],
    )
    settled = _settled(decided)
    # Wire values are read from the object after the outcome is settled, so a
    # job's filter on the outcome runs first and fields it never reads are
    # pruned from the plan.
    return settled.select(
        *[c for c in decided.columns if c not in ("_p", "_o") and not c.startswith("_v_")],
        *[wire(f) for f in spec.fields],
    )


def _settled(df: DataFrame) -> DataFrame:
    """The same rows, emitted through a one-row generator per input row.

    Catalyst pushes a filter on a projected column below the projection by
    inlining the column's expression into the filter. For the decode that
    would evaluate the whole decode twice per line (once to filter, once to
    project) and overflow the generated-code size limit. A filter cannot move
    below a generator, so every consumer's filter on ``outcome`` or
    ``reject_reason`` applies to the decoded values as computed once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def decode_sale_lines(messages: DataFrame) -> DataFrame:
    return decode_lines(messages, SALE_SPEC)


def decode_movement_lines(messages: DataFrame) -> DataFrame:
    return decode_lines(messages, MOVEMENT_SPEC)


def _wire_rows(lines: DataFrame, spec: WireSpec) -> DataFrame:
    return lines.where(~F.col("is_blank")).select(*KEY, "reject_reason", *spec.fields)


def decode_sales(messages: DataFrame) -> DataFrame:
    """Typed sale wire rows, one per non-blank line, with the reject reason."""
    return _wire_rows(decode_sale_lines(messages), SALE_SPEC)


def decode_stock_movements(messages: DataFrame) -> DataFrame:
    """Typed movement wire rows, one per non-blank line, with the reject reason."""
    return _wire_rows(decode_movement_lines(messages), MOVEMENT_SPEC)


def storable(lines: DataFrame) -> DataFrame:
    """Decoded lines with no more than it takes to store them or to set them aside: only rejected ones keep their text."""
    return lines.withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))).drop(
        "is_blank", "is_object", "event_time", "event_time_text", "event_time_form", *[f"sent_{f}" for f in SALE_MONEY_FIELDS]
    )


def rejects(lines: DataFrame) -> DataFrame:
    """The lines that cannot be stored, with the raw line text and the reason."""
    return lines.where(F.col("reject_reason").isNotNull()).select(
        *KEY, "sent_at", "line", "reject_reason"
    )


def outcome_counts(messages: DataFrame, lines: DataFrame, topic: str) -> DataFrame:
    """Lines per outcome of one topic, plus ``null_value`` for null messages.

    Both counts are plain aggregations with map-side partial counts, so the
    shuffle carries one row per outcome per task.
    """
    per_line = lines.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    nulls = (
        messages.where(F.col("value").isNull())
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 0)
        .select(F.lit("null_value").alias("outcome"), "lines")
    )
    return per_line.unionByName(nulls).select(F.lit(topic).alias("topic"), "outcome", "lines")
